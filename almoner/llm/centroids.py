"""Centroid clustering of integer vectors with a vantage-point tree over the centroids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.vectors import as_matrix
from almoner.sources.sinks import staged

LEAF_CENTROIDS = 4
BLOCK_ROWS = 4096


class VantageTree:
    """Finds the nearest centroid of many vectors at once.

    An inner node holds one centroid, its vantage point, and parts the others of its branch into a
    near and a far half; for each half it keeps the range of their distances from the vantage point.
    A leaf holds a few centroids.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.members: list[np.ndarray] = []
        self.halves: list[list[tuple[int, float, float]]] = []  # (node, least and greatest distance)
        if len(centroids):
            self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(members)
        self.halves.append([])
        if len(members) > LEAF_CENTROIDS:
            points = self.centroids[members].astype(float)
            vantage = np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()
            distance = np.linalg.norm(points - points[vantage], axis=1)
            self.members[node] = members[[vantage]]
            rest = np.argsort(distance, kind="stable")
            rest = rest[rest != vantage]
            for half in np.array_split(rest, 2):
                self.halves[node].append((self._grow(members[half]), distance[half].min(), distance[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of the nearest centroid and the squared distance, exactly.

        Each vector goes on with its own most promising open branch, until every branch left is
        farther than the nearest centroid found. A branch as far as that one is still opened, as it
        may hold a centroid at the same distance with a smaller number.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        bound = np.full((len(vectors), len(self.members)), np.inf)
        bound[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            branch = bound[active].argmin(axis=1)
            least = bound[active, branch]
            # The bounds are rounded, so they get a little room.
            going = least * (1 - 1e-9) <= np.sqrt(best[active])
            active, branch = active[going], branch[going]
            for node in np.unique(branch):
                self._visit(node, active[branch == node], vectors, best, number, bound)
        return number, best

    def _visit(self, node: int, rows: np.ndarray, vectors, best, number, bound) -> None:
        so_far = bound[rows, node]
        bound[rows, node] = np.inf
        for member in self.members[node]:
            apart = vectors[rows] - self.centroids[member]
            distance = np.einsum("ij,ij->i", apart, apart)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (member < number[rows]))
            best[rows[nearer]], number[rows[nearer]] = distance[nearer], member
        for half, low, high in self.halves[node]:
            away = np.sqrt(distance)
            bound[rows, half] = np.maximum(so_far, np.maximum(low - away, away - high))


def first_centroids(rows: DataFrame, key: str, count: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:key`` has the smallest SHA-256, in that order; NULL keys are left out."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    chosen = rows.filter(F.col(key).isNotNull()).orderBy(order, "vector").limit(count).toArrow()
    return as_matrix(chosen["vector"]) if len(chosen) else np.empty((0, 0), np.int64)


def _nearest(held, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for at in range(0, len(batch), BLOCK_ROWS):
        block = batch.slice(at, BLOCK_ROWS)
        vectors = as_matrix(block["vector"])
        yield block, vectors, *held.value.nearest(vectors)


def _adder(held):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, size = held.value.centroids.shape
        totals = np.zeros((clusters, size + 1), np.int64)  # the last column counts the vectors
        for batch in batches:
            for _, vectors, number, _ in _nearest(held, batch):
                np.add.at(totals, number, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        cluster, position = np.nonzero(totals)
        yield pa.record_batch({"cluster": cluster, "position": position, "total": totals[cluster, position]})
    return add


def _assigner(held, key: str):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, number, distance in _nearest(held, batch):
                yield pa.record_batch({key: block[key], "cluster": pa.array(number, pa.int32()), "distance": distance})
    return assign


def move_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid becomes the floor of its vectors' mean; one without vectors stays.

    Every task adds up its own vectors, so only one number per centroid and component leaves it.
    """
    held = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    sums = (rows.select("vector").mapInArrow(_adder(held), "cluster long, position long, total long")
            .groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    totals = {(r.cluster, r.position): int(r.total) for r in sums}
    moved, size = centroids.copy(), centroids.shape[1]
    for cluster in range(len(centroids)):
        if count := totals.get((cluster, size)):
            moved[cluster] = [totals.get((cluster, i), 0) // count for i in range(size)]
    return moved


def cluster_vectors(rows: DataFrame, key: str, clusters: int, rounds: int, seed: int = 1) -> DataFrame:
    """Every vector's cluster after ``rounds`` of moving the centroids.

    ``rows`` has a key and a ``vector`` of whole numbers (see ``whole_vectors``), all of one length.
    Each round broadcasts a tree over the centroids, whose size depends on ``clusters`` alone.
    Equally near centroids: the smaller number wins. Repeated rows count each time; with fewer
    vectors than clusters there are fewer clusters, and no rows give no rows.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all vectors; NULL beyond a 64-bit integer), and ``centroid``.
    """
    rows = staged(rows.select(key, "vector"), "whole-vectors")
    centroids = first_centroids(rows, key, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(rows, centroids)
    spark = rows.sparkSession
    held = spark.sparkContext.broadcast(VantageTree(centroids))
    key_type = rows.schema[key].dataType.simpleString()
    if not len(centroids):
        rows = rows.limit(0)
    assigned = staged(rows.mapInArrow(_assigner(held, key), f"{key} {key_type}, cluster int, distance long"), "clusters")
    totals = {r.cluster: int(r.total) for r in
              assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    described = spark.createDataFrame(
        [(c, fits(t), fits(sum(totals.values())), centroids[c].tolist()) for c, t in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
