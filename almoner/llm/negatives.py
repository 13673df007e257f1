"""Hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Scores are inner products of whole-number vectors. The anchors of a block form a spanning tree of
short edges. Where a row's score at a parent anchor is known, its score at the child differs by at
most the edge's length times the row's norm. Rows whose possible scores miss all windows of an
anchor are never scored for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.vectors import as_matrix
from almoner.sources.sinks import staged

BLOCK_ANCHORS = 250
SHARD_ROWS = 10_000
_FOUND = "anchor_id long, place int, positive_id long, positive_score long, id long, score long"


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that connects all points: their order, parents first; each one's parent's place; edge lengths."""
    points = points.astype(float)
    order, parents, edges = [], [], []
    distance, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left = np.ones(len(points), bool)
    nearest = 0
    for place in range(len(points)):
        order.append(nearest)
        parents.append(parent[nearest])
        edges.append(distance[nearest] if place else 0.0)
        left[nearest] = False
        away = np.linalg.norm(points - points[nearest], axis=1)
        closer = left & (away < distance)
        distance[closer], parent[closer] = away[closer], place
        nearest = np.where(left, distance, np.inf).argmin()
    return np.array(order), np.array(parents), np.array(edges)


def _plant(table: pa.Table) -> pa.Table:
    order, parents, edges = spanning_tree(as_matrix(table["vector"]))
    table = table.take(pa.array(order))
    return (table.append_column("place", pa.array(np.arange(len(order)), pa.int32()))
            .append_column("parent", pa.array(parents, pa.int32())).append_column("edge", pa.array(edges)))


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.Table]]:
    """Rows in a row with equal keys, as tables."""
    held, current = [], None
    for batch in batches:
        values = np.column_stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        ends = np.flatnonzero((np.diff(values, axis=0) != 0).any(axis=1)) + 1
        for a, b in pairwise([0, *ends.tolist(), len(batch)]):
            if a == b:
                continue
            if held and tuple(values[a]) != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = tuple(values[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield current, pa.Table.from_batches(held)


class Shard:
    """Rows with vectors of one length, ready to be scored."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = as_matrix(table["vector"])
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.quick = self.vectors.astype(float)

    def scores(self, rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products, in floating point where every partial sum is a whole number it can hold."""
        if len(rows) and self.norms.max() * np.linalg.norm(anchors.astype(float), axis=1).max() < 1 << 52:
            vectors = self.quick if len(rows) == len(self.ids) else self.quick[rows]
            return (vectors @ anchors.T.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchors.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; of equal scores, those with the smallest ids."""
    kept = np.arange(len(scores))
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _floor(low: np.ndarray, high: np.ndarray, window: tuple[float, float], k: int) -> float:
    """The score that a row must reach in a window, given the rows that are surely inside."""
    inside = low[(low >= window[0]) & (high <= window[1])]
    return max(window[0], np.partition(inside, -k)[-k]) if len(inside) >= k else window[0]


class AnchorTree:
    """A block of anchors in tree order, each with the score windows it looks at."""

    def __init__(self, table: pa.Table, least: int, most: int):
        self.ids, self.labels, self.vectors = table["id"].to_numpy(), table["label"].to_numpy(), as_matrix(table["vector"])
        self.parents, self.edges = table["parent"].to_numpy(), table["edge"].to_numpy()
        self.positives = table["positives"].to_pylist()
        self.seeks_positives = self.positives[0] is None
        # Whole numbers: least % of the positive's score, rounded up, to most % of it, rounded down.
        self.windows = [[(-np.inf, np.inf)] if p is None else
                        [(-(-least * x["score"] // 100), most * x["score"] // 100) for x in p] for p in self.positives]

    def levels(self) -> Iterator[np.ndarray]:
        """The places of the root, of its children, of their children, and so on."""
        depth = np.zeros(len(self.parents), int)
        for place, parent in enumerate(self.parents):
            depth[place] = depth[parent] + 1 if parent >= 0 else 0
        for level in range(depth.max() + 1):
            yield np.flatnonzero(depth == level)

    def search(self, shard: Shard, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Anchor's place, window, and the ids and scores of the k best rows of the shard in that window."""
        low = np.empty((len(self.ids), len(shard.ids)))
        high = np.empty_like(low)
        for level in self.levels():
            fits = (shard.labels == self.labels[level, None]) == self.seeks_positives
            fits &= shard.ids != self.ids[level, None]
            if self.parents[level[0]] < 0:
                touched = np.arange(len(shard.ids))
            else:
                reach = self.edges[level, None] * shard.norms * (1 + 1e-9) + 1e-3
                low[level], high[level] = low[self.parents[level]] - reach, high[self.parents[level]] + reach
                wanted = np.zeros(len(shard.ids), bool)
                for i, place in enumerate(level):
                    rows = np.flatnonzero(fits[i])
                    a, b = low[place, rows], high[place, rows]
                    for window in self.windows[place]:
                        wanted[rows[(b >= _floor(a, b, window, k)) & (a <= window[1])]] = True
                touched = np.flatnonzero(wanted)
            scores = shard.scores(touched, self.vectors[level])
            low[np.ix_(level, touched)] = high[np.ix_(level, touched)] = scores.T
            for i, place in enumerate(level):
                rows = np.flatnonzero(fits[i, touched])
                known, ids = scores[rows, i], shard.ids[touched[rows]]
                for w, (least, most) in enumerate(self.windows[place]):
                    inside = np.flatnonzero((known >= least) & (known <= most))
                    best = inside[_best(known[inside], ids[inside], k)]
                    if len(best):
                        yield place, w, ids[best], known[best]


def _searcher(k: int, least: int, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, Shard] = {}  # by length of their vectors
        for (block, size), table in _runs(batches, "block", "size"):
            if block < 0:
                shards[size] = Shard(table)
            elif size in shards:
                anchors = AnchorTree(table, least, most)
                found = []
                for place, window, ids, scores in anchors.search(shards[size], k):
                    positive = (anchors.positives[place] or [{"id": None, "score": None}])[window]
                    found += [(anchors.ids[place], window, positive["id"], positive["score"], i, s) for i, s in zip(ids, scores, strict=True)]
                if found:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                        names=["anchor_id", "place", "positive_id", "positive_score", "id", "score"])
    return search


def _search(rows: DataFrame, anchors: DataFrame, shards: int, k: int, least: int, most: int) -> DataFrame:
    """The k best rows in every window of every anchor.

    Each task holds one shard of the rows and reads the anchors block by block, so the anchors
    travel once per shard and nothing passes through the driver.
    """
    everywhere = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    at_home = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", F.lit(-1))
    found = (at_home.unionByName(everywhere, allowMissingColumns=True).repartitionById(shards, F.col("shard"))
             .sortWithinPartitions("block", "size", "place").mapInArrow(_searcher(k, least, most), _FOUND))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id``, ``label`` and a ``vector`` of whole numbers (see ``whole_vectors``); rows with a
    NULL in one of them take no part. ``is_anchor`` is a condition on ``id``. An anchor's positives are
    the rows of its label with the highest scores. For each, the result has the best rows of other labels
    that reach ``least`` to ``most`` percent of the positive's score. Ties go to the smaller id. Only
    vectors of equal length are compared. Of anchors that share an id one counts; other repeated
    rows count each time.
    """
    rows = staged(rows.select("id", "label", "vector", F.size("vector").alias("size")).dropna(), "scored-vectors")
    shards = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // SHARD_ROWS))
    anchors = rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "size")).alias("row")).select("id", "row.*")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    planted = staged(
        anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int"))
        .groupBy("block", "size").applyInArrow(_plant, _tree_schema(anchors)), "anchor-trees")
    unsought = F.lit(None).cast("array<struct<id:long,score:long>>")
    alike = _search(rows, planted.withColumn("positives", unsought), shards, positives, least, most)
    alike = alike.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    windows = alike.select(F.col("anchor_id").alias("id"), F.transform("found", lambda x: F.struct(
        x["id"].alias("id"), x["score"].alias("score"))).alias("positives"))
    ready = staged(planted.join(windows, "id", "left").withColumn("positives", F.coalesce("positives", F.array().cast(
        "array<struct<id:long,score:long>>"))), "anchor-windows")
    return _search(rows, ready, shards, negatives, least, most).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _tree_schema(anchors: DataFrame) -> str:
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    return f"{kept}, block int, place int, parent int, edge double"
