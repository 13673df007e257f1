"""Clusters and hard negatives of embedding vectors against brute force, odd rows included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm import jobs, negatives
from almoner.llm.centroids import VantageTree, cluster_vectors
from almoner.llm.vectors import whole_vectors


def finite(vector, size=None) -> bool:
    return (vector is not None and all(x is not None and np.isfinite(x) for x in vector)
            and (size is None or len(vector) == size))


def read_vectors(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]


def plain_clusters(ids, vectors, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = vectors[order]
    for moves_left in range(rounds, -1, -1):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if moves_left:
            for c in set(nearest):
                centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, distance.min(axis=1), centroids


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_clusters_equal_plain_ones(spark, scale, small):
    folder = small.replace("sf0.001", scale)
    rows = [(i, v) for i, v, _ in read_vectors(spark, folder) if finite(v, 64)]
    ids, vectors = [i for i, _ in rows], np.floor(64 * np.array([v for _, v in rows], float)).astype(int)
    nearest, distance, centroids = plain_clusters(ids, vectors, 16, 3)
    got = {r.vec_id: r for r in jobs.vector_clusters(spark, folder).collect()}
    assert len(got) == len(ids)
    for i, c, d in zip(ids, nearest, distance, strict=True):
        assert (got[i].cluster, got[i].distance) == (c, d)
        assert (got[i].cluster_inertia, got[i].inertia) == (distance[nearest == c].sum(), distance.sum())
        assert got[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()


def test_tree_finds_nearest_centroid_with_smallest_number():
    random = np.random.default_rng(3)
    centroids = random.integers(-4, 5, (60, 3))  # many repeated and equally near ones
    vectors = random.integers(-5, 6, (3000, 3))
    distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, nearest = VantageTree(centroids).nearest(vectors)
    assert (number == distance.argmin(axis=1)).all() and (nearest == distance.min(axis=1)).all()


def test_clusters_of_odd_vectors(spark):
    # Made-up vectors: missing, of other lengths, with missing and non-finite parts, repeated, huge; clashing column names.
    rows = [(1, [1.0, 2.0], 5), (1, [1.0, 2.0], 5), (2, None, 5), (3, [None, 1.0], 5), (4, [float("nan"), 1.0], 5), (5, [1.0], 5),
            (None, [1.0, 2.5], 5), (6, [float("inf"), 0.0], 5), (7, [-1e300, 1e300], 5), (8, [], 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    whole = whole_vectors(table, "embedding", 10, F.col("vec_id"), size=2)
    got = cluster_vectors(whole, "vec_id", clusters=2, rounds=2).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "7", "None"]
    assert len({r.cluster for r in got if r.vec_id != 7}) == 1
    assert cluster_vectors(whole.limit(0), "vec_id", 2, 2).count() == 0


def plain_negatives(rows, is_anchor):
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other == label) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for positive, p, _ in [x for x in scored if x[2]][:5]:
            inside = [(i, -n) for n, i, same in scored if not same and 50 * -positive <= 100 * -n <= 95 * -positive][:3]
            for rank, (i, n) in enumerate(inside, 1):
                yield anchor, p, rank, i, -positive, n


def negative_rows(found):
    return {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()}


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(7)
    centres = random.normal(size=(6, 8)) * 40
    # Tight clusters, so that bounds rule out most rows; many equal scores; vectors of two lengths.
    rows = [(i, int(random.integers(0, 3)), (centres[i % 6] + random.normal(size=8) * 3).astype(int)[:8 - i % 2].tolist()) for i in range(700)]
    scored = []
    scores = negatives.Shard.scores
    table = spark.createDataFrame(rows, "id long, label int, vector array<int>")
    assert negative_rows(negatives.hard_negatives(table, "id % 10 = 0")) == set(plain_negatives(rows, lambda i: i % 10 == 0))

    def counted(self, touched, anchors):
        scored.append(len(touched) * len(anchors))
        return scores(self, touched, anchors)
    monkeypatch.setattr(negatives.Shard, "scores", counted)
    held = table.filter("size(vector) = 8").toArrow()
    planted = negatives._plant(held.take(list(range(0, 300, 5)))).append_column("positives", [[[{"id": 1, "score": 9000}]] * 60])
    list(negatives.AnchorTree(planted, 50, 95).search(negatives.Shard(held), 3))
    assert sum(scored) < 0.7 * 60 * len(held)  # the rest was ruled out unscored


def test_hard_negatives_of_odd_rows(spark):
    # Made-up rows: nothing in common, missing labels and vectors, repeated rows, scores of zero and below.
    rows = [(0, 1, [2, 0]), (1, 1, [2, 1]), (1, 1, [2, 1]), (2, 2, [1, 5]), (3, None, [9, 9]), (4, 2, None), (10, 3, [0, 0]), (11, 3, [0, 1]),
            (12, 1, [-1, 0]), (None, 2, [1, 1])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<int>")
    found = negative_rows(negatives.hard_negatives(table, "id % 10 = 0"))
    assert (0, 1, 1, 2, 4, 2) in found
    assert {(a, p) for a, p, *_ in found} == {(0, 1), (10, 11)}  # a score of zero has a window of zero, one below has none
    assert negatives.hard_negatives(table.limit(0), "id % 10 = 0").count() == 0
