"""Approximate nearest neighbours with a forest of hash prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from almoner.llm.warc import open_store
from almoner.session import new_run_dir
from almoner.sources.sinks import staged

TREES = 24
HASH_BITS = 24
SHARD_ROWS = 10_000
QUERY_ROWS = 500  # searched at a time
LEAST_CANDIDATES = 1000


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared: no NULL, zero or non-finite vectors."""
    values = F.col(vector).cast("array<double>")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), values.alias("vector"), finite.alias("_finite"))
            .filter("id is not null and _finite and exists(vector, x -> x <> 0)").drop("_finite"))


class PrefixForest:
    """Trees over the same vectors. A tree is a sorted array of hash strings, one bit per random plane.

    The planes pass through the middle of the vectors. A search descends in every tree to the rows
    with the longest prefix in common with the query, then ascends in all trees together, one bit
    at a time, until it has enough candidates.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS):
        self.ids, self.vectors, self.bits = ids, vectors, bits
        self.middle = vectors.mean(axis=0)
        self.planes = np.random.default_rng(11).standard_normal((trees * bits, vectors.shape[1])).astype(np.float32)
        self.trees = trees
        strings = self.hash(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.strings = np.take_along_axis(strings, self.order.T, axis=0).T.copy()

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string per row and tree, as a number whose leading bits are the first planes."""
        above = ((vectors - self.middle).astype(np.float32) @ self.planes.T > 0).reshape(len(vectors), self.trees, self.bits)
        return above @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, enough: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and distances of the k nearest of at least ``enough`` candidates."""
        hashed = self.hash(queries)
        low = np.empty((self.bits + 1, self.trees, len(queries)), np.int64)
        high = np.empty_like(low)
        for tree in range(self.trees):
            for free in range(self.bits + 1):
                prefix = hashed[:, tree] >> free
                low[free, tree] = np.searchsorted(self.strings[tree], prefix << free)
                high[free, tree] = np.searchsorted(self.strings[tree], (prefix + 1) << free)
        for q, query in enumerate(queries):
            found = np.zeros(len(self.ids), bool)
            for free in range(self.bits + 1):
                if (high[free, :, q] - low[free, :, q]).sum() < enough and free < self.bits:
                    continue
                for tree in range(self.trees):
                    found[self.order[tree, low[free, tree, q]:high[free, tree, q]]] = True
                if found.sum() >= enough:
                    break
            rows = np.flatnonzero(found & (self.ids != own[q]))
            apart = self.vectors[rows] - query
            distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            best = np.lexsort((self.ids[rows], distance))[:k]
            yield self.ids[rows[best]], distance[best]


def _by_length(vectors: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Positions of the vectors of each length; only vectors of one length can be compared."""
    lengths = np.array([len(v) for v in vectors])
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def nearest(vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 10,
            share: float = 0.5) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``id``. Rows are cut into shards by their key; a shard builds
    its forest and answers every query from at least ``share`` of its rows, nearest first by
    Euclidean distance in double precision, ties to the smaller id. The answers of the shards are
    then merged. Queries are written once and every shard reads them a few at a time. NULL, zero
    and non-finite vectors take no part, and only vectors of equal length are compared.

    ``share`` buys recall: vectors without any clusters need about half of the rows to be looked
    at for nine of ten neighbours, clustered ones far fewer.
    """
    rows = staged(usable(vectors, key, vector), "vectors")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    queries = f"{new_run_dir(rows.sparkSession, 'vector-queries')}/rows"
    rows.filter(is_query).write.parquet(queries)
    found = rows.repartition(shards, "id").mapInArrow(_searcher(queries, k, share), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The ids of a batch and its vectors, which may differ in length."""
    offsets = np.array(batch["vector"].offsets)
    return np.array(batch["id"]), np.split(np.array(batch["vector"].flatten()), offsets[1:-1] - offsets[0]) if len(batch) else []


def _searcher(queries: str, k: int, share: float):
    """Answers all stored queries from the rows of one shard, whose forest is built once."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_read(batch) for batch in batches]
        vectors = [v for _, part in parts for v in part]
        if not vectors:
            return
        ids = np.concatenate([i for i, _ in parts])
        forests = {len(vectors[own[0]]): PrefixForest(ids[own], np.stack([vectors[i] for i in own])) for own in _by_length(vectors)}
        store, path = open_store(queries)
        stored = dataset.dataset(path, filesystem=store, format="parquet")
        for batch in stored.to_batches(batch_size=QUERY_ROWS, batch_readahead=1, fragment_readahead=1):
            query_ids, asked = _read(batch)
            for own in _by_length(asked):
                forest = forests.get(len(asked[own[0]]))
                if forest is None:
                    continue
                answers = list(forest.search(np.stack([asked[i] for i in own]), query_ids[own], k,
                                             max(LEAST_CANDIDATES, int(share * len(forest.ids)))))
                yield pa.record_batch({"query_id": np.repeat(query_ids[own], [len(a) for a, _ in answers]),
                                       "vec_id": np.concatenate([a for a, _ in answers]),
                                       "score": np.concatenate([d for _, d in answers])})
    return search
