"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.sinks import staged


def shared_key_edges(links: DataFrame, node: str, key: str) -> DataFrame:
    """Edges ``(src, dst)`` that connect all nodes sharing a key: each node to the key's smallest node.

    A key shared by n nodes gives n edges, not n^2 pairs. The smallest node per key is written
    first, so the join back has a plain shuffle on both sides and adaptive execution can split
    a key that holds a large part of the rows.
    """
    pairs = links.select(F.col(node).alias("src"), F.col(key).alias("_key")).dropna().distinct()
    lowest = staged(pairs.groupBy("_key").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("_n"))
                    .filter("_n > 1").drop("_n"), "lowest-per-key")
    return pairs.join(lowest, "_key").select("src", "dst").filter("src <> dst")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node points at one root and no root points anywhere."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("root")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    broken = (ends.groupBy("n").agg(F.sum("out").alias("out"), F.max("root").alias("root"))
              .filter("out > 1 or (out = 1 and root = 1)"))
    return broken.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component is its smallest node.

    Alternating large-star and small-star steps: each step re-hangs a node's neighbours under
    the smallest of them, so a chain of n nodes needs a number of rounds that grows with log n,
    and there is no limit on the rounds. Only edges and one minimum per node are shuffled. Every
    step is written to the shared folder, which cuts the lineage, survives lost executors and
    lets adaptive execution split the edges of a node with very many neighbours.
    Rows with a NULL end and loops are ignored.
    """
    e = staged(edges.filter("src <> dst")
               .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), "edges")
    while not _is_star_forest(e):
        both = e.unionAll(e.select("b", "a"))
        low = staged(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "low")
        large = staged(both.filter("b > a").join(low, "a")
                       .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-star")
        low = staged(large.groupBy("a").agg(F.min("b").alias("m")), "low")
        rehung = large.join(low, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        e = staged(rehung.unionAll(low.select("a", F.col("m").alias("b"))).distinct(), "small-star")
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        e.select("b", "b").distinct())
