"""Donors whose pattern of gifts is unlike that of all others, found with an isolation forest.

A tree of the forest parts donors at random values of random features until each stands alone.
Ordinary donors need many cuts, odd ones few. The trees are grown from small random samples, so
training costs the same for any number of donors; every donor is then scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.sinks import staged

TREES = 200
SAMPLE_PER_TREE = 256
TRAINING_DONORS = 20_000  # the trees' samples are drawn from about so many donors

FEATURES = ("gift_count", "mean_amount", "largest_amount", "amount_spread", "most_in_a_day", "gifts_per_active_day",
            "round_share", "repeated_amount_share", "method_count", "project_count")
_SCALED = ("gift_count", "mean_amount", "largest_amount", "most_in_a_day", "gifts_per_active_day", "method_count", "project_count")


def giving_patterns(gifts: DataFrame) -> DataFrame:
    """One row of ``FEATURES`` per donor.

    Gifts are first counted by donor, day and amount, then by donor and amount, so that a donor with very many
    gifts is pre-aggregated before each shuffle.
    """
    known = gifts.filter("donor_id is not null")
    days = (known.groupBy("donor_id", F.to_date("donation_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("donor_id").agg(F.max("n").alias("most_in_a_day"), (F.sum("n") / F.count(F.lit(1))).alias("gifts_per_active_day")))
    amounts = (known.groupBy("donor_id", F.round("amount", 2).alias("amount")).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("donor_id").agg(
                   F.sum("n").alias("gift_count"),
                   (F.sum(F.col("n") * F.col("amount")) / F.sum("n")).alias("mean_amount"),
                   F.max("amount").alias("largest_amount"),
                   (F.ln(F.max("amount") + 1) - F.ln(F.min("amount") + 1)).alias("amount_spread"),
                   (F.sum(F.when(F.col("amount") % 100 == 0, F.col("n")).otherwise(0)) / F.sum("n")).alias("round_share"),
                   ((F.sum("n") - F.count(F.lit(1))) / F.sum("n")).alias("repeated_amount_share")))
    variety = known.groupBy("donor_id").agg(F.count_distinct("donation_method").alias("method_count"),
                                            F.approx_count_distinct("project_id").alias("project_count"))
    return amounts.join(days, "donor_id").join(variety, "donor_id").select(
        "donor_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])


def _usual_depth(n: np.ndarray | int) -> np.ndarray:
    """The average number of cuts that isolate one of ``n`` random values."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Random trees over rows of numbers; ``scores`` runs from 0 to 1, and odd rows score high."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE_PER_TREE, seed: int = 3):
        self.random = np.random.default_rng(seed)
        self.size = min(sample, len(rows))
        self.limit = int(np.ceil(np.log2(max(self.size, 2))))
        self.trees = [self._grow(rows[self.random.choice(len(rows), self.size, replace=False)], 0) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, depth: int):
        varied = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0)) if len(rows) > 1 else []
        if depth == self.limit or not len(varied):
            return depth + float(_usual_depth(len(rows)))
        feature = self.random.choice(varied)
        cut = self.random.uniform(rows[:, feature].min(), rows[:, feature].max())
        low = rows[:, feature] <= cut
        return feature, cut, self._grow(rows[low], depth + 1), self._grow(rows[~low], depth + 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        cuts = np.zeros(len(rows))
        for tree in self.trees:
            open_nodes = [(tree, np.arange(len(rows)))]
            while open_nodes:
                node, own = open_nodes.pop()
                if isinstance(node, float):
                    cuts[own] += node
                elif len(own):
                    low = rows[own, node[0]] <= node[1]
                    open_nodes += [(node[2], own[low]), (node[3], own[~low])]
        return 2.0 ** (-cuts / len(self.trees) / max(float(_usual_depth(self.size)), 1.0))


def suspicious_giving(gifts: DataFrame) -> DataFrame:
    """Every donor with the features of their giving and a ``suspicion`` from 0 to 1, most unusual first."""
    patterns = staged(giving_patterns(gifts), "giving-patterns")
    scaled = [F.log1p(f).alias(f) if f in _SCALED else F.col(f) for f in FEATURES]
    share = min(1.0, TRAINING_DONORS / max(1, patterns.count()))
    sample = (patterns.filter(F.pmod(F.xxhash64("donor_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .orderBy("donor_id").select(*scaled).toPandas().to_numpy())
    if not len(sample):
        return patterns.withColumn("suspicion", F.lit(0.0))
    forest = patterns.sparkSession.sparkContext.broadcast(IsolationForest(sample))

    @F.pandas_udf("double")
    def suspicion(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(forest.value.scores(np.column_stack(columns)))

    return patterns.withColumn("suspicion", suspicion(*scaled)).orderBy(F.col("suspicion").desc(), "donor_id")
