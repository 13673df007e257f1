"""Bounded training samples and Arrow batch sizes shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` rows at a time, so that long texts stay within memory."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, chosen by a hash of their key; all rows if there are no more than that.

    The choice depends on the keys alone, so it is the same in every run and for every partitioning.
    """
    n = rows.count()
    if n <= max_rows:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * max_rows / n))


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, max_rows: int) -> DataFrame:
    """The documents of about ``max_rows`` labels, with the labels' columns.

    ``labels`` has one row per key. The labels are sampled before the join, so what is broadcast
    is bounded by ``max_rows`` and the documents are not shuffled.
    """
    return documents.join(F.broadcast(bounded_sample(labels, key, max_rows)), key)
