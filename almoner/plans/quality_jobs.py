"""Key and width checks over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import quality
from almoner.sources.tables import RawTables
from almoner.tables import RAW_TABLES


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = RawTables(spark, root)
    return {s.name: getattr(t, s.name) for s in RAW_TABLES}


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(_raw(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_violations(_raw(spark, root))


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.length_violations(_raw(spark, root))
