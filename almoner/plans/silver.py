"""Silver jobs: valid and quarantined rows of each raw table, appended and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import cleaning
from almoner.plans.runs import RUN_CLOCK
from almoner.session import new_run_dir
from almoner.sources.sinks import parquet_append
from almoner.sources.tables import RawTables, scan_parquet
from almoner.streaming.ingest import errors_path, silver_path, split_table

KEY_CHECKED = ("projects", "campaigns", "volunteers", "beneficiaries", "transactions", "crm_data")


def _append_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    parquet_append(df, path)
    return scan_parquet(spark, path)


def silver_donations(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.silver_donations(RawTables(spark, root).donations, RUN_CLOCK)
    return _append_and_read(spark, rows, silver_path(new_run_dir(spark, "silver"), "donations"))


def quarantine_donations(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.quarantine_donations(RawTables(spark, root).donations, RUN_CLOCK)
    return _append_and_read(spark, rows, errors_path(new_run_dir(spark, "silver"), "donations"))


def shift_durations(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.shift_durations(RawTables(spark, root).volunteer_shifts).drop("shift_seconds")


def silver_shifts(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.silver_shifts(RawTables(spark, root).volunteer_shifts, RUN_CLOCK)
    return _append_and_read(spark, rows, silver_path(new_run_dir(spark, "silver"), "volunteer_shifts"))


def quarantine_shifts(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.quarantine_shifts(RawTables(spark, root).volunteer_shifts, RUN_CLOCK)
    return _append_and_read(spark, rows, errors_path(new_run_dir(spark, "silver"), "volunteer_shifts"))


def missing_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keep all rows of the six key-checked tables in silver, copy those with a NULL key to errors, count the copies."""
    t = RawTables(spark, root)
    run = new_run_dir(spark, "silver")
    written = {}
    for name in KEY_CHECKED:
        good, bad = split_table(getattr(t, name), name, RUN_CLOCK)
        parquet_append(good, silver_path(run, name))
        written[name] = _append_and_read(spark, bad, errors_path(run, name))
    return cleaning.missing_key_counts(written)
