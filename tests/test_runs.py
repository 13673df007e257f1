"""Reading grown tables, and the multi-step runs against the separate jobs."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from almoner.functions.columns import clock_seconds
from almoner.plans import runs, warehouse
from almoner.session import new_run_dir
from almoner.sources.tables import read_raw, scan_parquet
from almoner.streaming import ingest


def test_columns_that_older_files_lack_keep_their_newer_values(spark, small, tmp_path):
    donations = read_raw(spark, small, "donations")
    path = str(tmp_path / "donations.parquet")
    donations.limit(50).drop("currency").coalesce(1).write.parquet(path)
    donations.coalesce(1).write.mode("append").parquet(path)
    known = donations.filter("currency is not null").count()
    assert read_raw(spark, str(tmp_path), "donations").filter("currency is not null").count() == known
    query = (ingest.read_stream(spark, str(tmp_path), "donations").writeStream.format("memory").queryName("grown")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("grown").filter("currency is not null").count() == known


def test_clock_with_a_line_end_is_not_a_time(spark):
    rows = spark.createDataFrame([("09:00:00",), ("09:00:00\n",)], "t string").select(clock_seconds("t").alias("s"))
    assert [r.s for r in rows.collect()] == [32400, None]


@pytest.fixture(scope="module")
def built(spark, small):
    run = new_run_dir(spark, "test-runs")
    runs.write_silver(spark, small, run)
    counts = runs.build_gold(spark, run, f"{run}/gold", f"{run}/models")
    return run, {r.table_name: r.row_count for r in counts.collect()}


def test_star_run_equals_the_separate_tables(spark, small, built):
    run, _ = built
    loaded = {r.table_name: r.row_count for r in runs.load_star(spark, run, f"{run}/gold", f"{run}/warehouse").collect()}
    for name in ("dim_donor", "dim_project", "dim_volunteer", "fact_donations"):
        assert loaded[name] == getattr(warehouse, name)(spark, small).count(), name


def test_audits_append_findings_that_differ_by_check_time(spark, built, tmp_path):
    run, _ = built
    table = {"volunteers": scan_parquet(spark, f"{run}/silver/volunteers").withColumn("volunteer_id", F.lit(None).cast("string"))}
    for year in (2024, 2025):
        runs.validate_layer(spark, table, str(tmp_path), dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))
    found = scan_parquet(spark, f"{tmp_path}/volunteers_validation")
    per_time = [r["count"] for r in found.groupBy("ingest_timestamp").count().collect()]
    assert len(per_time) == 2 and per_time[0] == per_time[1] > 0
