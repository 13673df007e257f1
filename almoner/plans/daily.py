"""The daily run: land inbox files, stream them and the raw tables to silver, rebuild gold, score, load the
star schema and audit, all under one run folder. Publishing to a database is a separate
step (``runs.publish_gold``) because it needs a database URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.plans import runs
from almoner.plans.landing_jobs import run_landing
from almoner.session import new_run_dir
from almoner.sources.tables import RawTables
from almoner.streaming.ingest import ingest_all


def daily_run(spark: SparkSession, raw_root: str, run: str, now=runs.RUN_CLOCK) -> DataFrame:
    """Run every stage in order and report (stage, table_name, row_count) for what each wrote."""
    landed = run_landing(spark, RawTables(spark, raw_root).inbox_files, f"{run}/landing")
    land_report = landed.summary.groupBy("target").agg(F.sum("rows_landed").alias("row_count")).select(
        F.lit("land").alias("stage"), F.col("target").alias("table_name"), "row_count")
    ingested = ingest_all(spark, raw_root, run, now=now, landing_root=f"{run}/landing")
    ingest_report = ingested.select(F.concat(F.lit("ingest_"), "layer").alias("stage"), "table_name", "row_count")
    gold = runs.build_gold(spark, run, f"{run}/gold", f"{run}/models").withColumn("stage", F.lit("gold"))
    star = runs.load_star(spark, run, f"{run}/gold", f"{run}/warehouse").select(
        F.lit("star").alias("stage"), "table_name", "row_count")
    findings = f"{run}/silver/errors"
    audit = (runs.validate_layer(spark, runs.silver_tables(spark, run), findings, now)
             .unionByName(runs.validate_layer(spark, runs.readable_gold(spark, f"{run}/gold"), findings, now))
             .select(F.lit("audit").alias("stage"), "table_name", F.col("finding_count").alias("row_count")))
    parts = [land_report, ingest_report, gold.select("stage", "table_name", "row_count"), star, audit]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "table_name", F.col("row_count").cast("bigint"))


def end_to_end_daily_run(spark: SparkSession, raw_root: str) -> DataFrame:
    return daily_run(spark, raw_root, new_run_dir(spark, "daily"))
