"""The landing job: offered inbox files -> fingerprinted, classified, backed up, landed and logged.

Bronze, backups and the landing log live under one landing root:
``bronze/inbox=<i>/target=<t>/`` (appended, never rewritten), ``backups/backup_stamp=<s>/`` (outside bronze)
and ``landing_log/`` (the manifest later runs classify against).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import landing
from almoner.session import new_run_dir
from almoner.sources.sinks import append_folders, parquet_append
from almoner.sources.tables import RawTables, path_exists, read_if_exists, scan_parquet

LOG_COLUMNS = ("file_id", "inbox", "run_no", "target", "md5", "logged_at")


@dataclass
class LandingResult:
    classified: DataFrame
    log: DataFrame
    backups: DataFrame
    summary: DataFrame


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines; inbox and target are folder names and are read as text, whatever they look like."""
    return scan_parquet(spark, f"{root}/bronze", landing.BRONZE_SCHEMA)


def run_landing(spark: SparkSession, inbox_files: DataFrame, root: str) -> LandingResult:
    """Land every offered file in run order; files already landed for their target are skipped.

    Files are told apart by fingerprint and counts alone; only the text of files that land is
    read again. The log keeps each landed file's verdict, so any run can be offered again, also after
    later ones: it gives the same summary and lands nothing a second time. A target that changes in a run is backed up once for that run; each
    copied row keeps its landing position, so what a file found there is the rows before its own.

    Data is written before the log entry, so a crash between the two can only land a file
    twice (never lose it); ``deduplicate_donations`` removes such repeats downstream.
    """
    manifest = read_if_exists(spark, f"{root}/landing_log")
    prior_bronze = read_bronze(spark, root) if path_exists(spark, f"{root}/bronze") else None
    files = landing.discover_files(inbox_files)
    counted = landing.data_line_counts(landing.fingerprint_files(files))
    if manifest is None:
        classified = landing.classify_changes(counted)
    else:
        offered_first = counted.join(manifest.select("file_id"), "file_id", "left_anti")
        classified = landing.classify_changes(offered_first, manifest).unionByName(
            counted.join(manifest.select("file_id", "change"), "file_id"))
    staged = f"{root}/_staging/{uuid.uuid4().hex[:12]}"
    classified.write.parquet(staged)
    classified = scan_parquet(spark, staged)
    clocks = landing.run_clocks(inbox_files)
    fresh = classified if manifest is None else classified.join(manifest.select("file_id"), "file_id", "left_anti")
    landed_files = (fresh.filter(F.col("change") != landing.IDENTICAL)
                    .join(files.select("file_id", "content"), "file_id"))
    lines = landing.parse_csv_lines(landed_files.withColumn("_order", F.struct("run_no", "file_name", "file_id")))
    rows = lines.select(*landing.BRONZE_SCHEMA.names, "_order")

    prior_lines = None
    if manifest is not None:
        prior_lines = manifest.groupBy("inbox", "target").agg(F.sum("line_count").alias("prior_lines"))
    plan = landing.backup_plan(fresh, clocks, prior_lines)
    changed = (fresh.filter(F.col("change") == landing.CHANGED)
               .select("file_id", "inbox", "target", F.struct("run_no", "file_name", "file_id").alias("_before"))
               .join(plan.select("file_id", "backup_stamp"), "file_id")
               .groupBy("inbox", "target", "backup_stamp").agg(F.max("_before").alias("_before")))
    earlier = rows
    if prior_bronze is not None:
        held = prior_bronze.join(changed.select("inbox", "target").distinct(), ["inbox", "target"], "left_semi")
        earlier = earlier.unionByName(held.withColumn("_order", F.lit(None)))
    append_folders(_copies(earlier, changed), f"{root}/backups", ["backup_stamp"])
    append_folders(rows.drop("_order").hint("rebalance", "inbox", "target"), f"{root}/bronze", ["inbox", "target"])
    log = landing.landing_log(fresh, clocks).join(fresh.select("file_id", "line_count", "change"), "file_id")
    parquet_append(log, f"{root}/landing_log")
    logged = scan_parquet(spark, f"{root}/landing_log")
    return LandingResult(classified, logged, plan, landing.landing_summary(classified))


def _copies(lines: DataFrame, changed: DataFrame) -> DataFrame:
    """Each line once for every backup of its target that it belongs in.

    The lines of an inbox meet its backups in one task (a very large inbox is split), and are multiplied
    only there. So a backup folder gets one file, and the many copies are never shuffled.
    """
    backups = (changed.groupBy("inbox", "target").agg(F.collect_list(F.struct("backup_stamp", "_before")).alias("_backups"))
               .groupBy("inbox").agg(F.map_from_entries(F.collect_list(F.struct("target", "_backups"))).alias("_by_target")))
    return (lines.join(backups.hint("merge"), "inbox")
            .select(*lines.columns, F.explode(F.try_element_at("_by_target", F.col("target"))).alias("_backup"))
            .filter(F.col("_order").isNull() | (F.col("_order") < F.col("_backup._before")))
            .select("file_id", "line_no", "header", "fields", F.col("_order").alias("position"), "inbox", "target",
                    "_backup.backup_stamp"))


def _inbox(spark: SparkSession, root: str) -> DataFrame:
    return RawTables(spark, root).inbox_files


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.discover_files(_inbox(spark, root)).select("file_id", "inbox", "run_no", "file_name", "target")


def fingerprint_files(spark: SparkSession, root: str) -> DataFrame:
    fp = landing.fingerprint_files(landing.discover_files(_inbox(spark, root)))
    return fp.select("file_id", "inbox", "target", "md5")


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    fp = landing.fingerprint_files(landing.discover_files(_inbox(spark, root)))
    return landing.classify_changes(fp).select("file_id", "inbox", "run_no", "target", "md5", "change")


def land_files(spark: SparkSession, root: str) -> DataFrame:
    landing_root = new_run_dir(spark, "landing")
    run_landing(spark, _inbox(spark, root), landing_root)
    return landing.line_fields(read_bronze(spark, landing_root))


def backup_table(spark: SparkSession, root: str) -> DataFrame:
    landing_root = new_run_dir(spark, "landing")
    result = run_landing(spark, _inbox(spark, root), landing_root)
    return result.backups


def landing_log(spark: SparkSession, root: str) -> DataFrame:
    landing_root = new_run_dir(spark, "landing")
    result = run_landing(spark, _inbox(spark, root), landing_root)
    return result.log.select(*LOG_COLUMNS)


def landing_run(spark: SparkSession, root: str) -> DataFrame:
    landing_root = new_run_dir(spark, "landing")
    return run_landing(spark, _inbox(spark, root), landing_root).summary


def conform_landed_donations(spark: SparkSession, root: str) -> DataFrame:
    files = landing.discover_files(_inbox(spark, root)).filter(F.col("target") == "donations")
    return landing.conform_landed_donations(files)
