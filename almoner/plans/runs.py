"""Multi-step runs: silver build, silver -> gold, model training, star schema and quality audit.

Each run writes under a fresh folder below the cluster's shared folder and reports what it
wrote by reading it back. Intermediate layers are written tables, which also cuts lineage:
a lost executor recomputes from the last written layer, not from the raw files.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import cleaning, marts, ml, quality, star
from almoner.session import new_run_dir
from almoner.sources.sinks import jdbc_overwrite, parquet_append, parquet_overwrite, staged
from almoner.sources.tables import RawTables, scan_parquet
from almoner.streaming.ingest import errors_path, silver_path, split_table
from almoner.tables import RAW_TABLES

log = logging.getLogger(__name__)

# The clock of a reproducible run: ingest and check times are parameters, this is their default.
RUN_CLOCK = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

GOLD_MARTS = ("donations_per_project", "volunteer_hours_per_project", "donations_by_region",
              "campaign_performance", "donor_activity", "volunteer_engagement", "beneficiary_demographics",
              "transaction_success_rate", "donation_trends", "active_campaigns", "donor_engagement",
              "predicted_donations")
PUBLISHED_MARTS = ("donations_per_project", "donations_by_region", "campaign_performance", "donor_activity",
                   "donation_trends", "donor_engagement", "predicted_donations")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_all(writes: dict[str, Callable[[], None]], parallel: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs, so small tables do not leave the cluster idle.

    Waits for all of them and then fails the run with the first error, naming the table.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
    for name, future in futures.items():
        if future.exception() is not None:
            raise RuntimeError(f"writing {name} failed") from future.exception()


def write_silver(spark: SparkSession, raw_root: str, root: str, now=RUN_CLOCK) -> None:
    """Batch build of silver and error tables (the streaming ingest does the same incrementally)."""
    t = RawTables(spark, raw_root)
    writes = {}
    for spec in RAW_TABLES:
        good, bad = split_table(getattr(t, spec.name), spec.name, now)
        writes[spec.name] = lambda df=good, name=spec.name: parquet_append(df, silver_path(root, name))
        writes[f"{spec.name} errors"] = lambda df=bad, name=spec.name: parquet_append(df, errors_path(root, name))
    run_all(writes)


def read_silver(spark: SparkSession, root: str, table: str) -> DataFrame:
    df = scan_parquet(spark, silver_path(root, table))
    if table == "volunteer_shifts":
        df = df.withColumn("shift_seconds", F.unix_seconds("end_ts") - F.unix_seconds("start_ts"))
    return df


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {s.name: read_silver(spark, root, s.name) for s in RAW_TABLES}


def gold_frames(spark: SparkSession, silver: dict[str, DataFrame], model_dir: str, as_of=marts.AS_OF):
    """The twelve marts from silver; the donor model is trained, saved and reloaded before scoring."""
    gifts = silver["donations"].drop("ingest_timestamp")
    shifts = silver["volunteer_shifts"]
    features = staged(marts.donor_features(gifts), "donor-features")
    model = ml.persist_model(ml.train_high_value(ml.label_high_value(features)),
                             f"{model_dir}/high_value_donor_model")
    return {
        "donations_per_project": marts.donations_per_project(gifts, silver["projects"]),
        "volunteer_hours_per_project": marts.volunteer_hours_per_project(shifts, silver["projects"]),
        "donations_by_region": marts.donations_by_region(gifts, silver["projects"]),
        "campaign_performance": marts.campaign_performance(gifts, silver["campaigns"]),
        "donor_activity": marts.donor_activity(gifts),
        "volunteer_engagement": marts.volunteer_engagement(shifts, silver["volunteers"]),
        "beneficiary_demographics": marts.beneficiary_demographics(silver["beneficiaries"]),
        "transaction_success_rate": marts.transaction_success_rate(silver["transactions"]),
        "donation_trends": marts.donation_trends(gifts),
        "active_campaigns": marts.active_campaigns(silver["campaigns"], silver["projects"], as_of),
        "donor_engagement": marts.donor_engagement(gifts, silver["crm_data"], as_of),
        "predicted_donations": ml.predicted_donations(features, model),
    }


def build_gold(spark: SparkSession, silver_root: str, gold_root: str, model_dir: str) -> DataFrame:
    """Overwrite every gold mart as Parquet; any failure stops the run. Reports rows written."""
    frames = gold_frames(spark, silver_tables(spark, silver_root), model_dir)
    run_all({name: (lambda df=df, name=name: parquet_overwrite(df, f"{gold_root}/{name}"))
             for name, df in frames.items()})
    return _union([scan_parquet(spark, f"{gold_root}/{name}").select(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in frames])


def silver_to_gold(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build silver from the raw tables, then rebuild all twelve gold marts from silver."""
    run = new_run_dir(spark, "silver-to-gold")
    write_silver(spark, raw_root, run)
    return build_gold(spark, run, f"{run}/gold", f"{run}/models")


def publish_gold(spark: SparkSession, gold_root: str, url: str, properties: dict | None = None,
                 marts_to_publish=PUBLISHED_MARTS) -> DataFrame:
    """Copy the written gold marts into a relational database over JDBC, replacing each table.

    Publishes from the Parquet files rather than recomputing the marts; stops at the first
    failure; reports the rows read back from each database table.
    """
    counts = []
    for name in marts_to_publish:
        jdbc_overwrite(scan_parquet(spark, f"{gold_root}/{name}"), url, name, properties)
        back = spark.read.jdbc(url, name, properties=properties or {})
        counts.append(back.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return _union(counts)


def validate_layer(spark: SparkSession, tables: dict[str, DataFrame], findings_root: str, checked_at) -> DataFrame:
    """Append rows whose first column is NULL to ``<table>_validation`` and count them per table."""
    clock = F.lit(checked_at).cast("timestamp")
    writes = {}
    for name, df in tables.items():
        found = quality.missing_key_findings(df.drop("ingest_timestamp"), name).withColumn("ingest_timestamp", clock)
        writes[name] = lambda found=found, name=name: parquet_append(found, f"{findings_root}/{name}_validation")
    run_all(writes)
    return quality.missing_key_summary(tables)


def validate_silver(spark: SparkSession, raw_root: str, checked_at=RUN_CLOCK) -> DataFrame:
    run = new_run_dir(spark, "validate-silver")
    write_silver(spark, raw_root, run)
    return validate_layer(spark, silver_tables(spark, run), f"{run}/silver/errors", checked_at)


def readable_gold(spark: SparkSession, gold_root: str, names=GOLD_MARTS) -> dict[str, DataFrame]:
    """The gold marts that can be read; an unreadable one is reported and skipped.

    The audit looks at a mart's first column, so that column is read here: a missing or damaged
    data file shows now, not in the middle of the audit.
    """
    found = {}
    for name in names:
        try:
            found[name] = scan_parquet(spark, f"{gold_root}/{name}")
            found[name].agg(F.count(found[name].columns[0])).collect()
        except Exception as exc:
            log.error("gold table %s cannot be read and is skipped: %s", name, exc)
            found.pop(name, None)
    return found


def validate_gold(spark: SparkSession, raw_root: str, checked_at=RUN_CLOCK) -> DataFrame:
    run = new_run_dir(spark, "validate-gold")
    write_silver(spark, raw_root, run)
    build_gold(spark, run, f"{run}/gold", f"{run}/models")
    return validate_layer(spark, readable_gold(spark, f"{run}/gold"), f"{run}/silver/errors", checked_at)


def quality_audit_run(spark: SparkSession, raw_root: str, checked_at=RUN_CLOCK) -> DataFrame:
    """Audit silver (a missing table fails the run) and gold (an unreadable mart is skipped)."""
    run = new_run_dir(spark, "quality-audit")
    write_silver(spark, raw_root, run)
    build_gold(spark, run, f"{run}/gold", f"{run}/models")
    findings = f"{run}/silver/errors"
    silver = validate_layer(spark, silver_tables(spark, run), findings, checked_at).withColumn("layer", F.lit("silver"))
    gold = validate_layer(spark, readable_gold(spark, f"{run}/gold"), findings, checked_at).withColumn(
        "layer", F.lit("gold"))
    return silver.unionByName(gold).select("layer", "table_name", "finding_count",
                                           F.lit(checked_at).cast("timestamp").alias("checked_at"))


def star_frames(gifts: DataFrame, silver: dict[str, DataFrame], predictions: DataFrame, as_of=marts.AS_OF):
    shifts = silver["volunteer_shifts"]
    dims = {
        "dim_date": star.dim_date(gifts),
        "dim_payment_provider": star.dim_payment_provider(silver["transactions"]),
        "dim_region": star.dim_region(silver["projects"]),
        "dim_donor": star.dim_donor(gifts, silver["crm_data"], as_of),
        "dim_project": star.dim_project(silver["projects"]),
        "dim_campaign": star.dim_campaign(silver["campaigns"], gifts),
        "dim_volunteer": star.dim_volunteer(silver["volunteers"], shifts),
        "dim_beneficiary": star.dim_beneficiary(silver["beneficiaries"]),
    }
    fact = star.fact_donations(gifts, silver["transactions"], silver["projects"], predictions)
    return dims, fact


def load_star(spark: SparkSession, silver_root: str, gold_root: str, warehouse_root: str) -> DataFrame:
    """Write the eight dimensions, then the fact; check keys and the fact's references."""
    silver = silver_tables(spark, silver_root)
    gifts = silver["donations"].drop("ingest_timestamp")
    predictions = scan_parquet(spark, f"{gold_root}/predicted_donations")
    dims, fact = star_frames(gifts, silver, predictions)
    run_all({name: (lambda df=df, name=name: parquet_overwrite(df, f"{warehouse_root}/{name}"))
             for name, df in dims.items()})
    parquet_overwrite(fact, f"{warehouse_root}/fact_donations")
    written = {name: scan_parquet(spark, f"{warehouse_root}/{name}") for name in [*dims, "fact_donations"]}
    rows = []
    for name, df in written.items():
        key = star.DIMENSION_KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        violations = per_key.select(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))
                                                     .when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                                    .cast("bigint").alias("key_violations"))
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", violations.scalar().cast("bigint").alias("key_violations")))
    fact_df = written["fact_donations"]
    orphans = F.lit(0).cast("bigint")
    for column, dim, dim_key in star.FACT_REFERENCES:
        missing = (fact_df.filter(F.col(column).isNotNull()).select(F.col(column).alias("_v"))
                   .join(written[dim].select(F.col(dim_key).alias("_v")), "_v", "left_anti")
                   .select(F.count(F.lit(1))))
        orphans = orphans + missing.scalar()
    report = _union(rows)
    return report.withColumn("orphan_references",
                             F.when(F.col("table_name") == "fact_donations", orphans).otherwise(F.lit(0)).cast("bigint"))


def build_star_schema(spark: SparkSession, raw_root: str) -> DataFrame:
    run = new_run_dir(spark, "star-schema")
    write_silver(spark, raw_root, run)
    build_gold(spark, run, f"{run}/gold", f"{run}/models")
    return load_star(spark, run, f"{run}/gold", f"{run}/warehouse")


def train_and_score(spark: SparkSession, silver_root: str, gold_root: str, model_dir: str) -> DataFrame:
    """Label, train, save, reload and score donor groups into the predicted_donations mart."""
    gifts = read_silver(spark, silver_root, "donations").drop("ingest_timestamp")
    labelled = ml.label_high_value(marts.donor_features(gifts))
    model = ml.persist_model(ml.train_high_value(labelled), f"{model_dir}/high_value_donor_model")
    parquet_overwrite(ml.predicted_donations(marts.donor_features(gifts), model), f"{gold_root}/predicted_donations")
    scored = scan_parquet(spark, f"{gold_root}/predicted_donations")
    return labelled.agg(F.count(F.lit(1)).alias("donors_trained"),
                        F.count_if(F.col("label") == 1).alias("labelled_high_value")).select(
        "donors_trained", "labelled_high_value", scored.select(F.count(F.lit(1))).scalar().alias("donors_scored"))


def train_and_score_run(spark: SparkSession, raw_root: str) -> DataFrame:
    run = new_run_dir(spark, "train-and-score")
    write_silver(spark, raw_root, run)
    return train_and_score(spark, run, f"{run}/gold", f"{run}/models")
