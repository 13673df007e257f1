"""The privacy job: stored donation and CRM tables are written anew without the identity of inactive donors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import cleaning, privacy
from almoner.plans.runs import RUN_CLOCK, run_all
from almoner.session import new_run_dir
from almoner.sources.sinks import parquet_overwrite, staged
from almoner.sources.tables import RawTables, scan_parquet


def write_anonymised(spark: SparkSession, tables: dict[str, DataFrame], inactive: DataFrame, root: str) -> DataFrame:
    """Write each table below ``root`` with new identities for the inactive donors, and report on it.

    Stops if an old id of an inactive donor is left in a written table.
    """
    identities = staged(privacy.new_identities(inactive), "new-identities")
    run_all({name: (lambda rows=rows, name=name: parquet_overwrite(privacy.anonymise(rows, identities), f"{root}/{name}"))
             for name, rows in tables.items()})
    report = None
    for name, rows in tables.items():
        written = scan_parquet(spark, f"{root}/{name}", rows.schema)
        if not written.join(identities, "donor_id", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds ids of donors that were to be anonymised")
        renamed = identities.select(F.col("new_id").alias("donor_id"), F.lit(1).alias("_new"))
        part = written.select("donor_id").join(renamed, "donor_id", "left").agg(
            F.count(F.lit(1)).alias("row_count"), F.count("_new").alias("anonymised_rows"), F.count_distinct("donor_id").alias("donor_count"))
        part = part.select(F.lit(name).alias("table_name"), "*")
        report = part if report is None else report.unionByName(part)
    return report


def anonymise_inactive_donors(spark: SparkSession, root: str, as_of: dt.date = RUN_CLOCK.date()) -> DataFrame:
    """Anonymise donors without a gift or contact for two years in silver, quarantined and CRM rows."""
    raw = RawTables(spark, root)
    tables = {"donations": cleaning.silver_donations(raw.donations, RUN_CLOCK),
              "donations_errors": cleaning.quarantine_donations(raw.donations, RUN_CLOCK), "crm_data": raw.crm_data}
    inactive = privacy.inactive_donors(raw.donations, raw.crm_data, as_of)
    return write_anonymised(spark, tables, inactive, f"{new_run_dir(spark, 'anonymised')}/tables")
