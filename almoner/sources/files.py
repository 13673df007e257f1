"""Landed text files as typed tables: CSV for seven tables and JSON Lines for CRM exports.

Each source reads its raw layout as strings (the CSV header is validated against the
layout, so a reordered file stops the stream instead of shifting values into the wrong
columns), renames raw names to the typed ones, and conforms by name: unparseable values
become NULL. The arrival time of a row is its file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.session import use_utc
from almoner.sources.tables import conform_schema

# Column order of the CSV files each table arrives in.
RAW_LAYOUTS = {
    "donations": ("donation_id", "donor_id", "donor_name", "amount", "currency", "region", "donation_method",
                  "project_id", "campaign_id", "donation_date"),
    "projects": ("project_id", "project_name", "description", "region"),
    "campaigns": ("campaign_id", "title", "start_date", "end_date", "target_amount"),
    "volunteers": ("volunteer_id", "name", "age", "join_date", "project"),
    "volunteer_shifts": ("shift_id", "volunteer_id", "project_id", "date", "start_time", "end_time"),
    "beneficiaries": ("beneficiary_id", "name", "age", "location", "project_id", "aid_type"),
    "transactions": ("transaction_id", "donation_id", "timestamp", "payment_provider", "status"),
}
# Raw column names that differ from the typed tables.
RAW_RENAMES = {"volunteer_shifts": {"date": "shift_date"}, "transactions": {"timestamp": "transaction_date"}}
CRM_FIELDS = ("donor_id", "donor_name", "email", "last_contact_date")


def _strings(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _typed(df: DataFrame, table: str) -> DataFrame:
    renamed = df.withColumnsRenamed(RAW_RENAMES.get(table, {}))
    return conform_schema(renamed.withColumn("file_landed_at", F.col("_metadata.file_modification_time")), table)


def stream_csv(spark: SparkSession, path: str, table: str, layout=None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files of one table as a typed stream."""
    use_utc(spark)
    reader = (spark.readStream.schema(_strings(layout or RAW_LAYOUTS[table]))
              .option("header", "true").option("enforceSchema", "false").option("mode", "PERMISSIVE"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _typed(reader.csv(path), table)


def stream_json(spark: SparkSession, path: str, table: str = "crm_data",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON Lines files (CRM exports) as a typed stream."""
    use_utc(spark)
    reader = spark.readStream.schema(_strings(CRM_FIELDS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _typed(reader.json(path), table)


def read_csv(spark: SparkSession, path: str, table: str, layout=None) -> DataFrame:
    """The same binding as :func:`stream_csv`, in batch."""
    use_utc(spark)
    df = (spark.read.schema(_strings(layout or RAW_LAYOUTS[table]))
          .option("header", "true").option("enforceSchema", "false").csv(path))
    return _typed(df, table)


def read_json(spark: SparkSession, path: str, table: str = "crm_data") -> DataFrame:
    use_utc(spark)
    return _typed(spark.read.schema(_strings(CRM_FIELDS)).json(path), table)
