"""Bronze -> silver ingest as Structured Streaming queries, and streaming gold aggregates.

Each raw table is read as a file stream with its declared schema (columns bound by name)
and split into a valid stream and an error stream, each appended to Parquet under its
own checkpoint. With ``availableNow`` the queries drain what has arrived and stop, so
the same code serves a daily bounded run and, without it, a continuous service.
Restarting with the same checkpoints reads only files not yet committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.functions.columns import MONEY, is_valid_amount, money_sum
from almoner.operators import cleaning, landing
from almoner.session import use_utc
from almoner.sources.sinks import stream_append, stream_quarantine
from almoner.sources.files import RAW_LAYOUTS
from almoner.sources.tables import scan_parquet, table_path
from almoner.tables import BY_NAME, RAW_TABLES

SILVER, ERRORS = "silver", "errors"
# Tables that chapter inboxes deliver as CSV files.
LANDED_TABLES = tuple(t for t in RAW_TABLES if t.name in RAW_LAYOUTS)


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream with its declared schema, oldest files first.

    ``source`` is a folder of raw tables laid out as ``<table>.parquet`` (a file or a folder
    of files that keeps growing as new files land).
    """
    use_utc(spark)
    path = table_path(source, table)
    reader = spark.readStream.schema(BY_NAME[table].schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A table stored as one file: watch its folder for files of that name only.
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
        path = source.rstrip("/")
    return reader.parquet(path)


def landed_stream(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    """Lines landed from the inboxes for one table, as a typed stream with the table's own columns.

    Only the table's own folders are watched, so a stream does not list and log what other tables received.
    """
    use_utc(spark)
    # Every inbox has a folder: a listing task takes many of them, not one each.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    bronze = f"{landing_root}/bronze"
    lines = (spark.readStream.schema(landing.BRONZE_SCHEMA).option("basePath", bronze)
             .parquet(f"{bronze}/inbox=*/target={table}"))
    return landing.bind_lines(lines.filter(F.col("target") == table), table).select(*BY_NAME[table].column_names)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def split_table(df: DataFrame, table: str, now=None) -> tuple[DataFrame, DataFrame]:
    """The (silver, errors) pair of one table; works on a stream and on a batch alike."""
    if table == "donations":
        return cleaning.silver_donations(df, now), cleaning.quarantine_donations(df, now)
    if table == "volunteer_shifts":
        return cleaning.silver_shifts(df, now), cleaning.quarantine_shifts(df, now)
    return cleaning.stamp_ingest(df, now), cleaning.missing_key_rows(df, table, now)


def silver_path(root: str, table: str) -> str:
    return f"{root}/silver/{table}"


def errors_path(root: str, table: str) -> str:
    return f"{root}/silver/errors/{table}"


def start_ingest(spark: SparkSession, source: str, root: str, now=None, tables=RAW_TABLES,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 every: str | None = None, landing_root: str | None = None) -> list[StreamingQuery]:
    """Start one valid and one error query per table (sixteen for the eight tables).

    With ``landing_root``, what the inboxes landed there joins the raw tables in the same queries,
    as a silver table has one writer. Restart with the same choice: it is part of the checkpoints.
    """
    streams = {}
    for spec in tables:
        streams[spec.name] = read_stream(spark, source, spec.name, max_files_per_trigger)
        if landing_root and spec in LANDED_TABLES:
            streams[spec.name] = streams[spec.name].unionByName(landed_stream(spark, landing_root, spec.name))
    return _start_split(streams, root, now, available_now, every)


def _start_split(streams: dict[str, DataFrame], root: str, now=None, available_now: bool = True,
                 every: str | None = None) -> list[StreamingQuery]:
    queries = []
    for table, stream in streams.items():
        good, bad = split_table(stream, table, now)
        queries.append(stream_append(good, silver_path(root, table), f"{root}/checkpoints/{table}", available_now, every))
        queries.append(stream_quarantine(bad, errors_path(root, table), f"{root}/checkpoints/errors_{table}",
                                         available_now, every))
    return queries


def _await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"ingest query {q.name or q.id} failed") from q.exception()


def ingest_continuously(spark: SparkSession, source: str, root: str, every: str = "1 minute",
                        tables=RAW_TABLES) -> list[StreamingQuery]:
    """Run the sixteen ingest queries as a service, stamping each micro-batch with its own time.

    Returns the running queries; a service waits on ``spark.streams.awaitAnyTermination()``
    and restarts with the same checkpoints after a failure.
    """
    return start_ingest(spark, source, root, None, tables, available_now=False, every=every)


def ingest_all(spark: SparkSession, source: str, root: str, now=None, tables=RAW_TABLES,
               max_files_per_trigger: int | None = None, landing_root: str | None = None) -> DataFrame:
    """Drain every arrived file of every table into silver and errors, then report rows written.

    Awaits each query and re-raises the first failure. Counts are read back from the sinks,
    whose commit logs list exactly the files each query committed.
    """
    _await_all(start_ingest(spark, source, root, now, tables, True, max_files_per_trigger, landing_root=landing_root))
    return written_counts(spark, root, tables)


def ingest_landed(spark: SparkSession, landing_root: str, root: str, now=None) -> DataFrame:
    """Drain what the inboxes landed into typed silver and error tables of its own.

    Reports the rows written to each table and how many of their numbers, dates and times could
    not be read. Another run ingests only lines landed since.
    """
    _await_all(_start_split({t.name: landed_stream(spark, landing_root, t.name) for t in LANDED_TABLES}, root, now))
    lines = scan_parquet(spark, f"{landing_root}/bronze", landing.BRONZE_SCHEMA)
    unreadable = None
    for spec in LANDED_TABLES:
        rows = landing.bind_lines(lines.filter(F.col("target") == spec.name), spec.name)
        counts = rows.agg(*[F.coalesce(F.sum(F.when(rule, F.col("unreadable_values"))), F.lit(0)).alias(layer)
                            for layer, rule in _layer_rules(spec.name).items()])
        part = counts.unpivot([], [SILVER, ERRORS], "layer", "unreadable_values").withColumn("table_name", F.lit(spec.name))
        unreadable = part if unreadable is None else unreadable.unionByName(part)
    return (written_counts(spark, root, LANDED_TABLES).join(unreadable, ["table_name", "layer"])
            .select("table_name", "layer", "row_count", F.col("unreadable_values").cast("bigint")))


def _layer_rules(table: str) -> dict[str, Column]:
    """Which typed rows of a table :func:`split_table` sends to each layer."""
    if table == "donations":
        return {SILVER: is_valid_amount("amount"), ERRORS: ~is_valid_amount("amount")}
    if table == "volunteer_shifts":
        start, end = cleaning.shift_span()
        worked = F.coalesce(end > start, F.lit(False))
        return {SILVER: worked, ERRORS: ~worked}
    return {SILVER: F.lit(True), ERRORS: F.col(BY_NAME[table].key).isNull()}


def written_counts(spark: SparkSession, root: str, tables=RAW_TABLES) -> DataFrame:
    """Rows in silver and errors per table, as committed by the streaming sinks."""
    parts = []
    for spec in tables:
        good_schema, bad_schema = _layer_schemas(spark, spec.name)
        for layer, path, schema in ((SILVER, silver_path(root, spec.name), good_schema),
                                    (ERRORS, errors_path(root, spec.name), bad_schema)):
            parts.append(scan_parquet(spark, path, schema).select(
                F.lit(spec.name).alias("table_name"), F.lit(layer).alias("layer"),
                F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _layer_schemas(spark: SparkSession, table: str):
    empty = spark.createDataFrame([], BY_NAME[table].schema)
    good, bad = split_table(empty, table, dt.datetime(2000, 1, 1))
    return good.schema, bad.schema


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_donation_trends(spark: SparkSession, source: str, gold_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly gift totals kept current as donation files arrive; late gifts update their own month.

    A stateful streaming aggregation without a watermark, so no late gift is dropped; its
    state is one row per calendar month. Every micro-batch rewrites the small monthly
    table from the state, which makes a replayed batch harmless. Returns the table after
    all arrived files have been processed.
    """
    gifts = cleaning.valid_gifts(read_stream(spark, source, "donations", max_files_per_trigger))
    monthly = (gifts.groupBy(F.date_trunc("month", "donation_date").alias("month"))
               .agg(F.sum(F.col("amount").cast(MONEY)).alias("_total"), F.count(F.lit(1)).alias("donation_count"))
               .select("month", F.col("_total").cast("double").alias("total_donations"), "donation_count"))
    q = (monthly.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(gold_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return scan_parquet(spark, gold_path).orderBy(F.col("month").asc_nulls_first())


def stream_daily_arrivals(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Money and number of valid gifts per project and day of arrival, kept current as files arrive.

    The totals are rewritten from the state with every micro-batch, so a restart neither repeats
    nor loses a gift. The state is one row per project and day.
    """
    gifts = cleaning.valid_gifts(read_stream(spark, source, "donations", max_files_per_trigger))
    daily = (gifts.groupBy("project_id", F.to_date("file_landed_at").alias("day"))
             .agg(money_sum("amount").alias("total_donations"), F.count(F.lit(1)).alias("donation_count")))
    q = (daily.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return scan_parquet(spark, out_path, daily.schema)


def quarantine_events(df: DataFrame, table: str) -> DataFrame:
    """(table_name, arrival_date, error) per input row; error is NULL for a kept row."""
    if table == "donations":
        error = cleaning.donation_error("amount")
        rows = df
    else:
        rows = cleaning.shift_durations(df)
        error = cleaning.shift_error()
    return rows.select(F.lit(table).alias("table_name"), F.to_date("file_landed_at").alias("arrival_date"),
                       error.alias("error"))


def stream_quarantine_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows quarantined per (table, arrival day, reason), with all rows of that table and day.

    Both tables stream into one aggregation keyed by (table, arrival day, reason or NULL);
    the state is a few rows per arrival day.
    """
    events = (quarantine_events(read_stream(spark, source, "donations", max_files_per_trigger), "donations")
              .unionByName(quarantine_events(read_stream(spark, source, "volunteer_shifts", max_files_per_trigger),
                                             "volunteer_shifts")))
    counts = events.groupBy("table_name", "arrival_date", "error").agg(F.count(F.lit(1)).alias("row_count"))
    q = (counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return daily_quarantine_view(scan_parquet(spark, out_path))


def daily_quarantine_view(counts: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    day = Window.partitionBy("table_name", "arrival_date")
    return (counts.withColumn("input_count", F.sum("row_count").over(day).cast("bigint"))
            .filter(F.col("error").isNotNull())
            .select("table_name", "arrival_date", "error", "row_count", "input_count"))


def _quarantine_counts_sql() -> str:
    from almoner.functions.sql import SHIFT_TIMES, VALID_AMOUNT
    return f"""
WITH {SHIFT_TIMES},
events AS (
  SELECT 'donations' AS table_name, CAST(file_landed_at AS DATE) AS arrival_date,
         CASE WHEN amount IS NULL THEN 'Missing amount' WHEN NOT ({VALID_AMOUNT}) THEN 'Invalid amount' END AS error
  FROM donations
  UNION ALL
  SELECT 'volunteer_shifts', CAST(file_landed_at AS DATE),
         CASE WHEN shift_duration_hours IS NULL THEN 'Missing shift time'
              WHEN shift_seconds <= 0 THEN 'Invalid shift duration' END
  FROM shift_durations),
counts AS (SELECT table_name, arrival_date, error, count(*)::BIGINT AS row_count FROM events GROUP BY ALL)
SELECT * FROM (SELECT table_name, arrival_date, error, row_count,
                      (sum(row_count) OVER (PARTITION BY table_name, arrival_date))::BIGINT AS input_count FROM counts)
WHERE error IS NOT NULL
"""


def _ingest_counts_sql() -> str:
    from almoner.functions.sql import SHIFT_TIMES, VALID_AMOUNT
    parts = [f"SELECT 'donations' AS table_name, 'silver' AS layer, count(*) FILTER (WHERE coalesce({VALID_AMOUNT}, false))"
             f"::BIGINT AS row_count FROM donations",
             f"SELECT 'donations', 'errors', count(*) FILTER (WHERE NOT coalesce({VALID_AMOUNT}, false))::BIGINT FROM donations",
             "SELECT 'volunteer_shifts', 'silver', count(*) FILTER (WHERE shift_seconds > 0)::BIGINT FROM shift_durations",
             "SELECT 'volunteer_shifts', 'errors', count(*) FILTER (WHERE coalesce(shift_seconds <= 0, true))::BIGINT "
             "FROM shift_durations"]
    for spec in RAW_TABLES:
        if spec.name in ("donations", "volunteer_shifts"):
            continue
        parts.append(f"SELECT '{spec.name}', 'silver', count(*)::BIGINT FROM {spec.name}")
        parts.append(f"SELECT '{spec.name}', 'errors', count(*) FILTER (WHERE {spec.key} IS NULL)::BIGINT FROM {spec.name}")
    return f"WITH {SHIFT_TIMES}\n" + "\nUNION ALL\n".join(parts)


DAILY_QUARANTINE_COUNTS_SQL = _quarantine_counts_sql()
STREAM_INGEST_COUNTS_SQL = _ingest_counts_sql()
