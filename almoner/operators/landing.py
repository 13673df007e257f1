"""Landing: pick up chapter inbox files, fingerprint them, skip replays, append to bronze.

The offered files are a table (one row per file per landing run, with its whole text), so
every step is a Spark job over that table: discovery is a filter, fingerprints are column
expressions, classification is a pair of grouped minimums joined back, and CSV parsing
is done per row with JVM-side array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.sources.files import RAW_RENAMES
from almoner.tables import BY_NAME

# Landed data lines: each keeps its file's header, so it can be bound to typed columns by itself.
BRONZE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())), T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("inbox", T.StringType()), T.StructField("target", T.StringType())])

# Outer white space removed before fingerprinting: space, tab, LF, CR, vertical tab, form feed.
_OUTER_WS = " \t\n\r\x0B\f"
# A comma outside double quotes (an even number of quotes follows it on the line).
_FIELD_SEP = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

NEW, IDENTICAL, CHANGED = "new", "identical", "changed"


def discover_files(inbox_files: DataFrame) -> DataFrame:
    """Top-level ``*.csv`` files (case-sensitive); the target is the name up to its first dot."""
    picked = inbox_files.filter(~F.col("file_name").contains("/") & F.col("file_name").endswith(".csv"))
    return picked.withColumn("target", F.substring_index("file_name", ".", 1))


DISCOVER_FILES_SQL = """
SELECT file_id, inbox, run_no, file_name, split_part(file_name, '.', 1) AS target
FROM inbox_files WHERE file_name NOT LIKE '%/%' AND suffix(file_name, '.csv')
"""


def normalised_text(content: str | Column = "content") -> Column:
    """CRLF -> LF, then outer white space of the whole text removed; inner text and a BOM are kept."""
    c = F.col(content) if isinstance(content, str) else content
    return F.btrim(F.replace(c, F.lit("\r\n"), F.lit("\n")), F.lit(_OUTER_WS))


def fingerprint_files(discovered: DataFrame) -> DataFrame:
    """Adds ``md5``: lower-case hex MD5 of the UTF-8 normalised text, equal for replays."""
    return discovered.withColumn("md5", F.md5(normalised_text("content")))


def _order() -> Column:
    return F.struct("run_no", "file_name", "file_id")


def classify_changes(fingerprinted: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Marks each file ``new``, ``identical`` or ``changed`` for its landing target (inbox, target).

    Files are ordered by run, file name and id. A file is identical when an earlier file of
    its target (or the manifest of earlier landing jobs) has the same fingerprint, new when
    nothing came before it, and changed otherwise. Each rule is a grouped minimum joined
    back, so a busy target is combined map-side rather than sorted in one task.
    """
    keys = ["inbox", "target"]
    x = fingerprinted.withColumn("_order", _order())
    first_t = x.groupBy(*keys).agg(F.min("_order").alias("_first_t"))
    first_m = x.groupBy(*keys, "md5").agg(F.min("_order").alias("_first_m"))
    x = x.join(first_t, keys).join(first_m, [*keys, "md5"])
    seen_t = F.lit(False)
    seen_m = F.lit(False)
    if manifest is not None:
        x = (x.join(manifest.select(*keys).distinct().withColumn("_seen_t", F.lit(True)), keys, "left")
             .join(manifest.select(*keys, "md5").distinct().withColumn("_seen_m", F.lit(True)), [*keys, "md5"], "left"))
        seen_t = F.coalesce(F.col("_seen_t"), F.lit(False))
        seen_m = F.coalesce(F.col("_seen_m"), F.lit(False))
    change = (F.when(seen_m | (F.col("_order") != F.col("_first_m")), F.lit(IDENTICAL))
              .when(~seen_t & (F.col("_order") == F.col("_first_t")), F.lit(NEW))
              .otherwise(F.lit(CHANGED)))
    return x.withColumn("change", change).drop("_first_t", "_first_m", "_seen_t", "_seen_m", "_order")


CLASSIFY_CHANGES_SQL = """
WITH d AS (SELECT file_id, inbox, run_no, file_name, split_part(file_name, '.', 1) AS target,
                  md5(regexp_replace(replace(content, chr(13) || chr(10), chr(10)),
                      '^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$', '', 'g')) AS md5
           FROM inbox_files WHERE file_name NOT LIKE '%/%' AND suffix(file_name, '.csv')),
r AS (SELECT *, row_number() OVER (PARTITION BY inbox, target ORDER BY run_no, file_name, file_id) AS t_rank,
             row_number() OVER (PARTITION BY inbox, target, md5 ORDER BY run_no, file_name, file_id) AS m_rank FROM d)
SELECT file_id, inbox, run_no, target, md5,
       CASE WHEN m_rank > 1 THEN 'identical' WHEN t_rank = 1 THEN 'new' ELSE 'changed' END AS change
FROM r
"""

FINGERPRINT_FILES_SQL = """
SELECT file_id, inbox, split_part(file_name, '.', 1) AS target,
       md5(regexp_replace(replace(content, chr(13) || chr(10), chr(10)),
           '^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$', '', 'g')) AS md5
FROM inbox_files WHERE file_name NOT LIKE '%/%' AND suffix(file_name, '.csv')
"""


def _fields(line: Column) -> Column:
    """CSV fields of one line: split on commas outside quotes, unquote, empty -> NULL."""
    raw = F.when(F.contains(line, F.lit('"')), F.split(line, _FIELD_SEP, -1)).otherwise(F.split(line, ",", -1))

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        v = F.when(quoted, inner).otherwise(f)
        return F.when(v != "", v)

    return F.transform(raw, unquote)


def _filled_lines(content: str) -> Column:
    """The lines of a text that are not blank, without its byte-order mark."""
    text = F.replace(F.regexp_replace(content, "^\ufeff", ""), F.lit("\r\n"), F.lit("\n"))
    return F.filter(F.split(text, "\n", -1), lambda ln: F.trim(ln) != "")


def parse_csv_lines(files: DataFrame) -> DataFrame:
    """One row per data line of each file: header fields, line_no (1 = first data line) and fields.

    A leading byte-order mark is ignored, lines end in CRLF or LF, blank lines are skipped and
    the first remaining line is the header. Files without a data line give no rows.
    """
    parsed = (files.withColumn("_lines", _filled_lines("content"))
              .withColumn("header", _fields(F.get(F.col("_lines"), 0)))
              .select(*[c for c in files.columns if c != "content"], "header",
                      F.posexplode(F.slice("_lines", F.lit(2), F.greatest(F.size("_lines"), F.lit(1)))).alias("_pos", "_line")))
    return (parsed.withColumn("line_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("fields", _fields(F.col("_line"))).drop("_pos", "_line"))


def land_rows(files: DataFrame) -> DataFrame:
    """The fields that landing these files adds to their targets."""
    return line_fields(parse_csv_lines(files))


def line_fields(lines: DataFrame) -> DataFrame:
    """One row per field of each data line, named by the header as written."""
    cells = lines.select("file_id", "inbox", "target", "line_no", "header",
                         F.posexplode("fields").alias("_i", "value"))
    return cells.select("file_id", "inbox", "target", "line_no",
                        F.try_element_at("header", (F.col("_i") + 1).cast("int")).alias("column_name"), "value")


def data_line_counts(files: DataFrame) -> DataFrame:
    """Data lines per file (0 for a file with only a header, or none)."""
    return files.withColumn("line_count", F.greatest(F.size(_filled_lines("content")) - 1, F.lit(0)).cast("bigint")).drop("content")


def run_clocks(inbox_files: DataFrame) -> DataFrame:
    """The clock of each (inbox, run): the greatest modified_at among that inbox's files of the run."""
    return inbox_files.groupBy("inbox", "run_no").agg(F.max("modified_at").alias("run_clock"))


def landing_log(classified: DataFrame, clocks: DataFrame) -> DataFrame:
    """One entry per landed (new or changed) file with its run's clock."""
    landed = classified.filter(F.col("change") != IDENTICAL)
    return (landed.join(clocks, ["inbox", "run_no"])
            .select("file_id", "inbox", "run_no", "target", "md5", F.col("run_clock").alias("logged_at")))


def backup_plan(classified: DataFrame, clocks: DataFrame, prior_lines: DataFrame | None = None) -> DataFrame:
    """For each changed file: its UTC backup stamp and the data lines its target held before it.

    ``classified`` needs ``line_count``. The held lines are a running sum over the target's
    landed files in landing order (plus what earlier jobs landed, from ``prior_lines``).
    """
    landed = classified.filter(F.col("change") != IDENTICAL).withColumn("_order", _order())
    w = (Window.partitionBy("inbox", "target").orderBy("_order")
         .rowsBetween(Window.unboundedPreceding, -1))
    held = landed.withColumn("_held", F.coalesce(F.sum("line_count").over(w), F.lit(0)))
    if prior_lines is not None:
        held = (held.join(prior_lines, ["inbox", "target"], "left")
                .withColumn("_held", F.col("_held") + F.coalesce(F.col("prior_lines"), F.lit(0))))
    changed = held.filter(F.col("change") == CHANGED).join(clocks, ["inbox", "run_no"])
    return changed.select("file_id", "inbox", "target", "run_no",
                          F.date_format("run_clock", "yyyyMMddHHmmss").alias("backup_stamp"),
                          F.col("_held").cast("bigint").alias("rows_backed_up"))


def landing_summary(classified: DataFrame) -> DataFrame:
    """Per landing target: files offered, landed, skipped, data lines landed and backups taken."""
    landed = F.col("change") != IDENTICAL
    return (classified.groupBy("inbox", "target")
            .agg(F.count(F.lit(1)).alias("files_offered"), F.count_if(landed).alias("files_landed"),
                 F.count_if(~landed).alias("files_skipped"),
                 F.coalesce(F.sum(F.when(landed, F.col("line_count"))), F.lit(0)).cast("bigint").alias("rows_landed"),
                 F.count_if(F.col("change") == CHANGED).alias("backups")))


_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Columns that describe a row's arrival; they come from the file, not from its text.
ARRIVAL_COLUMNS = {"file_landed_at": "modified_at", "source_file": "file_name"}


def _field(name: str) -> Column:
    """The field of a data line under a header name, NULL if the file has no such column."""
    position = F.array_position("header", F.lit(name)).cast("int")
    return F.when(position > 0, F.try_element_at("fields", position))


def read_text(text: Column, dtype: T.DataType) -> Column:
    """A field's text as a typed value; text that is not written as such a value gives NULL.

    Amounts may have a sign, a fraction and surrounding spaces, but no thousands separators.
    Whole numbers are digits only. Dates are ``yyyy-MM-dd``, with or without ``HH:mm:ss``, in UTC.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DoubleType):
        return F.when(F.trim(text).rlike(_AMOUNT), F.trim(text).try_cast(dtype))
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(dtype))
    time = (F.when(text.rlike(_DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
            .when(text.rlike(_DATETIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
    return time.cast(dtype)


def bind_lines(lines: DataFrame, table: str) -> DataFrame:
    """Landed data lines as typed rows of a table, bound by header name, not position.

    Columns that a file lacks are NULL and its other columns are ignored. ``unreadable_values``
    counts the row's numbers, dates and times that were given but could not be read.
    """
    header_names = {typed: raw for raw, typed in RAW_RENAMES.get(table, {}).items()}
    typed, unreadable = [], F.lit(0)
    for name, dtype in BY_NAME[table].columns:
        if name in ARRIVAL_COLUMNS:
            typed.append(F.col(ARRIVAL_COLUMNS[name]).alias(name))
            continue
        text = _field(header_names.get(name, name))
        value = read_text(text, dtype)
        typed.append(value.alias(name))
        if not isinstance(dtype, T.StringType):
            unreadable = unreadable + (text.isNotNull() & value.isNull()).cast("int")
    return lines.select("file_id", "line_no", *typed, unreadable.alias("unreadable_values"))


def conform_landed_donations(files: DataFrame) -> DataFrame:
    """The donations in landed files, typed; a gift's own region is the donor's."""
    return bind_lines(parse_csv_lines(files), "donations").select(
        "file_id", "line_no", "donation_id", "donor_id", "donor_name", "project_id", "campaign_id", "amount",
        "donation_date", "currency", F.col("region").alias("donor_region"), "donation_method")
