"""Bronze -> silver cleaning: valid rows, quarantined rows with a reason, shift times, de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import MAX_AMOUNT, clock_seconds, first_by_order, is_valid_amount
from almoner.tables import BY_NAME, SILVER_DONATION_COLUMNS, SILVER_SHIFT_COLUMNS

MISSING_AMOUNT = "Missing amount"
INVALID_AMOUNT = "Invalid amount"
MISSING_SHIFT_TIME = "Missing shift time"
INVALID_SHIFT_DURATION = "Invalid shift duration"
MISSING_KEY = "Missing primary key"


def stamp_ingest(df: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``ingest_timestamp``: the run's clock, one value for the whole run."""
    if now is None:
        clock = F.current_timestamp()
    elif isinstance(now, Column):
        clock = now
    else:
        clock = F.lit(now).cast("timestamp")
    return df.withColumn("ingest_timestamp", clock)


def donation_layout(donations: DataFrame) -> DataFrame:
    """Raw donations in the silver column layout (the gift's region becomes ``donor_region``)."""
    return donations.withColumnRenamed("region", "donor_region").select(*SILVER_DONATION_COLUMNS)


def donation_error(amount: str | Column = "amount") -> Column:
    """Reason a donation row is not a valid gift, NULL for a valid one."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(a.isNull(), F.lit(MISSING_AMOUNT))
            .when(~is_valid_amount(a), F.lit(INVALID_AMOUNT)))


def valid_gifts(donations: DataFrame) -> DataFrame:
    """Donation rows whose amount is a valid gift, in the silver layout, without ingest time.

    Repeated rows and keys stay, and the key is not checked. This is the input of every mart.
    """
    return donation_layout(donations).filter(is_valid_amount("amount"))


def silver_donations(donations: DataFrame, now=None) -> DataFrame:
    """Valid gifts stamped with the ingest time."""
    return stamp_ingest(valid_gifts(donations), now)


def quarantine_donations(donations: DataFrame, now=None) -> DataFrame:
    """Donation rows that are not valid gifts, with ``error``: 'Missing amount' or 'Invalid amount'.

    NaN, zero, negative and amounts of 1e14 or more are invalid. Together with
    ``silver_donations`` this is exactly the input.
    """
    rows = donation_layout(donations).filter(~is_valid_amount("amount"))
    return stamp_ingest(rows.withColumn("error", donation_error("amount")), now)


def shift_span() -> tuple[Column, Column]:
    """Start and end of a raw shift in epoch seconds; an end earlier than the start falls on the next day."""
    start_s = clock_seconds("start_time")
    end_s = clock_seconds("end_time")
    day_s = F.unix_date("shift_date").cast("bigint") * 86400
    start_epoch = day_s + start_s
    end_epoch = F.when(start_s.isNotNull(),
                       day_s + end_s + F.when(end_s < start_s, F.lit(86400)).otherwise(F.lit(0)))
    return start_epoch, end_epoch


def shift_durations(shifts: DataFrame) -> DataFrame:
    """Start and end timestamps of each raw shift and its duration in hours.

    Times of day are strict ``HH:MM:SS`` wall-clock UTC; anything else counts as missing.
    Computed from whole epoch seconds so the duration is exact.
    """
    start, end = shift_span()
    return (shifts
            .withColumn("_start", start)
            .withColumn("_end", end)
            .withColumn("start_ts", F.timestamp_seconds("_start"))
            .withColumn("end_ts", F.timestamp_seconds("_end"))
            .withColumn("shift_seconds", F.col("_end") - F.col("_start"))
            .withColumn("shift_duration_hours", F.col("shift_seconds") / F.lit(3600.0))
            .select(*SILVER_SHIFT_COLUMNS, "shift_seconds"))


def shift_error(hours: str = "shift_duration_hours") -> Column:
    return (F.when(F.col(hours).isNull(), F.lit(MISSING_SHIFT_TIME))
            .when(F.col(hours) <= 0, F.lit(INVALID_SHIFT_DURATION)))


def worked_shifts(shifts: DataFrame) -> DataFrame:
    """Silver shifts without ingest time: positive duration. Keeps ``shift_seconds`` for exact sums."""
    return shift_durations(shifts).filter(F.col("shift_seconds") > 0)


def silver_shifts(shifts: DataFrame, now=None) -> DataFrame:
    return stamp_ingest(worked_shifts(shifts).drop("shift_seconds"), now)


def quarantine_shifts(shifts: DataFrame, now=None) -> DataFrame:
    """Shifts without a usable positive duration: 'Missing shift time' or 'Invalid shift duration'."""
    rows = shift_durations(shifts).filter(F.coalesce(F.col("shift_seconds") <= 0, F.lit(True)))
    return stamp_ingest(rows.drop("shift_seconds").withColumn("error", shift_error()), now)


def missing_key_rows(df: DataFrame, table: str, now=None) -> DataFrame:
    """Copies of rows whose key is NULL, with error 'Missing primary key'. The rows stay in silver."""
    key = BY_NAME[table].key
    return stamp_ingest(df.filter(F.col(key).isNull()).withColumn("error", F.lit(MISSING_KEY)), now)


def missing_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key-checked table: table_name, error, row_count of NULL-key rows (0 allowed)."""
    parts = [df.select(F.lit(name).alias("table_name"),
                       F.lit(MISSING_KEY).alias("error"),
                       F.count_if(F.col(BY_NAME[name].key).isNull()).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEDUP_TIE_BREAK = ("donor_id", "donor_name", "project_id", "campaign_id", "amount", "donation_date",
                   "currency", "donor_region", "donation_method")


def latest_deliveries(gifts: DataFrame) -> DataFrame:
    """One row per non-NULL donation id: the latest delivered (greatest ``file_landed_at``).

    Ties go to the row smallest in the other columns, NULL first. Chosen with an aggregate
    rather than a window so a hot id is combined map-side.
    """
    cols = [c for c in SILVER_DONATION_COLUMNS]
    keyed = gifts.filter(F.col("donation_id").isNotNull())
    order = [F.col("file_landed_at").isNull(), -F.unix_micros("file_landed_at")]
    order += [F.col(c) for c in DEDUP_TIE_BREAK]
    payload = [c for c in cols if c != "donation_id"]
    return first_by_order(keyed, ["donation_id"], order, payload).select(*cols)


def deduplicate_donations(gifts: DataFrame) -> DataFrame:
    """The latest delivery of every donation id; rows without an id pass through."""
    latest = latest_deliveries(gifts)
    return latest.unionByName(gifts.filter(F.col("donation_id").isNull()).select(*latest.columns))


__all__ = ["MAX_AMOUNT", "deduplicate_donations", "latest_deliveries", "missing_key_counts", "missing_key_rows",
           "quarantine_donations", "quarantine_shifts", "shift_durations", "silver_donations",
           "silver_shifts", "stamp_ingest", "valid_gifts", "worked_shifts"]


def _sql():
    from almoner.functions.sql import SHIFT_TIMES, VALID_AMOUNT, VALID_GIFTS
    clock = "TIMESTAMP '2025-01-01 00:00:00'"
    donations_cols = ("donation_id, donor_id, donor_name, project_id, campaign_id, amount, donation_date, currency, "
                      "region AS donor_region, donation_method, file_landed_at")
    shift_cols = "shift_id, volunteer_id, project_id, shift_date, start_ts, end_ts, shift_duration_hours, file_landed_at"
    silver_d = f"WITH {VALID_GIFTS} SELECT *, {clock} AS ingest_timestamp FROM valid_gifts"
    quarantine_d = (f"SELECT {donations_cols}, CASE WHEN amount IS NULL THEN 'Missing amount' ELSE 'Invalid amount' END "
                    f"AS error, {clock} AS ingest_timestamp FROM donations WHERE NOT coalesce({VALID_AMOUNT}, false)")
    durations = f"WITH {SHIFT_TIMES} SELECT {shift_cols} FROM shift_durations"
    silver_s = f"WITH {SHIFT_TIMES} SELECT {shift_cols}, {clock} AS ingest_timestamp FROM worked_shifts"
    quarantine_s = (f"WITH {SHIFT_TIMES} SELECT {shift_cols}, CASE WHEN shift_duration_hours IS NULL "
                    f"THEN 'Missing shift time' ELSE 'Invalid shift duration' END AS error, {clock} AS ingest_timestamp "
                    f"FROM shift_durations WHERE coalesce(shift_seconds <= 0, true)")
    keys = (("projects", "project_id"), ("campaigns", "campaign_id"), ("volunteers", "volunteer_id"),
            ("beneficiaries", "beneficiary_id"), ("transactions", "transaction_id"), ("crm_data", "donor_id"))
    missing = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, 'Missing primary key' AS error, count(*) FILTER (WHERE {k} IS NULL)::BIGINT "
        f"AS row_count FROM {t}" for t, k in keys)
    dedup = (f"WITH {VALID_GIFTS} SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY donation_id "
             "ORDER BY file_landed_at DESC, " + ", ".join(f"{c} NULLS FIRST" for c in DEDUP_TIE_BREAK)
             + ") AS _rn FROM valid_gifts WHERE donation_id IS NOT NULL) WHERE _rn = 1 "
             "UNION ALL SELECT * FROM valid_gifts WHERE donation_id IS NULL")
    return silver_d, quarantine_d, durations, silver_s, quarantine_s, missing, dedup


(SILVER_DONATIONS_SQL, QUARANTINE_DONATIONS_SQL, SHIFT_DURATIONS_SQL, SILVER_SHIFTS_SQL, QUARANTINE_SHIFTS_SQL,
 MISSING_KEY_ROWS_SQL, DEDUPLICATE_DONATIONS_SQL) = _sql()
