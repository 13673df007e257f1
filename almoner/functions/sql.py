"""Shared fragments for the checking SQL that states what several queries return.

Each query's SQL is self-contained (DuckDB dialect) over the raw tables registered as
views under their own names, so it can check the Spark result independently.
"""

from __future__ import annotations

VALID_AMOUNT = "amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1e14"

VALID_GIFTS = f"""valid_gifts AS (
  SELECT donation_id, donor_id, donor_name, project_id, campaign_id, amount, donation_date, currency,
         region AS donor_region, donation_method, file_landed_at
  FROM donations WHERE {VALID_AMOUNT})"""


def clock(col: str) -> str:
    """Seconds after midnight of a strict HH:MM:SS text, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN "
            f"CAST(substr({col},1,2) AS INT)*3600 + CAST(substr({col},4,2) AS INT)*60 "
            f"+ CAST(substr({col},7,2) AS INT) END")


SHIFT_TIMES = f"""shift_times AS (
  SELECT *, epoch(CAST(shift_date AS TIMESTAMP))::BIGINT + s_sec AS start_epoch,
         CASE WHEN s_sec IS NOT NULL THEN epoch(CAST(shift_date AS TIMESTAMP))::BIGINT + e_sec
              + CASE WHEN e_sec < s_sec THEN 86400 ELSE 0 END END AS end_epoch
  FROM (SELECT *, {clock('start_time')} AS s_sec, {clock('end_time')} AS e_sec FROM volunteer_shifts)),
shift_durations AS (
  SELECT shift_id, volunteer_id, project_id, shift_date, to_timestamp(start_epoch)::TIMESTAMP AS start_ts,
         to_timestamp(end_epoch)::TIMESTAMP AS end_ts, (end_epoch - start_epoch) / 3600.0 AS shift_duration_hours,
         file_landed_at, end_epoch - start_epoch AS shift_seconds
  FROM shift_times),
worked_shifts AS (SELECT * FROM shift_durations WHERE shift_seconds > 0)"""


def r2(expr: str) -> str:
    """Round to 2 decimals half away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE {r2(f'CAST({num} AS DOUBLE) / ({den}) * 100')} END"


def age_group(col: str) -> str:
    return (f"CASE WHEN {col} BETWEEN 16 AND 25 THEN '16-25' WHEN {col} BETWEEN 26 AND 35 THEN '26-35' "
            f"WHEN {col} BETWEEN 36 AND 45 THEN '36-45' WHEN {col} BETWEEN 46 AND 55 THEN '46-55' "
            f"WHEN {col} BETWEEN 56 AND 65 THEN '56-65' WHEN {col} BETWEEN 66 AND 80 THEN '66-80' "
            f"ELSE 'Unknown' END")


def money(expr: str = "amount") -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,4))) AS DOUBLE)"


def first_rows(table: str, key: str, order: list[str]) -> str:
    """One row per non-NULL key: the smallest in ``order`` (each ascending, NULL first)."""
    by = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {by}) AS _rn "
            f"FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1)")


DIM_PROJECT = f"dim_project AS (SELECT project_id, project_name, region AS region_id FROM {first_rows('projects', 'project_id', ['project_name', 'region'])})"
