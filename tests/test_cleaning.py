"""Cleaning rules: validity, quarantine reasons, shift times and de-duplication."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from almoner.operators import cleaning
from almoner.plans import silver
from almoner.sources.tables import read_raw
from almoner.tables import DONATIONS, VOLUNTEER_SHIFTS

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _donation(i, amount, donation_id="d"):
    return (f"{donation_id}{i}", "u1", "Ann", amount, "USD", "Town", "Card", "p1", None,
            dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), "f.csv")


def test_amount_rules_on_edge_values(spark):
    amounts = [None, float("nan"), 0.0, -5.0, 1e14, 1e15, 99999999999999.98, 0.01, 12.5]
    df = spark.createDataFrame([_donation(i, a) for i, a in enumerate(amounts)], DONATIONS.schema)
    kept = {r.donation_id for r in cleaning.silver_donations(df, NOW).collect()}
    errors = {r.donation_id: r.error for r in cleaning.quarantine_donations(df, NOW).collect()}
    assert kept == {"d6", "d7", "d8"}
    assert errors == {"d0": "Missing amount", "d1": "Invalid amount", "d2": "Invalid amount", "d3": "Invalid amount",
                      "d4": "Invalid amount", "d5": "Invalid amount"}


def test_silver_and_quarantine_partition_the_input(spark, medium):
    raw = read_raw(spark, medium, "donations")
    good = silver.silver_donations(spark, medium)
    bad = silver.quarantine_donations(spark, medium)
    assert good.count() + bad.count() == raw.count()
    assert good.select("ingest_timestamp").distinct().count() == 1
    shifts = read_raw(spark, medium, "volunteer_shifts")
    assert silver.silver_shifts(spark, medium).count() + silver.quarantine_shifts(spark, medium).count() == shifts.count()


def _clock(t):
    if t is None or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t):
        return None
    h, m, s = map(int, t.split(":"))
    return h * 3600 + m * 60 + s


def _order(v):
    return (v is None, v or 0.0)


def test_shift_durations_match_a_direct_computation(spark, medium):
    raw = read_raw(spark, medium, "volunteer_shifts")
    rows = raw.collect()
    got = cleaning.shift_durations(raw).collect()
    assert len(got) == len(rows)
    expected = []
    for r in rows:
        s, e = _clock(r.start_time), _clock(r.end_time)
        if r.shift_date is None or s is None or e is None:
            expected.append(None)
        else:
            expected.append((e + (86400 if e < s else 0) - s) / 3600.0)
    assert sorted([g.shift_duration_hours for g in got], key=_order) == sorted(expected, key=_order)


def test_shift_edge_cases(spark):
    # Made-up shifts covering wrap past midnight, equal times and malformed clock text.
    rows = [("s1", "v", "p", dt.date(2024, 3, 1), "22:00:00", "02:30:00", dt.datetime(2024, 3, 2)),
            ("s2", "v", "p", dt.date(2024, 3, 1), "09:00:00", "09:00:00", dt.datetime(2024, 3, 2)),
            ("s3", "v", "p", dt.date(2024, 3, 1), "09:00:00", "25:10:00", dt.datetime(2024, 3, 2)),
            ("s4", "v", "p", dt.date(2024, 3, 1), "9:30", "10:00:00", dt.datetime(2024, 3, 2)),
            ("s5", "v", "p", None, "09:00:00", "10:00:00", dt.datetime(2024, 3, 2))]
    df = spark.createDataFrame(rows, VOLUNTEER_SHIFTS.schema)
    out = {r.shift_id: r for r in cleaning.shift_durations(df).collect()}
    assert out["s1"].shift_duration_hours == 4.5
    assert out["s1"].end_ts.replace(tzinfo=None) == dt.datetime(2024, 3, 2, 2, 30)
    assert out["s2"].shift_duration_hours == 0.0
    assert out["s3"].shift_duration_hours is None and out["s3"].start_ts is not None and out["s3"].end_ts is None
    assert out["s4"].start_ts is None and out["s4"].end_ts is None
    errors = {r.shift_id: r.error for r in cleaning.quarantine_shifts(df, NOW).collect()}
    assert errors == {"s2": "Invalid shift duration", "s3": "Missing shift time", "s4": "Missing shift time",
                      "s5": "Missing shift time"}


def test_deduplicate_keeps_latest_delivery(spark, medium):
    gifts = cleaning.valid_gifts(read_raw(spark, medium, "donations"))
    out = cleaning.deduplicate_donations(gifts)
    keyed = out.filter(F.col("donation_id").isNotNull())
    assert keyed.count() == keyed.select("donation_id").distinct().count()
    assert out.filter(F.col("donation_id").isNull()).count() == gifts.filter(F.col("donation_id").isNull()).count()
    latest = {r.donation_id: r.file_landed_at for r in
              gifts.groupBy("donation_id").agg(F.max("file_landed_at").alias("file_landed_at")).collect()}
    for r in keyed.collect():
        assert r.file_landed_at == latest[r.donation_id]


def test_deduplicate_tie_break(spark):
    # Made-up re-deliveries: same id and arrival, different amounts; the smaller donor fields win.
    base = dt.datetime(2024, 1, 5)
    rows = [("x", "u2", "B", 10.0, None, None, None, "p", None, base, base, "f"),
            ("x", "u1", "A", 20.0, None, None, None, "p", None, base, base, "f"),
            ("x", "u0", "A", 30.0, None, None, None, "p", None, base, base - dt.timedelta(days=1), "f"),
            (None, "u3", "C", 1.0, None, None, None, "p", None, base, base, "f"),
            (None, "u3", "C", 1.0, None, None, None, "p", None, base, base, "f")]
    gifts = cleaning.valid_gifts(spark.createDataFrame(rows, DONATIONS.schema))
    out = cleaning.deduplicate_donations(gifts).collect()
    assert sorted((r.donation_id or "", r.amount) for r in out) == [("", 1.0), ("", 1.0), ("x", 20.0)]
    assert all(not math.isnan(r.amount) for r in out)
