"""Alerts and suggested amounts: against SQL, on made-up edge cases, and by what the model must achieve."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pytest

from almoner.operators import alerts, ml
from almoner.tables import DONATIONS, TRANSACTIONS


def test_bursts_cross_midnight_and_end_after_the_gap(spark):
    # Made-up failed attempts: exactly an hour apart around midnight, then a second more than an hour.
    start = dt.datetime(2024, 2, 3, 22, 30)
    minutes = [0, 60, 120, 180, 180]
    times = [start + dt.timedelta(minutes=m) for m in minutes] + [start + dt.timedelta(minutes=240, seconds=1)]
    paid = [(f"t{i}", f"g{i % 2}", "p", " Failed ", t, t) for i, t in enumerate(times)]
    transactions = spark.createDataFrame(paid + paid[:2], TRANSACTIONS.schema)
    gifts = [tuple({"donation_id": f"g{i}", "donor_id": "d"}.get(c) for c in DONATIONS.column_names) for i in (0, 1, 1)]
    got = alerts.failed_payment_bursts(transactions, spark.createDataFrame(gifts, DONATIONS.schema)).collect()
    assert [(r.burst_start, r.burst_end, r.failed_attempts, r.donation_count) for r in got] == [(times[0], times[4], 5, 2)]


def test_a_spike_needs_four_weeks_of_history(spark):
    # Made-up daily totals: a steady project with two jumps, the first of them too early to judge.
    first = dt.date(2024, 1, 1)
    rows = [("p", first + dt.timedelta(days=i), 500.0 if i in (10, 45) else 10.0 + i % 2, 1) for i in range(50)]
    daily = spark.createDataFrame(rows, "project_id string, day date, total_donations double, donation_count long")
    assert [r.day for r in alerts.donation_spikes(daily).collect()] == [first + dt.timedelta(days=45)]


def test_suggested_amounts_without_repeat_donors(spark):
    gifts = spark.createDataFrame([("a", 5.0, dt.datetime(2024, 1, 1)), ("b", 8.0, dt.datetime(2024, 1, 2))],
                                  "donor_id string, amount double, donation_date timestamp")
    got = {r.donor_id: (r.backtest_amount, round(r.suggested_amount, 6)) for r in ml.suggested_gift_amounts(gifts).collect()}
    assert got == {"a": (None, 5.0), "b": (None, 8.0)}
