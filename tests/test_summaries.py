"""Alerts from streamed summaries equal SQL over the whole tables, in one run and across a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from almoner.operators import alerts, reach
from almoner.plans import dashboards
from almoner.streaming import summaries


def test_alerts_across_a_restart(spark, medium, tmp_path):
    stage, until = f"{tmp_path}/arrivals", dt.date(2025, 1, 1)

    def arrive(table, years):
        rows = spark.read.parquet(f"{medium}/{table}.parquet")
        for year in years:
            rows.filter(F.year("file_landed_at") == year).coalesce(1).write.mode("append").parquet(f"{stage}/{table}.parquet")

    def run():
        gifts = summaries.stream_gift_payments(spark, stage, f"{tmp_path}/gifts", f"{tmp_path}/checkpoints/gifts", max_files_per_trigger=1)
        arrivals = summaries.stream_donor_arrivals(spark, stage, f"{tmp_path}/arrived", f"{tmp_path}/checkpoints/arrived", max_files_per_trigger=1)
        return gifts, alerts.lapsed_donors(arrivals, until)

    # The payments of a year arrive a run later than its gifts.
    arrive("donations", [2021, 2022])
    arrive("transactions", [2021])
    gifts, lapsed = run()
    early = {tuple(r) for r in lapsed.filter("lapsed_on <= '2022-12-31'").collect()}
    soon = dt.datetime(2021, 12, 20, tzinfo=dt.timezone.utc)
    raised = {r.donation_id for r in alerts.unpaid_gifts(gifts, now=soon).collect()}
    arrive("donations", [2023, 2024, 2025])
    arrive("transactions", [2022, 2023, 2024, 2025])
    gifts, lapsed = run()
    assert_same_rows(rows_of_spark(alerts.unpaid_gifts(gifts)), rows_of_sql(duck(medium), alerts.UNPAID_GIFT_ALERTS_SQL))
    assert_same_rows(rows_of_spark(lapsed), rows_of_sql(duck(medium), alerts.LAPSED_DONOR_EVENTS_SQL))
    assert early and early <= {tuple(r) for r in lapsed.collect()}
    assert raised and raised == {r.donation_id for r in alerts.unpaid_gifts(gifts, now=soon).collect()}


def test_donor_counts_of_periods(spark, medium):
    got = {(r.first_month, r.last_month): r for r in dashboards.donors_in_any_period(spark, medium).collect()}
    exact = duck(medium).execute("""
        WITH gifts AS (SELECT donor_id, CAST(date_trunc('month', donation_date) AS DATE) AS month FROM donations
                       WHERE amount > 0 AND amount < 1e14 AND NOT isnan(amount) AND donor_id IS NOT NULL AND donation_date IS NOT NULL),
        months AS (SELECT DISTINCT month FROM gifts)
        SELECT a.month, b.month, count(*), count(DISTINCT donor_id) FROM months a JOIN months b ON a.month <= b.month
        JOIN gifts g ON g.month BETWEEN a.month AND b.month GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    errors = [abs(got[a, b].approx_donor_count / donors - 1) for a, b, _, donors in exact]
    assert all(got[a, b].gift_count == gifts for a, b, gifts, _ in exact)
    assert max(errors) < 0.15 and sorted(errors)[int(0.95 * len(errors))] < 0.05


def test_repeated_gifts_leave_estimates_alone(spark):
    rows = [(f"d{i % 700}", dt.datetime(2024, 1 + i % 3, 1 + i % 28)) for i in range(5000)] + [(None, dt.datetime(2024, 1, 1)), ("x", None)]
    gifts = spark.createDataFrame(rows, "donor_id string, donation_date timestamp")
    periods = spark.createDataFrame([(dt.date(2024, 1, 10), dt.date(2024, 2, 9)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))], "first_day date, last_day date")
    counts = [reach.donors_in_periods(reach.daily_donors(g), periods).collect() for g in (gifts, gifts.unionAll(gifts))]
    assert len(counts[0]) == 1 and counts[0][0].approx_donor_count == counts[1][0].approx_donor_count
    assert 2 * counts[0][0].gift_count == counts[1][0].gift_count
