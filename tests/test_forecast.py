"""The giving forecast beats last year's months, and its actual figures are those of the gifts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from compare import duck
from pyspark.sql import functions as F

from almoner.operators.forecast import giving_forecast
from almoner.plans import dashboards


def test_backtest_beats_the_year_before(spark, medium):
    rows = dashboards.giving_forecast(spark, medium).collect()
    assert len(rows) == len({(r.project_id, r.month) for r in rows}) == 12 * len({r.project_id for r in rows})
    assert all(math.isfinite(x) and x >= 0 for r in rows for x in (r.forecast, r.backtest or 0.0))
    known = [r for r in rows if r.backtest is not None]
    assert sum((r.backtest - r.last_year) ** 2 for r in known) < 0.8 * sum((r.year_before - r.last_year) ** 2 for r in known)
    actual = {(p, m): t for p, m, t in duck(medium).execute("""
        SELECT project_id, CAST(date_trunc('month', donation_date) AS DATE), sum(amount) FROM donations
        WHERE amount > 0 AND amount < 1e14 AND NOT isnan(amount) AND donation_date IS NOT NULL GROUP BY ALL""").fetchall()}
    for r in rows:
        assert math.isclose(r.last_year, actual.get((r.project_id, r.month.replace(year=2024)), 0), abs_tol=0.01)
        assert math.isclose(r.year_before, actual.get((r.project_id, r.month.replace(year=2023)), 0), abs_tol=0.01)


def test_later_gifts_change_no_forecast(spark):
    # Made-up projects: a steady one with a rich December, one that began last year, one without an id.
    rows = [("steady", dt.datetime(y, m, 5), 300.0 if m == 12 else 100.0) for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows += [("new", dt.datetime(2023, 11, 1), 50.0), (None, dt.datetime(2022, 3, 1), 7.0), ("steady", None, 9.0)]
    later = [("steady", dt.datetime(2024, 5, 1), 1e6), ("unborn", dt.datetime(2024, 5, 1), 5.0)]
    start, columns = dt.date(2024, 1, 1), "project_id string, donation_date timestamp, amount double"
    before = {(r.project_id, r.month.month): r for r in giving_forecast(spark.createDataFrame(rows, columns), start).collect()}
    after = giving_forecast(spark.createDataFrame(rows + later, columns), start)
    assert {(r.project_id, r.month.month): r.forecast for r in after.collect()} == pytest.approx({k: r.forecast for k, r in before.items()})
    assert before["steady", 12].forecast > 2 * before["steady", 6].forecast > 0 and before["new", 1].backtest is None
    assert after.filter(F.col("project_id").isNull()).count() == 12
    assert giving_forecast(spark.createDataFrame([], columns), start).count() == 0
