"""Forecast of each project's monthly giving: exponential smoothing with seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import money_partial

SEASON = 12
# How strongly a month moves its project's level, and its season away from that of all projects.
LEVEL_WEIGHT, SEASON_WEIGHT = 0.2, 0.15


def monthly_giving(gifts: DataFrame) -> DataFrame:
    """``project_id, month, total`` of the dated gifts; projects without an id are one project."""
    return (gifts.filter(F.col("donation_date").isNotNull())
            .groupBy("project_id", F.trunc("donation_date", "month").alias("month"))
            .agg(money_partial("amount").cast("double").alias("total")))


def _every_month(monthly: DataFrame, end: dt.date, *keys: str) -> DataFrame:
    """Per key its totals as one array, from its first month to the last one before ``end``; 0 for months without gifts.

    An array has one number a month, however many gifts there are.
    """
    last = F.add_months(F.lit(end), -1)
    known = monthly.filter(F.col("month") < F.lit(end)).groupBy(*keys, "month").agg(F.sum("total").alias("total"))
    found = known.groupBy(*keys).agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("by_month"))
    months = F.sequence("first", last, F.expr("interval 1 month"))
    return found.select(*keys, "first", F.transform(months, lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0))).alias("totals"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(values), F.lit(1))


def season_factors(monthly: DataFrame, end: dt.date) -> DataFrame:
    """One row: for each calendar month, January first, how its giving compares with an average month of its year, over all projects."""
    years = (monthly.filter(F.col("month") < F.lit(end)).groupBy(F.year("month").alias("year"), F.month("month").alias("m")).agg(F.sum("total").alias("total")))
    average = years.groupBy("year").agg((F.sum("total") / F.count(F.lit(1))).alias("average"))
    factors = years.join(average, "year").groupBy("m").agg(F.avg(F.try_divide("total", "average")).alias("factor"))
    by_month = factors.agg(F.map_from_entries(F.collect_list(F.struct("m", "factor"))).alias("by_month"))
    return by_month.select(F.transform(F.sequence(F.lit(1), F.lit(SEASON)), lambda m: F.coalesce(
        F.try_element_at("by_month", m), F.lit(1.0))).alias("seasons"))


def forecast_year(monthly: DataFrame, start: dt.date) -> DataFrame:
    """``project_id, month, forecast`` for the twelve months from ``start`` on, from giving before it alone.

    Each project has a level and a factor for every calendar month, at first that of all projects. Going through its months, each
    moves the level towards its total without the season, and the season towards its total over the
    level. The forecast is the last level times the month's factor.
    """
    state = "struct<level:double,seasons:array<double>,m:int>"

    def add(done: Column, total: Column) -> Column:
        season = F.greatest(F.get(done["seasons"], done["m"]), F.lit(0.05))
        level = done["level"] + LEVEL_WEIGHT * (total / season - done["level"])
        factor = season + SEASON_WEIGHT * (F.coalesce(F.try_divide(total, level), F.lit(1.0)) - season)
        seasons = F.transform(done["seasons"], lambda s, i: F.when(i == done["m"], F.greatest(F.least(factor, F.lit(4.0)), F.lit(0.0))).otherwise(s))
        return F.struct(level.alias("level"), seasons.alias("seasons"), ((done["m"] + 1) % SEASON).cast("int").alias("m"))

    projects = _every_month(monthly, start, "project_id").withColumn("seasons", season_factors(monthly, start).scalar())
    begin = F.struct(_mean(F.slice("totals", 1, SEASON)).alias("level"), F.col("seasons").alias("seasons"),
                     (F.month("first") - 1).cast("int").alias("m")).cast(state)
    fitted = projects.select("project_id", F.aggregate("totals", begin, add).alias("fit"))
    ahead = fitted.select("project_id", "fit", F.posexplode(F.sequence(F.lit(start), F.add_months(F.lit(start), SEASON - 1), F.expr("interval 1 month"))).alias("_i", "month"))
    return ahead.select("project_id", "month", F.greatest(F.lit(0.0), F.col("fit.level") * F.get("fit.seasons", F.month("month") - 1)).alias("forecast"))


def giving_forecast(gifts: DataFrame, start: dt.date) -> DataFrame:
    """The forecast for the year from ``start`` on, next to the two years before it and a backtest on the last one.

    One row per project with a gift before ``start`` and month. ``backtest`` is what the same model, given only
    what was known a year earlier, forecast for the month of the last year; NULL for projects that had no gift by then.
    """
    monthly = monthly_giving(gifts)
    earlier = lambda years: F.add_months("month", -SEASON * years)
    backtest = forecast_year(monthly, start.replace(year=start.year - 1)).select("project_id", "month", F.col("forecast").alias("backtest"))
    rows = forecast_year(monthly, start).select("project_id", "month", "forecast")
    for years, table, value, name in ((1, backtest, "backtest", "backtest"), (1, monthly, "total", "last_year"), (2, monthly, "total", "year_before")):
        side = table.select(F.col("project_id").alias("_project"), F.col("month").alias("_month"), F.col(value).alias(name))
        rows = rows.join(side, F.col("project_id").eqNullSafe(F.col("_project")) & (earlier(years) == F.col("_month")), "left").drop("_project", "_month")
    return rows.select("project_id", "month", "forecast", "backtest", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("last_year", "year_before")])
