"""How many different donors gave in any period, from small summaries stored for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's size. 2^13 buckets estimate within about 1 %, in 8 KB at most.
SKETCH_SIZE = 13


def daily_donors(gifts: DataFrame) -> DataFrame:
    """``day, gift_count, donors``: the gifts of each day, and a HyperLogLog sketch of who gave them.

    Gifts without a donor or date are left out. Days merge into any period, and rows that repeat
    don't change a sketch.
    """
    return (gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
            .groupBy(F.to_date("donation_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("gift_count"), F.hll_sketch_agg("donor_id", SKETCH_SIZE).alias("donors")))


def month_periods(days: DataFrame) -> DataFrame:
    """All periods ``first_day, last_day`` from the start of one month with gifts to the end of the same or a later one.

    The number of months depends on the calendar, not on the number of gifts.
    """
    months = days.agg(F.sort_array(F.collect_set(F.trunc("day", "month"))).alias("months"))
    first = months.select("months", F.explode("months").alias("first_day"))
    return first.select("first_day", F.explode(F.filter("months", lambda m: m >= F.col("first_day"))).alias("last")).select(
        "first_day", F.last_day("last").alias("last_day"))


def donors_in_periods(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Gifts and estimated donors of each period ``first_day, last_day``, from daily summaries alone.

    Each period is opened into its days, which are then looked up; no period is compared with all days.
    """
    opened = periods.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (opened.join(days, "day").groupBy("first_day", "last_day")
            .agg(F.sum("gift_count").alias("gift_count"), F.hll_sketch_estimate(F.hll_union_agg("donors")).alias("approx_donor_count")))
