"""Gifts in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from almoner.functions.sql import VALID_GIFTS


def daily_rates(rates: DataFrame) -> DataFrame:
    """``(currency_code, day, usd_rate, last_day)`` for every day from a currency's first rate to its last.

    A day without a usable rate (finite and above 0) takes the latest earlier one. Of several
    rates for a day the latest published counts, then the greatest.
    """
    usable = rates.filter((F.col("usd_rate") > 0) & (F.col("usd_rate") < float("inf")))
    own = (usable.groupBy(F.upper(F.trim("currency")).alias("currency_code"), "rate_date")
           .agg(F.max(F.struct("published_at", "usd_rate"))["usd_rate"].alias("usd_rate")))
    by_day = Window.partitionBy("currency_code").orderBy("rate_date")
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(by_day), 1), F.col("rate_date"))
    return own.select("currency_code", "usd_rate", F.max("rate_date").over(Window.partitionBy("currency_code")).alias("last_day"),
                      F.sequence("rate_date", until).alias("days")).withColumn("day", F.explode("days")).drop("days")


def donations_in_usd(gifts: DataFrame, rates: DataFrame) -> DataFrame:
    """Every gift with the dollar rate of its day and its amount in dollars.

    Gifts in dollars have rate 1. Without a currency, a date or a rate up to that date, rate and
    dollar amount are NULL. Gifts meet one row per currency and day, never a range of dates.
    """
    daily = daily_rates(rates)
    last = daily.select("currency_code", "last_day").distinct()
    dated = (gifts.withColumn("currency_code", F.upper(F.trim("currency"))).join(last, "currency_code", "left")
             .withColumn("day", F.when(F.col("donation_date").isNotNull(), F.least(F.to_date("donation_date"), "last_day"))))
    rate = F.when(F.col("currency_code") == "USD", 1.0).otherwise(F.col("usd_rate"))
    return (dated.join(daily.drop("last_day"), ["currency_code", "day"], "left")
            .select("donation_id", "donor_id", "project_id", "campaign_id", "donation_date", "amount", "currency_code",
                    rate.alias("usd_rate"), (F.col("amount") * rate).alias("amount_usd")))


DONATIONS_IN_USD_SQL = f"""
WITH {VALID_GIFTS},
r AS (SELECT upper(trim(currency)) AS code, rate_date, usd_rate FROM exchange_rates WHERE usd_rate > 0 AND isfinite(usd_rate)
      QUALIFY row_number() OVER (PARTITION BY upper(trim(currency)), rate_date ORDER BY published_at DESC, usd_rate DESC) = 1),
g AS (SELECT *, upper(trim(currency)) AS currency_code, CAST(donation_date AS DATE) AS day FROM valid_gifts)
SELECT donation_id, donor_id, project_id, campaign_id, donation_date, amount, currency_code,
       CASE WHEN currency_code = 'USD' THEN 1.0 ELSE r.usd_rate END::DOUBLE AS usd_rate,
       amount * CASE WHEN currency_code = 'USD' THEN 1.0 ELSE r.usd_rate END::DOUBLE AS amount_usd
FROM g ASOF LEFT JOIN r ON g.currency_code = r.code AND g.day >= r.rate_date
"""
