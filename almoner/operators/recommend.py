"""Campaigns to offer each donor next, by matrix factorisation of who gave to which campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.sources.sinks import staged

RANK = 8
# How much more a known supporter weighs than a donor who may just not have heard of a campaign.
CONFIDENCE = 4.0
REGULARISATION = 0.1


def _number(column: str) -> Column:
    """A text id as the integer the factorisation asks for. Two donors who share one are taken for alike."""
    return F.hash(column)


def _scores(taste: str, campaigns: str) -> Column:
    """Each campaign with its likelihood, negated so that sorting puts the likeliest first, ties by id."""
    def score(campaign: Column) -> Column:
        products = F.zip_with(taste, campaign["factors"], lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))

    return F.array_sort(F.transform(campaigns, lambda c: F.struct((-score(c)).alias("rest"), c["campaign_id"].alias("campaign_id"))))


def campaign_recommendations(gifts: DataFrame, campaigns: DataFrame, as_of: dt.date, offers: int = 5) -> DataFrame:
    """``donor_id, rank, campaign_id``: the running campaigns each donor is likeliest to support next.

    Learned from gifts dated before ``as_of`` alone; every donor with such a gift gets offers.
    Campaigns are running if they end on that day or later. A donor who never gave to a campaign
    has the average taste, and a campaign nobody gave to yet comes last. The running campaigns
    are sent to all tasks: their number is that of a hand-kept table, not of the gifts.
    """
    known = gifts.filter(F.col("donor_id").isNotNull() & (F.col("donation_date") < F.lit(as_of)))
    supports = staged(known.groupBy("donor_id", "campaign_id").agg(F.count(F.lit(1)).alias("gifts")), "campaign-supports")
    running = campaigns.filter(F.col("campaign_id").isNotNull() & (F.col("end_date") >= F.lit(as_of))).select("campaign_id").distinct()
    donors = supports.select("donor_id").distinct().withColumn("id", _number("donor_id"))
    learned = supports.filter(F.col("campaign_id").isNotNull()).select(
        _number("donor_id").alias("donor"), _number("campaign_id").alias("campaign"), F.log1p("gifts").alias("strength"))
    if learned.isEmpty():
        tastes, factors = donors.withColumn("taste", F.array().cast("array<double>")), running.withColumn("factors", F.array().cast("array<double>"))
    else:
        model = ALS(rank=RANK, maxIter=10, regParam=REGULARISATION, implicitPrefs=True, alpha=CONFIDENCE, seed=7,
                    userCol="donor", itemCol="campaign", ratingCol="strength").fit(learned)
        found = staged(model.userFactors.select("id", F.col("features").alias("taste")), "donor-tastes")
        average = found.agg(F.array(*[F.avg(F.get("taste", F.lit(i))) for i in range(RANK)]).alias("average"))
        tastes = donors.join(found, "id", "left").withColumn(
            "taste", F.coalesce(F.col("taste").cast("array<double>"), average.scalar()))
        factors = (running.withColumn("id", _number("campaign_id"))
                   .join(model.itemFactors.select("id", F.col("features").cast("array<double>").alias("factors")), "id", "left")
                   .withColumn("factors", F.coalesce("factors", F.array().cast("array<double>"))))
    offered = factors.agg(F.collect_list(F.struct("campaign_id", "factors")).alias("offered"))
    best = (tastes.withColumn("offered", offered.scalar())
            .select("donor_id", F.posexplode(F.slice(_scores("taste", "offered"), 1, offers)).alias("place", "best")))
    return best.select("donor_id", (F.col("place") + 1).alias("rank"), F.col("best.campaign_id").alias("campaign_id"))
