"""Offers of campaigns judged by later gifts, and unusual donors found among ordinary ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from almoner.operators import recommend, unusual
from almoner.operators.cleaning import valid_gifts
from almoner.sources.tables import read_raw

AS_OF = dt.date(2024, 1, 1)


def test_offers_follow_taste(spark):
    """Made-up gifts: one half of the donors supports schools, the other wells; each is offered its own kind."""
    kinds = {"school": [f"school{i}" for i in range(6)], "well": [f"well{i}" for i in range(6)]}
    gifts = [(f"{kind}-donor{d}", campaign, dt.datetime(2023, 5, 1)) for kind, names in kinds.items() for d in range(40)
             for i, campaign in enumerate(names) if (d + i) % 3]
    gifts.append(("new", None, dt.datetime(2023, 5, 1)))
    table = spark.createDataFrame(gifts, "donor_id string, campaign_id string, donation_date timestamp")
    campaigns = spark.createDataFrame([(c, dt.date(2024, 6, 1)) for names in kinds.values() for c in names] + [(None, None)],
                                      "campaign_id string, end_date date")
    offers = recommend.campaign_recommendations(table, campaigns, AS_OF).collect()
    assert len(offers) == 81 * 5
    assert all(o.campaign_id.startswith(o.donor_id.split("-")[0]) for o in offers if o.donor_id != "new")
    assert recommend.campaign_recommendations(table.filter("donor_id = 'new'"), campaigns, AS_OF).count() == 5
    assert recommend.campaign_recommendations(table.limit(0), campaigns, AS_OF).count() == 0


def test_unusual_donors_rank_first(spark, medium):
    gifts = valid_gifts(read_raw(spark, medium, "donations")).select(
        "donor_id", "amount", "donation_date", "donation_method", "project_id")
    # Made-up donors: bursts of equal round gifts within a day, as in money laundering.
    odd = spark.createDataFrame([(f"odd{d}", 9900.0, dt.datetime(2023, 3, 1 + d), "Cash", f"p{i % 9}") for d in range(5) for i in range(60)],
                                gifts.schema)
    ranked = unusual.suspicious_giving(gifts.unionByName(odd)).collect()
    assert len(ranked) == gifts.filter("donor_id is not null").select("donor_id").distinct().count() + 5
    assert all(0 < r.suspicion < 1 for r in ranked)
    assert {f"odd{d}" for d in range(5)} <= {r.donor_id for r in ranked[:10]}


def test_no_gifts_no_suspicion(spark, medium):
    gifts = valid_gifts(read_raw(spark, medium, "donations"))
    assert unusual.suspicious_giving(gifts.limit(0)).count() == 0
