"""Donor models and estimates: fixed-weight scoring against SQL, fitted-model laws, estimate bounds."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from almoner.plans import dashboards
from almoner.sources.tables import read_raw
from almoner.operators.cleaning import valid_gifts


def test_estimates_within_bounds(spark, medium):
    gifts = valid_gifts(read_raw(spark, medium, "donations"))
    exact = {r.campaign_id: r.n for r in gifts.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
             .agg(F.count_distinct("donor_id").alias("n")).collect()}
    approx = {r.campaign_id: r.approx_donor_count for r in dashboards.approx_campaign_donors(spark, medium).collect()}
    assert set(approx) == set(exact)
    within5 = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert within5 >= 0.95 * len(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] for k in exact)
    amounts = {}
    for r in gifts.filter(F.col("project_id").isNotNull()).select("project_id", "amount").collect():
        amounts.setdefault(r.project_id, []).append(r.amount)
    for r in dashboards.approx_gift_quantiles(spark, medium).collect():
        values = sorted(amounts[r.project_id])
        n = len(values)
        assert r.gift_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1]
