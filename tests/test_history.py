"""Donor history against SQL, and its laws."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from almoner.operators.history import DONOR_HISTORY_SQL
from almoner.plans import dashboards
from almoner.sources.tables import read_raw


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_history_matches_sql(spark, small, scale):
    root = small.replace("sf0.001", scale)
    assert_same_rows(rows_of_spark(dashboards.donor_history(spark, root)), rows_of_sql(duck(root), DONOR_HISTORY_SQL))


def test_versions_never_overlap_and_hold_every_gift(spark, medium):
    history = dashboards.donor_history(spark, medium)
    versions = {}
    for r in history.orderBy("donor_id", "valid_from").collect():
        versions.setdefault(r.donor_id, []).append(r)
    for own in versions.values():
        assert own[-1].valid_to is None
        assert all(a.valid_to == b.valid_from > a.valid_from and (a.donor_name, a.email) != (b.donor_name, b.email)
                   for a, b in zip(own, own[1:], strict=False))
    gifts = read_raw(spark, medium, "donations").filter("donor_id is not null and donation_date is not null")
    valid = gifts.filter("amount > 0 and amount < 1e14 and not isnan(amount)").count()
    assert history.agg(F.sum("donation_count")).first()[0] == valid


def test_receipts_carry_the_details_of_their_day(spark, small):
    receipts = dashboards.donation_receipts(spark, small)
    expected = f"""
WITH history AS ({DONOR_HISTORY_SQL})
SELECT d.donation_id, d.donor_id, d.donation_date, d.amount, h.donor_name, h.email
FROM donations d LEFT JOIN history h ON h.donor_id = d.donor_id AND CAST(d.donation_date AS DATE) >= h.valid_from
     AND (h.valid_to IS NULL OR CAST(d.donation_date AS DATE) < h.valid_to)
WHERE d.amount IS NOT NULL AND NOT isnan(d.amount) AND d.amount > 0 AND d.amount < 1e14
"""
    assert_same_rows(rows_of_spark(receipts), rows_of_sql(duck(small), expected))
