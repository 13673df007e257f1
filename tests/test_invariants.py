"""Invariants: marts agree on grand totals, results do not depend on partitioning, kept plus dropped is all."""

from __future__ import annotations

from pyspark.sql import functions as F

from almoner.operators import cleaning, marts, reports
from almoner.sources.tables import read_raw


def _gifts(spark, root):
    return cleaning.valid_gifts(read_raw(spark, root, "donations"))


def test_project_and_region_totals_agree(spark, medium):
    gifts, projects = _gifts(spark, medium), read_raw(spark, medium, "projects")
    a = marts.donations_per_project(gifts, projects).agg(F.sum("total_donations"), F.sum("donation_count")).first()
    b = marts.donations_by_region(gifts, projects).agg(F.sum("total_donations"), F.sum("donation_count")).first()
    assert a[1] == b[1] and abs(a[0] - b[0]) < 1e-6


def test_shares_add_up(spark, medium):
    gifts = _gifts(spark, medium)
    total = gifts.agg(F.sum("amount")).first()[0]
    by_campaign = reports.donation_share_by_campaign(gifts).agg(F.sum("total_donations"), F.sum("share_pct")).first()
    assert abs(by_campaign[0] - total) < 1e-3 and abs(by_campaign[1] - 100) < 0.5


def test_results_do_not_depend_on_partitioning(spark, medium):
    gifts = _gifts(spark, medium)
    before = marts.donor_activity(gifts).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = marts.donor_activity(gifts.repartition(13)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_every_shift_is_kept_or_quarantined(spark, medium):
    shifts = read_raw(spark, medium, "volunteer_shifts")
    now = F.current_timestamp()
    kept = cleaning.silver_shifts(shifts, now).count()
    dropped = cleaning.quarantine_shifts(shifts, now).count()
    assert kept + dropped == shifts.count()
