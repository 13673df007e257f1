"""Dashboards, quality checks and landing steps against their checking SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

from almoner.operators import currency, landing, quality, reports
from almoner.plans import dashboards, landing_jobs, quality_jobs, runs

CASES = [
    (dashboards.yearly_donations, reports.YEARLY_DONATIONS_SQL),
    (dashboards.donation_share_by_campaign, reports.DONATION_SHARE_BY_CAMPAIGN_SQL),
    (dashboards.donation_share_by_donor_region, reports.DONATION_SHARE_BY_DONOR_REGION_SQL),
    (dashboards.donation_share_by_donor_type, reports.DONATION_SHARE_BY_DONOR_TYPE_SQL),
    (dashboards.campaign_engagement, reports.CAMPAIGN_ENGAGEMENT_SQL),
    (dashboards.churn_risk, reports.CHURN_RISK_SQL),
    (dashboards.donor_acquisition, reports.DONOR_ACQUISITION_SQL),
    (dashboards.donor_retention, reports.DONOR_RETENTION_SQL),
    (dashboards.volunteer_participation, reports.VOLUNTEER_PARTICIPATION_SQL),
    (dashboards.beneficiary_impact, reports.BENEFICIARY_IMPACT_SQL),
    (dashboards.resource_allocation, reports.RESOURCE_ALLOCATION_SQL),
    (dashboards.late_arrivals, reports.LATE_ARRIVALS_SQL),
    (dashboards.campaign_window_compliance, reports.CAMPAIGN_WINDOW_COMPLIANCE_SQL),
    (dashboards.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
    (dashboards.currency_mix, reports.CURRENCY_MIX_SQL),
    (dashboards.donor_lifetime_value, reports.DONOR_LIFETIME_VALUE_SQL),
    (dashboards.volunteer_retention, reports.VOLUNTEER_RETENTION_SQL),
    (dashboards.donations_in_usd, currency.DONATIONS_IN_USD_SQL),
    (quality_jobs.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality_jobs.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
    (quality_jobs.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    (runs.validate_silver, quality.VALIDATE_SILVER_SQL),
    (landing_jobs.discover_files, landing.DISCOVER_FILES_SQL),
    (landing_jobs.fingerprint_files, landing.FINGERPRINT_FILES_SQL),
    (landing_jobs.classify_changes, landing.CLASSIFY_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, medium, job, sql):
    assert_same_rows(rows_of_spark(job(spark, medium)), rows_of_sql(duck(medium), sql))


@pytest.mark.parametrize("job,sql", CASES[:18], ids=[c[0].__name__ for c in CASES[:18]])
def test_report_matches_sql_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(duck(odd), sql))
