"""Dashboard and monitoring jobs over the raw tables under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import alerts, cleaning, currency, forecast, history, identity, reach, reports
from almoner.sources.sinks import staged
from almoner.sources.tables import RawTables


def _gifts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.valid_gifts(RawTables(spark, root).donations)


def yearly_donations(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_donations(_gifts(spark, root))


def donation_share_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return reports.donation_share_by_campaign(_gifts(spark, root))


def donation_share_by_donor_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.donation_share_by_donor_region(_gifts(spark, root))


def donation_share_by_donor_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.donation_share_by_donor_type(_gifts(spark, root))


def campaign_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_engagement(_gifts(spark, root))


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_risk(_gifts(spark, root))


def donor_acquisition(spark: SparkSession, root: str) -> DataFrame:
    return reports.donor_acquisition(_gifts(spark, root))


def donor_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.donor_retention(_gifts(spark, root))


def volunteer_participation(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reports.volunteer_participation(cleaning.worked_shifts(t.volunteer_shifts), t.projects)


def beneficiary_impact(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reports.beneficiary_impact(t.beneficiaries, t.projects)


def resource_allocation(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reports.resource_allocation(t.projects, cleaning.valid_gifts(t.donations),
                                       cleaning.worked_shifts(t.volunteer_shifts), t.beneficiaries)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrivals(_gifts(spark, root))


def approx_campaign_donors(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_campaign_donors(_gifts(spark, root))


def approx_gift_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_gift_quantiles(_gifts(spark, root))


def campaign_window_compliance(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reports.campaign_window_compliance(cleaning.valid_gifts(t.donations), t.campaigns)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return reports.payment_reconciliation(cleaning.valid_gifts(t.donations), t.transactions)


def donor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return identity.donor_name_variants(RawTables(spark, root).donations)


def donor_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.donor_identity_clusters(RawTables(spark, root).crm_data)


def failed_payment_bursts(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return alerts.failed_payment_bursts(t.transactions, t.donations)


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.currency_mix(_gifts(spark, root))


def donor_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.donor_lifetime_value(_gifts(spark, root))


def volunteer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.volunteer_retention(cleaning.worked_shifts(RawTables(spark, root).volunteer_shifts))


def donations_in_usd(spark: SparkSession, root: str) -> DataFrame:
    return currency.donations_in_usd(_gifts(spark, root), RawTables(spark, root).exchange_rates)


def donor_history(spark: SparkSession, root: str) -> DataFrame:
    """Every donor's names and emails with the days on which they held, and the gifts of those days."""
    t = RawTables(spark, root)
    return history.donor_history(t.donations, t.crm_data)


def donation_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid gift with the name and email that its donor had on the day of the gift."""
    t = RawTables(spark, root)
    gifts = cleaning.valid_gifts(t.donations).select("donation_id", "donor_id", "donation_date", "amount")
    return history.details_on_day(gifts, history.donor_history(t.donations, t.crm_data))


def donors_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Gifts and estimated number of different donors for every run of months, from stored daily summaries."""
    days = staged(reach.daily_donors(_gifts(spark, root)), "daily-donors")
    return reach.donors_in_periods(days, reach.month_periods(days)).select(
        F.col("first_day").alias("first_month"), F.trunc("last_day", "month").alias("last_month"), "gift_count", "approx_donor_count")


def giving_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Each project's expected giving for the twelve months from ``start`` on, with a backtest on the year before."""
    return forecast.giving_forecast(_gifts(spark, root), start)
