"""Gold marts, rebuilt in full from silver on every run.

Joins to the small descriptive tables happen after the large side has been reduced
to one row per join key, so the fact rows are never shuffled for a join and a hot
key (the flagship project, the anonymous donor) is absorbed by map-side partial
aggregation. Money is summed exactly; rates are rounded to 2 places half away from
zero and are NULL on a zero denominator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.sql import SHIFT_TIMES, VALID_GIFTS, age_group as sql_age_group, money, pct, r2
from almoner.functions.columns import (age_group, days_between, money_partial, money_sum, percent,
                                       round2, seconds_sum_hours)

AS_OF = dt.date(2025, 1, 1)


def _gifts_by(gifts: DataFrame, *keys: str | Column) -> DataFrame:
    """Money and number of gifts per key; ``gifts`` are single gifts or stored totals of them (see ``totals``)."""
    totalled = "gift_count" in gifts.columns
    return gifts.groupBy(*keys).agg((F.sum("money") if totalled else money_partial("amount")).alias("_money"),
                                    (F.sum("gift_count") if totalled else F.count(F.lit(1))).alias("_n"))


def _shifts_by(shifts: DataFrame, key: str) -> DataFrame:
    """Seconds and number of shifts per key, from single shifts or stored totals of them."""
    count = F.sum("shift_count") if "shift_count" in shifts.columns else F.count(F.lit(1))
    return shifts.groupBy(key).agg(F.sum("shift_seconds").alias("_secs"), count.alias("_n"))


def donations_per_project(gifts: DataFrame, projects: DataFrame) -> DataFrame:
    """Money and number of valid gifts per (project_id, project_name).

    Each gift pairs with every project row of its id, so a project key stored twice counts twice.
    """
    per = _gifts_by(gifts, "project_id").join(projects.select("project_id", "project_name"), "project_id")
    return (per.groupBy("project_id", "project_name")
            .agg(F.sum("_money").cast("double").alias("total_donations"),
                 F.sum("_n").cast("bigint").alias("donation_count")))


DONATIONS_PER_PROJECT_SQL = f"""
WITH {VALID_GIFTS}
SELECT p.project_id, p.project_name, {money('d.amount')} AS total_donations, count(*)::BIGINT AS donation_count
FROM valid_gifts d JOIN projects p ON d.project_id = p.project_id
GROUP BY p.project_id, p.project_name
"""


def volunteer_hours_per_project(shifts: DataFrame, projects: DataFrame) -> DataFrame:
    """Hours of silver shifts per (project_id, project_name)."""
    per = _shifts_by(shifts, "project_id").join(projects.select("project_id", "project_name"), "project_id")
    return per.groupBy("project_id", "project_name").agg(seconds_sum_hours("_secs").alias("total_hours"))


VOLUNTEER_HOURS_PER_PROJECT_SQL = f"""
WITH {SHIFT_TIMES}
SELECT p.project_id, p.project_name, sum(s.shift_seconds) / 3600.0 AS total_hours
FROM worked_shifts s JOIN projects p ON s.project_id = p.project_id
GROUP BY p.project_id, p.project_name
"""


def donations_by_region(gifts: DataFrame, projects: DataFrame) -> DataFrame:
    """Money and gifts per region of the project given to (not the donor's home region)."""
    per = _gifts_by(gifts, "project_id").join(projects.select("project_id", "region"), "project_id")
    return (per.groupBy("region")
            .agg(F.sum("_money").cast("double").alias("total_donations"),
                 F.sum("_n").cast("bigint").alias("donation_count")))


DONATIONS_BY_REGION_SQL = f"""
WITH {VALID_GIFTS}
SELECT p.region, {money('d.amount')} AS total_donations, count(*)::BIGINT AS donation_count
FROM valid_gifts d JOIN projects p ON d.project_id = p.project_id
GROUP BY p.region
"""


def campaign_performance(gifts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Money raised per campaign and the percentage of its target reached (not capped)."""
    per = (_gifts_by(gifts.filter(F.col("campaign_id").isNotNull()), "campaign_id")
           .join(campaigns.select("campaign_id", "title", "target_amount"), "campaign_id"))
    agg = (per.groupBy("campaign_id", "title", "target_amount")
           .agg(F.sum("_money").cast("double").alias("total_donations"),
                F.sum("_n").cast("bigint").alias("donation_count")))
    return agg.withColumn("percent_target_achieved",
                          percent(F.col("total_donations"),
                                  F.when(F.col("target_amount") != 0, F.col("target_amount"))))


CAMPAIGN_PERFORMANCE_SQL = f"""
WITH {VALID_GIFTS}
SELECT campaign_id, title, target_amount, total_donations, donation_count,
       {pct('total_donations', 'target_amount')} AS percent_target_achieved
FROM (
  SELECT c.campaign_id, c.title, c.target_amount, {money('d.amount')} AS total_donations,
         count(*)::BIGINT AS donation_count
  FROM valid_gifts d JOIN campaigns c ON d.campaign_id = c.campaign_id
  GROUP BY c.campaign_id, c.title, c.target_amount)
"""


def donor_activity(gifts: DataFrame) -> DataFrame:
    """Money and gifts per (donor_id, donor_name) as stored, largest giver first."""
    agg = _gifts_by(gifts, "donor_id", "donor_name").select(
        "donor_id", "donor_name", F.col("_money").cast("double").alias("total_donations"), F.col("_n").alias("donation_count"))
    return agg.orderBy(F.col("total_donations").desc(), F.col("donor_id").asc_nulls_first(),
                       F.col("donor_name").asc_nulls_first())


DONOR_ACTIVITY_SQL = f"""
WITH {VALID_GIFTS}
SELECT donor_id, donor_name, {money()} AS total_donations, count(*)::BIGINT AS donation_count
FROM valid_gifts GROUP BY donor_id, donor_name
ORDER BY total_donations DESC, donor_id ASC NULLS FIRST, donor_name ASC NULLS FIRST
"""


def volunteer_engagement(shifts: DataFrame, volunteers: DataFrame) -> DataFrame:
    """Hours and shifts per volunteer age band; a re-registered volunteer id pairs once per row."""
    per = _shifts_by(shifts, "volunteer_id").join(volunteers.select("volunteer_id", "age"), "volunteer_id")
    return (per.withColumn("age_group", age_group("age")).groupBy("age_group")
            .agg(seconds_sum_hours("_secs").alias("total_hours"), F.sum("_n").cast("bigint").alias("shift_count")))


VOLUNTEER_ENGAGEMENT_SQL = f"""
WITH {SHIFT_TIMES}
SELECT {sql_age_group('v.age')} AS age_group, sum(s.shift_seconds) / 3600.0 AS total_hours,
       count(*)::BIGINT AS shift_count
FROM worked_shifts s JOIN volunteers v ON s.volunteer_id = v.volunteer_id
GROUP BY 1
"""


def beneficiary_demographics(beneficiaries: DataFrame) -> DataFrame:
    """Beneficiaries and their average age per aid type as stored; NULL ages count but are not averaged."""
    return (beneficiaries.groupBy("aid_type")
            .agg(F.count(F.lit(1)).alias("beneficiary_count"), round2(F.avg("age")).alias("average_age")))


BENEFICIARY_DEMOGRAPHICS_SQL = f"""
SELECT aid_type, count(*)::BIGINT AS beneficiary_count, {r2('avg(age)')} AS average_age
FROM beneficiaries GROUP BY aid_type
"""


def transaction_success_rate(transactions: DataFrame) -> DataFrame:
    """Attempts per provider and the share whose status is exactly 'Success'."""
    totalled = "attempt_count" in transactions.columns
    agg = (transactions.groupBy("payment_provider")
           .agg((F.sum("attempt_count") if totalled else F.count(F.lit(1))).alias("total_transactions"),
                (F.sum("success_count") if totalled else F.count_if(F.col("status") == "Success")).alias("successful_transactions")))
    return agg.withColumn("success_rate", percent(F.col("successful_transactions"), F.col("total_transactions")))


TRANSACTION_SUCCESS_RATE_SQL = f"""
SELECT payment_provider, count(*)::BIGINT AS total_transactions,
       count(*) FILTER (WHERE status = 'Success')::BIGINT AS successful_transactions,
       {pct("count(*) FILTER (WHERE status = 'Success')", 'count(*)')} AS success_rate
FROM transactions GROUP BY payment_provider
"""


def donation_trends(gifts: DataFrame) -> DataFrame:
    """Money and gifts per calendar month (a UTC timestamp at the month's start), oldest first."""
    agg = _gifts_by(gifts, F.date_trunc("month", "donation_date").alias("month")).select(
        "month", F.col("_money").cast("double").alias("total_donations"), F.col("_n").alias("donation_count"))
    return agg.orderBy(F.col("month").asc_nulls_first())


DONATION_TRENDS_SQL = f"""
WITH {VALID_GIFTS}
SELECT date_trunc('month', donation_date) AS month, {money()} AS total_donations, count(*)::BIGINT AS donation_count
FROM valid_gifts GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""


def active_campaigns(campaigns: DataFrame, projects: DataFrame, as_of=AS_OF) -> DataFrame:
    """Campaign rows with ``end_date >= as_of`` per project region; orphans count under NULL."""
    active = (campaigns.filter(F.col("end_date") >= F.lit(as_of))
              .groupBy("project_id").agg(F.count(F.lit(1)).alias("_n")))
    per = active.join(projects.select("project_id", "region"), "project_id", "left")
    return per.groupBy("region").agg(F.sum("_n").cast("bigint").alias("active_campaign_count"))


ACTIVE_CAMPAIGNS_SQL = """
SELECT p.region, count(*)::BIGINT AS active_campaign_count
FROM campaigns c LEFT JOIN projects p ON c.project_id = p.project_id
WHERE c.end_date >= DATE '2025-01-01'
GROUP BY p.region
"""


def engagement_weight(days):
    """3 for a contact under 30 days ago (future contacts too), 2 under 90 days, else 1 (also NULL)."""
    return F.when(days < 30, F.lit(3)).when(days < 90, F.lit(2)).otherwise(F.lit(1))


def donor_engagement(gifts: DataFrame, crm: DataFrame, as_of=AS_OF) -> DataFrame:
    """CRM contacts per (donor_id, gift's donor_name, CRM email) with a recency-weighted score.

    Every gift pairs with every CRM row of its donor. Instead of materialising those pairs,
    both sides are counted per group first and the counts multiplied: the same answer
    without the many-to-many intermediate.
    """
    g = (gifts.filter(F.col("donor_id").isNotNull())
         .groupBy("donor_id", "donor_name").agg(F.count(F.lit(1)).alias("_gifts")))
    c = (crm.filter(F.col("donor_id").isNotNull())
         .groupBy("donor_id", "email")
         .agg(F.count(F.lit(1)).alias("_contacts"), F.max("last_contact_date").alias("last_contact")))
    pairs = g.join(c, "donor_id")
    days = days_between(F.col("last_contact"), as_of)
    return pairs.select(
        "donor_id", "donor_name", "email",
        (F.col("_gifts") * F.col("_contacts")).cast("bigint").alias("contact_count"),
        "last_contact",
        (engagement_weight(days) * F.col("_gifts") * F.col("_contacts")).cast("bigint").alias("engagement_score"))


DONOR_ENGAGEMENT_SQL = f"""
WITH {VALID_GIFTS}
SELECT d.donor_id, d.donor_name, c.email, count(*)::BIGINT AS contact_count, max(c.last_contact_date) AS last_contact,
       (CASE WHEN DATE '2025-01-01' - CAST(max(c.last_contact_date) AS DATE) < 30 THEN 3
             WHEN DATE '2025-01-01' - CAST(max(c.last_contact_date) AS DATE) < 90 THEN 2 ELSE 1 END
        * count(*))::BIGINT AS engagement_score
FROM valid_gifts d JOIN crm_data c ON d.donor_id = c.donor_id
GROUP BY d.donor_id, d.donor_name, c.email
"""


def donor_features(gifts: DataFrame) -> DataFrame:
    """Per (donor_id, donor_name): total, number and unrounded average of valid gifts."""
    return (gifts.groupBy("donor_id", "donor_name")
            .agg(money_sum("amount").alias("total_donations"), F.count(F.lit(1)).alias("donation_count"))
            .withColumn("avg_donation", F.col("total_donations") / F.col("donation_count")))


DONOR_FEATURES_SQL = f"""
WITH {VALID_GIFTS}
SELECT donor_id, donor_name, {money()} AS total_donations, count(*)::BIGINT AS donation_count,
       {money()} / count(*) AS avg_donation
FROM valid_gifts GROUP BY donor_id, donor_name
"""
