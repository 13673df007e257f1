"""Dashboard datasets and monitoring reports over silver.

Grand totals used for shares come from a scalar subquery (computed once, broadcast as a
value), never from a cross join or a single-partition window over the detail rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import MONEY, days_between, money_partial, money_sum, percent, round2
from almoner.functions.sql import DIM_PROJECT, SHIFT_TIMES, VALID_GIFTS, first_rows, money, pct, r2
from almoner.operators.cleaning import latest_deliveries
from almoner.operators.marts import AS_OF
from almoner.operators.star import campaign_rows, dim_project, latest_transactions


def yearly_donations(gifts: DataFrame) -> DataFrame:
    """Money and gifts per calendar year (UTC); a NULL date is its own group."""
    return (gifts.groupBy(F.year("donation_date").alias("year"))
            .agg(money_sum("amount").alias("total_donations"), F.count(F.lit(1)).alias("donation_count")))


YEARLY_DONATIONS_SQL = f"""
WITH {VALID_GIFTS}
SELECT CAST(year(donation_date) AS INT) AS year, {money()} AS total_donations, count(*)::BIGINT AS donation_count
FROM valid_gifts GROUP BY 1
"""


def _share(gifts: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    grand = gifts.select(money_partial("amount").cast("double")).scalar()
    agg = (gifts.groupBy(F.col(key).alias(alias or key))
           .agg(money_sum("amount").alias("total_donations"), F.count(F.lit(1)).alias("donation_count")))
    return agg.withColumn("share_pct", percent(F.col("total_donations"), grand))


def donation_share_by_campaign(gifts: DataFrame) -> DataFrame:
    """Each campaign id's (NULL: no campaign) share of all money given."""
    return _share(gifts, "campaign_id")


def donation_share_by_donor_region(gifts: DataFrame) -> DataFrame:
    """Share of all money by the donor's home region as stored."""
    return _share(gifts, "donor_region")


def _share_sql(key: str, alias: str) -> str:
    return f"""
WITH {VALID_GIFTS}
SELECT {key} AS {alias}, {money()} AS total_donations, count(*)::BIGINT AS donation_count,
       {pct(money(), f"(SELECT {money()} FROM valid_gifts)")} AS share_pct
FROM valid_gifts GROUP BY {key}
"""


DONATION_SHARE_BY_CAMPAIGN_SQL = _share_sql("campaign_id", "campaign_id")
DONATION_SHARE_BY_DONOR_REGION_SQL = _share_sql("donor_region", "donor_region")


def donor_type(n):
    return F.when(n == 1, "one-time").when(n < 10, "occasional").otherwise("regular")


def donation_share_by_donor_type(gifts: DataFrame) -> DataFrame:
    """Money from one-time (1 gift), occasional (2-9) and regular (10+) donors, with shares."""
    per_donor = (gifts.filter(F.col("donor_id").isNotNull()).groupBy("donor_id")
                 .agg(money_partial("amount").alias("_money"), F.count(F.lit(1)).alias("_n")))
    agg = (per_donor.groupBy(donor_type(F.col("_n")).alias("donor_type"))
           .agg(F.count(F.lit(1)).alias("donor_count"), F.sum("_money").cast("double").alias("total_donations"),
                F.sum("_n").cast("bigint").alias("donation_count")))
    grand = per_donor.select(F.sum("_money").cast("double")).scalar()
    return agg.withColumn("share_pct", percent(F.col("total_donations"), grand))


DONATION_SHARE_BY_DONOR_TYPE_SQL = f"""
WITH {VALID_GIFTS},
per_donor AS (SELECT donor_id, sum(CAST(amount AS DECIMAL(18,4))) AS m, count(*) AS n
              FROM valid_gifts WHERE donor_id IS NOT NULL GROUP BY donor_id)
SELECT CASE WHEN n = 1 THEN 'one-time' WHEN n < 10 THEN 'occasional' ELSE 'regular' END AS donor_type,
       count(*)::BIGINT AS donor_count, CAST(sum(m) AS DOUBLE) AS total_donations, sum(n)::BIGINT AS donation_count,
       {pct('CAST(sum(m) AS DOUBLE)', '(SELECT CAST(sum(m) AS DOUBLE) FROM per_donor)')} AS share_pct
FROM per_donor GROUP BY 1
"""


def campaign_engagement(gifts: DataFrame) -> DataFrame:
    """Distinct donors reached by each campaign, as a percentage of all distinct donors."""
    all_donors = gifts.select(F.count_distinct("donor_id")).scalar()
    agg = (gifts.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
           .agg(F.count_distinct("donor_id").alias("donor_count"), money_sum("amount").alias("total_donations"),
                F.count(F.lit(1)).alias("_n")))
    return agg.select("campaign_id", "donor_count",
                      percent(F.col("donor_count"), all_donors).alias("engagement_rate"),
                      "total_donations", round2(F.col("total_donations") / F.col("_n")).alias("avg_donation"))


CAMPAIGN_ENGAGEMENT_SQL = f"""
WITH {VALID_GIFTS}
SELECT campaign_id, count(DISTINCT donor_id)::BIGINT AS donor_count,
       {pct('count(DISTINCT donor_id)', '(SELECT count(DISTINCT donor_id) FROM valid_gifts)')} AS engagement_rate,
       {money()} AS total_donations, {r2(f'{money()} / count(*)')} AS avg_donation
FROM valid_gifts WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""


def churn_risk(gifts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each donor's last gift date, days since then and a risk band (low < 180 <= medium < 365 <= high)."""
    last = (gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
            .groupBy("donor_id").agg(F.to_date(F.max("donation_date")).alias("last_donation")))
    days = days_between(F.col("last_donation"), as_of)
    return last.select("donor_id", "last_donation", days.alias("days_since_last"),
                       F.when(days < 180, "low").when(days < 365, "medium").otherwise("high").alias("risk"))


CHURN_RISK_SQL = f"""
WITH {VALID_GIFTS},
last AS (SELECT donor_id, CAST(max(donation_date) AS DATE) AS last_donation FROM valid_gifts
         WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL GROUP BY donor_id)
SELECT donor_id, last_donation, CAST(DATE '2025-01-01' - last_donation AS INT) AS days_since_last,
       CASE WHEN DATE '2025-01-01' - last_donation < 180 THEN 'low'
            WHEN DATE '2025-01-01' - last_donation < 365 THEN 'medium' ELSE 'high' END AS risk
FROM last
"""


def donor_acquisition(gifts: DataFrame) -> DataFrame:
    """New donors per month of their first gift, with the running total.

    The running total is a window over the monthly rows only (one per calendar month).
    """
    first = (gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
             .groupBy("donor_id").agg(F.min("donation_date").alias("_first")))
    monthly = (first.groupBy(F.trunc(F.to_date("_first"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_donors")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_donors", F.sum("new_donors").over(running).cast("bigint"))


DONOR_ACQUISITION_SQL = f"""
WITH {VALID_GIFTS},
first AS (SELECT donor_id, min(donation_date) AS f FROM valid_gifts
          WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL GROUP BY donor_id),
monthly AS (SELECT CAST(date_trunc('month', f) AS DATE) AS month, count(*)::BIGINT AS new_donors FROM first GROUP BY 1)
SELECT month, new_donors, (sum(new_donors) OVER (ORDER BY month))::BIGINT AS cumulative_donors FROM monthly
"""


def donor_retention(gifts: DataFrame) -> DataFrame:
    """Donors active per year and the share of them who also gave the next calendar year."""
    active = (gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
              .select("donor_id", F.year("donation_date").alias("year")).distinct())
    next_year = active.select("donor_id", (F.col("year") - 1).alias("year"), F.lit(1).alias("_again"))
    agg = (active.join(next_year, ["donor_id", "year"], "left").groupBy("year")
           .agg(F.count(F.lit(1)).alias("active_donors"), F.count("_again").alias("retained_donors")))
    return agg.withColumn("retention_rate", percent(F.col("retained_donors"), F.col("active_donors")))


DONOR_RETENTION_SQL = f"""
WITH {VALID_GIFTS},
active AS (SELECT DISTINCT donor_id, CAST(year(donation_date) AS INT) AS year FROM valid_gifts
           WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL)
SELECT a.year, count(*)::BIGINT AS active_donors, count(n.donor_id)::BIGINT AS retained_donors,
       {pct('count(n.donor_id)', 'count(*)')} AS retention_rate
FROM active a LEFT JOIN active n ON n.donor_id = a.donor_id AND n.year = a.year + 1
GROUP BY a.year
"""


def volunteer_retention(shifts: DataFrame) -> DataFrame:
    """Volunteers active per year and the share of them who also worked the next calendar year."""
    active = (shifts.filter(F.col("volunteer_id").isNotNull() & F.col("shift_date").isNotNull())
              .select("volunteer_id", F.year("shift_date").alias("year")).distinct())
    next_year = active.select("volunteer_id", (F.col("year") - 1).alias("year"), F.lit(1).alias("_again"))
    agg = (active.join(next_year, ["volunteer_id", "year"], "left").groupBy("year")
           .agg(F.count(F.lit(1)).alias("active_volunteers"), F.count("_again").alias("retained_volunteers")))
    return agg.withColumn("retention_rate", percent(F.col("retained_volunteers"), F.col("active_volunteers")))


VOLUNTEER_RETENTION_SQL = f"""
WITH {SHIFT_TIMES},
active AS (SELECT DISTINCT volunteer_id, CAST(year(shift_date) AS INT) AS year FROM worked_shifts
           WHERE volunteer_id IS NOT NULL AND shift_date IS NOT NULL)
SELECT a.year, count(*)::BIGINT AS active_volunteers, count(n.volunteer_id)::BIGINT AS retained_volunteers,
       {pct('count(n.volunteer_id)', 'count(*)')} AS retention_rate
FROM active a LEFT JOIN active n ON n.volunteer_id = a.volunteer_id AND n.year = a.year + 1
GROUP BY a.year
"""


def donor_lifetime_value(gifts: DataFrame) -> DataFrame:
    """Per donor id: total given, days from the first to the last dated gift, and the average per year with gifts."""
    day = F.to_date("donation_date")
    agg = gifts.filter(F.col("donor_id").isNotNull()).groupBy("donor_id").agg(
        money_sum("amount").alias("total_donations"), F.datediff(F.max(day), F.min(day)).alias("tenure_days"),
        F.size(F.collect_set(F.year("donation_date"))).alias("active_years"))
    return agg.withColumn("avg_per_active_year", F.try_divide("total_donations", "active_years"))


DONOR_LIFETIME_VALUE_SQL = f"""
WITH {VALID_GIFTS}
SELECT donor_id, CAST(sum(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS total_donations,
       CAST(max(CAST(donation_date AS DATE)) - min(CAST(donation_date AS DATE)) AS INT) AS tenure_days,
       CAST(count(DISTINCT year(donation_date)) AS INT) AS active_years,
       CAST(sum(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) / nullif(count(DISTINCT year(donation_date)), 0) AS avg_per_active_year
FROM valid_gifts WHERE donor_id IS NOT NULL GROUP BY donor_id
"""


def volunteer_participation(shifts: DataFrame, projects: DataFrame) -> DataFrame:
    """Volunteers, shifts and hours per project, per region and overall (a rollup).

    Shifts are first summed per project and volunteer, so a busy project is small when it meets its region.
    """
    dims = dim_project(projects).select("project_id", F.col("region_id").alias("region"))
    rows = (shifts.groupBy("project_id", "volunteer_id")
            .agg(F.count(F.lit(1)).alias("shifts"), F.sum("shift_seconds").alias("seconds")).join(dims, "project_id"))
    agg = (rows.rollup("region", "project_id")
           .agg(F.grouping_id().alias("_g"), F.count_distinct("volunteer_id").alias("volunteer_count"),
                F.sum("shifts").alias("shift_count"), (F.sum("seconds") / F.lit(3600.0)).alias("total_hours")))
    level = F.when(F.col("_g") == 0, "project").when(F.col("_g") == 1, "region").otherwise("all")
    return agg.select(level.alias("level"), "region", "project_id", "volunteer_count", "shift_count", "total_hours")


def beneficiary_impact(beneficiaries: DataFrame, projects: DataFrame) -> DataFrame:
    """Beneficiaries per (project, aid type) with their average age; unknown projects drop."""
    per = (beneficiaries.filter(F.col("project_id").isNotNull()).groupBy("project_id", "aid_type")
           .agg(F.count(F.lit(1)).alias("beneficiary_count"), F.sum("age").alias("_age_sum"),
                F.count("age").alias("_age_n")))
    dims = dim_project(projects).select("project_id", "project_name")
    return per.join(dims, "project_id").select(
        "project_id", "project_name", "aid_type", "beneficiary_count",
        round2(F.try_divide(F.col("_age_sum").cast("double"), F.col("_age_n"))).alias("average_age"))


def resource_allocation(projects: DataFrame, gifts: DataFrame, shifts: DataFrame,
                        beneficiaries: DataFrame) -> DataFrame:
    """Money, hours and beneficiaries for every project, each input aggregated before joining."""
    dims = dim_project(projects).select("project_id")
    money = gifts.groupBy("project_id").agg(money_partial("amount").cast("double").alias("_money"))
    hours = shifts.groupBy("project_id").agg(F.sum("shift_seconds").alias("_secs"))
    people = beneficiaries.groupBy("project_id").agg(F.count(F.lit(1)).alias("_people"))
    out = dims.join(money, "project_id", "left").join(hours, "project_id", "left").join(people, "project_id", "left")
    total = F.coalesce(F.col("_money"), F.lit(0.0))
    hrs = F.coalesce(F.col("_secs"), F.lit(0)) / F.lit(3600.0)
    n = F.coalesce(F.col("_people"), F.lit(0)).cast("bigint")
    per = F.when(n > 0, n)
    return out.select("project_id", total.alias("total_donations"), hrs.alias("total_hours"),
                      n.alias("beneficiary_count"), round2(total / per).alias("donations_per_beneficiary"),
                      round2(hrs / per).alias("hours_per_beneficiary"))


def late_arrivals(gifts: DataFrame, late_days: int = 30) -> DataFrame:
    """Per gift month: gifts, how many arrived more than ``late_days`` after the gift, and their money."""
    dated = gifts.filter(F.col("donation_date").isNotNull())
    delay = F.datediff(F.to_date("file_landed_at"), F.to_date("donation_date"))
    late = delay > late_days
    return (dated.groupBy(F.trunc(F.to_date("donation_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("donation_count"), F.count_if(late).alias("late_count"),
                 F.coalesce(F.sum(F.when(late, F.col("amount").cast(MONEY))).cast("double"),
                            F.lit(0.0)).alias("late_amount"),
                 F.max(delay).alias("max_delay_days")))


LATE_ARRIVALS_SQL = f"""
WITH {VALID_GIFTS}
SELECT CAST(date_trunc('month', donation_date) AS DATE) AS month, count(*)::BIGINT AS donation_count,
       count(*) FILTER (WHERE CAST(file_landed_at AS DATE) - CAST(donation_date AS DATE) > 30)::BIGINT AS late_count,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(18,4))) FILTER
                (WHERE CAST(file_landed_at AS DATE) - CAST(donation_date AS DATE) > 30) AS DOUBLE), 0.0) AS late_amount,
       CAST(max(CAST(file_landed_at AS DATE) - CAST(donation_date AS DATE)) AS INT) AS max_delay_days
FROM valid_gifts WHERE donation_date IS NOT NULL GROUP BY 1
"""


def approx_campaign_donors(gifts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact gifts and a HyperLogLog++ estimate of distinct donors per campaign."""
    return (gifts.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("gift_count"),
                 F.approx_count_distinct("donor_id", rsd).alias("approx_donor_count")))


def approx_gift_quantiles(gifts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact gifts and approximate median and 90th percentile gift per project id."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (gifts.filter(F.col("project_id").isNotNull()).groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("gift_count"), q.alias("_q"))
            .select("project_id", "gift_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def campaign_window_compliance(gifts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: gifts dated before it started or after it ended, and their money.

    Gifts are first reduced to one row per (campaign, day), so the comparison with the
    campaign's dates runs on a few rows per campaign-day instead of every gift.
    """
    per_day = (gifts.filter(F.col("donation_date").isNotNull() & F.col("campaign_id").isNotNull())
               .groupBy("campaign_id", F.to_date("donation_date").alias("gift_date"))
               .agg(F.count(F.lit(1)).alias("_n"), money_partial("amount").alias("_money")))
    dims = campaign_rows(campaigns).select("campaign_id", "start_date", "end_date")
    rows = per_day.join(dims, "campaign_id")
    before = F.coalesce(F.col("gift_date") < F.col("start_date"), F.lit(False))
    after = F.coalesce(F.col("gift_date") > F.col("end_date"), F.lit(False))
    return (rows.groupBy("campaign_id")
            .agg(F.sum("_n").cast("bigint").alias("donation_count"),
                 F.coalesce(F.sum(F.when(before, F.col("_n"))), F.lit(0)).cast("bigint").alias("before_start"),
                 F.coalesce(F.sum(F.when(after, F.col("_n"))), F.lit(0)).cast("bigint").alias("after_end"),
                 F.coalesce(F.sum(F.when(before | after, F.col("_money"))).cast("double"),
                            F.lit(0.0)).alias("outside_amount")))


CAMPAIGN_WINDOW_COMPLIANCE_SQL = f"""
WITH {VALID_GIFTS},
dims AS {first_rows('campaigns', 'campaign_id', ['title', 'project_id', 'start_date', 'end_date', 'target_amount'])}
SELECT g.campaign_id, count(*)::BIGINT AS donation_count,
       count(*) FILTER (WHERE CAST(g.donation_date AS DATE) < d.start_date)::BIGINT AS before_start,
       count(*) FILTER (WHERE CAST(g.donation_date AS DATE) > d.end_date)::BIGINT AS after_end,
       coalesce(CAST(sum(CAST(g.amount AS DECIMAL(18,4))) FILTER (WHERE CAST(g.donation_date AS DATE) < d.start_date
                OR CAST(g.donation_date AS DATE) > d.end_date) AS DOUBLE), 0.0) AS outside_amount
FROM valid_gifts g JOIN dims d ON g.campaign_id = d.campaign_id
WHERE g.donation_date IS NOT NULL
GROUP BY g.campaign_id
"""


def payment_outcome(status, has_transaction):
    s = F.lower(F.trim(status))
    return (F.when(~F.coalesce(has_transaction, F.lit(False)), "no_transaction")
            .when(s == "success", "paid")
            .when(s.isin("failed", "refunded", "pending"), s)
            .otherwise("unknown"))


def payment_reconciliation(gifts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Gifts (one per id, latest delivery) by the outcome of their latest payment attempt."""
    once = latest_deliveries(gifts)
    joined = once.join(latest_transactions(transactions), "donation_id", "left")
    return (joined.groupBy(payment_outcome(F.col("status"), F.col("_has_transaction")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("donation_count"), money_sum("amount").alias("total_amount")))


__all__ = ["approx_campaign_donors", "approx_gift_quantiles", "beneficiary_impact", "campaign_engagement",
           "campaign_window_compliance", "churn_risk", "donation_share_by_campaign",
           "donation_share_by_donor_region", "donation_share_by_donor_type", "donor_acquisition",
           "donor_retention", "late_arrivals", "payment_reconciliation", "resource_allocation",
           "volunteer_participation", "yearly_donations"]


VOLUNTEER_PARTICIPATION_SQL = f"""
WITH {SHIFT_TIMES}, {DIM_PROJECT},
rows AS (SELECT s.*, d.region_id AS region FROM worked_shifts s JOIN dim_project d ON s.project_id = d.project_id)
SELECT 'project' AS level, region, project_id, count(DISTINCT volunteer_id)::BIGINT AS volunteer_count,
       count(*)::BIGINT AS shift_count, sum(shift_seconds) / 3600.0 AS total_hours FROM rows GROUP BY region, project_id
UNION ALL
SELECT 'region', region, NULL, count(DISTINCT volunteer_id)::BIGINT, count(*)::BIGINT, sum(shift_seconds) / 3600.0
FROM rows GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT volunteer_id)::BIGINT, count(*)::BIGINT, sum(shift_seconds) / 3600.0 FROM rows
"""

BENEFICIARY_IMPACT_SQL = f"""
WITH {DIM_PROJECT}
SELECT b.project_id, d.project_name, b.aid_type, count(*)::BIGINT AS beneficiary_count, {r2('avg(b.age)')} AS average_age
FROM beneficiaries b JOIN dim_project d ON b.project_id = d.project_id
GROUP BY b.project_id, d.project_name, b.aid_type
"""

RESOURCE_ALLOCATION_SQL = f"""
WITH {VALID_GIFTS}, {SHIFT_TIMES}, {DIM_PROJECT},
m AS (SELECT project_id, {money()} AS total FROM valid_gifts GROUP BY project_id),
h AS (SELECT project_id, sum(shift_seconds) / 3600.0 AS hours FROM worked_shifts GROUP BY project_id),
b AS (SELECT project_id, count(*) AS n FROM beneficiaries GROUP BY project_id)
SELECT d.project_id, coalesce(m.total, 0.0) AS total_donations, coalesce(h.hours, 0.0) AS total_hours,
       coalesce(b.n, 0)::BIGINT AS beneficiary_count,
       CASE WHEN coalesce(b.n, 0) = 0 THEN NULL ELSE {r2('coalesce(m.total, 0.0) / b.n')} END AS donations_per_beneficiary,
       CASE WHEN coalesce(b.n, 0) = 0 THEN NULL ELSE {r2('coalesce(h.hours, 0.0) / b.n')} END AS hours_per_beneficiary
FROM dim_project d LEFT JOIN m ON d.project_id = m.project_id LEFT JOIN h ON d.project_id = h.project_id
LEFT JOIN b ON d.project_id = b.project_id
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {VALID_GIFTS},
once AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY file_landed_at DESC,
           donor_id NULLS FIRST, donor_name NULLS FIRST, project_id NULLS FIRST, campaign_id NULLS FIRST,
           amount NULLS FIRST, donation_date NULLS FIRST, currency NULLS FIRST, donor_region NULLS FIRST,
           donation_method NULLS FIRST) AS _rn FROM valid_gifts WHERE donation_id IS NOT NULL) WHERE _rn = 1),
tx AS (SELECT donation_id, status FROM (SELECT *, row_number() OVER (PARTITION BY donation_id
         ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST,
         payment_provider DESC NULLS LAST, status DESC NULLS LAST) AS _rn
       FROM transactions WHERE donation_id IS NOT NULL) WHERE _rn = 1)
SELECT CASE WHEN tx.donation_id IS NULL THEN 'no_transaction'
            WHEN lower(trim(tx.status)) = 'success' THEN 'paid'
            WHEN lower(trim(tx.status)) IN ('failed', 'refunded', 'pending') THEN lower(trim(tx.status))
            ELSE 'unknown' END AS outcome,
       count(*)::BIGINT AS donation_count, {money('once.amount')} AS total_amount
FROM once LEFT JOIN tx ON once.donation_id = tx.donation_id
GROUP BY 1
"""


def currency_mix(gifts: DataFrame) -> DataFrame:
    """Valid gifts and money per currency code as stored, with each currency's share of gifts.

    Amounts are never converted, so any currency other than the reporting one marks totals
    that mix currencies; lower-case and NULL codes show up as their own rows.
    """
    all_gifts = gifts.select(F.count(F.lit(1))).scalar()
    return (gifts.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("donation_count"), money_sum("amount").alias("total_amount"))
            .withColumn("gift_share_pct", percent(F.col("donation_count"), all_gifts)))


CURRENCY_MIX_SQL = f"""
WITH {VALID_GIFTS}
SELECT currency, count(*)::BIGINT AS donation_count, {money()} AS total_amount,
       {pct('count(*)', '(SELECT count(*) FROM valid_gifts)')} AS gift_share_pct
FROM valid_gifts GROUP BY currency
"""
