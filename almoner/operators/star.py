"""Warehouse star schema: eight dimensions with one row per key, and the donation fact.

Dimensions drop NULL keys and keep one row per key, chosen by a fixed column order with
``min(struct(...))`` (a map-side-combinable aggregate). Orphan references stay in the fact
so the key checks can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import age_group, first_by_order, money_partial, percent
from almoner.functions.sql import DIM_PROJECT, SHIFT_TIMES, VALID_GIFTS, first_rows, money, pct
from almoner.functions.sql import age_group as sql_age_group
from almoner.operators import marts
from almoner.operators.cleaning import latest_deliveries


def dim_date(gifts: DataFrame) -> DataFrame:
    """Every calendar day (UTC) from the first to the last valid gift, with its parts."""
    span = (gifts.filter(F.col("donation_date").isNotNull())
            .agg(F.min(F.to_date("donation_date")).alias("lo"), F.max(F.to_date("donation_date")).alias("hi")))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), F.date_format("date", "MMMM").alias("month_name"),
                       F.quarter("date").alias("quarter"))


def dim_payment_provider(transactions: DataFrame) -> DataFrame:
    """One row per provider as stored, with its success rate in percent."""
    m = marts.transaction_success_rate(transactions.filter(F.col("payment_provider").isNotNull()))
    return m.select(F.col("payment_provider").alias("payment_provider_id"),
                    F.col("payment_provider").alias("provider_name"), "success_rate")


def dim_region(projects: DataFrame) -> DataFrame:
    """The distinct regions projects work in, exactly as stored."""
    return (projects.filter(F.col("region").isNotNull()).select("region").distinct()
            .select(F.col("region").alias("region_id"), F.col("region").alias("region_name")))


def dim_project(projects: DataFrame) -> DataFrame:
    """One row per project id: the row with the smallest name, then region (NULL first)."""
    keyed = projects.filter(F.col("project_id").isNotNull())
    picked = first_by_order(keyed, ["project_id"], [F.col("project_name"), F.col("region")],
                            ["project_name", "region"])
    return picked.select("project_id", "project_name", F.col("region").alias("region_id"))


CAMPAIGN_COLUMNS = ["title", "project_id", "start_date", "end_date", "target_amount"]


def campaign_rows(campaigns: DataFrame) -> DataFrame:
    """One campaign row per non-NULL id: the smallest in (title, project_id, dates, target), NULL first."""
    keyed = campaigns.filter(F.col("campaign_id").isNotNull())
    return first_by_order(keyed, ["campaign_id"], [F.col(c) for c in CAMPAIGN_COLUMNS], CAMPAIGN_COLUMNS)


def dim_campaign(campaigns: DataFrame, gifts: DataFrame) -> DataFrame:
    """One row per campaign id with the percentage of its target reached (NULL without gifts)."""
    cols = CAMPAIGN_COLUMNS
    picked = campaign_rows(campaigns)
    raised = (gifts.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
              .agg(money_partial("amount").cast("double").alias("_raised")))
    return (picked.join(raised, "campaign_id", "left")
            .withColumn("percent_target_achieved",
                        percent(F.col("_raised"), F.when(F.col("target_amount") != 0, F.col("target_amount"))))
            .select("campaign_id", *cols, "percent_target_achieved"))


def dim_volunteer(volunteers: DataFrame, shifts: DataFrame) -> DataFrame:
    """One row per volunteer id with age band and total hours of silver shifts (0 without)."""
    cols = ["name", "age", "join_date", "project"]
    keyed = volunteers.filter(F.col("volunteer_id").isNotNull())
    picked = first_by_order(keyed, ["volunteer_id"], [F.col(c) for c in cols], cols)
    hours = shifts.groupBy("volunteer_id").agg(F.sum("shift_seconds").alias("_secs"))
    return (picked.join(hours, "volunteer_id", "left")
            .select("volunteer_id", "name", "age", age_group("age").alias("age_group"),
                    (F.coalesce(F.col("_secs"), F.lit(0)) / F.lit(3600.0)).alias("total_hours")))


def dim_beneficiary(beneficiaries: DataFrame) -> DataFrame:
    """One row per beneficiary id: the row smallest in (project_id, age, aid_type, name, location)."""
    cols = ["project_id", "age", "aid_type", "name", "location"]
    keyed = beneficiaries.filter(F.col("beneficiary_id").isNotNull())
    picked = first_by_order(keyed, ["beneficiary_id"], [F.col(c) for c in cols], cols)
    return picked.select("beneficiary_id", "project_id", "age", "aid_type")


def _nulls_last(c):
    return [F.col(c).isNull(), F.col(c)]


def dim_donor(gifts: DataFrame, crm: DataFrame, as_of=marts.AS_OF) -> DataFrame:
    """One row per donor id seen in gifts or CRM, preferring the latest CRM record's details.

    Without a CRM record the name is the smallest gift name. The engagement score is the sum
    of the donor's ``donor_engagement`` scores, NULL when there are none.
    """
    crm_keyed = crm.filter(F.col("donor_id").isNotNull())
    order = ([F.col("last_contact_date").isNull(), -F.unix_micros("last_contact_date")]
             + _nulls_last("email") + _nulls_last("donor_name"))
    best = (first_by_order(crm_keyed, ["donor_id"], order, ["donor_name", "email", "last_contact_date"])
            .withColumn("_crm", F.lit(True)))
    gift_keyed = gifts.filter(F.col("donor_id").isNotNull())
    gift_names = gift_keyed.groupBy("donor_id").agg(F.min("donor_name").alias("_gift_name"))
    score = (marts.donor_engagement(gifts, crm, as_of).groupBy("donor_id")
             .agg(F.sum("engagement_score").cast("int").alias("engagement_score")))
    donors = (gift_names.join(best, "donor_id", "full")
              .join(score, "donor_id", "left"))
    return donors.select(
        "donor_id",
        F.when(F.col("_crm"), F.col("donor_name")).otherwise(F.col("_gift_name")).alias("donor_name"),
        "email", F.col("last_contact_date").cast("timestamp").alias("last_contact_date"), "engagement_score")


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """Per donation id, the latest attempt: greatest transaction_date (NULL last), then greatest id.

    Attempts equal in both (repeated keys) are told apart by the greatest provider, then status,
    so the choice never depends on row order.
    """
    keyed = transactions.filter(F.col("donation_id").isNotNull())
    latest = keyed.groupBy("donation_id").agg(
        F.max(F.struct(F.col("transaction_date").isNotNull().alias("d0"), F.col("transaction_date").alias("d1"),
                       "transaction_id", "payment_provider", "status")).alias("_t"))
    return latest.select("donation_id", F.col("_t.payment_provider").alias("payment_provider"),
                         F.col("_t.status").alias("status"), F.lit(True).alias("_has_transaction"))


def fact_donations(gifts: DataFrame, transactions: DataFrame, projects: DataFrame,
                   predictions: DataFrame | None = None) -> DataFrame:
    """One row per donation id (latest delivery) with payment outcome, project region and donor value.

    The latest deliveries and the latest attempts are both aggregated by donation id and meet
    there; projects are a small dimension. ``predictions`` should be a written table: then
    adaptive execution can split the gifts of a donor who gave a large part of them.
    """
    gifts1 = latest_deliveries(gifts)
    tx = latest_transactions(transactions)
    regions = dim_project(projects).select("project_id", "region_id")
    fact = gifts1.join(tx, "donation_id", "left").join(regions, "project_id", "left")
    if predictions is not None:
        fact = fact.join(predictions.select("donor_id", "donor_name", "high_value_likelihood"),
                         ["donor_id", "donor_name"], "left")
    else:
        fact = fact.withColumn("high_value_likelihood", F.lit(None).cast("double"))
    return fact.select(
        "donation_id", "donor_id", "project_id", "campaign_id",
        F.to_date("donation_date").alias("donation_date"),
        F.col("payment_provider").alias("payment_provider_id"), "region_id",
        F.lit(None).cast("string").alias("volunteer_id"), F.lit(None).cast("string").alias("beneficiary_id"),
        "amount", F.col("status").alias("transaction_status"), "high_value_likelihood")


DIMENSION_KEYS = {
    "dim_date": "date", "dim_payment_provider": "payment_provider_id", "dim_region": "region_id",
    "dim_donor": "donor_id", "dim_project": "project_id", "dim_campaign": "campaign_id",
    "dim_volunteer": "volunteer_id", "dim_beneficiary": "beneficiary_id", "fact_donations": "donation_id",
}

# Fact column -> (dimension, dimension key) for the orphan check.
FACT_REFERENCES = (("donor_id", "dim_donor", "donor_id"), ("project_id", "dim_project", "project_id"),
                   ("campaign_id", "dim_campaign", "campaign_id"),
                   ("payment_provider_id", "dim_payment_provider", "payment_provider_id"),
                   ("region_id", "dim_region", "region_id"))


DIM_DATE_SQL = f"""
WITH {VALID_GIFTS},
span AS (SELECT min(CAST(donation_date AS DATE)) AS lo, max(CAST(donation_date AS DATE)) AS hi
         FROM valid_gifts WHERE donation_date IS NOT NULL),
days AS (SELECT CAST(unnest(range(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span WHERE lo IS NOT NULL)
SELECT d AS date, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       strftime(d, '%B') AS month_name, CAST(quarter(d) AS INT) AS quarter
FROM days
"""

DIM_PAYMENT_PROVIDER_SQL = f"""
SELECT payment_provider AS payment_provider_id, payment_provider AS provider_name,
       {pct("count(*) FILTER (WHERE status = 'Success')", 'count(*)')} AS success_rate
FROM transactions WHERE payment_provider IS NOT NULL GROUP BY payment_provider
"""

DIM_REGION_SQL = """
SELECT DISTINCT region AS region_id, region AS region_name FROM projects WHERE region IS NOT NULL
"""

DIM_PROJECT_SQL = f"WITH {DIM_PROJECT} SELECT * FROM dim_project"

DIM_CAMPAIGN_SQL = f"""
WITH {VALID_GIFTS},
c AS {first_rows('campaigns', 'campaign_id', CAMPAIGN_COLUMNS)},
m AS (SELECT campaign_id, {money()} AS raised FROM valid_gifts WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT c.campaign_id, c.title, c.project_id, c.start_date, c.end_date, c.target_amount,
       {pct('m.raised', 'c.target_amount')} AS percent_target_achieved
FROM c LEFT JOIN m ON c.campaign_id = m.campaign_id
"""

DIM_VOLUNTEER_SQL = f"""
WITH {SHIFT_TIMES},
v AS {first_rows('volunteers', 'volunteer_id', ['name', 'age', 'join_date', 'project'])},
h AS (SELECT volunteer_id, sum(shift_seconds) AS secs FROM worked_shifts GROUP BY volunteer_id)
SELECT v.volunteer_id, v.name, v.age, {sql_age_group('v.age')} AS age_group, coalesce(h.secs, 0) / 3600.0 AS total_hours
FROM v LEFT JOIN h ON v.volunteer_id = h.volunteer_id
"""

DIM_BENEFICIARY_SQL = f"""
SELECT beneficiary_id, project_id, age, aid_type
FROM {first_rows('beneficiaries', 'beneficiary_id', ['project_id', 'age', 'aid_type', 'name', 'location'])}
"""

DIM_DONOR_SQL = f"""
WITH {VALID_GIFTS},
crm AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY
          last_contact_date DESC NULLS LAST, email ASC NULLS LAST, donor_name ASC NULLS LAST) AS _rn
        FROM crm_data WHERE donor_id IS NOT NULL) WHERE _rn = 1),
names AS (SELECT donor_id, min(donor_name) AS gift_name FROM valid_gifts WHERE donor_id IS NOT NULL GROUP BY donor_id),
eng AS (SELECT donor_id, sum(score) AS score FROM (
          SELECT d.donor_id, (CASE WHEN DATE '2025-01-01' - CAST(max(c.last_contact_date) AS DATE) < 30 THEN 3
                  WHEN DATE '2025-01-01' - CAST(max(c.last_contact_date) AS DATE) < 90 THEN 2 ELSE 1 END * count(*)) AS score
          FROM valid_gifts d JOIN crm_data c ON d.donor_id = c.donor_id GROUP BY d.donor_id, d.donor_name, c.email)
        GROUP BY donor_id),
ids AS (SELECT donor_id FROM names UNION SELECT donor_id FROM crm)
SELECT ids.donor_id, CASE WHEN crm.donor_id IS NOT NULL THEN crm.donor_name ELSE names.gift_name END AS donor_name,
       crm.email, crm.last_contact_date, CAST(eng.score AS INT) AS engagement_score
FROM ids LEFT JOIN crm ON ids.donor_id = crm.donor_id LEFT JOIN names ON ids.donor_id = names.donor_id
LEFT JOIN eng ON ids.donor_id = eng.donor_id
"""
