"""Donor history: which name and email a donor had on which days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.columns import is_valid_amount, money_partial
from almoner.functions.sql import VALID_AMOUNT
from almoner.operators.identity import canonical_name


def _reported(landed: str, value: str) -> Column:
    """The value landed last; of those landed together, the smallest."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(-F.unix_micros(landed), F.col(value))))[value]


def daily_reports(donations: DataFrame, crm: DataFrame) -> DataFrame:
    """One row per donor and day with a gift or CRM record: the name and email it reports, and the day's valid gifts.

    A day's rows are added up under their spelling before any text is tidied, so that runs once per
    spelling and day, and a donor with very many gifts is reduced before the shuffle.
    """
    gifts = (donations.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
             .withColumn("_valid", is_valid_amount("amount"))
             .groupBy("donor_id", F.to_date("donation_date").alias("day"), "donor_name", F.lit(None).cast("string").alias("email"))
             .agg(F.max("file_landed_at").alias("landed"), F.count_if("_valid").alias("n"),
                  money_partial(F.when(F.col("_valid"), F.col("amount"))).alias("money")))
    contacts = (crm.filter(F.col("donor_id").isNotNull())
                .groupBy("donor_id", F.to_date("file_landed_at").alias("day"), "donor_name", "email")
                .agg(F.max("file_landed_at").alias("landed"))
                .withColumn("n", F.lit(0).cast("long")).withColumn("money", F.lit(None).cast(gifts.schema["money"].dataType)))
    tidy = lambda c: F.when(canonical_name(F.col(c)) != "", canonical_name(F.col(c)))
    rows = gifts.unionByName(contacts).withColumns({"donor_name": tidy("donor_name"), "email": tidy("email")})
    return rows.groupBy("donor_id", "day").agg(
        _reported("landed", "donor_name").alias("donor_name"), _reported("landed", "email").alias("email"),
        F.sum("n").alias("n"), F.sum("money").alias("money"))


def donor_history(donations: DataFrame, crm: DataFrame) -> DataFrame:
    """Versions of each donor's details: valid from a day until the next version's first day.

    A gift reports a name on its own day, a CRM record a name and an email on the day it landed. A
    detail holds until another is reported and is NULL before the first. Versions follow each other
    without a gap from the donor's first day, so every dated gift falls in exactly one; its version
    also has the number and sum of the valid gifts. The windows see one row per donor and day.
    """
    days = Window.partitionBy("donor_id").orderBy("day")
    details = F.struct("donor_name", "email")
    held = daily_reports(donations, crm).withColumns({
        "donor_name": F.last("donor_name", ignorenulls=True).over(days), "email": F.last("email", ignorenulls=True).over(days)})
    versions = (held.withColumn("_changed", F.coalesce(~details.eqNullSafe(F.lag(details).over(days)), F.lit(True)).cast("int"))
                .withColumn("_version", F.sum("_changed").over(days))
                .groupBy("donor_id", "_version")
                .agg(F.min("day").alias("valid_from"), F.min("donor_name").alias("donor_name"), F.min("email").alias("email"),
                     F.sum("n").alias("donation_count"), F.coalesce(F.sum("money").cast("double"), F.lit(0.0)).alias("total_donations")))
    following = F.lead("valid_from").over(Window.partitionBy("donor_id").orderBy("_version"))
    return versions.select("donor_id", "valid_from", following.alias("valid_to"), "donor_name", "email", "donation_count", "total_donations")


def details_on_day(gifts: DataFrame, history: DataFrame) -> DataFrame:
    """Each gift with the name and email that its donor had on its day, as ``name_then`` and ``email_then``.

    The history's versions are laid between the gifts of their donor and month, and the last one
    before a gift holds; a version also opens each later month in which it is still valid. So the gifts of
    a donor with very many are spread by month. Gifts without a donor or date have no details.
    """
    month = lambda day: F.trunc(day, "month")
    last_month = gifts.agg(month(F.max(F.to_date("donation_date")))).scalar()
    ends = F.coalesce(month(F.date_sub("valid_to", 1)), F.greatest(last_month, month(F.col("valid_from"))))
    opened = history.select(
        F.col("donor_id").alias("_donor"), F.explode(F.sequence(month(F.col("valid_from")), ends, F.expr("interval 1 month"))).alias("_month"),
        "valid_from", F.struct(F.col("donor_name").alias("name"), "email").alias("_details"))
    versions = opened.select("_donor", "_month", F.greatest("valid_from", "_month").alias("_day"), F.lit(0).alias("_is_gift"), "_details")
    dated = gifts.select("*", F.col("donor_id").alias("_donor"), month(F.to_date("donation_date")).alias("_month"),
                         F.to_date("donation_date").alias("_day"), F.lit(1).alias("_is_gift"))
    order = Window.partitionBy("_donor", "_month").orderBy("_day", "_is_gift")
    both = dated.unionByName(versions, allowMissingColumns=True).withColumn("_then", F.last("_details", ignorenulls=True).over(order))
    known = F.when(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull(), F.col("_then"))
    return both.filter("_is_gift = 1").select(*gifts.columns, known["name"].alias("name_then"), known["email"].alias("email_then"))


def _tidy(column: str) -> str:
    return f"nullif(lower(trim(regexp_replace(nfc_normalize({column}), '[\\s\\x{{00a0}}]+', ' ', 'g'))), '')"


DONOR_HISTORY_SQL = f"""
WITH seen AS (
  SELECT donor_id, CAST(donation_date AS DATE) AS day, file_landed_at AS landed, {_tidy('donor_name')} AS donor_name,
         CAST(NULL AS VARCHAR) AS email, CASE WHEN {VALID_AMOUNT} THEN amount END AS amount
  FROM donations WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL
  UNION ALL
  SELECT donor_id, CAST(file_landed_at AS DATE), file_landed_at, {_tidy('donor_name')}, {_tidy('email')}, NULL
  FROM crm_data WHERE donor_id IS NOT NULL),
days AS (
  SELECT donor_id, day, first(donor_name ORDER BY landed DESC, donor_name) FILTER (WHERE donor_name IS NOT NULL) AS donor_name,
         first(email ORDER BY landed DESC, email) FILTER (WHERE email IS NOT NULL) AS email,
         count(amount) AS n, sum(CAST(amount AS DECIMAL(18,4))) AS money
  FROM seen GROUP BY donor_id, day),
held AS (
  SELECT donor_id, day, n, money, last_value(donor_name IGNORE NULLS) OVER w AS donor_name, last_value(email IGNORE NULLS) OVER w AS email
  FROM days WINDOW w AS (PARTITION BY donor_id ORDER BY day)),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR donor_name IS DISTINCT FROM lag(donor_name) OVER w
                      OR email IS DISTINCT FROM lag(email) OVER w THEN day END AS opens
  FROM held WINDOW w AS (PARTITION BY donor_id ORDER BY day)),
versions AS (
  SELECT *, last_value(opens IGNORE NULLS) OVER (PARTITION BY donor_id ORDER BY day) AS valid_from FROM marked),
grouped AS (
  SELECT donor_id, valid_from, any_value(donor_name) AS donor_name, any_value(email) AS email, sum(n)::BIGINT AS donation_count,
         coalesce(CAST(sum(money) AS DOUBLE), 0) AS total_donations
  FROM versions GROUP BY donor_id, valid_from)
SELECT donor_id, valid_from, lead(valid_from) OVER (PARTITION BY donor_id ORDER BY valid_from) AS valid_to, donor_name, email,
       donation_count, total_donations
FROM grouped
"""
