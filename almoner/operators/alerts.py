"""Alerts: failed and missing payments, unusual days of a project, and regular donors who stop giving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.sql import VALID_GIFTS, money


def failed_attempts(transactions: DataFrame, donations: DataFrame) -> DataFrame:
    """Failed payment attempts of each donor; repeated deliveries of an attempt count once.

    An attempt belongs to every donor recorded for its donation, whatever the gift's amount.
    """
    failed = (transactions.filter((F.lower(F.trim("status")) == "failed") & F.col("transaction_date").isNotNull())
              .select("transaction_id", "donation_id", F.col("transaction_date").alias("at")).distinct())
    donors = donations.select("donation_id", "donor_id").dropna().distinct()
    return failed.join(donors, "donation_id").select("donor_id", "donation_id", "at")


def failed_payment_bursts(transactions: DataFrame, donations: DataFrame, gap_minutes: int = 60,
                          min_attempts: int = 3) -> DataFrame:
    """Runs of at least ``min_attempts`` failed attempts of a donor with no gap above ``gap_minutes``.

    Attempts are first split into runs within each calendar day, so that a donor with very many
    (the anonymous one) is spread over tasks; then runs that touch across midnight are joined.
    A donor has few runs a day, as a gap lies between them.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    day = Window.partitionBy("donor_id", "day").orderBy("at")
    attempts = (failed_attempts(transactions, donations).withColumn("day", F.to_date("at"))
                .withColumn("_parted", F.coalesce(F.col("at") > F.lag("at").over(day) + gap, F.lit(False)))
                .withColumn("run", F.sum(F.col("_parted").cast("int")).over(day)))
    in_order = Window.partitionBy("donor_id").orderBy("first")
    runs = (attempts.groupBy("donor_id", "day", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .withColumn("_before", F.lag("last").over(in_order))
            .withColumn("_opens", F.when(F.col("_before").isNull() | (F.col("first") > F.col("_before") + gap), F.col("first")))
            .withColumn("burst_start", F.last("_opens", ignorenulls=True).over(in_order)))
    return (attempts.join(runs.select("donor_id", "day", "run", "burst_start"), ["donor_id", "day", "run"])
            .groupBy("donor_id", "burst_start")
            .agg(F.max("at").alias("burst_end"), F.count(F.lit(1)).alias("failed_attempts"),
                 F.count_distinct("donation_id").alias("donation_count"))
            .filter(F.col("failed_attempts") >= min_attempts))


FAILED_PAYMENT_BURSTS_SQL = """
WITH failed AS (SELECT DISTINCT transaction_id, donation_id, transaction_date AS tried_at FROM transactions
                WHERE lower(trim(status)) = 'failed' AND transaction_date IS NOT NULL),
donors AS (SELECT DISTINCT donation_id, donor_id FROM donations WHERE donation_id IS NOT NULL AND donor_id IS NOT NULL),
attempts AS (SELECT donor_id, donation_id, tried_at,
                    lag(tried_at) OVER (PARTITION BY donor_id ORDER BY tried_at) AS tried_before FROM failed JOIN donors USING (donation_id)),
numbered AS (SELECT *, sum(CASE WHEN tried_at > tried_before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY donor_id ORDER BY tried_at) AS burst FROM attempts)
SELECT donor_id, min(tried_at) AS burst_start, max(tried_at) AS burst_end, count(*)::BIGINT AS failed_attempts,
       count(DISTINCT donation_id)::BIGINT AS donation_count
FROM numbered GROUP BY donor_id, burst HAVING count(*) >= 3
"""


def donation_spikes(daily: DataFrame, window_days: int = 28, factor: float = 3.0) -> DataFrame:
    """Days on which a project received more than its recent mean plus ``factor`` standard deviations.

    ``daily`` has one row per project and day with gifts (total_donations, donation_count). The
    days before count in full, those without gifts as zero. A project is watched once it has
    ``window_days`` of history, and later days never change the verdict on earlier ones.
    """
    project = Window.partitionBy("project_id").orderBy(F.unix_date("day"))
    days = F.lit(float(window_days))
    baseline = F.aggregate("_recent", F.lit(0.0), lambda total, x: total + x) / days
    squares = F.aggregate("_recent", F.lit(0.0), lambda total, x: total + F.pow(x - F.col("baseline"), F.lit(2.0)))
    empty_days = days - F.size("_recent")
    return (daily.withColumn("_recent", F.collect_list("total_donations").over(project.rangeBetween(-window_days, -1)))
            .withColumn("_first", F.min("day").over(project))
            .withColumn("baseline", baseline)
            .withColumn("deviation", F.sqrt((squares + empty_days * F.col("baseline") * F.col("baseline")) / days))
            .filter((F.col("baseline") > 0) & (F.date_diff("day", "_first") >= window_days)
                    & (F.col("total_donations") > F.col("baseline") + F.lit(factor) * F.col("deviation")))
            .select("project_id", "day", "total_donations", "donation_count", "baseline", "deviation"))


DONATION_SPIKE_ALERTS_SQL = f"""
WITH {VALID_GIFTS},
daily AS (SELECT project_id, CAST(file_landed_at AS DATE) AS day, {money()} AS total_donations, count(*)::BIGINT AS donation_count
          FROM valid_gifts GROUP BY ALL),
spans AS (SELECT project_id, min(day) AS first_day FROM daily GROUP BY project_id),
recent AS (SELECT d.project_id, d.day, d.total_donations, d.donation_count, coalesce(p.total_donations, 0.0) AS x
           FROM daily d CROSS JOIN range(1, 29) AS back(n)
           LEFT JOIN daily p ON p.project_id IS NOT DISTINCT FROM d.project_id AND p.day = d.day - CAST(back.n AS INT)),
levels AS (SELECT project_id, day, total_donations, donation_count, avg(x) AS baseline, stddev_pop(x) AS deviation
           FROM recent GROUP BY ALL)
SELECT l.* FROM levels l JOIN spans s ON s.project_id IS NOT DISTINCT FROM l.project_id
WHERE baseline > 0 AND total_donations > baseline + 3 * deviation AND l.day >= s.first_day + 28
"""


def unpaid_gifts(gifts: DataFrame, days: int = 7, now: dt.datetime | None = None) -> DataFrame:
    """Gifts for which no successful payment had landed ``days`` after the gift did, and whether one was attempted.

    ``gifts`` has one summary per gift (see ``streaming.summaries``). With ``now``, only deadlines that
    have passed by then count; without, all do. What lands after a deadline never changes its alert.
    """
    due = gifts.filter(F.col("landed_at").isNotNull()).withColumn("alert_at", F.col("landed_at") + F.make_dt_interval(days=F.lit(days)))
    if now is not None:
        due = due.filter(F.col("alert_at") < F.lit(now).cast("timestamp"))
    in_time = lambda moment: F.coalesce(F.col(moment) <= F.col("alert_at"), F.lit(False))
    return due.filter(~in_time("paid_at")).select("donation_id", "donor_id", "amount", "landed_at", "alert_at", in_time("tried_at").alias("attempted"))


UNPAID_GIFT_ALERTS_SQL = f"""
WITH {VALID_GIFTS},
gifts AS (SELECT * FROM (SELECT donation_id, donor_id, amount, file_landed_at AS landed_at, row_number() OVER (
            PARTITION BY donation_id ORDER BY file_landed_at, amount DESC, donor_id ASC NULLS LAST) AS n
          FROM valid_gifts WHERE donation_id IS NOT NULL) WHERE n = 1)
SELECT donation_id, donor_id, amount, landed_at, landed_at + INTERVAL 7 DAY AS alert_at,
       EXISTS (SELECT 1 FROM transactions t WHERE t.donation_id = g.donation_id AND t.file_landed_at <= landed_at + INTERVAL 7 DAY) AS attempted
FROM gifts g
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.donation_id = g.donation_id AND lower(trim(status)) = 'success'
                  AND t.file_landed_at <= landed_at + INTERVAL 7 DAY)
"""


def lapsed_donors(arrivals: DataFrame, until: dt.date, silent_days: int = 180, least_gifts: int = 10) -> DataFrame:
    """The days, up to ``until``, on which a regular donor's latest known gift was exactly ``silent_days`` old.

    ``arrivals`` has one summary per donor and day of arrival (see ``streaming.summaries``). On a day, the
    gifts that landed on earlier days are known. So what is known after one arrival holds up to and including the
    day of the next, and later arrivals never change an earlier lapse. The windows see one row per donor and day.
    """
    so_far = Window.partitionBy("donor_id").orderBy("day")
    lapse = F.date_add("last_gift", silent_days)
    known = arrivals.select(
        "donor_id", "day", F.lead("day").over(so_far).alias("_next"), F.max("last_gift").over(so_far).alias("last_gift"),
        F.sum("gifts").over(so_far).alias("donation_count"), F.sum("money").over(so_far).cast("double").alias("total_donations"))
    return (known.withColumn("lapsed_on", lapse)
            .filter((F.col("lapsed_on") > F.col("day")) & F.coalesce(F.col("lapsed_on") <= F.col("_next"), F.lit(True))
                    & (F.col("lapsed_on") <= F.lit(until)) & (F.col("donation_count") >= least_gifts))
            .select("donor_id", "lapsed_on", "last_gift", "donation_count", "total_donations"))


LAPSED_DONOR_EVENTS_SQL = f"""
WITH {VALID_GIFTS},
gifts AS (SELECT donor_id, CAST(donation_date AS DATE) AS gift_day, file_landed_at, amount FROM valid_gifts
          WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
days AS (SELECT DISTINCT donor_id, gift_day + 180 AS lapsed_on FROM gifts WHERE gift_day + 180 <= DATE '2025-01-01')
SELECT donor_id, lapsed_on, max(gift_day) AS last_gift, count(*)::BIGINT AS donation_count, {money()} AS total_donations
FROM days JOIN gifts USING (donor_id) WHERE file_landed_at < lapsed_on
GROUP BY donor_id, lapsed_on HAVING max(gift_day) = lapsed_on - 180 AND count(*) >= 10
"""
