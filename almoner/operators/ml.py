"""Donor models: the high-value classifier and a churn model, trained and scored on Spark ML.

Scoring is ``model.transform`` on executors, never a per-donor request from the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.sources.sinks import staged
from almoner.functions.columns import days_between, is_valid_amount
from almoner.operators.marts import AS_OF

log = logging.getLogger(__name__)

HIGH_VALUE_THRESHOLD = 1000.0
HIGH_VALUE_FEATURES = ("total_donations", "donation_count")
CHURN_FEATURES = ("donation_count", "campaign_count", "days_since_last")

# Published weights of the high-value model, used to score without a trained model at hand.
FIXED_WEIGHTS = {"total_donations": 0.009151, "donation_count": 0.307933}
FIXED_INTERCEPT = -12.290289


def label_high_value(activity: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """``label`` = 1 when the group's valid gifts total strictly more than ``threshold``."""
    return activity.select("donor_id", "donor_name", "total_donations", "donation_count",
                           (F.col("total_donations") > F.lit(threshold)).cast("int").alias("label"))


def logistic_pipeline(features, max_iter: int = 10, reg_param: float = 0.01) -> Pipeline:
    """Feature assembly and a logistic regression (intercept, standardised features, L2)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param, standardization=True, fitIntercept=True, threshold=0.5),
    ])


def _warn_single_class(labelled: DataFrame) -> None:
    lo_hi = labelled.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if lo_hi is not None and lo_hi["lo"] == lo_hi["hi"]:
        log.warning("every training row has label %s; the fitted model cannot separate classes",
                    lo_hi["lo"])


def train_high_value(labelled: DataFrame) -> PipelineModel:
    """Fit the high-value classifier on all labelled donor groups (no hold-out)."""
    _warn_single_class(labelled)
    return logistic_pipeline(HIGH_VALUE_FEATURES).fit(labelled)


def likelihood(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    """Append the model's probability of label 1 as ``out``, dropping the model's work columns."""
    scored = model.transform(df)
    return (scored.withColumn(out, vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def persist_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model (replacing an older copy) and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def predicted_donations(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Named donor groups with their likelihood of being high value."""
    named = features.filter(F.col("donor_id").isNotNull() & F.col("donor_name").isNotNull())
    return likelihood(model, named, "high_value_likelihood").select(
        "donor_id", "donor_name", "high_value_likelihood", "total_donations", "donation_count", "avg_donation")


def score_donors(features: DataFrame, weights: dict | None = None, intercept: float = FIXED_INTERCEPT) -> DataFrame:
    """Every donor group scored with fixed logistic weights, as a plain column expression."""
    weights = weights or FIXED_WEIGHTS
    z = F.lit(intercept)
    for name, w in weights.items():
        z = z + F.lit(w) * F.col(name).cast("double")
    return features.select("donor_id", "donor_name", "total_donations", "donation_count",
                           (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("high_value_likelihood"))


SCORE_DONORS_SQL_BODY = """
SELECT donor_id, donor_name, total_donations, donation_count,
       1.0 / (1.0 + exp(-(-12.290289 + 0.009151 * total_donations + 0.307933 * donation_count))) AS high_value_likelihood
FROM features
"""


def high_value_donors(scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Named donor groups scored above ``cutoff``, most likely first."""
    return (scored.filter(F.col("donor_id").isNotNull() & F.col("donor_name").isNotNull()
                          & (F.col("high_value_likelihood") > F.lit(cutoff)))
            .select("donor_id", "donor_name", "high_value_likelihood", "total_donations", "donation_count")
            .orderBy(F.col("high_value_likelihood").desc(), "donor_id", "donor_name"))


def scoring_payloads(features: DataFrame) -> DataFrame:
    """JSON request bodies ``{"input_data": [total, count]}`` for an external scoring endpoint."""
    body = F.struct(F.array(F.col("total_donations").cast("double"),
                            F.col("donation_count").cast("double")).alias("input_data"))
    return (features.filter(F.col("donor_id").isNotNull() & F.col("donor_name").isNotNull())
            .select("donor_id", "donor_name", F.to_json(body).alias("payload")))


def donor_profile_features(gifts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per donor, over gifts dated up to ``as_of``: frequency, campaigns, recency and home region.

    The region is that of the latest gift (latest date, then greatest donation id). All four
    are aggregates, so the anonymous donor's many gifts are combined map-side.
    """
    cutoff = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp")
    rows = gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull()
                        & (F.col("donation_date") < cutoff) & is_valid_amount("amount"))
    agg = rows.groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("donation_count"),
        F.count_distinct("campaign_id").alias("campaign_count"),
        F.max(F.struct("donation_date", "donation_id", "donor_region")).alias("_latest"))
    return agg.select("donor_id", "donation_count", "campaign_count",
                      days_between(F.col("_latest.donation_date"), as_of).alias("days_since_last"),
                      F.col("_latest.donor_region").alias("donor_region"))


def churn_training_set(gifts: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 365) -> DataFrame:
    """Profiles at ``as_of - horizon`` labelled 1 when the donor gave nothing after that cut up to ``as_of``."""
    cut = as_of - dt.timedelta(days=horizon_days)
    profile = donor_profile_features(gifts, cut)
    later = (gifts.filter(F.col("donor_id").isNotNull() & is_valid_amount("amount")
                          & (F.to_date("donation_date") > F.lit(cut))
                          & (F.to_date("donation_date") <= F.lit(as_of)))
             .select("donor_id").distinct().withColumn("_gave", F.lit(1)))
    return (profile.join(later, "donor_id", "left")
            .withColumn("label", F.when(F.col("_gave").isNull(), 1).otherwise(0)).drop("_gave"))


def predict_churn(gifts: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 365) -> DataFrame:
    """Train on the earlier cut, then score every donor's current profile."""
    train = staged(churn_training_set(gifts, as_of, horizon_days), "churn-training")
    _warn_single_class(train)
    model = logistic_pipeline(CHURN_FEATURES, max_iter=100, reg_param=0.0).fit(train)
    current = donor_profile_features(gifts, as_of)
    return likelihood(model, current, "churn_likelihood").select("donor_id", "churn_likelihood")


def giving_history(gifts: DataFrame) -> DataFrame:
    """Per donor: the latest gift, and the number and mean log amount of all gifts and of the earlier ones.

    Several gifts at the latest time count as latest together; the greatest of them stands for
    them. Logs are summed exactly, so the earlier gifts are all gifts less the latest ones and a
    busy donor needs no second pass.
    """
    known = gifts.filter(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
    moments = known.groupBy("donor_id", "donation_date").agg(
        F.max("amount").alias("amount"), F.count(F.lit(1)).alias("n"),
        F.sum(F.ln("amount").cast("decimal(20,10)")).alias("logs"))
    donors = moments.groupBy("donor_id").agg(
        F.sum("n").alias("n"), F.sum("logs").alias("logs"),
        F.max(F.struct("donation_date", "amount", "n", "logs")).alias("latest"))
    earlier = F.col("n") - F.col("latest.n")
    return donors.select(
        "donor_id", F.col("latest.amount").alias("latest_amount"),
        F.ln("n").alias("all_count"), (F.col("logs") / F.col("n")).cast("double").alias("all_mean"),
        F.when(earlier > 0, F.ln(earlier)).alias("earlier_count"),
        F.when(earlier > 0, F.try_divide(F.col("logs") - F.col("latest.logs"), earlier)).cast("double").alias("earlier_mean"))


def suggested_gift_amounts(gifts: DataFrame) -> DataFrame:
    """The amount to ask each donor for next, learned from how earlier gifts led to the latest one.

    A linear model on log amounts. ``backtest_amount`` is what it gives for the latest gift from
    the earlier ones, NULL for donors with none. Where no donor gave twice there is nothing to
    learn from, and each donor is asked for the usual (geometric mean) amount of their gifts.
    """
    history = staged(giving_history(gifts), "giving-history")
    repeat = history.filter(F.col("earlier_mean").isNotNull()).withColumn("label", F.ln("latest_amount"))
    intercept, per_mean, per_count = 0.0, 1.0, 0.0
    if not repeat.isEmpty():
        features = VectorAssembler(inputCols=["earlier_mean", "earlier_count"], outputCol="features")
        model = LinearRegression().fit(features.transform(repeat))
        intercept, (per_mean, per_count) = model.intercept, model.coefficients.toArray().tolist()

    def predicted(which: str) -> Column:
        return F.exp(F.lit(intercept) + F.lit(per_mean) * F.col(f"{which}_mean") + F.lit(per_count) * F.col(f"{which}_count"))

    return history.select("donor_id", "latest_amount", predicted("earlier").alias("backtest_amount"),
                          predicted("all").alias("suggested_amount"))


def _features_sql() -> str:
    from almoner.operators.marts import DONOR_FEATURES_SQL
    return DONOR_FEATURES_SQL


SCORE_DONORS_SQL = f"WITH features AS ({_features_sql()}) {SCORE_DONORS_SQL_BODY}"

HIGH_VALUE_DONORS_SQL = f"""
WITH scored AS ({SCORE_DONORS_SQL})
SELECT donor_id, donor_name, high_value_likelihood, total_donations, donation_count FROM scored
WHERE donor_id IS NOT NULL AND donor_name IS NOT NULL AND high_value_likelihood > 0.5
ORDER BY high_value_likelihood DESC, donor_id, donor_name
"""

LABEL_HIGH_VALUE_SQL = f"""
WITH f AS ({_features_sql()})
SELECT donor_id, donor_name, total_donations, donation_count, CAST(total_donations > 1000 AS INT) AS label FROM f
"""


def _profile_sql() -> str:
    from almoner.functions.sql import VALID_GIFTS
    return f"""
WITH {VALID_GIFTS},
g AS (SELECT * FROM valid_gifts WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL
      AND donation_date < TIMESTAMP '2025-01-02 00:00:00'),
latest AS (SELECT donor_id, donor_region FROM (SELECT *, row_number() OVER (PARTITION BY donor_id
           ORDER BY donation_date DESC, donation_id DESC NULLS LAST, donor_region DESC NULLS LAST) AS _rn FROM g)
           WHERE _rn = 1)
SELECT g.donor_id, count(*)::BIGINT AS donation_count, count(DISTINCT campaign_id)::BIGINT AS campaign_count,
       CAST(DATE '2025-01-01' - CAST(max(donation_date) AS DATE) AS INT) AS days_since_last,
       any_value(latest.donor_region) AS donor_region
FROM g JOIN latest ON g.donor_id = latest.donor_id GROUP BY g.donor_id
"""


DONOR_PROFILE_FEATURES_SQL = _profile_sql()
