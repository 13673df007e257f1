"""Star-schema jobs: each dimension and the fact over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almoner.operators import cleaning, star
from almoner.plans.models import trained_predictions
from almoner.sources.sinks import staged
from almoner.sources.tables import RawTables


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date(cleaning.valid_gifts(RawTables(spark, root).donations))


def dim_payment_provider(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_payment_provider(RawTables(spark, root).transactions)


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_region(RawTables(spark, root).projects)


def dim_donor(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return star.dim_donor(cleaning.valid_gifts(t.donations), t.crm_data)


def dim_project(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_project(RawTables(spark, root).projects)


def dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return star.dim_campaign(t.campaigns, cleaning.valid_gifts(t.donations))


def dim_volunteer(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return star.dim_volunteer(t.volunteers, cleaning.worked_shifts(t.volunteer_shifts))


def dim_beneficiary(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_beneficiary(RawTables(spark, root).beneficiaries)


def fact_donations(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    gifts = cleaning.valid_gifts(t.donations)
    return star.fact_donations(gifts, t.transactions, t.projects, staged(trained_predictions(spark, gifts), "predictions"))


def deduplicate_donations(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.deduplicate_donations(cleaning.valid_gifts(RawTables(spark, root).donations))
