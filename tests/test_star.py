"""Star-schema dimensions against their checking SQL; fact laws."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from almoner.operators import star
from almoner.plans import warehouse

CASES = [
    (warehouse.dim_date, star.DIM_DATE_SQL),
    (warehouse.dim_payment_provider, star.DIM_PAYMENT_PROVIDER_SQL),
    (warehouse.dim_region, star.DIM_REGION_SQL),
    (warehouse.dim_project, star.DIM_PROJECT_SQL),
    (warehouse.dim_campaign, star.DIM_CAMPAIGN_SQL),
    (warehouse.dim_volunteer, star.DIM_VOLUNTEER_SQL),
    (warehouse.dim_beneficiary, star.DIM_BENEFICIARY_SQL),
    (warehouse.dim_donor, star.DIM_DONOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dimension_matches_sql(spark, medium, job, sql):
    assert_same_rows(rows_of_spark(job(spark, medium)), rows_of_sql(duck(medium), sql))


def test_fact_has_one_row_per_donation_and_valid_likelihoods(spark, small):
    fact = warehouse.fact_donations(spark, small)
    dedup = warehouse.deduplicate_donations(spark, small).filter(F.col("donation_id").isNotNull())
    assert fact.count() == dedup.count() == fact.select("donation_id").distinct().count()
    bad = fact.filter((F.col("high_value_likelihood") < 0) | (F.col("high_value_likelihood") > 1)).count()
    assert bad == 0
    assert fact.filter(F.col("volunteer_id").isNotNull() | F.col("beneficiary_id").isNotNull()).count() == 0


def test_fact_payment_columns_match_sql(spark, medium):
    sql = """
    WITH g AS (SELECT * FROM donations WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1e14
               AND donation_id IS NOT NULL),
    once AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY
               file_landed_at DESC, donor_id NULLS FIRST, donor_name NULLS FIRST, project_id NULLS FIRST,
               campaign_id NULLS FIRST, amount NULLS FIRST, donation_date NULLS FIRST, currency NULLS FIRST,
               region NULLS FIRST, donation_method NULLS FIRST) AS _rn FROM g) WHERE _rn = 1),
    tx AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY donation_id ORDER BY
             transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST, payment_provider DESC NULLS LAST,
             status DESC NULLS LAST) AS _rn FROM transactions WHERE donation_id IS NOT NULL) WHERE _rn = 1),
    p AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY
            project_name NULLS FIRST, region NULLS FIRST) AS _rn FROM projects WHERE project_id IS NOT NULL) WHERE _rn = 1)
    SELECT once.donation_id, once.donor_id, once.project_id, once.campaign_id, CAST(once.donation_date AS DATE),
           tx.payment_provider, p.region, once.amount, tx.status
    FROM once LEFT JOIN tx ON once.donation_id = tx.donation_id LEFT JOIN p ON once.project_id = p.project_id
    """
    fact = warehouse.fact_donations(spark, medium).drop("volunteer_id", "beneficiary_id", "high_value_likelihood")
    assert_same_rows(rows_of_spark(fact), rows_of_sql(duck(medium), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dimension_matches_sql_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_sql(duck(odd), sql))
