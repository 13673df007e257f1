"""Anonymising inactive donors: the report against SQL, and what the written tables still tell."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

from almoner.operators import privacy
from almoner.plans.privacy_jobs import anonymise_inactive_donors, write_anonymised

REPORT_SQL = """
WITH seen AS (SELECT donor_id, CAST(donation_date AS DATE) AS day FROM donations
              UNION ALL SELECT donor_id, CAST(last_contact_date AS DATE) FROM crm_data),
inactive AS (SELECT donor_id FROM seen WHERE donor_id IS NOT NULL GROUP BY donor_id HAVING max(day) < DATE '2025-01-01' - 730),
stored AS (SELECT CASE WHEN amount > 0 AND amount < 1e14 AND NOT isnan(amount) THEN 'donations' ELSE 'donations_errors' END AS table_name, donor_id
           FROM donations UNION ALL SELECT 'crm_data', donor_id FROM crm_data)
SELECT table_name, count(*)::BIGINT, count(*) FILTER (WHERE donor_id IN (FROM inactive))::BIGINT, count(DISTINCT donor_id)::BIGINT
FROM stored GROUP BY table_name
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, small, scale):
    root = small.replace("sf0.001", scale)
    assert_same_rows(rows_of_spark(anonymise_inactive_donors(spark, root)), rows_of_sql(duck(root), REPORT_SQL))


def test_written_rows_keep_all_but_the_identity(spark, tmp_path):
    # Made-up donors: "old" gave long ago, "kept" had a contact since, "undated" has no date.
    gifts = spark.createDataFrame(
        [("old", "Ann", 5.0, dt.datetime(2020, 1, 1)), ("old", "Anne", 6.0, None), ("kept", "Bo", 7.0, dt.datetime(2020, 1, 1)),
         ("undated", "Cy", 8.0, None), (None, "Di", 9.0, dt.datetime(2020, 1, 1))], "donor_id string, donor_name string, amount double, donation_date timestamp")
    crm = spark.createDataFrame([("old", "Ann", "ann@example.org", None), ("kept", "Bo", "bo@example.org", dt.datetime(2024, 1, 1))],
                                "donor_id string, donor_name string, email string, last_contact_date timestamp")
    inactive = privacy.inactive_donors(gifts, crm, dt.date(2025, 1, 1))
    assert [r.donor_id for r in inactive.collect()] == ["old"]
    write_anonymised(spark, {"gifts": gifts, "crm": crm}, inactive, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/gifts").collect()
    ids = {r.amount: r.donor_id for r in written}
    assert ids[5.0] == ids[6.0] != "old" and (ids[7.0], ids[8.0], ids[9.0]) == ("kept", "undated", None)
    assert {r.amount: r.donor_name for r in written} == {5.0: None, 6.0: None, 7.0: "Bo", 8.0: "Cy", 9.0: "Di"}
    contact = spark.read.parquet(f"{tmp_path}/crm").filter("email is null").first()
    assert contact.donor_id == ids[5.0] and contact.donor_name is None
