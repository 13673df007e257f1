"""Gold marts kept up to date batch by batch equal marts built from all rows that have arrived."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import duck
from pyspark.sql import functions as F

from almoner.operators import marts
from almoner.plans.incremental import TOTALS, deal_by_quarter


def until(root: str, end: dt.date):
    """The tables as they were before a day."""
    con = duck(root)
    for table in TOTALS:
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet') "
                    f"WHERE file_landed_at < TIMESTAMP '{end} 00:00:00'")
    return con


def mart_sql(name: str) -> str:
    return getattr(marts, f"{name.upper()}_SQL")


def test_arrivals_are_dealt_out_by_quarter(spark, tmp_path):
    # Made-up rows on both sides of the turn of a quarter and of a year.
    times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-03-31 23:59:59", "2024-04-01 00:00:00", "2024-04-01 00:00:00"]
    table = spark.createDataFrame([(i % 4, t) for i, t in enumerate(times)], "id int, at string").select(
        "id", F.to_timestamp("at").alias("file_landed_at"))
    dealt = deal_by_quarter(table, f"{tmp_path}/arrivals")
    assert {p.name for p in (tmp_path / "arrivals").iterdir() if p.is_dir()} == {
        "quarter=2023-10-01", "quarter=2024-01-01", "quarter=2024-04-01"}
    assert sorted(dealt.drop("quarter").collect()) == sorted(table.collect())
    assert sorted(r.id for r in dealt.filter("quarter = '2024-01-01'").collect()) == [1, 2]
