"""Keeping gold marts up to date from newly arrived files, without reading history again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.operators import totals
from almoner.plans.runs import run_all
from almoner.session import new_run_dir
from almoner.sources.sinks import parquet_append, parquet_overwrite
from almoner.sources.tables import RawTables, read_if_exists, scan_parquet

TOTALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "donations": totals.gift_totals, "volunteer_shifts": totals.shift_totals, "transactions": totals.payment_totals}
# What the report adds up in each mart.
MART_TOTALS = {"volunteer_hours_per_project": "total_hours", "volunteer_engagement": "total_hours",
               "transaction_success_rate": "total_transactions"}


class IncrementalGold:
    """Eight gold marts under one folder, brought up to date batch by batch.

    ``totals/<n>/`` has the totals after the n-th batch, ``marts/`` the current marts, and ``batches`` the
    batches applied, with the rows and the total of each mart after them. A batch is entered there
    last. So one that broke off is applied again from the totals before it, and one that
    was entered is recognised and adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def report(self) -> DataFrame | None:
        """``batch, number, table_name, row_count, total`` of every batch applied, or None before the first."""
        return read_if_exists(self.spark, f"{self.root}/batches")

    def apply(self, batch: str, arrived: dict[str, DataFrame], projects: DataFrame, campaigns: DataFrame, volunteers: DataFrame) -> bool:
        """Add a batch of donations, volunteer_shifts and transactions; False if it was applied before."""
        applied = self.report()
        known = {} if applied is None else {r.batch: r.number for r in applied.select("batch", "number").distinct().collect()}
        if batch in known:
            return False
        number = max(known.values(), default=0) + 1
        folder, before = f"{self.root}/totals/{number}", f"{self.root}/totals/{number - 1}"

        def add(name: str) -> None:
            new = TOTALS[name](arrived[name])
            if known:
                new = totals.merge_totals(scan_parquet(self.spark, f"{before}/{name}", new.schema), new)
            parquet_overwrite(new, f"{folder}/{name}")

        run_all({name: (lambda name=name: add(name)) for name in TOTALS})
        current = [scan_parquet(self.spark, f"{folder}/{name}") for name in TOTALS]
        marts = totals.marts_from_totals(*current, projects, campaigns, volunteers)
        run_all({name: (lambda df=df, name=name: parquet_overwrite(df, f"{self.root}/marts/{name}")) for name, df in marts.items()}, parallel=8)
        parquet_append(self._measure(batch, number, marts), f"{self.root}/batches")
        return True

    def _measure(self, batch: str, number: int, marts: dict[str, DataFrame]) -> DataFrame:
        rows = None
        for name, mart in marts.items():
            total = F.coalesce(F.sum(MART_TOTALS.get(name, "total_donations")).cast("double"), F.lit(0.0))
            part = scan_parquet(self.spark, f"{self.root}/marts/{name}", mart.schema).agg(F.count(F.lit(1)).alias("row_count"), total.alias("total"))
            part = part.select(F.lit(batch).alias("batch"), F.lit(number).alias("number"), F.lit(name).alias("table_name"), "row_count", "total")
            rows = part if rows is None else rows.unionByName(part)
        return rows.coalesce(1)


def quarters_of_arrival(tables: dict[str, DataFrame]) -> list[dt.date]:
    """First days of the UTC calendar quarters in which any row of the tables arrived, oldest first."""
    quarter = F.trunc("file_landed_at", "quarter").alias("quarter")
    found = None
    for table in tables.values():
        own = table.select(quarter).distinct()
        found = own if found is None else found.union(own)
    return sorted({r.quarter for r in found.collect()})


def deal_by_quarter(table: DataFrame, path: str) -> DataFrame:
    """The table's rows in one folder per UTC calendar quarter of arrival, read once to be dealt out."""
    dealt = table.withColumn("quarter", F.trunc("file_landed_at", "quarter").cast("string"))
    parquet_append(dealt, path, ["quarter"])
    return scan_parquet(table.sparkSession, path, dealt.schema)


def incremental_gold(spark: SparkSession, root: str) -> DataFrame:
    """Apply the arrivals of each quarter in turn, and report the marts after every quarter."""
    raw = RawTables(spark, root)
    arriving = {name: getattr(raw, name) for name in TOTALS}
    run = new_run_dir(spark, "incremental-gold")
    gold = IncrementalGold(spark, run)
    dealt = {name: deal_by_quarter(t, f"{run}/arrivals/{name}") for name, t in arriving.items()}
    for start in quarters_of_arrival(arriving):
        batch = {name: t.filter(F.col("quarter") == start.isoformat()).drop("quarter") for name, t in dealt.items()}
        gold.apply(start.isoformat(), batch, raw.projects, raw.campaigns, raw.volunteers)
    report = gold.report()
    if report is None:
        return spark.createDataFrame([], "quarter date, table_name string, row_count bigint, total double")
    return report.select(F.to_date("batch").alias("quarter"), "table_name", "row_count", "total")
