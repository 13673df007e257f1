"""Streaming: files arriving in several batches, restarts from checkpoints, stream equals batch."""

from __future__ import annotations

import datetime as dt
import uuid

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from pyspark.sql import functions as F

from almoner.functions.columns import is_valid_amount
from almoner.operators import cleaning, marts
from almoner.plans.landing_jobs import run_landing
from almoner.sources.tables import read_raw
from almoner.streaming import ingest
from almoner.tables import DONATIONS, INBOX_FILES, RAW_TABLES

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _land(spark, sf_dir, stage, table, years):
    """Copy the rows of a table that arrived in the given years into the stage as new files."""
    raw = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    if "file_landed_at" in raw.columns:
        raw = raw.filter(F.year("file_landed_at").isin(list(years)))
    for year in years:
        part = raw.filter(F.year("file_landed_at") == year) if "file_landed_at" in raw.columns else raw
        part.coalesce(1).write.mode("append").parquet(f"{stage}/{table}.parquet")
        if "file_landed_at" not in raw.columns:
            break


def test_stream_trends_equal_batch_across_restart(spark, small, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex[:8])
    stage, gold, ckpt = f"{run}/stage", f"{run}/gold", f"{run}/ckpt"
    _land(spark, small, stage, "donations", [2021, 2022])
    first = ingest.stream_donation_trends(spark, stage, gold, ckpt, max_files_per_trigger=1)
    partial = marts.donation_trends(cleaning.valid_gifts(read_raw(spark, stage, "donations")))
    assert_same_rows(rows_of_spark(first), rows_of_spark(partial))
    _land(spark, small, stage, "donations", [2023, 2024, 2025])
    second = ingest.stream_donation_trends(spark, stage, gold, ckpt, max_files_per_trigger=2)
    whole = marts.donation_trends(cleaning.valid_gifts(read_raw(spark, small, "donations")))
    assert_same_rows(rows_of_spark(second), rows_of_spark(whole), ordered=True)


def test_ingest_restart_writes_each_row_once(spark, small, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex[:8])
    stage, root = f"{run}/stage", f"{run}/lake"
    for spec in RAW_TABLES:
        _land(spark, small, stage, spec.name, [2021, 2022])
    ingest.ingest_all(spark, stage, root, now=NOW)
    for spec in RAW_TABLES:
        if spec.name in ("donations", "transactions", "crm_data", "volunteer_shifts"):
            _land(spark, small, stage, spec.name, [2023, 2024, 2025])
    counts = ingest.ingest_all(spark, stage, root, now=NOW)
    assert_same_rows(rows_of_spark(counts), rows_of_sql(duck(small), ingest.STREAM_INGEST_COUNTS_SQL))
    silver = spark.read.parquet(ingest.silver_path(root, "donations"))
    assert silver.select("ingest_timestamp").distinct().count() == 1


def test_quarantine_counts_match_sql(spark, medium, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex[:8])
    got = ingest.stream_quarantine_counts(spark, medium, f"{run}/out", f"{run}/ckpt")
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck(medium), ingest.DAILY_QUARANTINE_COUNTS_SQL))


def test_continuous_ingest_picks_up_new_files(spark, small, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex[:8])
    stage, root = f"{run}/stage", f"{run}/lake"
    tables = [t for t in RAW_TABLES if t.name in ("donations", "projects")]
    for spec in tables:
        _land(spark, small, stage, spec.name, [2021])
    queries = ingest.ingest_continuously(spark, stage, root, every="1 second", tables=tables)
    try:
        for q in queries:
            q.processAllAvailable()
        _land(spark, small, stage, "donations", [2022, 2023, 2024, 2025])
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    counts = {(r.table_name, r.layer): r.row_count for r in ingest.written_counts(spark, root, tables).collect()}
    raw = read_raw(spark, small, "donations")
    assert counts[("donations", "silver")] + counts[("donations", "errors")] == raw.count()
    assert counts[("projects", "silver")] == read_raw(spark, small, "projects").count()


def _inbox(spark):
    # Made-up inbox files: columns out of order, unreadable values, a replay and a row without its key.
    files = [("donations.csv", "amount,donation_id,project_id,donation_date\n12.5,new-gift,new-project,2024-02-03\n"
                               "\"1,000\",g2,p,2024-02-30\n7,g3,p,soon\n,g4,p,\n"),
             ("donations.again.csv", "donation_id,amount\ng5,1\ng5,1\n"),
             ("volunteer_shifts.csv", "shift_id,date,start_time,end_time\ns1,2024-02-03,22:00:00,01:00:00\n"
                                      "s2,03/02/2024,09:00:00,10:00:00\n"),
             ("beneficiaries.csv", "beneficiary_id,age\nb1,42\n,4x\n"),
             ("transactions.csv", "transaction_id,timestamp\nt1,2024-02-03 10:11:12\n"),
             ("donations.replay.csv", "donation_id,amount\r\ng5,1\r\ng5,1\r\n")]
    rows = [(i, "chapter", i, name, dt.datetime(2024, 3, 1), text) for i, (name, text) in enumerate(files)]
    return spark.createDataFrame(rows, INBOX_FILES.schema)


def test_landed_files_reach_their_typed_tables_once(spark, tmp_path):
    root = str(tmp_path)
    expected = {("donations", "silver"): (4, 1), ("donations", "errors"): (2, 2), ("volunteer_shifts", "silver"): (1, 0),
                ("volunteer_shifts", "errors"): (1, 1), ("beneficiaries", "silver"): (2, 1),
                ("beneficiaries", "errors"): (1, 1), ("transactions", "silver"): (1, 0)}
    for _ in range(2):
        run_landing(spark, _inbox(spark), f"{root}/landing")
        report = ingest.ingest_landed(spark, f"{root}/landing", root, now=NOW).collect()
        assert len(report) == 14
        assert {(r.table_name, r.layer): (r.row_count, r.unreadable_values) for r in report if r.row_count} == expected


def test_landed_gifts_join_the_raw_ones(spark, small, tmp_path):
    root = str(tmp_path)
    before = read_raw(spark, small, "donations").filter(is_valid_amount("amount")).count()
    for _ in range(2):
        run_landing(spark, _inbox(spark), f"{root}/landing")
        ingest.ingest_all(spark, small, root, now=NOW, tables=(DONATIONS,), landing_root=f"{root}/landing")
        gifts = spark.read.parquet(ingest.silver_path(root, "donations"))
        assert gifts.count() == before + 4
        totals = {r.project_id: r.total_donations for r in gifts.groupBy("project_id").agg(
            F.sum("amount").alias("total_donations")).collect()}
        assert totals["new-project"] == 12.5


def test_a_landed_stream_lists_its_own_table_only(spark, tmp_path):
    root = str(tmp_path)
    run_landing(spark, _inbox(spark), f"{root}/landing")
    ingest.ingest_landed(spark, f"{root}/landing", root, now=NOW)
    for table in ("donations", "beneficiaries"):
        seen = [line for log in (tmp_path / "checkpoints" / table / "sources" / "0").glob("[0-9]*")
                for line in log.read_text().splitlines() if "path" in line]
        assert seen and all(f"target={table}/" in line for line in seen)


def test_listing_many_inboxes_takes_few_tasks(spark, tmp_path):
    # Made-up deliveries of one gift each from 60 inboxes.
    files = [(i, f"inbox{i}", 1, "donations.csv", dt.datetime(2024, 3, 1), f"donation_id,amount\ng{i},1\n") for i in range(60)]
    run_landing(spark, spark.createDataFrame(files, INBOX_FILES.schema), str(tmp_path / "landing"))
    gifts = ingest.landed_stream(spark, str(tmp_path / "landing"), "donations")
    query = ingest.stream_append(gifts, str(tmp_path / "gifts"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "gifts")).count() == 60
    jobs = spark.sparkContext.statusTracker()
    tasks = [jobs.getStageInfo(stage).numTasks for job in jobs.getJobIdsForGroup(str(query.runId))
             for stage in jobs.getJobInfo(job).stageIds]
    assert tasks and max(tasks) < 60
