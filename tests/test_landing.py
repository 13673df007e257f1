"""Landing: CSV parsing against Python's csv module, classification against a sequential replay,
fingerprint laws, typed binding, and rerunning the job."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re
import uuid

from pyspark.sql import functions as F

from almoner.operators import landing
from almoner.plans.landing_jobs import read_bronze, run_landing
from almoner.sources.sinks import append_folders
from almoner.sources.tables import read_raw, scan_parquet
from almoner.tables import INBOX_FILES


def _py_rows(content: str):
    text = content[1:] if content.startswith("\ufeff") else content
    lines = [ln for ln in re.split(r"\r?\n", text) if ln.strip(" ") != ""]
    if not lines:
        return []
    parsed = list(csv.reader(io.StringIO("\n".join(lines))))
    header, out = parsed[0], []
    for line_no, fields in enumerate(parsed[1:], start=1):
        for i, v in enumerate(fields):
            out.append((line_no, header[i] if i < len(header) else None, v if v != "" else None))
    return out


def test_parsed_fields_match_python_csv(spark, medium):
    files = landing.discover_files(read_raw(spark, medium, "inbox_files"))
    got = sorted((r.file_id, r.line_no, r.column_name or "", r.value or "")
                 for r in landing.land_rows(files).collect())
    expected = sorted((r.file_id, ln, c or "", v or "")
                      for r in files.select("file_id", "content").collect() for ln, c, v in _py_rows(r.content))
    assert got == expected


def _norm_md5(content: str) -> str:
    text = content.replace("\r\n", "\n").strip(" \t\n\r\x0b\f")
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_fingerprint_and_classification_match_a_sequential_replay(spark, medium):
    inbox = read_raw(spark, medium, "inbox_files")
    fp = landing.fingerprint_files(landing.discover_files(inbox))
    got = {r.file_id: (r.md5, r.change) for r in landing.classify_changes(fp).collect()}
    rows = sorted(fp.select("file_id", "inbox", "run_no", "file_name", "target", "content").collect(),
                  key=lambda r: (r.run_no, r.file_name, r.file_id))
    landed: dict[tuple, set] = {}
    expected = {}
    for r in rows:
        md5 = _norm_md5(r.content)
        seen = landed.get((r.inbox, r.target))
        if seen is None:
            change = "new"
        elif md5 in seen:
            change = "identical"
        else:
            change = "changed"
        if change != "identical":
            landed.setdefault((r.inbox, r.target), set()).add(md5)
        expected[r.file_id] = (md5, change)
    assert got == expected


def test_fingerprint_laws(spark):
    # Made-up file texts: the same rows with CRLF, LF and outer white space; an empty file.
    t0 = dt.datetime(2024, 1, 1)
    texts = ["a,b\r\n1,2\r\n", "a,b\n1,2\n", "  a,b\n1,2\n\n\t", "", "a,b\n1, 2\n"]
    df = spark.createDataFrame([(i, "in", 1, f"t{i}.csv", t0, t) for i, t in enumerate(texts)], INBOX_FILES.schema)
    md5 = {r.file_id: r.md5 for r in landing.fingerprint_files(df).collect()}
    assert md5[0] == md5[1] == md5[2] != md5[4]
    assert md5[3] == hashlib.md5(b"").hexdigest()


def test_discovery_rules(spark):
    t0 = dt.datetime(2024, 1, 1)
    names = ["donations.csv", "donations.2024-q4.csv", "projects.CSV", "campaigns.csv.bak", "archive/donations.csv",
             "readme.txt"]
    df = spark.createDataFrame([(i, "in", 1, n, t0, "") for i, n in enumerate(names)], INBOX_FILES.schema)
    got = {r.file_name: r.target for r in landing.discover_files(df).collect()}
    assert got == {"donations.csv": "donations", "donations.2024-q4.csv": "donations"}


def test_conform_binds_by_header_name(spark):
    # Made-up landed file: columns in another order, a missing column, bad amounts and dates.
    content = ("\ufeffamount,donor_id,donation_id,region,donation_date,extra\r\n"
               "12.50,u1,d1,Town,2024-02-03,x\r\n"
               "abc,u2,d2,,2024-02-30,x\r\n"
               "\"1,000.00\",u3,d3,Town,2024-02-03 10:11:12,x\r\n"
               " -3 ,u4,d4,Town,03/02/2024,x\r\n\r\n")
    df = spark.createDataFrame([(1, "in", 1, "donations.csv", dt.datetime(2024, 1, 1), content)], INBOX_FILES.schema)
    out = {r.donation_id: r for r in landing.conform_landed_donations(landing.discover_files(df)).collect()}
    assert set(out) == {"d1", "d2", "d3", "d4"}
    assert out["d1"].amount == 12.5 and out["d1"].donor_region == "Town" and out["d1"].donor_name is None
    assert out["d1"].donation_date.replace(tzinfo=None) == dt.datetime(2024, 2, 3)
    assert out["d2"].amount is None and out["d2"].donation_date is None and out["d2"].donor_region is None
    assert out["d3"].amount is None and out["d3"].donation_date.replace(tzinfo=None) == dt.datetime(2024, 2, 3, 10, 11, 12)
    assert out["d4"].amount == -3.0 and out["d4"].donation_date is None
    assert [out[k].line_no for k in ("d1", "d2", "d3", "d4")] == [1, 2, 3, 4]


def test_landing_job_is_idempotent_and_backs_up(spark, small, tmp_path):
    inbox = read_raw(spark, small, "inbox_files")
    root = str(tmp_path / f"landing-{uuid.uuid4().hex[:8]}")
    first = run_landing(spark, inbox, root)
    summary = {(r.inbox, r.target): r for r in first.summary.collect()}
    assert all(r.files_offered == r.files_landed + r.files_skipped for r in summary.values())
    bronze_rows = landing.line_fields(read_bronze(spark, root)).count()
    landed = first.classified.filter(F.col("change") != "identical").join(inbox.select("file_id", "content"), "file_id")
    assert bronze_rows == landing.land_rows(landed).count()
    plan = {r.file_id: r.rows_backed_up for r in first.backups.collect()}
    before = F.struct("run_no", "file_name", F.col("file_id").alias("file_id"))
    changed = first.classified.join(first.backups.select("file_id", "backup_stamp"), "file_id").select(
        F.col("file_id").alias("changed"), "inbox", "target", "backup_stamp", before.alias("before"))
    backups = scan_parquet(spark, f"{root}/backups").withColumn("backup_stamp", F.col("backup_stamp").cast("string"))
    copied = {r.changed: r.n for r in backups.join(changed, ["inbox", "target", "backup_stamp"])
              .filter("position < before").groupBy("changed")
              .agg(F.count_distinct("file_id", "line_no").alias("n")).collect()}
    assert backups.count() == backups.distinct().count()
    assert {k: v for k, v in plan.items() if v > 0} == copied
    log_rows = first.log.count()
    second = run_landing(spark, inbox, root)
    assert {(r.inbox, r.target): r for r in second.summary.collect()} == summary
    assert landing.line_fields(read_bronze(spark, root)).count() == bronze_rows
    assert scan_parquet(spark, f"{root}/landing_log").count() == log_rows
    logged = first.log.groupBy("inbox", "target", "md5").count().filter(F.col("count") > 1).count()
    assert logged == 0


def test_an_earlier_run_can_be_offered_again(spark, small, tmp_path):
    inbox = read_raw(spark, small, "inbox_files")
    root = str(tmp_path / "landing")
    offer = lambda runs: sorted(run_landing(spark, inbox.filter(F.col("run_no").isin(runs)), root).summary.collect())
    first, second = offer([1, 2]), offer([3, 4, 5])
    bronze, logged = read_bronze(spark, root).count(), scan_parquet(spark, f"{root}/landing_log").count()
    assert any(r.backups for r in second) and any(r.files_skipped for r in second)
    assert offer([1, 2]) == first and offer([3, 4, 5]) == second
    assert (read_bronze(spark, root).count(), scan_parquet(spark, f"{root}/landing_log").count()) == (bronze, logged)


def test_inbox_names_stay_text(spark, tmp_path):
    # Made-up inbox whose name looks like a number.
    row = (1, "007", 1, "donations.csv", dt.datetime(2024, 1, 1), "donation_id\r\nd1\r\n")
    root = str(tmp_path / "landing")
    run_landing(spark, spark.createDataFrame([row], INBOX_FILES.schema), root)
    assert [r.inbox for r in read_bronze(spark, root).collect()] == ["007"]


def test_a_backup_folder_holds_one_file_for_all_targets(spark, tmp_path):
    # Made-up deliveries: two inboxes each send three tables in three runs, every time with another line.
    files = []
    for inbox in ("north", "south"):
        for run in (1, 2, 3):
            for target in ("donations", "projects", "volunteers"):
                sent = dt.datetime(2024, run, 1 if inbox == "north" else 2)
                files.append((len(files), inbox, run, f"{target}.csv", sent, f"id,note\n{inbox}{run},\"a, b\"\n"))
    root = tmp_path / "landing"
    run_landing(spark, spark.createDataFrame(files, INBOX_FILES.schema), str(root))
    folders = {p.name: len(list(p.glob("*.parquet"))) for p in (root / "backups").iterdir() if p.is_dir()}
    assert folders == {f"backup_stamp=2024{run:02}{day:02}000000": 1 for run in (2, 3) for day in (1, 2)}
    copies = scan_parquet(spark, f"{root}/backups").withColumn("stamp", F.col("backup_stamp").cast("string").substr(5, 4))
    held = {(r.inbox, r.target, r.stamp): sorted(r.ids) for r in copies.groupBy("inbox", "target", "stamp").agg(
        F.collect_list(F.col("fields")[0]).alias("ids")).collect()}
    assert held == {(inbox, target, f"{run:02}{day:02}"): [f"{inbox}{n}" for n in range(1, run)] for run in (2, 3)
                    for inbox, day in (("north", 1), ("south", 2)) for target in ("donations", "projects", "volunteers")}


def test_a_small_folder_costs_one_file_and_any_name_reads_back(spark, tmp_path):
    # Made-up names with characters that a folder name cannot hold as they are.
    names = [("a/b", "x=1"), ("50%41", "caf\u00e9"), ("[q]*?", "a b"), ("007", "\\\"'#:{^"), ("north", None)]
    rows = spark.createDataFrame([(i, [str(i), None], *n) for i, n in enumerate(names)],
                                 "id long, fields array<string>, inbox string, target string")
    for times in (1, 2):
        append_folders(rows.coalesce(1), str(tmp_path / "rows"), ["inbox", "target"])
        back = scan_parquet(spark, str(tmp_path / "rows"), rows.schema)
        assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect() * times))
        folders = [p for p in (tmp_path / "rows").glob("*/*")]
        assert [len(list(p.iterdir())) for p in folders] == [times] * len(names)


def test_landing_without_files_leaves_an_empty_table(spark, tmp_path):
    run_landing(spark, spark.createDataFrame([], INBOX_FILES.schema), str(tmp_path))
    assert read_bronze(spark, str(tmp_path)).count() == 0


def test_a_backup_folder_costs_one_file(spark, tmp_path):
    # Made-up deliveries: an inbox sends a table twice.
    files = [(n, "north", n, "donations.csv", dt.datetime(2024, n, 1), f"donation_id\nd{n}\n") for n in (1, 2)]
    run_landing(spark, spark.createDataFrame(files, INBOX_FILES.schema), str(tmp_path))
    stored = [p for p in (tmp_path / "backups").rglob("*") if p.is_file()]
    assert [p.parent.name for p in stored] == ["backup_stamp=20240201000000"]
