"""CSV and JSON file streams: typed binding by raw layout, bad values to NULL, new files only."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from almoner.sources import files
from almoner.sources.sinks import stream_append


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_stream_binds_and_resumes(spark, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex[:8])
    inbox = f"{run}/bronze/volunteer_shifts"
    # Made-up shifts in the raw layout: a malformed end time and an empty project.
    _write(inbox, "a.csv", "shift_id,volunteer_id,project_id,date,start_time,end_time\r\n"
                           "s1,v1,p1,2024-03-01,22:00:00,02:00:00\r\ns2,v1,,2024-03-02,09:00:00,n/a\r\n")
    out, ckpt = f"{run}/silver", f"{run}/ckpt"
    stream_append(files.stream_csv(spark, inbox, "volunteer_shifts"), out, ckpt).awaitTermination()
    rows = {r.shift_id: r for r in spark.read.parquet(out).collect()}
    assert rows["s1"].shift_date == dt.date(2024, 3, 1) and rows["s1"].end_time == "02:00:00"
    assert rows["s2"].project_id is None and rows["s2"].file_landed_at is not None
    _write(inbox, "b.csv", "shift_id,volunteer_id,project_id,date,start_time,end_time\ns3,v2,p2,bad-date,08:00:00,09:00:00\n")
    stream_append(files.stream_csv(spark, inbox, "volunteer_shifts"), out, ckpt).awaitTermination()
    rows = {r.shift_id: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == ["s1", "s2", "s3"] and rows["s3"].shift_date is None


def test_csv_amounts_and_json_crm(spark, tmp_path):
    run = str(tmp_path / uuid.uuid4().hex[:8])
    # Made-up gifts with unparseable amounts, and a made-up CRM export with a missing field.
    _write(f"{run}/d", "d.csv", "donation_id,donor_id,donor_name,amount,currency,region,donation_method,project_id,"
                                "campaign_id,donation_date\ng1,u1,\"Doe, Jo\",12.5,USD,Town,Card,p1,,2024-01-02\n"
                                "g2,u2,Ann,abc,USD,Town,Card,p1,,2024-01-03\n")
    gifts = {r.donation_id: r for r in files.read_csv(spark, f"{run}/d", "donations").collect()}
    assert gifts["g1"].amount == 12.5 and gifts["g1"].donor_name == "Doe, Jo" and gifts["g2"].amount is None
    _write(f"{run}/c", "c.json", '{"donor_id": "u1", "email": "a@b.org", "last_contact_date": "2024-05-01 10:00:00"}\n'
                                 '{"donor_id": "u2", "donor_name": "Ann"}\n')
    crm = {r.donor_id: r for r in files.read_json(spark, f"{run}/c").collect()}
    assert crm["u1"].last_contact_date.replace(tzinfo=None) == dt.datetime(2024, 5, 1, 10)
    assert crm["u2"].email is None and crm["u2"].donor_name == "Ann"
