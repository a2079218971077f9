"""Runs that write: sheets to commands, repairs, retries, statements and shard loads."""

from __future__ import annotations

import csv
import datetime as _dt
import glob
import json

from comparison import sf_dir
from pyspark.sql import functions as F

from waybill.__main__ import main
from waybill.functions.json import is_whole_json_object
from waybill.plans import failures, settlement
from waybill.plans.daily_run import params_for
from waybill.plans.repair_run import run_repairs
from waybill.plans.retries import creation_retries, read_request_lines
from waybill.plans.sheet_run import run_sheet_commands
from waybill.plans.shard_sync import sync_bookings
from waybill.sources.tables import Tables


def test_every_line_leads_to_its_command(spark, tmp_out):
    rows = Tables(spark, sf_dir("sf0.01")).upload_rows
    outcomes = run_sheet_commands(rows, tmp_out, run_id="r1").collect()
    sent = {r["command_id"] for r in spark.read.parquet(f"{tmp_out}/outbox").collect()}
    assert {r["command_id"] for r in outcomes if r["outcome"] == "command"} == sent
    assert {r["command_id"] for r in outcomes if r["outcome"] == "repeat"} <= sent
    # A sheet that is gone leaves nothing behind.
    run_sheet_commands(rows.where("list_name <> 'dispatch'"), tmp_out, run_id="r1")
    assert spark.read.parquet(f"{tmp_out}/outbox").where("kind = 'dispatch_event'").count() == 0
    assert spark.read.parquet(f"{tmp_out}/ledger").where("list_name = 'dispatch'").count() == 0


def test_sheets_from_the_command_line(spark, tmp_out):
    # Lines made up for the test; two orders of one booking are two commands.
    with open(f"{tmp_out}/dispatch.csv", "w") as f:
        f.write(",SR1,M1,,\n,SR1,M2,,\n, SR1 ,M1,,\n,SR2,,,\n")
    with open(f"{tmp_out}/delivered.csv", "w") as f:
        f.write("T1,,,,\n")
    main(["sheets", f"dispatch={tmp_out}/dispatch.csv", f"mark_delivered={tmp_out}/delivered.csv", "--out", f"{tmp_out}/out", "--run-id", "r1"])
    ledger = spark.read.parquet(f"{tmp_out}/out/ledger").orderBy("list_name", "line_no").collect()
    assert [r["outcome"] for r in ledger] == ["command", "command", "repeat", "no_command", "command"]
    assert len({r["command_id"] for r in ledger}) == 4


def test_repair_rerun_replaces_and_manifest_comes_last(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    run = lambda sheets: run_repairs(t.shipments, t.status_history, t.request_docs, sheets, tmp_out, run_id="r1")
    assert min(r["rows"] for r in run(t.upload_rows).collect()) > 0
    rows = {r["job"]: r["rows"] for r in run(t.upload_rows.where("false")).collect()}
    assert len(rows) == 7 and rows.pop("rto_commands") > 0 and set(rows.values()) == {0}
    assert {r["job"] for r in spark.read.parquet(f"{tmp_out}/outbox").select("job").distinct().collect()} == {"rto"}
    assert not glob.glob(f"{tmp_out}/reports/run_id=r1/bulk_state_export/**/part-*", recursive=True)
    # A run that fails half way announces nothing.
    try:
        run_repairs(t.shipments, t.status_history, t.request_docs.drop("body"), t.upload_rows, tmp_out, run_id="r1")
    except Exception:
        pass
    assert spark.read.parquet(f"{tmp_out}/manifest").count() == 0


def test_statements_are_sorted_across_part_files(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.1"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines, summary = settlement.run_client_remittance(t.shipments, t.tracking_docs, f"{tmp_out}/report")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(f"{tmp_out}/report/part-*.csv"))
    read = [row for part in parts for row in list(csv.reader(open(part)))[1:]]
    assert len(parts) > 1 and len(read) == summary.rows == lines.count()
    assert [(r[0], int(r[1])) for r in read] == sorted((r[0], int(r[1])) for r in read)


def test_requests_from_files(spark, tmp_out):
    request = lambda *ids: json.dumps({"client_name": "C2", "services": [{"service_details": [{"shipment": {"tracking_id": i}} for i in ids]}]})
    # Made-up requests; the third line is cut off, the fourth has something after its end.
    lines = [request("T1", "T2"), request("T1"), request("T3")[:-4], request("T4") + "]", "{}"]
    with open(f"{tmp_out}/requests.jsonl", "w") as f:
        f.write("\n".join(lines))
    found, unreadable = read_request_lines(spark, f"{tmp_out}/requests.jsonl")
    assert [r["text"] for r in unreadable.orderBy("id").collect()] == lines[2:4]
    retries = {r["tracking_id"]: r for r in creation_retries(found, spark.createDataFrame([("T9",)], "tracking_id STRING")).collect()}
    assert {k: (r["body"], r["attempts"]) for k, r in retries.items()} == {"T1": (lines[1], 2), "T2": (lines[0], 1)}
    flat, _ = failures.flatten_creation_requests(found)
    assert sorted({r["inner_tracking_id"] for r in flat.collect()}) == ["T1", "T2"]


def test_shards_are_read_from_their_last_load(spark):
    at = lambda day: _dt.datetime(2024, 2, day)
    schema = "sr_id STRING, status STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, shard STRING"
    copy = spark.createDataFrame([("a", "Created", at(1), at(1), "s1"), ("b", "Created", at(1), at(1), "s2")], schema)
    s1 = spark.createDataFrame([("a", None, at(1), at(12), "s1"), ("c", "Created", at(11), at(9), "s1")], schema)
    s2 = spark.createDataFrame([("b", "Created", at(1), at(1), "s2"), ("d", "Done", at(2), at(3), "s2")], schema)
    loads = {"s1": at(10), "s2": at(5)}
    synced = sync_bookings(copy, {"s1": s1, "s2": s2}, loads)
    assert {r["sr_id"]: (r["status"], r["change"]) for r in synced.collect()} == {
        "a": (None, "updated"), "b": ("Created", "unchanged"), "c": ("Created", "inserted"),
    }
    again = sync_bookings(synced.drop("change"), {"s1": s1, "s2": s2}, loads)
    assert {r["change"] for r in again.collect()} == {"unchanged"}
    assert sync_bookings(copy, {"s2": s2}, {}).where("sr_id = 'd' AND change = 'inserted'").count() == 1


def test_dates_follow_the_reference_time():
    p = params_for(_dt.datetime(2024, 3, 1, 12), "r")
    assert (p.billing_start, p.billing_end, p.reconcile_since) == (_dt.datetime(2024, 1, 1), _dt.datetime(2024, 1, 15, 23, 59, 59), _dt.datetime(2024, 1, 1))
    assert params_for(_dt.datetime(2025, 1, 31), "r").billing_start == _dt.datetime(2024, 11, 1)


def test_text_is_one_json_object(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,{"c":null}]}}\n', "{}"]
    bad = ['{"a":1} x', '{"a":1}}', '{"a":1}]', '{"a":1}{"b":2}', '{"a":1},"b":2', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t STRING")
    assert [r["t"] for r in df.where(is_whole_json_object(F.col("t"))).collect()] == good
