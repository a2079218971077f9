"""Writers read back: capped export parts, headed reports, day partitions, ledgers."""

from __future__ import annotations

import glob
import gzip
import os

from comparison import sf_dir
from pyspark.sql import functions as F

from waybill.plans import failures, history, shipping
from waybill.sources.sheets import read_sheet_csv
from waybill.sources.sinks import write_partitioned, write_chunked
from waybill.sources.tables import Tables, scan_day


def test_chunked_export_caps_parts_and_keeps_null_text(spark, tmp_out):
    # Made-up rows: a real NULL, the text NULL, and enough rows for three parts.
    rows = [(f"T{i:05d}", None if i == 1 else ("NULL" if i == 2 else "delivered")) for i in range(25)]
    df = spark.createDataFrame(rows, "tracking_id STRING, state STRING").coalesce(1)
    summary = write_chunked(df, f"{tmp_out}/export", max_rows=10)
    assert summary.rows == 25
    parts = sorted(glob.glob(f"{tmp_out}/export/part-*.csv.gz"))
    assert len(parts) == 3
    assert write_chunked(df.limit(0), f"{tmp_out}/empty").rows == 0 and not glob.glob(f"{tmp_out}/empty/part-*")
    lines = []
    for part in parts:
        with gzip.open(part, "rt") as fh:
            body = fh.read().splitlines()
        assert body[0] == "tracking_id,state" and 1 < len(body) <= 11
        lines += body[1:]
    assert sorted(lines) == sorted(f"{t},{s if s is not None else 'N/A'}" for t, s in rows)


def test_bulk_state_export_round_trip(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    expected = shipping.bulk_state_export(t.shipments, t.upload_rows)
    shipping.run_bulk_state_export(t.shipments, t.upload_rows, f"{tmp_out}/bulk", max_rows=50)
    back = spark.read.option("header", "true").option("nullValue", "N/A").csv(f"{tmp_out}/bulk")
    assert sorted(back.collect()) == sorted(expected.collect())


def test_report_has_headers_in_order_and_gzip(spark, tmp_out):
    from waybill.plans import backlog

    t = Tables(spark, sf_dir("sf0.01"))
    summary = backlog.run_hub_backlog(t.service_requests, t.request_blobs, t.tracking_events, t.shipments, f"{tmp_out}/backlog")
    parts = glob.glob(f"{tmp_out}/backlog/part-*.csv.gz")
    assert parts and summary.rows > 0
    back = spark.read.option("header", "true").csv(f"{tmp_out}/backlog")
    assert back.columns == backlog.BACKLOG_HEADERS and back.count() == summary.rows


def test_unresolved_failures_alert_on_empty(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    rows, alert = failures.run_unresolved_failures(t.creation_failures, t.created_ids, f"{tmp_out}/u1")
    assert rows > 0 and not alert
    rows, alert = failures.run_unresolved_failures(t.creation_failures, t.created_ids, f"{tmp_out}/u2", client="nobody")
    assert rows == 0 and alert


def test_day_partitions_replace_one_day(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    path = f"{tmp_out}/failures"
    failures.write_failure_days(t.creation_failures, path)
    day = t.creation_failures.agg(F.max("day")).collect()[0][0]
    one_day = scan_day(t.creation_failures, day).limit(1)
    failures.write_failure_days(one_day, path)
    stored = spark.read.parquet(path)
    assert scan_day(stored, day).count() == 1
    assert stored.where(F.col("day") != day).count() == t.creation_failures.where(F.col("day") != day).count()
    assert len(os.listdir(path)) >= 2


def test_clean_events_rerun_never_duplicates(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    clean, quarantine = history.ingest_tracking_events(t.tracking_events)
    for _ in range(2):
        history.write_clean_events(clean, quarantine, f"{tmp_out}/clean")
    stored = spark.read.parquet(f"{tmp_out}/clean/events")
    assert stored.count() == clean.count() == stored.select("id").distinct().count()
    assert spark.read.parquet(f"{tmp_out}/clean/quarantine").count() == t.tracking_events.where("time IS NULL").count()


def test_sheet_csv_reads_positionally(spark, tmp_out):
    path = f"{tmp_out}/sheet.csv"
    # A made-up sheet: a padded ID, a pasted header, a blank line and a quoted comma.
    with open(path, "w") as fh:
        fh.write(' T1 ,SR1,,,\ntracking_id,sr_id,,,\n,,,,\nT2,"SR,2",,,\n')
    rows = read_sheet_csv(spark, path, "state_export").collect()
    assert [r.tracking_id for r in rows] == [" T1 ", "tracking_id", None, "T2"]
    assert rows[3].sr_id == "SR,2"


def test_backlog_reads_shards_as_one_input(spark):
    from waybill.plans import backlog
    from waybill.sources.tables import scan_shards

    t = Tables(spark, sf_dir("sf0.01"))
    shards = {f"s{i}": t.service_requests.where(F.col("shard") == f"s{i}").drop("shard") for i in range(1, 9)}
    union = scan_shards(shards)
    got = backlog.hub_backlog(union, t.request_blobs, t.tracking_events, t.shipments).collect()
    want = backlog.hub_backlog(t.service_requests, t.request_blobs, t.tracking_events, t.shipments).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and got


def test_rollback_run_versions_and_opt_in_delete(spark, tmp_out):
    from waybill.plans import rollback

    t = Tables(spark, sf_dir("sf0.01"))
    out = f"{tmp_out}/rollback"
    rollback.run_rollback(spark, t.service_requests, t.tracking_events, t.request_docs, t.upload_rows, out, run_id="r1")
    plan = rollback.run_rollback(spark, t.service_requests, t.tracking_events, t.request_docs, t.upload_rows, out, run_id="r2", delete_events=True)
    ok = {r.sr_id for r in plan.where("outcome = 'ok'").collect()}
    v1 = spark.read.parquet(f"{out}/service_requests/version=r1")
    v2 = spark.read.parquet(f"{out}/service_requests/version=r2")
    assert v1.count() == v2.count() == t.service_requests.count()
    assert sorted(map(tuple, v1.collect())) == sorted(map(tuple, v2.collect()))
    assert not os.path.exists(f"{out}/tracking_events/version=r1")
    history_v2 = spark.read.parquet(f"{out}/tracking_events/version=r2")
    assert history_v2.where(F.col("shard_key").isin(sorted(ok)) & (F.col("status") == "SentToAssets")).count() == 0
    from waybill.sources.sheets import sheet_keys

    ledger = spark.read.parquet(f"{out}/ledger").where("run_id = 'r2'")
    keys = {r.key for r in sheet_keys(t.upload_rows, "rollback").collect()}
    ledger_keys = [r.key for r in ledger.collect()]
    # Every listed key ends up in the ledger exactly once.
    assert sorted(ledger_keys) == sorted(keys) and ok
    assert spark.read.parquet(f"{out}/outbox").where("run_id = 'r2'").count() == len(ok)


def test_enriched_events_partitioned_by_creation_day(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.001"))
    enriched = history.enriched_tracking_events(t.tracking_events, t.service_requests)
    history.write_enriched_events(enriched, f"{tmp_out}/facts")
    days = sorted(d for d in os.listdir(f"{tmp_out}/facts") if d.startswith("created_day="))
    assert days and len(days) == enriched.select(F.to_date("created_at")).distinct().count()
    assert spark.read.parquet(f"{tmp_out}/facts").count() == enriched.count()


def test_reading_one_day_prunes_partitions(spark, tmp_out):
    t = Tables(spark, sf_dir("sf0.01"))
    failures.write_failure_days(t.creation_failures, f"{tmp_out}/days")
    stored = spark.read.schema(t.creation_failures.schema).parquet(f"{tmp_out}/days")
    one = scan_day(stored, "2024-02-29")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert one.count() == scan_day(t.creation_failures, "2024-02-29").count()


def test_bucketed_history_skips_the_shuffle(spark, tmp_out):
    from waybill.sources.sinks import write_bucketed

    t = Tables(spark, sf_dir("sf0.001"))
    clean, _ = history.ingest_tracking_events(t.tracking_events)
    write_bucketed(clean, "clean_tracking_events", "shard_key", 8, path=f"{tmp_out}/bucketed")
    try:
        stored = spark.table("clean_tracking_events")
        milestones = history.milestone_times_report(stored)
        milestones.collect()
        plan = milestones._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan.split("== Initial Plan ==")[0]
        assert milestones.count() == history.milestone_times_report(t.tracking_events).count()
    finally:
        spark.sql("DROP TABLE IF EXISTS clean_tracking_events")


def test_flat_requests_and_sheet_lines_written_with_side_tables(spark, tmp_out):
    from waybill.plans import sheets

    t = Tables(spark, sf_dir("sf0.01"))
    flat, quarantine = failures.flatten_creation_requests(t.creation_failures)
    failures.write_flat_requests(flat, quarantine, f"{tmp_out}/flat")
    stored = spark.read.parquet(f"{tmp_out}/flat/details")
    assert stored.count() == flat.count() > 0
    assert {d for d in os.listdir(f"{tmp_out}/flat/details") if d.startswith("day=")}
    assert spark.read.parquet(f"{tmp_out}/flat/quarantine").count() == quarantine.count() > 0
    clean, dropped = sheets.load_upload_sheets(t.upload_rows)
    sheets.write_upload_sheets(clean, dropped, f"{tmp_out}/sheets")
    assert spark.read.parquet(f"{tmp_out}/sheets/lines").count() + spark.read.parquet(f"{tmp_out}/sheets/dropped").count() == t.upload_rows.count()


def test_report_quotes_awkward_values(spark, tmp_out):
    from waybill.sources.sinks import write_report

    # Made-up values with a comma, quotes, a line break and non-ASCII text.
    rows = [("T1", 'near gate, "B"'), ("T2", "line one\nline two"), ("T3", "गली, ठाणे"), ("T4", None)]
    df = spark.createDataFrame(rows, "tracking_id STRING, remarks STRING").coalesce(1)
    write_report(df, f"{tmp_out}/quoted")
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(f"{tmp_out}/quoted")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_rerun_drops_days_that_are_gone(spark, tmp_out):
    rows = spark.sql("SELECT 1 AS id, DATE'2024-01-01' AS day UNION ALL SELECT 2, DATE'2024-01-02'")
    write_partitioned(rows, tmp_out, ["day"], whole=True)
    write_partitioned(rows.where("id = 2"), tmp_out, ["day"], whole=True)
    assert [r["id"] for r in spark.read.parquet(tmp_out).collect()] == [2]
    write_partitioned(rows.where("id = 1"), tmp_out, ["day"])
    assert sorted(r["id"] for r in spark.read.parquet(tmp_out).collect()) == [1, 2]
