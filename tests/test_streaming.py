"""Streaming jobs: final tables equal the batch answer, whatever the batching,
arrival order or restarts."""

from __future__ import annotations

import random
import tempfile

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.plans import history
from waybill.schemas import table_schema
from waybill.streaming import jobs

SCALE = "sf0.01"
ODD = "odd"

LATEST_STATUS_SQL = """
SELECT shard_key, arg_max(status, (created_at, id)) AS status, max(created_at) AS created_at, arg_max(id, (created_at, id)) AS id
FROM tracking_events GROUP BY shard_key
"""

HOURLY_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events
           WHERE time IS NOT NULL AND location IS NOT NULL AND created_at <= time + INTERVAL 48 HOUR)
SELECT location, date_trunc('hour', time) AS window_start, date_trunc('hour', time) + INTERVAL 1 HOUR AS window_end, count(*) AS scans
FROM d GROUP BY 1, 2, 3
"""

RECOVERY_SQL = """
SELECT f.id, f.tracking_id, f.created_at AS failed_at,
  (SELECT min(c.created_at) FROM created_ids c WHERE c.tracking_id = f.tracking_id
     AND c.created_at BETWEEN f.created_at AND f.created_at + INTERVAL 72 HOUR) AS recovered_at
FROM creation_failures f
"""

PUSH_SQL = """
SELECT group_id, message, day, split_part(group_id, '-', 1) AS prefix,
  coalesce(contains(group_id || ',' || message, 'pickup_done') OR contains(group_id || ',' || message, 'pickup_cancelled')
    OR contains(group_id || ',' || message, 'shipment_dispatched') OR contains(group_id || ',' || message, 'shipment_delivered'), false) AS is_key_event
FROM outbound_messages
"""


def test_stream_tracking_events(spark):
    root = sf_dir(SCALE)
    got = jobs.stream_tracking_events_job(spark, root).select(*history.EVENT_COLUMNS, "event_day")
    assert assert_same_rows(got, duck(root), history.INGEST_TRACKING_EVENTS_SQL) > 0


def test_stream_latest_status(spark):
    root = sf_dir(SCALE)
    assert assert_same_rows(jobs.stream_latest_status_job(spark, root), duck(root), LATEST_STATUS_SQL) > 0


def test_stream_milestone_times(spark):
    root = sf_dir(SCALE)
    assert assert_same_rows(jobs.stream_milestone_times_job(spark, root), duck(root), history.MILESTONE_TIMES_SQL) > 0


def test_hourly_hub_scans(spark):
    root = sf_dir(SCALE)
    assert assert_same_rows(jobs.hourly_hub_scans_job(spark, root), duck(root), HOURLY_SQL) > 0


def test_stream_failure_recovery(spark):
    root = sf_dir(SCALE)
    assert assert_same_rows(jobs.stream_failure_recovery_job(spark, root), duck(root), RECOVERY_SQL) > 0


def test_stream_push_audit(spark):
    root = sf_dir(SCALE)
    assert assert_same_rows(jobs.stream_push_audit_job(spark, root), duck(root), PUSH_SQL) > 0


def _split(spark, root: str, table: str, parts: int, seed: int) -> tuple[str, list[str]]:
    """Write ``table`` as shuffled parts and return (folder, part files in a random arrival order)."""
    import glob
    import os

    staging = tempfile.mkdtemp(prefix="waybill-parts-", dir="/tmp")
    df = spark.read.schema(table_schema(table)).parquet(f"{root}/{table}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    random.Random(seed).shuffle(files)
    return staging, files


@pytest.mark.parametrize("seed", [1, 2])
def test_restart_and_order_do_not_change_results(spark, seed):
    import os
    import shutil

    root = sf_dir(SCALE)
    _, files = _split(spark, root, "tracking_events", 6, seed)
    incoming = tempfile.mkdtemp(prefix="waybill-incoming-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="waybill-stream-", dir="/tmp")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, os.path.join(incoming, os.path.basename(f)))
    jobs.stream_latest_status(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1)
    jobs.stream_tracking_events(spark, incoming, f"{work}/clean", f"{work}/cp2", max_files=1)
    for f in files[half:]:
        shutil.copy(f, os.path.join(incoming, os.path.basename(f)))
    latest = jobs.stream_latest_status(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1)
    clean = jobs.stream_tracking_events(spark, incoming, f"{work}/clean", f"{work}/cp2", max_files=2)
    con = duck(root)
    assert assert_same_rows(latest, con, LATEST_STATUS_SQL) > 0
    assert assert_same_rows(clean.select(*history.EVENT_COLUMNS, "event_day"), con, history.INGEST_TRACKING_EVENTS_SQL) > 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_latest_status_job, LATEST_STATUS_SQL),
        (jobs.stream_milestone_times_job, history.MILESTONE_TIMES_SQL),
        (jobs.hourly_hub_scans_job, HOURLY_SQL),
        (jobs.stream_failure_recovery_job, RECOVERY_SQL),
        (jobs.stream_push_audit_job, PUSH_SQL),
    ],
)
def test_streams_over_odd_tables(spark, job, sql):
    root = sf_dir(ODD)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_clean_stream_over_odd_tables(spark):
    root = sf_dir(ODD)
    got = jobs.stream_tracking_events_job(spark, root).select(*history.EVENT_COLUMNS, "event_day")
    assert_same_rows(got, duck(root), history.INGEST_TRACKING_EVENTS_SQL)


def test_stream_scan_sessions_equal_batch_sessions(spark):
    import glob
    import os
    import shutil

    root = sf_dir(SCALE)
    # Files arrive in ingest order, as a feed would deliver them.
    staging = tempfile.mkdtemp(prefix="waybill-parts-", dir="/tmp")
    events = spark.read.schema(table_schema("tracking_events")).parquet(f"{root}/tracking_events.parquet")
    events.repartitionByRange(5, "created_at").sortWithinPartitions("created_at").write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    incoming = tempfile.mkdtemp(prefix="waybill-incoming-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="waybill-stream-", dir="/tmp")

    def land(i: int, f: str) -> None:
        # The file source takes files in modification-time order.
        target = os.path.join(incoming, os.path.basename(f))
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    for i, f in enumerate(files[:2]):
        land(i, f)
    # A stop and restart: the first run does not drain, as more input follows.
    jobs.stream_scan_sessions(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1, drain=False)
    for i, f in enumerate(files[2:], start=2):
        land(i, f)
    sessions = jobs.stream_scan_sessions(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1)
    con = duck(root)
    assert assert_same_rows(sessions, con, history.SCAN_SESSIONS_SQL) > 0
    # Each closed session was emitted once, and as it finally stands.
    closed = spark.read.parquet(f"{work}/out/closed")
    assert sorted(map(tuple, closed.collect())) == sorted(map(tuple, sessions.collect()))


def test_stream_scan_sessions_any_order(spark):
    import os
    import shutil

    root = sf_dir(SCALE)
    _, files = _split(spark, root, "tracking_events", 4, 5)
    incoming = tempfile.mkdtemp(prefix="waybill-incoming-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="waybill-stream-", dir="/tmp")
    for f in files:
        shutil.copy(f, os.path.join(incoming, os.path.basename(f)))
    sessions = jobs.stream_scan_sessions(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1)
    assert assert_same_rows(sessions, duck(root), history.SCAN_SESSIONS_SQL) > 0


def _land_in_order(spark, root: str, table: str, parts: int, order_by: str):
    """Write ``table`` as ``parts`` files in ``order_by`` order; return a
    function that lands file ``i`` in a fresh incoming folder, and the folder."""
    import glob
    import os
    import shutil

    staging = tempfile.mkdtemp(prefix="waybill-parts-", dir="/tmp")
    df = spark.read.schema(table_schema(table)).parquet(f"{root}/{table}.parquet")
    df.repartitionByRange(parts, order_by).write.mode("overwrite").parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    incoming = tempfile.mkdtemp(prefix="waybill-incoming-", dir="/tmp")

    def land(i: int) -> None:
        target = os.path.join(incoming, os.path.basename(files[i]))
        shutil.copy(files[i], target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    return land, incoming, len(files)


def test_push_audit_restart_neither_repeats_nor_loses(spark):
    root = sf_dir(SCALE)
    land, incoming, n = _land_in_order(spark, root, "outbound_messages", 4, "day")
    work = tempfile.mkdtemp(prefix="waybill-stream-", dir="/tmp")
    land(0)
    land(1)
    jobs.stream_push_audit(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1)
    for i in range(2, n):
        land(i)
    got = jobs.stream_push_audit(spark, incoming, f"{work}/out", f"{work}/cp", max_files=1)
    assert assert_same_rows(got, duck(root), PUSH_SQL) > 0


def test_failure_recovery_restart(spark):
    import glob
    import os
    import shutil

    root = sf_dir(SCALE)
    incoming_f = tempfile.mkdtemp(prefix="waybill-incoming-", dir="/tmp")
    incoming_c = tempfile.mkdtemp(prefix="waybill-incoming-", dir="/tmp")
    staged = {}
    for table in ("creation_failures", "created_ids"):
        staging = tempfile.mkdtemp(prefix="waybill-parts-", dir="/tmp")
        spark.read.schema(table_schema(table)).parquet(f"{root}/{table}.parquet").repartitionByRange(3, "created_at").write.mode(
            "overwrite"
        ).parquet(staging)
        staged[table] = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    work = tempfile.mkdtemp(prefix="waybill-stream-", dir="/tmp")
    stamp = 1_700_000_000
    for step in range(3):
        for table, folder in (("creation_failures", incoming_f), ("created_ids", incoming_c)):
            f = staged[table][step]
            target = os.path.join(folder, os.path.basename(f))
            shutil.copy(f, target)
            stamp += 1
            os.utime(target, (stamp, stamp))
        last = step == 2
        got = jobs.stream_failure_recovery(spark, incoming_f, incoming_c, f"{work}/out", f"{work}/cp", max_files=1, drain=last)
    assert assert_same_rows(got, duck(root), RECOVERY_SQL) > 0


@pytest.mark.parametrize("newest_first", [True, False])
def test_hourly_windows_do_not_depend_on_file_order(spark, newest_first):
    root = sf_dir(SCALE)
    land, incoming, n = _land_in_order(spark, root, "tracking_events", 4, "created_at")
    work = tempfile.mkdtemp(prefix="waybill-stream-", dir="/tmp")
    order = list(range(n))[:: -1 if newest_first else 1]
    for i, last in zip(order, [False] * (n - 1) + [True]):
        land(i)
        got = jobs.hourly_hub_scans(spark, incoming, f"{work}/out", f"{work}/cp", drain=last)
    assert assert_same_rows(got, duck(root), HOURLY_SQL) > 0
