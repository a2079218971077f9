"""Streaming jobs over the scan, failure and partner-message feeds.

Spark keeps all state: running aggregates, seen ids and open joins live in its state
store, and progress in the checkpoint.  No watermark drops rows, because files may arrive
in any order and the results must not depend on it; the state grows with the number of
keys and ids instead, on the executors' disks.

Where a result is final only after a delay (hourly windows, 72-hour recovery, sessions),
a run returns what the ingest clock, the greatest ingest time seen, has closed.  Rows
that arrive later still correct it.  With ``drain`` the input is taken to be complete and
the rest is returned too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import prefix_before
from waybill.operators.aggregates import milestone_columns
from waybill.plans.history import EVENT_COLUMNS, scan_sessions
from waybill.plans.push import is_key_event
from waybill.session import ensure_checkpoint_dir, scratch_path
from waybill.streaming.runner import append_available, file_pattern, read_stream, update_available

# --------------------------------------------------------------------------
# Clean event table


def stream_tracking_events(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append each new event id once to ``events``, partitioned by ``event_day``; rows
    without an event time go to ``quarantine``."""
    scans = read_stream(spark, source, "tracking_events", max_files)
    append_available(scans.where("time IS NULL"), f"{out}/quarantine", f"{checkpoint}/quarantine")
    clean = scans.where("time IS NOT NULL").dropDuplicates(["id"]).select(*EVENT_COLUMNS, F.to_date("time").alias("event_day"))
    return append_available(clean, f"{out}/events", f"{checkpoint}/events", ["event_day"])


# --------------------------------------------------------------------------
# Latest status and milestones per key


def stream_latest_status(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    scans = read_stream(spark, source, "tracking_events", max_files)
    latest = scans.groupBy("shard_key").agg(F.max(F.struct("created_at", "id", "status")).alias("m"))
    return update_available(latest.select("shard_key", "m.status", "m.created_at", "m.id"), ["shard_key"], f"{out}/changes", checkpoint)


def stream_milestone_times(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    scans = read_stream(spark, source, "tracking_events", max_files)
    return update_available(scans.groupBy("shard_key").agg(*milestone_columns()), ["shard_key"], f"{out}/changes", checkpoint)


# --------------------------------------------------------------------------
# Hourly hub windows


def hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def hourly_hub_scans(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None, drain: bool = True, max_delay_hours: int = 48
) -> DataFrame:
    """Distinct scans per hub and clock hour of event time.

    A scan counts when it has a time and a location and was ingested at most
    ``max_delay_hours`` after its time.  A window is returned once the ingest clock is
    past its end plus that delay, when no scan can count any more."""
    scans = read_stream(spark, source, "tracking_events", max_files)
    on_time = scans.where(F.col("location").isNotNull() & (F.col("created_at") <= F.col("time") + hours(max_delay_hours)))
    window = F.date_trunc("hour", "time").cast("timestamp_ntz").alias("window_start")
    counts = on_time.dropDuplicates(["id"]).groupBy("location", window).agg(F.count("*").alias("scans"), F.max("created_at").alias("last_ingest"))
    windows = update_available(counts, ["location", "window_start"], f"{out}/changes", checkpoint).withColumn("window_end", F.col("window_start") + hours(1))
    if not drain:
        clock = windows.agg(F.max("last_ingest").alias("clock"))
        windows = windows.join(F.broadcast(clock), F.col("window_end") + hours(max_delay_hours) < F.col("clock"))
    return windows.select("location", "window_start", "window_end", "scans")


# --------------------------------------------------------------------------
# Failure recovery


def stream_failure_recovery(
    spark: SparkSession,
    failures_source: str,
    created_source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    drain: bool = True,
    within_hours: int = 72,
) -> DataFrame:
    """Which creation failures were followed by a creation of the same tracking ID
    within ``within_hours``, and the earliest such creation.

    The two feeds are joined as streams.  A failure is returned when it has recovered,
    or unmatched once its hours have passed on the clock of the failure feed."""
    failures = read_stream(spark, failures_source, "creation_failures", max_files).select("id", "tracking_id", F.col("created_at").alias("failed_at"))
    created = read_stream(spark, created_source, "created_ids", max_files).select(F.col("tracking_id").alias("created_id"), F.col("created_at").alias("recovered_at"))
    deadline = F.col("failed_at") + hours(within_hours)
    in_time = (F.col("tracking_id") == F.col("created_id")) & F.col("recovered_at").between(F.col("failed_at"), deadline)
    failed = append_available(failures, f"{out}/failures", f"{checkpoint}/failures")
    matches = append_available(failures.join(created, in_time).select("id", "recovered_at"), f"{out}/recoveries", f"{checkpoint}/recoveries")
    results = failed.join(matches.groupBy("id").agg(F.min("recovered_at").alias("recovered_at")), "id", "left")
    if not drain:
        clock = failed.agg(F.max("failed_at").alias("clock"))
        results = results.join(F.broadcast(clock), F.col("recovered_at").isNotNull() | (deadline < F.col("clock")))
    return results.select("id", "tracking_id", "failed_at", "recovered_at")


# --------------------------------------------------------------------------
# Scan sessions


def stream_scan_sessions(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    drain: bool = True,
    gap_hours: int = 24,
    lateness_hours: int = 31 * 24,
) -> DataFrame:
    """Activity sessions per booking key, exact however late a scan is.

    The stream only stores the scans; sessions are worked out from all of them, by day
    first, so that a busy key stays spread out.  A session is appended to the ``closed``
    feed once the ingest clock is past its end plus the gap plus ``lateness_hours``, the
    time that scanners get to deliver, or with ``drain`` at once.  The feed is not
    corrected afterwards."""
    scans = read_stream(spark, source, "tracking_events", max_files).where("time IS NOT NULL").select("shard_key", "id", "time", "created_at")
    stored = append_available(scans, f"{out}/scans", f"{checkpoint}/scans")
    sessions = scan_sessions(stored.drop("created_at").distinct(), gap_hours).select("shard_key", "session_start", "session_end", "scans")
    spark.createDataFrame([], sessions.schema).write.mode("ignore").parquet(f"{out}/closed")
    ready = sessions
    if not drain:
        clock = stored.agg(F.max("created_at").alias("clock"))
        ready = sessions.join(F.broadcast(clock), F.col("session_end") + hours(gap_hours + lateness_hours) < F.col("clock")).drop("clock")
    closed = spark.read.schema(sessions.schema).parquet(f"{out}/closed")
    ready.join(closed, ["shard_key", "session_start"], "left_anti").write.mode("append").parquet(f"{out}/closed")
    return sessions


# --------------------------------------------------------------------------
# Partner push audit


PUSH_COLUMNS = ["group_id", "message", "day", "prefix", "is_key_event"]


def push_audit_stream(stream: DataFrame) -> DataFrame:
    return stream.select("group_id", "message", "day", prefix_before(F.col("group_id")).alias("prefix"), is_key_event().alias("is_key_event"))


def stream_push_audit(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append every pushed message, flagged, to a table partitioned by day and
    prefix.  The file sink commits each batch exactly once through its own
    log, so a restart neither repeats nor loses rows."""
    audited = push_audit_stream(read_stream(spark, source, "outbound_messages", max_files))
    return append_available(audited, out, checkpoint, ["day", "prefix"]).select(*PUSH_COLUMNS)


# --------------------------------------------------------------------------
# Jobs over the given tables


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    ensure_checkpoint_dir(spark)
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_tracking_events_job(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _fresh(spark, "stream_tracking_events")
    return stream_tracking_events(spark, file_pattern(root, "tracking_events"), out, cp)


def stream_latest_status_job(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _fresh(spark, "stream_latest_status")
    return stream_latest_status(spark, file_pattern(root, "tracking_events"), out, cp)


def stream_milestone_times_job(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _fresh(spark, "stream_milestone_times")
    return stream_milestone_times(spark, file_pattern(root, "tracking_events"), out, cp)


def hourly_hub_scans_job(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _fresh(spark, "hourly_hub_scans")
    return hourly_hub_scans(spark, file_pattern(root, "tracking_events"), out, cp)


def stream_failure_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _fresh(spark, "stream_failure_recovery")
    return stream_failure_recovery(spark, file_pattern(root, "creation_failures"), file_pattern(root, "created_ids"), out, cp)


def stream_push_audit_job(spark: SparkSession, root: str) -> DataFrame:
    out, cp = _fresh(spark, "stream_push_audit")
    return stream_push_audit(spark, file_pattern(root, "outbound_messages"), out, cp)
