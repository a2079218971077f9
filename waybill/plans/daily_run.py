"""The day's report run: one entry point, a reference time and a run ID.

Every report takes its dates from ``as_of`` (the day before it for the
daily failure and push reports); nothing reads the clock.  Each report is
written under ``<out>/run_id=<run_id>/<report>`` with overwrite, so a rerun
of the same run replaces its own outputs, and the manifest of row counts is
written beside them.  Row counts are observed while each report is written,
so no report is computed twice.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, RunParams
from waybill.plans import backlog, billing, failures, push, requests, shipping
from waybill.session import scratch_path
from waybill.sources.sinks import raise_alert, write_report
from waybill.sources.tables import Tables

ALERTING = {"unresolved_failures", "rto_candidates"}


def params_for(as_of: _dt.datetime, run_id: str) -> RunParams:
    """Run parameters for a reference time.

    Daily reports look at the day before.  Bookings are billed once they have had time to
    arrive: the first half of the month two months earlier, whose start is also how far
    back shipments are reconciled."""
    yesterday = as_of.date() - _dt.timedelta(days=1)
    months = as_of.year * 12 + as_of.month - 1 - 2
    start = _dt.datetime(months // 12, months % 12 + 1, 1)
    return dataclasses.replace(
        DEFAULT_RUN, as_of=as_of, run_id=run_id, failure_day=yesterday, push_day=yesterday,
        billing_start=start, billing_end=start + _dt.timedelta(days=15, seconds=-1), reconcile_since=start,
    )


def daily_reports(t: Tables, p: RunParams) -> dict[str, tuple[DataFrame, list[str] | None, bool]]:
    """Report name -> (frame, display headers, gzip)."""
    return {
        "billing_report": (
            billing.billing_report(t.service_requests, t.request_blobs, t.tracking_events, t.tracking_docs, p.billing_start, p.billing_end),
            billing.BILLING_HEADERS,
            False,
        ),
        "hub_backlog": (
            backlog.hub_backlog(t.service_requests, t.request_blobs, t.tracking_events, t.shipments, p.as_of, p.backlog_client),
            backlog.BACKLOG_HEADERS,
            True,
        ),
        "unresolved_failures": (
            failures.unresolved_failures(t.creation_failures, t.created_ids, p.failure_day, p.failure_client),
            failures.UNRESOLVED_HEADERS,
            False,
        ),
        "rto_candidates": (shipping.rto_candidates(t.shipments, t.status_history, p.as_of), None, False),
        "stuck_counts": (requests.stuck_counts(t.service_requests, p.as_of, p.stuck_status), None, False),
        "route_reconcile": (shipping.route_reconcile(t.shipments, t.route_events, p.reconcile_vendors, p.reconcile_since), None, False),
        "push_audit": (push.push_audit(t.outbound_messages, p.push_day, p.push_prefix), None, False),
    }


def daily_report_run(spark: SparkSession, root: str, out: str, as_of: _dt.datetime = DEFAULT_RUN.as_of, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """Run, write and count the day's reports; returns the manifest."""
    t = Tables(spark, root)
    p = params_for(as_of, run_id)
    run_dir = f"{out.rstrip('/')}/run_id={run_id}"
    manifest = []
    for name, (frame, headers, gzip) in daily_reports(t, p).items():
        summary = write_report(frame, f"{run_dir}/{name}", headers, gzip=gzip)
        alert = raise_alert(name, summary.rows) if name in ALERTING else False
        manifest.append((name, summary.rows, summary.rows == 0, alert))
    table = spark.createDataFrame(manifest, "report STRING, rows BIGINT, is_empty BOOLEAN, alert BOOLEAN")
    table.write.mode("overwrite").parquet(f"{run_dir}/_manifest")
    return spark.read.parquet(f"{run_dir}/_manifest").select("report", "rows", "is_empty", "alert")


def daily_report_run_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_report_run(spark, root, scratch_path(spark, "daily_report_run"))


def manifest_expectation(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_RUN.as_of) -> DataFrame:
    """The manifest computed by counting each report directly (no writes)."""
    t = Tables(spark, root)
    rows = [(name, frame.count()) for name, (frame, _, _) in daily_reports(t, params_for(as_of, DEFAULT_RUN.run_id)).items()]
    df = spark.createDataFrame(rows, "report STRING, rows BIGINT")
    return df.select(
        "report", "rows", (F.col("rows") == 0).alias("is_empty"), ((F.col("rows") == 0) & F.col("report").isin(sorted(ALERTING))).alias("alert")
    )
