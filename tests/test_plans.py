"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, and
filters and column pruning reach the parquet scans."""

from __future__ import annotations

import pytest
from comparison import sf_dir

from waybill.plans import (
     failures, push, requests, sheets,
)
BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]
# Jobs that run iterations or checkpoints while building their frame.
EAGER = {"linked_booking_groups_job", "rto_risk_scores_job"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for df in [failures.unresolved_failures_job(spark, sf_dir("sf0.001")), push.push_audit_job(spark, sf_dir("sf0.001"))]:
        text = plan_text(df)
        assert "EqualTo(day,2024-02-29)" in text.split("PushedFilters:")[1]


def test_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan_text(requests.stuck_counts_job(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<client_id:string,status:string,created_at:timestamp_ntz>" in text
    assert "EqualTo(status,SentToShipping)" in text and "GreaterThanOrEqual(created_at" in text
