"""Input order and partition count never change a result."""

from __future__ import annotations

import pytest
from comparison import normalized_rows, sf_dir
from pyspark.sql import functions as F

from waybill.plans import history
from waybill.sources.tables import Tables

JOBS = {
    "milestone_times": lambda ev, sr: history.milestone_times_report(ev),
    "last_transitions": lambda ev, sr: history.last_transitions(ev),
    "latest_scans": lambda ev, sr: history.latest_scans(sr, ev),
    "scan_sessions": lambda ev, sr: history.scan_sessions(ev),
    "enriched_tracking_events": lambda ev, sr: history.enriched_tracking_events(ev, sr),
    "late_event_report": lambda ev, sr: history.late_event_report(ev),
    "hub_daily_scans": lambda ev, sr: history.hub_daily_scans(ev),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("partitions", [1, 13])
def test_order_and_partitioning_do_not_matter(spark, name, partitions):
    t = Tables(spark, sf_dir("sf0.001"))
    events, requests = t.tracking_events, t.service_requests
    shuffled = events.withColumn("__r", F.rand(partitions)).repartition(partitions, "__r").sortWithinPartitions("__r").drop("__r")
    assert normalized_rows(JOBS[name](shuffled, requests).collect()) == normalized_rows(JOBS[name](events, requests).collect())
