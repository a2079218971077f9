"""Scan-history reports compared with reference SQL; sketches checked against exact counts."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.plans import history as h

SCALES = ["sf0.001", "sf0.01"]

EXACT = {
    "ingest_tracking_events": (h.ingest_tracking_events_job, h.INGEST_TRACKING_EVENTS_SQL),
    "event_repeat_report": (h.event_repeat_report_job, h.EVENT_REPEAT_REPORT_SQL),
    "milestone_times": (h.milestone_times_job, h.MILESTONE_TIMES_SQL),
    "latest_scans": (h.latest_scans_job, h.LATEST_SCANS_SQL),
    "last_transitions": (h.last_transitions_job, h.LAST_TRANSITIONS_SQL),
    "status_drift": (h.status_drift_job, h.STATUS_DRIFT_SQL),
    "enriched_tracking_events": (h.enriched_tracking_events_job, h.ENRICHED_TRACKING_EVENTS_SQL),
    "failed_delivery_attempts": (h.failed_delivery_attempts_job, h.FAILED_DELIVERY_ATTEMPTS_SQL),
    "transit_times": (h.transit_times_job, h.TRANSIT_TIMES_SQL),
    "promise_adherence": (h.promise_adherence_job, h.PROMISE_ADHERENCE_SQL),
    "rto_rate_by_client": (h.rto_rate_by_client_job, h.RTO_RATE_BY_CLIENT_SQL),
    "late_event_report": (h.late_event_report_job, h.LATE_EVENT_REPORT_SQL),
    "hub_daily_scans": (h.hub_daily_scans_job, h.HUB_DAILY_SCANS_SQL),
    "top_hubs_by_scans": (h.top_hubs_by_scans_job, h.TOP_HUBS_BY_SCANS_SQL),
    "scan_sessions": (h.scan_sessions_job, h.SCAN_SESSIONS_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXACT))
def test_exact(spark, name, scale):
    job, sql = EXACT[name]
    root = sf_dir(scale)
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_active_bookings(spark, scale):
    root = sf_dir(scale)
    exact = dict(duck(root).sql(
        "SELECT CAST(time AS DATE), count(DISTINCT shard_key) FROM tracking_events WHERE time IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.event_day: r.bookings for r in h.approx_daily_active_bookings_job(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_hub_distinct_bookings(spark, scale):
    root = sf_dir(scale)
    exact = {r[0]: (r[1], r[2]) for r in duck(root).sql(
        "SELECT location, count(DISTINCT id), count(DISTINCT shard_key) FROM tracking_events WHERE location IS NOT NULL GROUP BY 1"
    ).fetchall()}
    got = {r.location: (r.scans, r.bookings) for r in h.approx_hub_distinct_bookings_job(spark, root).collect()}
    assert set(got) == set(exact)
    for loc, (scans, n) in exact.items():
        assert got[loc][0] == scans
        assert abs(got[loc][1] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_transit_quantiles(spark, scale):
    root = sf_dir(scale)
    values: dict[str, list[float]] = {}
    for client, hours in duck(root).sql(h.TRANSIT_TIMES_SQL.replace("SELECT s.sr_id, s.client_id", "SELECT s.client_id")
                                         .replace(", s.sr_type, m.pickup_at, m.delivered_at,", ",")).fetchall():
        values.setdefault(client, []).append(hours)
    got = {r.client_id: r for r in h.approx_transit_quantiles_job(spark, root).collect()}
    assert set(got) == set(values)
    for client, vals in values.items():
        n = len(vals)
        assert got[client].bookings == n
        for q, v in ((0.5, got[client].p50_hours), (0.9, got[client].p90_hours)):
            at_or_below = sum(1 for x in vals if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1
