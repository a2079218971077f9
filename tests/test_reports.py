"""Reports compared with their reference SQL over the generated tables."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.plans import backlog, billing, requests

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_stuck_counts(spark, scale):
    root = sf_dir(scale)
    n = assert_same_rows(requests.stuck_counts_job(spark, root), duck(root), requests.STUCK_COUNTS_SQL)
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
def test_billing_report(spark, scale):
    root = sf_dir(scale)
    n = assert_same_rows(billing.billing_report_job(spark, root), duck(root), billing.BILLING_REPORT_SQL)
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
def test_hub_backlog(spark, scale):
    root = sf_dir(scale)
    n = assert_same_rows(backlog.hub_backlog_job(spark, root), duck(root), backlog.HUB_BACKLOG_SQL)
    # The smallest tables have no booking due on the reference day.
    assert n > 0 or scale == "sf0.001"


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_report(spark, scale):
    root = sf_dir(scale)
    n = assert_same_rows(billing.delivery_report_job(spark, root), duck(root), billing.DELIVERY_REPORT_SQL)
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["status_age_counts", "client_daily_volume"])
def test_request_reports(spark, name, scale):
    root = sf_dir(scale)
    job = getattr(requests, f"{name}_job")
    sql = getattr(requests, f"{name.upper()}_SQL")
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0


def test_billing_report_can_normalize_statuses(spark):
    from waybill.sources.tables import Tables

    t = Tables(spark, sf_dir("sf0.01"))
    raw = {r.tracking_id: (r.shipment_status, r.shipment_type) for r in billing.billing_report(t.service_requests, t.request_blobs, t.tracking_events, t.tracking_docs).collect()}
    norm = {r.tracking_id: r.shipment_status for r in billing.billing_report(t.service_requests, t.request_blobs, t.tracking_events, t.tracking_docs, normalize=True).collect()}
    assert raw.keys() == norm.keys() and raw
    for key, (status, kind) in raw.items():
        if status == "InScanAtHub":
            assert norm[key] == ("return_received" if kind == "REVERSE" else "received")
        elif status == "ShipmentDelivered":
            assert norm[key] == "shipment_delivered"
        elif status is None:
            assert norm[key] == "Created"
