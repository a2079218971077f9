"""Loss claims, refund checks and hub stock compared with reference SQL."""

from __future__ import annotations

import datetime as _dt

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.plans import claims, stock

REPORTS = {
    "loss_claims": (claims.loss_claims_job, claims.LOSS_CLAIMS_SQL),
    "refund_checks": (claims.refund_checks_job, claims.REFUND_CHECKS_SQL),
    "hub_daily_stock": (stock.hub_daily_stock_job, stock.HUB_DAILY_STOCK_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports(spark, name, scale):
    job, sql = REPORTS[name]
    root = sf_dir(scale)
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0 or scale == "odd"


def test_return_takes_the_latest_earlier_order(spark):
    """A reference with several orders, one of them made at the same moment as the return."""
    at = lambda day: _dt.datetime(2024, 1, day)
    rows = [("o1", "ref", at(1), "FORWARD"), ("o2", "ref", at(5), "FORWARD"), ("r1", "ref", at(5), "RVP"), ("o3", "ref", at(6), "FORWARD"), ("r0", "ref", at(4), "RVP"), ("r2", None, at(9), "RVP"), ("o4", None, at(8), "FORWARD")]
    requests = spark.createDataFrame(rows, "sr_id STRING, client_service_request_id STRING, created_at TIMESTAMP_NTZ, sr_type STRING")
    scans = [(r, "ShipmentRvpCompleted", at(20)) for r in ("r0", "r1", "r2")] + [("o1", " shipmentdelivered", at(21))]
    events = spark.createDataFrame(scans, "shard_key STRING, status STRING, time TIMESTAMP_NTZ")
    found = {r.return_id: (r.order_id, r.finding) for r in claims.refund_checks(requests, events).collect()}
    assert found == {"r0": ("o1", "too_early"), "r1": ("o2", "not_delivered"), "r2": (None, "no_order")}
