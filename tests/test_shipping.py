"""Shipping and partner-push reports compared with reference SQL."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.plans import push, shipping as s

SCALES = ["sf0.001", "sf0.01"]

CASES = {
    "rto_candidates": (s.rto_candidates_job, s.RTO_CANDIDATES_SQL),
    "attempt_histogram": (s.attempt_histogram_job, s.ATTEMPT_HISTOGRAM_SQL),
    "route_reconcile": (s.route_reconcile_job, s.ROUTE_RECONCILE_SQL),
    "route_symmetric_diff": (s.route_symmetric_diff_job, s.ROUTE_SYMMETRIC_DIFF_SQL),
    "vendor_route_gaps": (s.vendor_route_gaps_job, s.VENDOR_ROUTE_GAPS_SQL),
    "first_shipment_per_reference": (s.first_shipment_per_reference_job, s.FIRST_SHIPMENT_PER_REFERENCE_SQL),
    "bulk_state_export": (s.bulk_state_export_job, s.BULK_STATE_EXPORT_SQL),
    "push_audit": (push.push_audit_job, push.PUSH_AUDIT_SQL),
    "partner_push_daily": (push.partner_push_daily_job, push.PARTNER_PUSH_DAILY_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = sf_dir(scale)
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0
