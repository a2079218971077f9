"""Command builders and the rollback plan."""

from __future__ import annotations

import json

import pytest
from comparison import assert_same_rows, duck, sf_dir

from waybill.config import ROLLBACK_STATE_MACHINES
from waybill.plans import commands as c
from waybill.plans import rollback as r
from waybill.sources.sinks import write_outbox

SCALES = ["sf0.001", "sf0.01"]

CASES = {
    "mark_delivered_commands": (c.mark_delivered_commands_job, c.MARK_DELIVERED_COMMANDS_SQL),
    "status_update_commands": (c.status_update_commands_job, c.STATUS_UPDATE_COMMANDS_SQL),
    "address_mismatches": (r.address_mismatches_job, r.ADDRESS_MISMATCHES_SQL),
    "rollback_plan": (r.rollback_plan_job, r.ROLLBACK_PLAN_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = sf_dir(scale)
    n = assert_same_rows(job(spark, root), duck(root), sql)
    # The smallest sheets are short enough to hold no mismatch.
    assert n > 0 or scale == "sf0.001"


@pytest.mark.parametrize("scale", SCALES)
def test_dispatch_events(spark, scale):
    root = sf_dir(scale)
    rows = c.dispatch_event_commands_job(spark, root).collect()
    want = duck(root).sql("""
        SELECT DISTINCT trim(sr_id), trim(merchant_reference_id) FROM upload_rows
        WHERE list_name = 'dispatch' AND trim(sr_id) <> '' AND trim(sr_id) <> 'sr_id' AND trim(merchant_reference_id) <> ''
    """).fetchall()
    assert sorted((x.key, x.merchant_reference_id) for x in rows) == sorted(want)
    assert rows
    for x in rows:
        body = json.loads(x.body)
        assert body["eventName"] == "RtdFromFc" and body["entityId"] == x.key and body["entityIdType"] == "SR"
        data = body["eventData"]
        assert data["serviceRequestId"] == x.key and data["trackingData"]["serviceRequestId"] == x.key
        assert data["clientServiceRequestId"] == x.merchant_reference_id
        assert data["serviceRequestType"] == "GROCERY" and data["fulfillmentUnitType"] == "HANDOVER_GROUP"
        assert data["status"] == "RtdFromFc" and data["trackingData"]["status"] == "RtdFromFc"
        assert data["trackingData"]["time"] == "2024-03-01T17:30:00+05:30"
        assert "bookingId" in data and data["bookingId"] is None
        assert (x.event_name, x.bs_type, x.fu_type, x.version) == ("RtdFromFc", "GROCERY", "HANDOVER_GROUP", "1.0.0")


def test_commands_are_stable_across_runs(spark):
    root = sf_dir("sf0.01")
    first = sorted(tuple(x) for x in c.mark_delivered_commands_job(spark, root).collect())
    second = sorted(tuple(x) for x in c.mark_delivered_commands_job(spark, root).collect())
    assert first == second
    assert len({x[0] for x in first}) == len(first)


def test_outbox_rerun_replaces(spark, tmp_out):
    root = sf_dir("sf0.01")
    commands = c.mark_delivered_commands_job(spark, root)
    n = commands.count()
    for _ in range(2):
        write_outbox(commands, f"{tmp_out}/outbox", "r1", "mark_delivered")
    assert spark.read.parquet(f"{tmp_out}/outbox").count() == n


@pytest.mark.parametrize("scale", SCALES)
def test_rollback_commands(spark, scale):
    root = sf_dir(scale)
    plan = {x.sr_id: x for x in r.rollback_plan_job(spark, root).where("outcome = 'ok'").collect()}
    rows = r.rollback_commands_job(spark, root).collect()
    assert {x.key for x in rows} == set(plan)
    for x in rows:
        body = json.loads(x.body)
        p = plan[x.key]
        assert body["srId"] == x.key and body["status"] == body["name"] == p.previous_status == x.previous_status
        assert body["smIdToStateIdLookup"] == {k: "SentToAssets" for k in ROLLBACK_STATE_MACHINES}
        sub = body["eventMap"]["shipping_submitted"]
        assert sub == {
            "service_request_id": x.key, "merchant_reference_id": p.merchant_reference_id, "vendor_id": p.vendor_id,
            "vendor_tracking_id": p.vendor_tracking_id, "vendor_name": p.vendor_name, "vendor_code": p.vendor_code,
        }
        assert body["trackingData"]["status"] == p.previous_status and body["suppressError"] is False


@pytest.mark.parametrize("scale", SCALES)
def test_rollback_snapshot_and_delete(spark, scale):
    root = sf_dir(scale)
    con = duck(root)
    con.execute(f"CREATE TEMP TABLE plan AS {r.ROLLBACK_PLAN_SQL}")
    snapshot_sql = """
        WITH ok AS (SELECT sr_id, max(previous_status) AS p FROM plan WHERE outcome = 'ok' GROUP BY sr_id)
        SELECT s.sr_id, s.client_service_request_id, s.client_id, s.sr_type, coalesce(ok.p, s.status) AS status, s.tier,
               s.created_at, s.updated_at, s.service_completion_date, s.shard
        FROM service_requests s LEFT JOIN ok ON ok.sr_id = s.sr_id
    """
    assert assert_same_rows(r.rollback_request_snapshot_job(spark, root), con, snapshot_sql) > 0
    delete_sql = """
        SELECT * FROM tracking_events e
        WHERE NOT (e.status = 'SentToAssets' AND e.shard_key IN (SELECT sr_id FROM plan WHERE outcome = 'ok'))
    """
    assert assert_same_rows(r.rollback_event_delete_job(spark, root), con, delete_sql) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_load_upload_sheets(spark, scale):
    from waybill.plans import sheets

    root = sf_dir(scale)
    assert assert_same_rows(sheets.load_upload_sheets_job(spark, root), duck(root), sheets.LOAD_UPLOAD_SHEETS_SQL) > 0
