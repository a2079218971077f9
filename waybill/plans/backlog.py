"""Hub backlog: one client's bookings due today that have not reached a
delivery hub, with shipment state, last first-hub scan and repromise flag.

Plan shape: the day's bookings (a range filter on the raw completion date)
are small, so the scan history is semi-joined to them before the one grouped
``max_by`` aggregate that fuses the three per-booking lookups; the shipment
lookup is the lowest-id shipment per merchant reference, also an aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import BACKLOG_EXCLUDED_STATES, BACKLOG_EXCLUDED_STATUSES, BACKLOG_TYPES, DEFAULT_RUN, REPROMISE_NOTE
from waybill.functions.json import array_at, is_json_object, nonempty_object_at, parse_document
from waybill.functions.status import seller_type
from waybill.functions.text import default_if_null
from waybill.functions.time import ntz
from waybill.operators.aggregates import earliest_row
from waybill.operators.filters import not_in_ignore_case
from waybill.operators.joins import latest_matching, semi_join
from waybill.schemas import BLOB_JSON
from waybill.sources.sinks import write_report
from waybill.session import ensure_checkpoint_dir
from waybill.sources.tables import Tables

MISSING = "NA"

BACKLOG_HEADERS = [
    "SR_ID", "Shipment_ID", "Tracking_ID", "Movement", "Tier", "Source_Pincode", "Destination_Pincode",
    "Service_Completion_Date", "Payment_Type", "Total_Amount", "State", "Updated_At", "Seller_Type",
    "MH_Location", "MH_Time", "Repromise",
]


def hub_backlog(
    service_requests: DataFrame,
    request_blobs: DataFrame,
    tracking_events: DataFrame,
    shipments: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    client: str = DEFAULT_RUN.backlog_client,
    types: list[str] = BACKLOG_TYPES,
    excluded_statuses: list[str] = BACKLOG_EXCLUDED_STATUSES,
    excluded_states: list[str] = BACKLOG_EXCLUDED_STATES,
) -> DataFrame:
    """Bookings due on ``as_of``'s date that have not been scanned in at a
    delivery hub (latest such scan without a location, or none)."""
    today = F.to_date(ntz(as_of))
    due = service_requests.where(
        (F.col("service_completion_date") >= today.cast("timestamp_ntz"))
        & (F.col("service_completion_date") < F.date_add(today, 1).cast("timestamp_ntz"))
        & (F.col("client_id") == client)
        & F.col("sr_type").isin(types)
        & not_in_ignore_case(F.col("status"), excluded_statuses)
    ).select("sr_id", "sr_type", "tier", "service_completion_date", "updated_at")
    blobs = request_blobs.select(F.col("shard_key").alias("sr_id"), "blobs")
    # One client's bookings due on one day: small, and read three times below
    # (history restriction, shipment restriction, report), so it is computed
    # once and checkpointed to the shared folder.
    ensure_checkpoint_dir(service_requests.sparkSession)
    bookings = (
        due.join(blobs, "sr_id")
        .where(is_json_object("blobs") & nonempty_object_at("blobs", "$.shipment"))
        .withColumn("b", parse_document("blobs", BLOB_JSON))
        .withColumn("ref", F.col("b.shipment.shipmentId"))
        .drop("blobs")
        .checkpoint()
    )
    # The three per-booking lookups in one pass; each task sends one row per booking.
    dh = F.col("status") == "InscannedAtDH"
    mh = (F.col("status") == "InscannedAtFacility") & (F.col("origin_system") == "HUB")
    per_booking = latest_matching(
        tracking_events,
        "shard_key",
        ["created_at", "id"],
        {"dh": (dh, ["id", "location"]), "mh": (mh, ["location", "time"])},
        extra=[F.max(F.coalesce(F.col("notes") == REPROMISE_NOTE, F.lit(False))).alias("repromise")],
    )
    with_scans = bookings.join(per_booking, bookings["sr_id"] == per_booking["shard_key"], "left")
    not_at_dh = with_scans.where(F.col("dh_id").isNull() | F.col("dh_location").isNull())
    # Only the references the due bookings name are looked up.
    candidates = semi_join(shipments.select("merchant_reference_id", "id", "vendor_tracking_id", "state"), bookings, "merchant_reference_id", "ref")
    first_shipment = earliest_row(candidates, "merchant_reference_id", ["id"])
    joined = not_at_dh.join(first_shipment, F.col("ref") == F.col("merchant_reference_id"), "left")
    kept = joined.where(F.col("state").isNull() | ~F.col("state").isin(excluded_states))
    b = F.col("b")
    return kept.select(
        F.col("sr_id"),
        b["shipment"]["shipmentId"].alias("shipment_id"),
        F.col("vendor_tracking_id"),
        F.lit("Forward").alias("movement"),
        default_if_null(F.col("tier"), MISSING).alias("tier"),
        b["source"]["address"]["pincode"].alias("source_pincode"),
        b["customer"]["shippingAddress"]["pincode"].alias("destination_pincode"),
        F.col("service_completion_date"),
        array_at(b["shipment"]["payment"]["paymentDetails"], 1)["type"].alias("payment_type"),
        b["shipment"]["payment"]["totalAmount"]["value"].alias("total_amount"),
        F.col("state"),
        F.col("updated_at"),
        seller_type(F.col("sr_type")).alias("seller_type"),
        default_if_null(F.col("mh_location"), MISSING).alias("mh_location"),
        default_if_null(F.date_format(F.col("mh_time"), "yyyy-MM-dd HH:mm:ss"), MISSING).alias("mh_time"),
        F.when(F.coalesce(F.col("repromise"), F.lit(False)), F.lit(REPROMISE_NOTE)).otherwise(F.lit("NO_PROMISE_CHANGE")).alias("repromise"),
    )


def backlog_by_hub(backlog: DataFrame) -> DataFrame:
    """The backlog rolled up per last first-hub scan location and seller type:
    how many due bookings each hub still has to move to a delivery hub, the
    share that asked for a new promise date, and the oldest first-hub scan."""
    return backlog.groupBy(F.col("mh_location").alias("hub"), "seller_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("repromise") == REPROMISE_NOTE, F.lit(1))).alias("repromised"),
        F.min(F.when(F.col("mh_time") != MISSING, F.col("mh_time"))).alias("oldest_hub_scan"),
    )


def run_hub_backlog(service_requests, request_blobs, tracking_events, shipments, path: str, **params):
    """Write every backlog row to a gzipped, headed CSV report."""
    return write_report(hub_backlog(service_requests, request_blobs, tracking_events, shipments, **params), path, BACKLOG_HEADERS, gzip=True)


HUB_BACKLOG_SQL = """
WITH due AS (
  SELECT * FROM service_requests
  WHERE CAST(service_completion_date AS DATE) = DATE '2024-03-01' AND client_id = 'C2'
    AND sr_type IN ('FA_FORWARD_DIRECT', 'FWD_DIRECT', 'NONFA_FORWARD_DIRECT', 'FA_FORWARD_HANDOVER', 'FA_RVP_HANDOVER',
                    'FA_RVP_DIRECT', 'NONFA_FORWARD_HANDOVER', 'NONFA_FORWARD_PARTNER', 'NONFA_RVP_HANDOVER', 'NONFA_RVP_DIRECT')
    AND lower(status) NOT IN ('shipmentdelivered', 'shipmentrtocompleted', 'pickupcancelled', 'shipmentrtoconfirmed',
                              'shipmentundeliveredattempted', 'shipmentoutfordelivery')
), b AS (
  SELECT d.*, bl.blobs AS j FROM due d JOIN request_blobs bl ON bl.shard_key = d.sr_id
  WHERE coalesce(try(json_type(bl.blobs)) = 'OBJECT', false)
    AND coalesce(try(json_type(json_extract(bl.blobs, '$.shipment'))) = 'OBJECT', false)
    AND coalesce(try(len(json_keys(json_extract(bl.blobs, '$.shipment')))) > 0, false)
), s AS (
  SELECT b.*,
    (SELECT count(*) FROM tracking_events e WHERE e.shard_key = b.sr_id AND e.status = 'InscannedAtDH') AS dh_scans,
    (SELECT location FROM tracking_events e WHERE e.shard_key = b.sr_id AND e.status = 'InscannedAtDH'
       ORDER BY created_at DESC, id DESC LIMIT 1) AS dh_location,
    (SELECT location FROM tracking_events e WHERE e.shard_key = b.sr_id AND e.status = 'InscannedAtFacility' AND e.origin_system = 'HUB'
       ORDER BY created_at DESC, id DESC LIMIT 1) AS mh_location,
    (SELECT time FROM tracking_events e WHERE e.shard_key = b.sr_id AND e.status = 'InscannedAtFacility' AND e.origin_system = 'HUB'
       ORDER BY created_at DESC, id DESC LIMIT 1) AS mh_time,
    EXISTS (SELECT 1 FROM tracking_events e WHERE e.shard_key = b.sr_id AND e.notes = 'REPROMISE_REQUEST') AS repromise,
    (SELECT id FROM shipments x WHERE x.merchant_reference_id = json_extract_string(b.j, '$.shipment.shipmentId') ORDER BY id LIMIT 1) AS ship_id
  FROM b
)
SELECT s.sr_id, json_extract_string(j, '$.shipment.shipmentId') AS shipment_id, sh.vendor_tracking_id, 'Forward' AS movement,
  coalesce(s.tier, 'NA') AS tier, json_extract_string(j, '$.source.address.pincode') AS source_pincode,
  json_extract_string(j, '$.customer.shippingAddress.pincode') AS destination_pincode, s.service_completion_date,
  json_extract_string(j, '$.shipment.payment.paymentDetails[0].type') AS payment_type,
  CAST(json_extract_string(j, '$.shipment.payment.totalAmount.value') AS DECIMAL(18,2)) AS total_amount,
  sh.state, s.updated_at, CASE WHEN starts_with(s.sr_type, 'FA_') THEN 'FBF' ELSE 'NFBF' END AS seller_type,
  coalesce(s.mh_location, 'NA') AS mh_location, coalesce(strftime(s.mh_time, '%Y-%m-%d %H:%M:%S'), 'NA') AS mh_time,
  CASE WHEN s.repromise THEN 'REPROMISE_REQUEST' ELSE 'NO_PROMISE_CHANGE' END AS repromise
FROM s LEFT JOIN shipments sh ON sh.id = s.ship_id
WHERE (s.dh_scans = 0 OR s.dh_location IS NULL)
  AND (sh.state IS NULL OR sh.state NOT IN ('returned_to_seller', 'not_received'))
"""


def backlog_by_hub_job(spark: SparkSession, root: str) -> DataFrame:
    return backlog_by_hub(hub_backlog_job(spark, root))


BACKLOG_BY_HUB_SQL = f"""
WITH b AS ({HUB_BACKLOG_SQL})
SELECT mh_location AS hub, seller_type, count(*) AS bookings,
       count(*) FILTER (WHERE repromise = 'REPROMISE_REQUEST') AS repromised,
       min(CASE WHEN mh_time <> 'NA' THEN mh_time END) AS oldest_hub_scan
FROM b GROUP BY 1, 2
"""


def hub_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hub_backlog(t.service_requests, t.request_blobs, t.tracking_events, t.shipments)
