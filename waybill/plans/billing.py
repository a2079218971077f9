"""Billing and delivery extracts for large bookings of outside clients.

Plan shape: filter the bookings (pushed into the scan), join their blobs,
cut the tracking ID out of the blob text, join the scan milestones reduced
per booking, keep one row per tracking ID, then join the tracking document
and parse it once.  The scan history is reduced with a semi join on the
selected bookings before any aggregation, so only the window's events are
shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, IN_HOUSE_CLIENT, LARGE_TYPES
from waybill.functions.json import array_at, array_values, parse_document, sorted_distinct_joined
from waybill.functions.status import large_shipment_type, normalize_status
from waybill.functions.text import blob_attribute
from waybill.functions.time import ntz
from waybill.operators.aggregates import distinct_ignore_case, earliest_row, milestone_columns
from waybill.schemas import TRACKING_DOC_JSON
from waybill.sources.tables import Tables

BILLING_HEADERS = [
    "Tracking ID", "LR_ID", "Merchant_ID", "Client_ID", "Pickup_Date", "MH_In_Scan_Date",
    "DH_In_Scan_Date", "RTO_request_date", "Delivered_Date", "Shipment_Type", "Shipment_Status",
    "zone", "Shipment_Status_Date", "Payment_Type", "Docket_ID", "Docket_Status", "Length",
    "Breadth", "Height", "item_weight", "vol_weight", "Shipment_weight", "Source_Pincode",
    "Destination_Pincode", "Source_State", "Destination_State", "Shipment_Value", "amount_to_collect",
]

DELIVERY_HEADERS = [
    "Tracking ID", "LR_ID", "Merchant_ID", "Client_ID", "Delivered_Time", "Shipment_Type",
    "Shipment_Status", "Shipment_Status_Date", "Payment_Type", "Shipment_Value", "Amount_To_Collect",
]


def picked_requests(
    service_requests: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    types: list[str] = LARGE_TYPES,
    excluded_clients: list[str] = [IN_HOUSE_CLIENT],
) -> DataFrame:
    """IDs of bookings of the large types from outside clients created in [start, end]."""
    return service_requests.where(
        F.col("created_at").between(ntz(start), ntz(end))
        & F.col("sr_type").isin(types)
        & ~F.col("client_id").isin(excluded_clients)
    ).select("sr_id")


def large_bookings(service_requests: DataFrame, request_blobs: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """The picked bookings with their blob's tracking ID and movement zone.
    Bookings without a blob or without a tracking ID in it are dropped."""
    picked = picked_requests(service_requests, start, end)
    blobs = request_blobs.select(
        F.col("shard_key").alias("sr_id"),
        blob_attribute(F.col("blobs"), "vendor_tracking_id").alias("tracking_id"),
        blob_attribute(F.col("blobs"), "shipment_movement_type").alias("zone"),
    )
    return picked.join(blobs, "sr_id", "inner").where(F.col("tracking_id").isNotNull())


def _status(request: Column, normalize: bool) -> Column:
    """The document's status, raw or in the normalized vocabulary."""
    if not normalize:
        return request["status"]
    reverse = F.when(large_shipment_type(request["serviceRequestType"]) == "REVERSE", F.lit("REVERSE")).otherwise(F.lit("FORWARD"))
    return normalize_status(request["status"], reverse)


def _decimal_sum(values: Column, precision: str = "DECIMAL(18,2)") -> Column:
    """SQL-style sum over an array: NULL elements ignored, NULL when none remain."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(
        present,
        F.lit(0).cast("DECIMAL(38,2)"),
        lambda acc, x: (acc + x.cast("DECIMAL(38,2)")).cast("DECIMAL(38,2)"),
    )
    return F.when(F.size(present) > 0, total.cast(precision))


def billing_report(
    service_requests: DataFrame,
    request_blobs: DataFrame,
    tracking_events: DataFrame,
    tracking_docs: DataFrame,
    start: _dt.datetime = DEFAULT_RUN.billing_start,
    end: _dt.datetime = DEFAULT_RUN.billing_end,
    normalize: bool = False,
) -> DataFrame:
    """28-column billing extract: one row per tracking ID of the window's
    large bookings, with five milestone times and tracking-document fields.

    ``shipment_status`` is the document's raw status; with ``normalize`` it
    is mapped to the normalized vocabulary, using the shipment direction."""
    bookings = large_bookings(service_requests, request_blobs, start, end)
    # The history is summed up before it is shuffled, so a booking with a large
    # share of all scans sends one row per task.
    milestones = tracking_events.groupBy(F.col("shard_key").alias("sr_id")).agg(*milestone_columns())
    # The inner join keeps only bookings with at least one event of any status.
    with_events = bookings.join(milestones, "sr_id", "inner")
    per_tracking = earliest_row(with_events, "tracking_id", ["sr_id"])
    # Join the raw text first and parse after: only matched documents are parsed.
    joined = per_tracking.join(tracking_docs.select("tracking_id", "body"), "tracking_id", "left").withColumn(
        "doc", parse_document("body", TRACKING_DOC_JSON)
    )
    r = F.col("doc.payload.serviceRequest")
    d = r["serviceRequestData"]
    s = d["shipment"]
    dims = s["shipmentDimension"]
    items = s["shipmentItems"]
    first_item = array_at(items, 1)
    return joined.select(
        F.col("tracking_id"),
        F.col("tracking_id").alias("lr_id"),
        F.col("tracking_id").alias("merchant_id"),
        r["clientId"].alias("client_id"),
        F.col("pickup_at").alias("pickup_date"),
        F.col("mh_in_scan_at").alias("mh_in_scan_date"),
        F.col("dh_in_scan_at").alias("dh_in_scan_date"),
        F.col("rto_requested_at").alias("rto_request_date"),
        F.col("delivered_at").alias("delivered_date"),
        large_shipment_type(r["serviceRequestType"]).alias("shipment_type"),
        _status(r, normalize).alias("shipment_status"),
        F.col("zone"),
        r["serviceStartDate"].alias("shipment_status_date"),
        sorted_distinct_joined(array_values(s["payment"]["paymentDetails"], "type")).alias("payment_type"),
        r["clientServiceRequestId"].alias("docket_id"),
        r["status"].alias("docket_status"),
        dims["length"]["value"].alias("length"),
        dims["breadth"]["value"].alias("breadth"),
        dims["height"]["value"].alias("height"),
        first_item["item"]["itemWeight"]["value"].alias("item_weight"),
        dims["volumetricWeight"]["value"].alias("vol_weight"),
        s["shipmentWeight"]["value"].alias("shipment_weight"),
        d["source"]["address"]["pincode"].alias("source_pincode"),
        d["destination"]["address"]["pincode"].alias("destination_pincode"),
        d["source"]["address"]["state"].alias("source_state"),
        d["destination"]["address"]["state"].alias("destination_state"),
        first_item["item"]["payment"]["totalAmount"]["value"].alias("shipment_value"),
        _decimal_sum(F.transform(items, lambda i: i["totalPayment"]["amountToCollect"]["value"])).alias(
            "amount_to_collect"
        ),
    )


def delivery_report(
    service_requests: DataFrame,
    request_blobs: DataFrame,
    tracking_events: DataFrame,
    tracking_docs: DataFrame,
    start: _dt.datetime = DEFAULT_RUN.delivery_start,
    end: _dt.datetime = DEFAULT_RUN.delivery_end,
    normalize: bool = False,
) -> DataFrame:
    """11-column delivery and payment extract: one row per tracking ID and
    distinct delivery time, with shipment-level amounts (``normalize`` as in
    :func:`billing_report`)."""
    bookings = large_bookings(service_requests, request_blobs, start, end)
    # One pass: group each booking's events by delivery time (NULL for any
    # other event), then keep the distinct delivery times, or the single NULL
    # row of a booking never delivered.  Whether a booking was delivered is a
    # partial aggregate over those grouped rows, joined back by booking.
    delivered = F.when((F.col("status") == "ShipmentDelivered") & F.col("time").isNotNull(), F.col("time"))
    grouped = tracking_events.groupBy(F.col("shard_key").alias("sr_id"), delivered.alias("delivered_time")).agg(F.count(F.lit(1)).alias("__n"))
    any_delivery = grouped.groupBy("sr_id").agg(F.max(F.col("delivered_time").isNotNull()).alias("__any"))
    times = (
        grouped.join(any_delivery, "sr_id")
        .where(F.col("delivered_time").isNotNull() | ~F.col("__any"))
        .select("sr_id", "delivered_time")
    )
    rows = bookings.join(times, "sr_id", "inner")
    joined = rows.join(tracking_docs.select("tracking_id", "body"), "tracking_id", "left").withColumn(
        "doc", parse_document("body", TRACKING_DOC_JSON)
    )
    r = F.col("doc.payload.serviceRequest")
    s = r["serviceRequestData"]["shipment"]
    report = joined.select(
        F.col("tracking_id"),
        F.col("tracking_id").alias("lr_id"),
        F.col("tracking_id").alias("merchant_id"),
        r["clientId"].alias("client_id"),
        F.col("delivered_time"),
        large_shipment_type(r["serviceRequestType"]).alias("shipment_type"),
        _status(r, normalize).alias("shipment_status"),
        r["serviceStartDate"].alias("shipment_status_date"),
        sorted_distinct_joined(array_values(s["payment"]["paymentDetails"], "type")).alias("payment_type"),
        s["payment"]["totalAmount"]["value"].alias("shipment_value"),
        s["payment"]["amountToCollect"]["value"].alias("amount_to_collect"),
    )
    return distinct_ignore_case(report)


def billing_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing_report(t.service_requests, t.request_blobs, t.tracking_events, t.tracking_docs)


def delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_report(t.service_requests, t.request_blobs, t.tracking_events, t.tracking_docs)


# Reference SQL, an independent formulation with correlated
# subqueries for the milestones and text search for the tracking ID.
BILLING_REPORT_SQL = """
WITH picked AS (
  SELECT s.sr_id, bl.blobs,
         string_split(bl.blobs, '{"name":"vendor_tracking_id","type":"string","value":"') AS tparts,
         string_split(bl.blobs, '{"name":"shipment_movement_type","type":"string","value":"') AS zparts
  FROM service_requests s JOIN request_blobs bl ON bl.shard_key = s.sr_id
  WHERE s.created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-15 23:59:59'
    AND s.sr_type IN ('NONFA_FORWARD_LARGE', 'NONFA_RVP_LARGE')
    AND s.client_id <> 'C1'
    AND EXISTS (SELECT 1 FROM tracking_events e WHERE e.shard_key = s.sr_id)
), tagged AS (
  SELECT sr_id,
         CASE WHEN len(tparts) > 1 AND strpos(tparts[-1], '"') > 0 THEN split_part(tparts[-1], '"', 1) END AS tracking_id,
         CASE WHEN len(zparts) > 1 AND strpos(zparts[-1], '"') > 0 THEN split_part(zparts[-1], '"', 1) END AS zone
  FROM picked
), one AS (
  SELECT * FROM tagged WHERE tracking_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY sr_id) = 1
), docs AS (
  SELECT tracking_id, CASE WHEN json_valid(body) THEN body END AS j FROM tracking_docs
)
SELECT o.tracking_id, o.tracking_id AS lr_id, o.tracking_id AS merchant_id,
  json_extract_string(d.j, '$.payload.serviceRequest.clientId') AS client_id,
  (SELECT min(time) FROM tracking_events e WHERE e.shard_key = o.sr_id AND e.status = 'PickupReceived') AS pickup_date,
  (SELECT min(time) FROM tracking_events e WHERE e.shard_key = o.sr_id AND e.status = 'InscannedAtFacility') AS mh_in_scan_date,
  (SELECT min(time) FROM tracking_events e WHERE e.shard_key = o.sr_id AND e.status = 'InscannedAtDH') AS dh_in_scan_date,
  (SELECT min(time) FROM tracking_events e WHERE e.shard_key = o.sr_id AND e.status = 'ShipmentRtoConfirmed') AS rto_request_date,
  (SELECT min(time) FROM tracking_events e WHERE e.shard_key = o.sr_id AND e.status = 'ShipmentDelivered') AS delivered_date,
  CASE WHEN json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestType') IS NULL THEN NULL
       WHEN json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestType') = 'NONFA_FORWARD_LARGE' THEN 'FORWARD'
       ELSE 'REVERSE' END AS shipment_type,
  json_extract_string(d.j, '$.payload.serviceRequest.status') AS shipment_status,
  o.zone,
  json_extract_string(d.j, '$.payload.serviceRequest.serviceStartDate') AS shipment_status_date,
  nullif(array_to_string(list_sort(list_distinct(
      json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.payment.paymentDetails[*].type'))), ';'), '') AS payment_type,
  json_extract_string(d.j, '$.payload.serviceRequest.clientServiceRequestId') AS docket_id,
  json_extract_string(d.j, '$.payload.serviceRequest.status') AS docket_status,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentDimension.length.value') AS DECIMAL(18,3)) AS length,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentDimension.breadth.value') AS DECIMAL(18,3)) AS breadth,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentDimension.height.value') AS DECIMAL(18,3)) AS height,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentItems[0].item.itemWeight.value') AS DECIMAL(18,3)) AS item_weight,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentDimension.volumetricWeight.value') AS DECIMAL(18,3)) AS vol_weight,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentWeight.value') AS DECIMAL(18,3)) AS shipment_weight,
  json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.source.address.pincode') AS source_pincode,
  json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.destination.address.pincode') AS destination_pincode,
  json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.source.address.state') AS source_state,
  json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.destination.address.state') AS destination_state,
  CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentItems[0].item.payment.totalAmount.value') AS DECIMAL(18,2)) AS shipment_value,
  CAST(list_sum(list_transform(
      json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.shipmentItems[*].totalPayment.amountToCollect.value'),
      lambda x: CAST(x AS DECIMAL(18,2)))) AS DECIMAL(18,2)) AS amount_to_collect
FROM one o LEFT JOIN docs d ON d.tracking_id = o.tracking_id
"""


DELIVERY_REPORT_SQL = """
WITH picked AS (
  SELECT s.sr_id,
         string_split(bl.blobs, '{"name":"vendor_tracking_id","type":"string","value":"') AS tparts
  FROM service_requests s JOIN request_blobs bl ON bl.shard_key = s.sr_id
  WHERE s.created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-01 23:59:59'
    AND s.sr_type IN ('NONFA_FORWARD_LARGE', 'NONFA_RVP_LARGE') AND s.client_id <> 'C1'
    AND EXISTS (SELECT 1 FROM tracking_events e WHERE e.shard_key = s.sr_id)
), tagged AS (
  SELECT sr_id, CASE WHEN len(tparts) > 1 AND strpos(tparts[-1], '"') > 0 THEN split_part(tparts[-1], '"', 1) END AS tracking_id
  FROM picked
), times AS (
  SELECT t.sr_id, t.tracking_id, d.time AS delivered_time
  FROM tagged t LEFT JOIN (SELECT DISTINCT shard_key, time FROM tracking_events
                           WHERE status = 'ShipmentDelivered' AND time IS NOT NULL) d ON d.shard_key = t.sr_id
  WHERE t.tracking_id IS NOT NULL
), docs AS (SELECT tracking_id, CASE WHEN json_valid(body) THEN body END AS j FROM tracking_docs),
rows AS (
  SELECT x.tracking_id, x.tracking_id AS lr_id, x.tracking_id AS merchant_id,
    json_extract_string(d.j, '$.payload.serviceRequest.clientId') AS client_id, x.delivered_time,
    CASE WHEN json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestType') IS NULL THEN NULL
         WHEN json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestType') = 'NONFA_FORWARD_LARGE' THEN 'FORWARD'
         ELSE 'REVERSE' END AS shipment_type,
    json_extract_string(d.j, '$.payload.serviceRequest.status') AS shipment_status,
    json_extract_string(d.j, '$.payload.serviceRequest.serviceStartDate') AS shipment_status_date,
    nullif(array_to_string(list_sort(list_distinct(
      json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.payment.paymentDetails[*].type'))), ';'), '') AS payment_type,
    CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.payment.totalAmount.value') AS DECIMAL(18,2)) AS shipment_value,
    CAST(json_extract_string(d.j, '$.payload.serviceRequest.serviceRequestData.shipment.payment.amountToCollect.value') AS DECIMAL(18,2)) AS amount_to_collect
  FROM times x LEFT JOIN docs d ON d.tracking_id = x.tracking_id
)
SELECT DISTINCT ON (lower(CAST(COLUMNS(*) AS VARCHAR))) *
FROM rows
ORDER BY lower(CAST(COLUMNS(*) AS VARCHAR)), tracking_id, lr_id, merchant_id, client_id, delivered_time, shipment_type,
         shipment_status, shipment_status_date, payment_type, shipment_value, amount_to_collect
"""
