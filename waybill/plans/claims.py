"""Parcels to claim from carriers, and returns whose refund needs a look."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.functions.json import attribute_map, is_whole_json_object, parse_document
from waybill.functions.text import trimmed
from waybill.functions.time import ntz
from waybill.operators.aggregates import earliest_row
from waybill.operators.sequence import with_latest_value
from waybill.sources.tables import Tables

FINISHED = ["shipmentdelivered", "shipmentrtocompleted", "shipmentrvpcompleted", "senttoassets"]
MOVING = ["pickupreceived", "pickedcomplete", "inscannedatfacility", "inscanathub", "inscannedatdh"]
ATTRIBUTES_JSON = "attributes ARRAY<STRUCT<name: STRING, value: STRING>>"
VALUE_JSON = (
    "payload STRUCT<serviceRequest: STRUCT<serviceRequestData: STRUCT<shipment: "
    "STRUCT<payment: STRUCT<totalAmount: STRUCT<value: DECIMAL(18,2)>>>>>>"
)


def loss_claims(
    service_requests: DataFrame,
    events: DataFrame,
    request_blobs: DataFrame,
    shipments: DataFrame,
    tracking_docs: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    silent_days: int = 15,
) -> DataFrame:
    """Unfinished bookings that were reported lost, or that moved once and have been silent
    for more than ``silent_days``, with the hub, carrier and value to claim."""
    status = F.lower(trimmed(F.col("status")))
    seen = events.groupBy("shard_key").agg(
        F.coalesce(F.bool_or(status.isin(FINISHED)), F.lit(False)).alias("finished"),
        F.coalesce(F.bool_or(status == "shipmentlost"), F.lit(False)).alias("reported"),
        F.coalesce(F.bool_or(status.isin(MOVING)), F.lit(False)).alias("moved"),
        F.max("created_at").alias("last_seen_at"),
        F.max_by("location", F.when(F.col("location").isNotNull(), F.struct("created_at", "id"))).alias("last_hub"),
    )
    silent = F.col("moved") & (F.col("last_seen_at") < ntz(as_of - _dt.timedelta(days=silent_days)))
    reason = F.when(F.col("reported"), "reported").when(silent, "silent")
    lost = seen.where(~F.col("finished")).withColumn("reason", reason).where("reason IS NOT NULL")
    claims = service_requests.select("sr_id").join(lost.withColumnRenamed("shard_key", "sr_id"), "sr_id")

    # Only the claims' blobs and documents are parsed.
    blobs = claims.select("sr_id").join(request_blobs, F.col("sr_id") == F.col("shard_key")).where(is_whole_json_object("blobs"))
    tracked = blobs.select("sr_id", attribute_map(parse_document("blobs", ATTRIBUTES_JSON)["attributes"])["vendor_tracking_id"].alias("tracking_id"))
    wanted = tracked.select("tracking_id").distinct()
    carriers = earliest_row(
        shipments.select(F.col("vendor_tracking_id").alias("tracking_id"), "id", "vendor_id").join(wanted, "tracking_id", "left_semi"), "tracking_id", ["id"], ["vendor_id"]
    )
    documents = tracking_docs.join(wanted, "tracking_id", "left_semi").where(is_whole_json_object("body"))
    value = parse_document("body", VALUE_JSON)["payload"]["serviceRequest"]["serviceRequestData"]["shipment"]["payment"]["totalAmount"]["value"]
    priced = tracked.join(carriers, "tracking_id", "left").join(documents.select("tracking_id", value.alias("value")), "tracking_id", "left")
    return claims.join(priced, "sr_id", "left").select("sr_id", "reason", "last_seen_at", "last_hub", "tracking_id", "vendor_id", "value")


LOSS_CLAIMS_SQL = """
WITH e AS (SELECT *, lower(trim(status)) AS s FROM tracking_events),
l AS (
  SELECT shard_key, bool_or(s = 'shipmentlost') AS reported, max(created_at) AS last_seen_at,
    bool_or(s IN ('pickupreceived', 'pickedcomplete', 'inscannedatfacility', 'inscanathub', 'inscannedatdh')) AS moved,
    arg_max(location, (created_at, id)) FILTER (WHERE location IS NOT NULL) AS last_hub
  FROM e GROUP BY shard_key
  HAVING NOT bool_or(s IN ('shipmentdelivered', 'shipmentrtocompleted', 'shipmentrvpcompleted', 'senttoassets'))),
b AS (
  SELECT shard_key, json_extract_string(list_filter(json_extract(j, '$.attributes[*]'),
    lambda a: json_extract_string(a, '$.name') = 'vendor_tracking_id')[-1], '$.value') AS tracking_id
  FROM (SELECT shard_key, try_cast(blobs AS JSON) AS j FROM request_blobs)),
d AS (
  SELECT tracking_id, CAST(json_extract_string(try_cast(body AS JSON),
    '$.payload.serviceRequest.serviceRequestData.shipment.payment.totalAmount.value') AS DECIMAL(18, 2)) AS value
  FROM tracking_docs)
SELECT sr_id, CASE WHEN reported THEN 'reported' ELSE 'silent' END AS reason, last_seen_at, last_hub, b.tracking_id,
  (SELECT arg_min(vendor_id, id) FROM shipments WHERE vendor_tracking_id = b.tracking_id) AS vendor_id, d.value
FROM service_requests JOIN l ON l.shard_key = sr_id
LEFT JOIN b ON b.shard_key = sr_id LEFT JOIN d ON d.tracking_id = b.tracking_id
WHERE reported OR (moved AND last_seen_at < TIMESTAMP '2024-03-01 12:00:00' - INTERVAL 15 DAY)
"""


def refund_checks(service_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Each completed return with the latest earlier order of the same reference, and
    whether that order had been delivered by then.

    Returns look their order up along the reference's bookings in the order of creation,
    so a reference with many of both is never joined with itself."""
    status = F.lower(trimmed(F.col("status")))
    ended = events.where(F.col("time").isNotNull() & status.isin("shipmentrvpcompleted", "shipmentdelivered"))
    times = ended.groupBy("shard_key").agg(
        F.min(F.when(status == "shipmentrvpcompleted", F.col("time"))).alias("returned_at"),
        F.min(F.when(status == "shipmentdelivered", F.col("time"))).alias("delivered_at"),
    )
    bookings = service_requests.select(
        "sr_id", F.col("client_service_request_id").alias("reference"), "created_at", F.contains("sr_type", F.lit("RVP")).alias("is_return")
    ).join(times.withColumnRenamed("shard_key", "sr_id"), "sr_id", "left")
    order = F.when(~F.col("is_return") & F.col("reference").isNotNull(), F.struct("sr_id", "delivered_at"))
    # Of bookings created at the same time, orders come first.
    matched = with_latest_value(bookings, "reference", ["created_at", "is_return", "sr_id"], F.date_trunc("day", F.col("created_at")), order, "order")
    finding = (
        F.when(F.col("order.sr_id").isNull(), "no_order")
        .when(F.col("order.delivered_at").isNull(), "not_delivered")
        .when(F.col("returned_at") < F.col("order.delivered_at"), "too_early")
        .otherwise("ok")
    )
    return matched.where("is_return AND returned_at IS NOT NULL").select(
        F.col("sr_id").alias("return_id"), F.col("order.sr_id").alias("order_id"), "returned_at", F.col("order.delivered_at").alias("delivered_at"), finding.alias("finding")
    )


REFUND_CHECKS_SQL = """
WITH t AS (
  SELECT shard_key, min(time) FILTER (WHERE lower(trim(status)) = 'shipmentrvpcompleted') AS returned_at,
    min(time) FILTER (WHERE lower(trim(status)) = 'shipmentdelivered') AS delivered_at
  FROM tracking_events GROUP BY shard_key),
r AS (
  SELECT r.sr_id AS return_id, t.returned_at,
    (SELECT arg_max(o.sr_id, (o.created_at, o.sr_id)) FROM service_requests o WHERE NOT contains(o.sr_type, 'RVP')
       AND o.client_service_request_id = r.client_service_request_id AND o.created_at <= r.created_at) AS order_id
  FROM service_requests r JOIN t ON t.shard_key = r.sr_id WHERE contains(r.sr_type, 'RVP') AND t.returned_at IS NOT NULL)
SELECT return_id, order_id, r.returned_at, t.delivered_at,
  CASE WHEN order_id IS NULL THEN 'no_order' WHEN t.delivered_at IS NULL THEN 'not_delivered'
       WHEN r.returned_at < t.delivered_at THEN 'too_early' ELSE 'ok' END AS finding
FROM r LEFT JOIN t ON t.shard_key = order_id
"""


def loss_claims_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return loss_claims(t.service_requests, t.tracking_events, t.request_blobs, t.shipments, t.tracking_docs)


def refund_checks_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refund_checks(t.service_requests, t.tracking_events)
