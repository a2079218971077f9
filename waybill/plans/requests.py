"""Reports over the bookings table alone: stuck requests, status ages,
normalized statuses and daily volume."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.functions.status import direction, normalize_status
from waybill.functions.time import relative_day_range
from waybill.operators.joins import exists_flag
from waybill.sources.tables import Tables


def stuck_counts(
    service_requests: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    status: str = DEFAULT_RUN.stuck_status,
    from_days: int = 7,
    to_days: int = 1,
) -> DataFrame:
    """Per client, bookings still in ``status`` created ``from_days`` to
    ``to_days`` days before ``as_of``'s date (both ends included; today is not).

    The day window is a half-open range on the raw ``created_at`` so it is
    pushed into the scan; the status test is exact.
    """
    stuck = service_requests.where(
        (F.col("status") == status) & relative_day_range(F.col("created_at"), as_of, from_days, to_days)
    )
    return stuck.groupBy("client_id").agg(F.count(F.lit(1)).alias("count")).select("count", "client_id")


STUCK_COUNTS_SQL = """
SELECT count(*) AS count, client_id
FROM service_requests
WHERE status = 'SentToShipping'
  AND CAST(created_at AS DATE) BETWEEN DATE '2024-03-01' - INTERVAL 7 DAY AND DATE '2024-03-01' - INTERVAL 1 DAY
GROUP BY client_id
"""


def status_age_counts(
    service_requests: DataFrame, as_of: _dt.datetime = DEFAULT_RUN.as_of, from_days: int = 7, to_days: int = 1
) -> DataFrame:
    """The stuck-request count widened to every status, grouped exactly as stored."""
    recent = service_requests.where(relative_day_range(F.col("created_at"), as_of, from_days, to_days))
    return recent.groupBy("client_id", "status").agg(F.count(F.lit(1)).alias("count"))


STATUS_AGE_COUNTS_SQL = """
SELECT client_id, status, count(*) AS count
FROM service_requests
WHERE created_at >= TIMESTAMP '2024-02-23 00:00:00' AND created_at < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY client_id, status
"""


def request_status_normalized(service_requests: DataFrame) -> DataFrame:
    """Each booking's direction and its raw status in the normalized vocabulary."""
    d = direction(F.col("sr_type"))
    return service_requests.select(
        "sr_id", "sr_type", d.alias("direction"), "status", normalize_status(F.col("status"), d).alias("normalized_status")
    )


REQUEST_STATUS_NORMALIZED_SQL = """
WITH d AS (SELECT sr_id, sr_type, CASE WHEN coalesce(contains(sr_type, 'RVP'), false) THEN 'REVERSE' ELSE 'FORWARD' END AS direction, status
           FROM service_requests)
SELECT sr_id, sr_type, direction, status,
  CASE
    WHEN status = 'OutForPickupEvent' THEN CASE WHEN direction = 'REVERSE' THEN 'out_for_pickup' ELSE 'pickup_out_for_pickup' END
    WHEN status = 'InScanAtHub' THEN CASE WHEN direction = 'REVERSE' THEN 'return_received' ELSE 'received' END
    WHEN status = 'PickupRescheduledEvent' THEN 'pickup_reattempt'
    WHEN status = 'PickupReceived' THEN 'shipment_pickup_complete'
    WHEN status IN ('PickupCancelled', 'PickupCancel') THEN 'pickup_cancelled'
    WHEN status = 'InscannedAtDH' THEN 'received_at_dh'
    WHEN status = 'ShipmentOutForDelivery' THEN 'shipment_out_for_delivery'
    WHEN status = 'ShipmentUndeliveredAttempted' THEN 'shipment_undelivered_attempted'
    WHEN status = 'ShipmentDelivered' THEN 'shipment_delivered'
    WHEN status = 'ShipmentLost' THEN 'shipment_lost'
    WHEN status = 'ShipmentRtoConfirmed' THEN 'shipment_rto_confirmed'
    WHEN status = 'ShipmentRtoCompleted' THEN 'shipment_rto_completed'
    WHEN status = 'RtoCancelled' THEN 'shipment_rto_cancelled'
    WHEN status = 'NotPickedAttemptedEvent' THEN 'pickup_not_picked_attempted'
    WHEN status = 'NotPickedNotAttemptedEvent' THEN 'pickup_not_picked_unattempted'
    WHEN status = 'PickedComplete' THEN 'pickup_done'
    WHEN status = 'ReturnOutForDelivery' THEN 'return_out_for_delivery'
    WHEN status = 'ReturnUndeliveredAttempted' THEN 'return_undelivered_attempted'
    WHEN status = 'ShipmentRvpCompleted' THEN 'return_delivered'
    ELSE 'Created' END AS normalized_status
FROM d
"""


def client_daily_volume(service_requests: DataFrame, request_blobs: DataFrame) -> DataFrame:
    """Bookings per client, type and creation day, with how many have no blob."""
    flagged = exists_flag(
        service_requests.select("sr_id", "client_id", "sr_type", "created_at"),
        request_blobs.select("shard_key"),
        "sr_id",
        "shard_key",
        "has_blob",
    )
    return flagged.groupBy("client_id", "sr_type", F.to_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(~F.col("has_blob"), F.lit(1))).alias("without_blob"),
    )


CLIENT_DAILY_VOLUME_SQL = """
SELECT client_id, sr_type, CAST(created_at AS DATE) AS created_day, count(*) AS bookings,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM request_blobs b WHERE b.shard_key = s.sr_id)) AS without_blob
FROM service_requests s
GROUP BY 1, 2, 3
"""


def stuck_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stuck_counts(Tables(spark, root).service_requests)


def status_age_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return status_age_counts(Tables(spark, root).service_requests)


def request_status_normalized_job(spark: SparkSession, root: str) -> DataFrame:
    return request_status_normalized(Tables(spark, root).service_requests)


def client_daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return client_daily_volume(t.service_requests, t.request_blobs)
