"""Corrective commands built from operator upload sheets.

A command is a reviewable outbox row ``(command_id, run_id, kind, method,
key, ..., body)`` instead of a live HTTP call.  Bodies are ``to_json`` of
structs (key order fixed, values escaped, NULLs kept where the receiving
schema expects them), the time is the run's reference time rendered in the
services' zone, and every identifier is a hash of kind, key and run ID, so a
retried run writes byte-identical rows.  All of it is a projection over the
sheet rows: no shuffle beyond the de-duplication of repeated lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.functions.payload import command_id, json_body, request_id, stable_hash
from waybill.functions.text import trimmed
from waybill.functions.time import epoch_millis, ntz, service_time
from waybill.sources.sheets import sheet_keys, sheet_lines
from waybill.sources.sinks import write_ledger, write_outbox
from waybill.sources.tables import Tables


def _null() -> Column:
    return F.lit(None).cast("string")


def _outbox(kind: str, method: str, run_id: str, id_parts: list[Column] | None = None) -> list[Column]:
    ident = command_id(kind, F.col("key"), run_id) if id_parts is None else stable_hash(F.lit(kind), *id_parts, F.lit(run_id))
    return [
        ident.alias("command_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(kind).alias("kind"),
        F.lit(method).alias("method"),
        F.col("key"),
    ]


# --------------------------------------------------------------------------
# Tracking-status updates


def status_update_commands(
    upload_rows: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    run_id: str = DEFAULT_RUN.run_id,
    list_name: str = "status_update",
    client_id: str = "oncall",
) -> DataFrame:
    """One POST per distinct sheet line of (tracking ID, booking, creation date, status)."""
    key = trimmed(F.col("tracking_id"))
    lines = sheet_lines(upload_rows, list_name).select(key.alias("key"), "sr_id", "creation_date", "status")
    valid = lines.where(F.col("key").isNotNull() & (F.col("key") != "") & (F.col("key") != "tracking_id")).distinct()
    t = service_time(as_of)
    body = F.struct(
        F.struct(
            F.col("status").alias("status"),
            F.col("key").alias("trackingId"),
            F.lit("").alias("statusLocation"),
            F.lit("string").alias("receivedBy"),
            F.lit("").alias("remarks"),
            F.col("creation_date").alias("creationDate"),
            t.alias("shipmentTimeStamp"),
            t.alias("eventTimeStamp"),
            F.lit("").alias("statusDescription"),
            F.col("sr_id").alias("serviceRequestId"),
        ).alias("shipments"),
        F.col("sr_id").alias("parentSrId"),
        F.lit(client_id).alias("clientId"),
    )
    id_parts = [F.col("key"), F.col("sr_id"), F.col("creation_date"), F.col("status")]
    return valid.select(*_outbox("status_update", "POST", run_id, id_parts), json_body(body).alias("body"))


# --------------------------------------------------------------------------
# Ready-to-dispatch events

DISPATCH_EVENT = "RtdFromFc"
DISPATCH_BS_TYPE = "GROCERY"
DISPATCH_FU_TYPE = "HANDOVER_GROUP"
DISPATCH_VERSION = "1.0.0"


def _dispatch_body(sr_id: Column, reference: Column, as_of: _dt.datetime, run_id: str, client_id: str, origin: str) -> Column:
    """The ready-to-dispatch event, with the explicit nulls its schema carries."""
    null = _null()
    tracking = F.struct(
        null.alias("active"),
        null.alias("referenceIdVersion"),
        null.alias("externalEntityIdentifier"),
        null.alias("orchestratorTaskId"),
        F.lit(DISPATCH_EVENT).alias("status"),
        null.alias("location"),
        service_time(as_of).alias("time"),
        F.lit(origin).alias("originSystem"),
        null.alias("trackingAttributes"),
        null.alias("plannerTaskId"),
        null.alias("user"),
        null.alias("note"),
        null.alias("reason"),
        sr_id.alias("serviceRequestId"),
        F.create_map().cast("map<string,string>").alias("eventAttributes"),
        F.substring(stable_hash(F.lit("dispatch_tracking"), sr_id, F.lit(run_id)), 1, 32).alias("uniqueIdHash"),
        F.lit(False).alias("isInternal"),
    )
    data = F.struct(
        null.alias("active"),
        null.alias("referenceIdVersion"),
        null.alias("externalEntityIdentifier"),
        sr_id.alias("serviceRequestId"),
        F.lit(client_id).alias("clientId"),
        reference.alias("clientServiceRequestId"),
        F.lit(DISPATCH_BS_TYPE).alias("serviceRequestType"),
        F.lit(DISPATCH_VERSION).alias("serviceRequestVersion"),
        F.lit(0).alias("dataVersion"),
        null.alias("bookingId"),
        F.lit(DISPATCH_FU_TYPE).alias("fulfillmentUnitType"),
        F.lit("Regular").alias("tier"),
        null.alias("bundleId"),
        null.alias("requestId"),
        null.alias("serviceStartDate"),
        null.alias("serviceCompletionDate"),
        null.alias("expectedCompletionDate"),
        null.alias("actualCompletionDate"),
        null.alias("serviceRequestHold"),
        F.lit(DISPATCH_EVENT).alias("status"),
        null.alias("priority"),
        null.alias("enterprise"),
        F.create_map().cast("map<string,string>").alias("serviceRequestData"),
        tracking.alias("trackingData"),
        F.array().cast("array<string>").alias("identityMappings"),
        F.create_map().cast("map<string,string>").alias("oldEntities"),
        F.lit("IncomingShipment").alias("shipmentType"),
        F.substring(stable_hash(F.lit("dispatch_data"), sr_id, F.lit(run_id)), 1, 32).alias("uniqueIdHash"),
    )
    return F.struct(
        request_id(f"{DISPATCH_EVENT}-", F.lit("dispatch_event"), sr_id, F.lit(run_id), length=32).alias("requestId"),
        F.lit(DISPATCH_EVENT).alias("eventName"),
        F.lit(origin).alias("eventSource"),
        F.lit(client_id).alias("clientId"),
        sr_id.alias("entityId"),
        F.lit("SR").alias("entityIdType"),
        F.struct(F.lit(DISPATCH_VERSION).alias("mode")).alias("eventContext"),
        data.alias("eventData"),
    )


def dispatch_event_commands(
    upload_rows: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    run_id: str = DEFAULT_RUN.run_id,
    list_name: str = "dispatch",
    client_id: str = "platform",
    origin: str = "booking-service",
) -> DataFrame:
    """One ready-to-dispatch event per distinct (booking, merchant reference) line."""
    lines = _dispatch_lines(upload_rows, list_name)
    valid = lines.where(F.col("valid")).select("key", "merchant_reference_id").distinct()
    body = _dispatch_body(F.col("key"), F.col("merchant_reference_id"), as_of, run_id, client_id, origin)
    return valid.select(
        *_outbox("dispatch_event", "POST", run_id, [F.col("key"), F.col("merchant_reference_id")]),
        F.col("merchant_reference_id"),
        F.lit(DISPATCH_EVENT).alias("event_name"),
        F.lit(DISPATCH_BS_TYPE).alias("bs_type"),
        F.lit(DISPATCH_FU_TYPE).alias("fu_type"),
        F.lit(DISPATCH_VERSION).alias("version"),
        json_body(body).alias("body"),
    )


def _dispatch_lines(upload_rows: DataFrame, list_name: str) -> DataFrame:
    key = trimmed(F.col("sr_id"))
    ref = trimmed(F.col("merchant_reference_id"))
    lines = sheet_lines(upload_rows, list_name).select("line_no", key.alias("key"), ref.alias("merchant_reference_id"))
    valid = (
        F.col("key").isNotNull() & (F.col("key") != "") & (F.col("key") != "sr_id")
        & F.col("merchant_reference_id").isNotNull() & (F.col("merchant_reference_id") != "")
    )
    return lines.withColumn("valid", F.coalesce(valid, F.lit(False)))


def dispatch_rejects(upload_rows: DataFrame, run_id: str = DEFAULT_RUN.run_id, list_name: str = "dispatch") -> DataFrame:
    """Ledger rows for sheet lines that cannot form a command."""
    lines = _dispatch_lines(upload_rows, list_name)
    return lines.where(~F.col("valid")).select(
        F.lit(run_id).alias("run_id"),
        F.lit("invalid_line").alias("outcome"),
        F.lit(list_name).alias("list_name"),
        "line_no",
        F.col("key").alias("sr_id"),
        "merchant_reference_id",
    )


def run_dispatch_events(upload_rows: DataFrame, out: str, run_id: str = DEFAULT_RUN.run_id, **params) -> None:
    """Write the dispatch commands to the outbox and the unusable lines to the ledger."""
    write_outbox(dispatch_event_commands(upload_rows, run_id=run_id, **params), f"{out}/outbox", run_id, "dispatch")
    write_ledger(dispatch_rejects(upload_rows, run_id), f"{out}/ledger", run_id, "dispatch")


# --------------------------------------------------------------------------
# Mark delivered


def mark_delivered_commands(
    upload_rows: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    run_id: str = DEFAULT_RUN.run_id,
    list_name: str = "mark_delivered",
) -> DataFrame:
    """One mark-delivered POST per distinct listed tracking ID."""
    keys = sheet_keys(upload_rows, list_name)
    body = F.struct(
        F.lit("Customer").alias("delivery_entity"),
        F.lit("CARRIER").alias("responsible"),
        epoch_millis(ntz(as_of)).alias("update_time"),
        F.lit("delivered").alias("status"),
        F.lit(False).alias("open_box_delivery"),
    )
    return keys.select(
        *_outbox("mark_delivered", "POST", run_id),
        F.concat(F.lit("/shipments/"), F.col("key"), F.lit("/update_status")).alias("path"),
        json_body(body).alias("body"),
    )


# --------------------------------------------------------------------------
# From a sheet to the outbox


def lines_without_key(upload_rows: DataFrame, run_id: str, list_name: str) -> DataFrame:
    """Ledger rows for the sheet lines that name no tracking ID."""
    key = trimmed(F.col("tracking_id"))
    usable = F.coalesce((key != "") & (key != "tracking_id"), F.lit(False))
    return sheet_lines(upload_rows, list_name).where(~usable).select(
        F.lit(run_id).alias("run_id"), F.lit("invalid_line").alias("outcome"), "list_name", "line_no", key.alias("tracking_id"), "sr_id"
    )


def run_status_updates(upload_rows: DataFrame, out: str, run_id: str = DEFAULT_RUN.run_id, **params) -> None:
    """Write the status updates to the outbox and the unusable lines to the ledger."""
    write_outbox(status_update_commands(upload_rows, run_id=run_id, **params), f"{out}/outbox", run_id, "status_update")
    write_ledger(lines_without_key(upload_rows, run_id, "status_update"), f"{out}/ledger", run_id, "status_update")


def run_mark_delivered(upload_rows: DataFrame, out: str, run_id: str = DEFAULT_RUN.run_id, **params) -> None:
    """Write the mark-delivered commands to the outbox and the unusable lines to the ledger."""
    write_outbox(mark_delivered_commands(upload_rows, run_id=run_id, **params), f"{out}/outbox", run_id, "mark_delivered")
    write_ledger(lines_without_key(upload_rows, run_id, "mark_delivered"), f"{out}/ledger", run_id, "mark_delivered")


def status_update_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return status_update_commands(Tables(spark, root).upload_rows)


def dispatch_event_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch_event_commands(Tables(spark, root).upload_rows)


def mark_delivered_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return mark_delivered_commands(Tables(spark, root).upload_rows)


MARK_DELIVERED_COMMANDS_SQL = """
WITH keys AS (
  SELECT DISTINCT trim(tracking_id) AS k FROM upload_rows
  WHERE list_name = 'mark_delivered' AND trim(tracking_id) <> '' AND trim(tracking_id) <> 'tracking_id')
SELECT sha256(to_json(['mark_delivered', k, 'run-20240301'])) AS command_id, 'run-20240301' AS run_id,
  'mark_delivered' AS kind, 'POST' AS method, k AS key, '/shipments/' || k || '/update_status' AS path,
  '{"delivery_entity":"Customer","responsible":"CARRIER","update_time":1709294400000,"status":"delivered","open_box_delivery":false}' AS body
FROM keys
"""

STATUS_UPDATE_COMMANDS_SQL = """
WITH lines AS (
  SELECT DISTINCT trim(tracking_id) AS k, sr_id, creation_date, status FROM upload_rows
  WHERE list_name = 'status_update' AND trim(tracking_id) <> '' AND trim(tracking_id) <> 'tracking_id')
SELECT sha256(to_json(['status_update', k, sr_id, creation_date, status, 'run-20240301'])) AS command_id,
  'run-20240301' AS run_id, 'status_update' AS kind, 'POST' AS method, k AS key,
  json_object('shipments', json_object('status', status, 'trackingId', k, 'statusLocation', '', 'receivedBy', 'string',
      'remarks', '', 'creationDate', creation_date, 'shipmentTimeStamp', '2024-03-01T17:30:00+05:30',
      'eventTimeStamp', '2024-03-01T17:30:00+05:30', 'statusDescription', '', 'serviceRequestId', sr_id),
    'parentSrId', sr_id, 'clientId', 'oncall')::VARCHAR AS body
FROM lines
"""
