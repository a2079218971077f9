"""Audit of status messages pushed to partners.

A scan with a substring test: no shuffle for the day's audit, one partial
aggregate for the daily volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, KEY_PUSH_EVENTS
from waybill.functions.json import is_whole_json_object, parse_document
from waybill.functions.text import contains_any, prefix_before
from waybill.operators.joins import semi_join
from waybill.sources.sinks import write_report
from waybill.sources.tables import Tables, scan_day


def is_key_event() -> Column:
    """``group_id || ',' || message`` mentions a key event (case-sensitive);
    false when the message is NULL."""
    return contains_any(F.concat(F.col("group_id"), F.lit(","), F.col("message")), KEY_PUSH_EVENTS)


def push_audit(
    outbound_messages: DataFrame, day: _dt.date = DEFAULT_RUN.push_day, prefix: str = DEFAULT_RUN.push_prefix
) -> DataFrame:
    """One day's messages pushed to one partner, each flagged when it mentions a key event."""
    todays = scan_day(outbound_messages, day)
    return todays.where(F.col("group_id").startswith(prefix)).select("group_id", "message", is_key_event().alias("is_key_event"))


def run_push_audit(outbound_messages: DataFrame, path: str, **params) -> tuple[int, int]:
    """Write all of the day's rows and the key-event subset as two headed CSVs."""
    audit = push_audit(outbound_messages, **params)
    everything = write_report(audit, f"{path}/all")
    key_events = write_report(audit.where(F.col("is_key_event")), f"{path}/key_events")
    return everything.rows, key_events.rows


def partner_push_daily(outbound_messages: DataFrame) -> DataFrame:
    """Per day and partner prefix: messages, distinct shipments, key-event messages."""
    tagged = outbound_messages.select("day", prefix_before(F.col("group_id")).alias("prefix"), "group_id", is_key_event().alias("k"))
    per_group = tagged.groupBy("day", "prefix", "group_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("k"), F.lit(1))).alias("k")
    )
    return per_group.groupBy("day", "prefix").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("shipments"), F.sum("k").alias("key_event_messages")
    )


def missed_partner_updates(shipments: DataFrame, outbound_messages: DataFrame) -> DataFrame:
    """Delivered shipments whose partner got messages, but none whose event is the delivery:
    ``(prefix, tracking_id, messages, last_day)``."""
    dash = F.instr("group_id", "-")
    event = F.when(is_whole_json_object("message"), parse_document("message", "event STRING")["event"])
    per_partner = outbound_messages.where(dash > 0).groupBy(
        prefix_before(F.col("group_id")).alias("prefix"), F.substr("group_id", dash + 1).alias("tracking_id")
    ).agg(F.count("*").alias("messages"), F.max("day").alias("last_day"), F.max(F.coalesce(event == "shipment_delivered", F.lit(False))).alias("told"))
    delivered = shipments.where("state = 'delivered'").select("vendor_tracking_id")
    missed = semi_join(per_partner.where("NOT told"), delivered, "tracking_id", "vendor_tracking_id")
    return missed.select("prefix", "tracking_id", "messages", "last_day")


MISSED_PARTNER_UPDATES_SQL = """
WITH m AS (
  SELECT split_part(group_id, '-', 1) AS prefix, substr(group_id, instr(group_id, '-') + 1) AS tracking_id, day,
         coalesce(json_extract_string(try_cast(message AS JSON), '$.event') = 'shipment_delivered', false) AS told
  FROM outbound_messages WHERE contains(group_id, '-'))
SELECT prefix, tracking_id, count(*) AS messages, max(day) AS last_day FROM m GROUP BY prefix, tracking_id
HAVING NOT bool_or(told) AND tracking_id IN (SELECT vendor_tracking_id FROM shipments WHERE state = 'delivered')
"""


_KEY_EVENT_SQL = """coalesce(contains(group_id || ',' || message, 'pickup_done')
    OR contains(group_id || ',' || message, 'pickup_cancelled')
    OR contains(group_id || ',' || message, 'shipment_dispatched')
    OR contains(group_id || ',' || message, 'shipment_delivered'), false)"""

PUSH_AUDIT_SQL = f"""
SELECT group_id, message, {_KEY_EVENT_SQL} AS is_key_event
FROM outbound_messages WHERE day = DATE '2024-02-29' AND starts_with(group_id, 'PA')
"""

PARTNER_PUSH_DAILY_SQL = f"""
SELECT day, split_part(group_id, '-', 1) AS prefix, count(*) AS messages, count(DISTINCT group_id) AS shipments,
       count(*) FILTER (WHERE {_KEY_EVENT_SQL}) AS key_event_messages
FROM outbound_messages GROUP BY 1, 2
"""


def push_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return push_audit(Tables(spark, root).outbound_messages)


def partner_push_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return partner_push_daily(Tables(spark, root).outbound_messages)


def missed_partner_updates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missed_partner_updates(t.shipments, t.outbound_messages)
