"""Reports over the scan history (``tracking_events``).

The history is the largest table and one booking key can hold a large share
of it, so every report here is built from partial aggregates (``min``,
``max``, ``max_by``, ``count``) that reduce a hot key on the map side.  Where
a per-key order is needed (positions, sessions), the key is first cut into
time buckets so no single task sorts a hot key whole.

"Distinct ids" means copies of a row count once; copies are whole, so
``dropDuplicates(["id"])`` keeps any of them.  Reports whose result cannot
change under copies (minimum, maximum, latest) skip that shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, REPROMISE_NOTE
from waybill.functions.status import direction, normalize_status
from waybill.functions.text import trimmed
from waybill.functions.time import hours_between, micros_between, ntz
from waybill.operators.aggregates import exact_median, milestone_times
from waybill.operators.joins import latest_matching
from waybill.operators.sequence import position_within_key, runs_within_key, with_previous
from waybill.session import scratch_path
from waybill.sources.sinks import write_partitioned
from waybill.sources.tables import Tables

EVENT_COLUMNS = ["id", "shard_key", "status", "time", "created_at", "location", "origin_system", "notes"]
LATEST = ["created_at", "id"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (rows sharing an id are whole copies)."""
    return events.dropDuplicates(["id"])


# --------------------------------------------------------------------------
# Clean event table


def ingest_tracking_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw scans into the clean table and the quarantine.

    Clean: one row per id among rows with an event time, columns unchanged,
    plus ``event_day``.  Quarantine: rows whose time is NULL, as received.
    """
    clean = distinct_events(events.where(F.col("time").isNotNull())).withColumn("event_day", F.to_date("time"))
    quarantine = events.where(F.col("time").isNull())
    return clean.select(*EVENT_COLUMNS, "event_day"), quarantine


def write_clean_events(clean: DataFrame, quarantine: DataFrame, path: str) -> None:
    """Write the clean table partitioned by ``event_day`` and the quarantine
    beside it.  A rerun replaces both tables, days that are gone included."""
    write_partitioned(clean, f"{path}/events", ["event_day"], whole=True)
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")


INGEST_TRACKING_EVENTS_SQL = """
SELECT DISTINCT ON (id) id, shard_key, status, time, created_at, location, origin_system, notes,
       CAST(time AS DATE) AS event_day
FROM tracking_events WHERE time IS NOT NULL
"""


def event_repeat_report(events: DataFrame) -> DataFrame:
    """Ids delivered in two or more rows, with their number of copies."""
    grouped = events.groupBy("id").agg(
        F.min("shard_key").alias("shard_key"), F.count(F.lit(1)).alias("copies"), F.min("created_at").alias("created_at")
    )
    return grouped.where(F.col("copies") >= 2).select("id", "shard_key", "copies", "created_at")


EVENT_REPEAT_REPORT_SQL = """
SELECT id, min(shard_key) AS shard_key, count(*) AS copies, min(created_at) AS created_at
FROM tracking_events GROUP BY id HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------
# Per-key summaries


def milestone_times_report(events: DataFrame) -> DataFrame:
    return milestone_times(events.select("shard_key", "status", "time"))


MILESTONE_TIMES_SQL = """
SELECT shard_key,
  min(time) FILTER (WHERE status = 'PickupReceived') AS pickup_at,
  min(time) FILTER (WHERE status = 'InscannedAtFacility') AS mh_in_scan_at,
  min(time) FILTER (WHERE status = 'InscannedAtDH') AS dh_in_scan_at,
  min(time) FILTER (WHERE status = 'ShipmentRtoConfirmed') AS rto_requested_at,
  min(time) FILTER (WHERE status = 'ShipmentDelivered') AS delivered_at
FROM tracking_events GROUP BY shard_key
"""


def latest_scans(service_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Per booking: latest delivery-hub scan, latest first-hub scan from the
    hub system, and whether any scan asked for a new promise date."""
    relevant = events.where(
        F.col("status").isin("InscannedAtDH", "InscannedAtFacility") | (F.col("notes") == REPROMISE_NOTE)
    )
    dh = F.col("status") == "InscannedAtDH"
    mh = (F.col("status") == "InscannedAtFacility") & (F.col("origin_system") == "HUB")
    per_key = latest_matching(
        relevant,
        "shard_key",
        LATEST,
        {"dh": (dh, ["location", "time"]), "mh": (mh, ["location", "time"])},
        extra=[F.max(F.coalesce(F.col("notes") == REPROMISE_NOTE, F.lit(False))).alias("repromise")],
    )
    joined = service_requests.select("sr_id").join(per_key, F.col("sr_id") == F.col("shard_key"), "left")
    return joined.select(
        "sr_id",
        F.col("dh_location"),
        F.col("dh_time"),
        F.col("mh_location"),
        F.col("mh_time"),
        F.coalesce(F.col("repromise"), F.lit(False)).alias("repromise"),
    )


LATEST_SCANS_SQL = """
SELECT s.sr_id,
  (SELECT location FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.status = 'InscannedAtDH'
     ORDER BY created_at DESC, id DESC LIMIT 1) AS dh_location,
  (SELECT time FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.status = 'InscannedAtDH'
     ORDER BY created_at DESC, id DESC LIMIT 1) AS dh_time,
  (SELECT location FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.status = 'InscannedAtFacility'
     AND e.origin_system = 'HUB' ORDER BY created_at DESC, id DESC LIMIT 1) AS mh_location,
  (SELECT time FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.status = 'InscannedAtFacility'
     AND e.origin_system = 'HUB' ORDER BY created_at DESC, id DESC LIMIT 1) AS mh_time,
  EXISTS (SELECT 1 FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.notes = 'REPROMISE_REQUEST') AS repromise
FROM service_requests s
"""


def last_transitions(events: DataFrame) -> DataFrame:
    """Per key: final status by ingest order, the status before it, and the
    number of distinct events.

    Only the two newest events of a key are needed: Spark keeps them per task
    before the shuffle, so a key with a large share of the history sends two
    rows per task, and its count is summed the same way.
    """
    distinct = events.select("shard_key", "id", "created_at", "status").distinct()
    newest = Window.partitionBy("shard_key").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = distinct.withColumn("rank", F.row_number().over(newest)).where("rank <= 2")
    at = lambda rank, column: F.max(F.when(F.col("rank") == rank, F.col(column)))
    last = ranked.groupBy("shard_key").agg(
        at(1, "status").alias("last_status"), at(2, "status").alias("previous_status"), at(1, "created_at").alias("last_created_at")
    )
    counts = distinct.groupBy("shard_key").agg(F.count(F.lit(1)).alias("events"))
    return last.join(counts.withColumnRenamed("shard_key", "_key"), F.col("shard_key").eqNullSafe(F.col("_key"))).drop("_key")


LAST_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events),
r AS (SELECT *, row_number() OVER (PARTITION BY shard_key ORDER BY created_at DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY shard_key) AS n FROM d)
SELECT a.shard_key, a.status AS last_status, b.status AS previous_status, a.created_at AS last_created_at, a.n AS events
FROM r a LEFT JOIN r b ON b.shard_key = a.shard_key AND b.rn = 2
WHERE a.rn = 1
"""


def _folded(c):
    return F.lower(trimmed(c))


def status_drift(service_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Bookings whose stored status differs from their latest scan's status,
    ignoring case and surrounding white space."""
    latest = events.groupBy("shard_key").agg(F.max(F.struct("created_at", "id", "status")).alias("l"))
    joined = service_requests.select("sr_id", "status").join(latest, F.col("sr_id") == F.col("shard_key"))
    return joined.where(_folded(F.col("status")) != _folded(F.col("l.status"))).select(
        "sr_id",
        F.col("status").alias("request_status"),
        F.col("l.status").alias("latest_event_status"),
        F.col("l.created_at").alias("latest_event_at"),
    )


STATUS_DRIFT_SQL = """
WITH l AS (SELECT shard_key, arg_max(status, (created_at, id)) AS st, max(created_at) AS at FROM tracking_events GROUP BY shard_key)
SELECT s.sr_id, s.status AS request_status, l.st AS latest_event_status, l.at AS latest_event_at
FROM service_requests s JOIN l ON l.shard_key = s.sr_id
WHERE lower(trim(s.status)) <> lower(trim(l.st))
"""


def enriched_tracking_events(events: DataFrame, service_requests: DataFrame) -> DataFrame:
    """The scan fact table: each distinct event with its 1-based position in
    its key's history (by ``created_at``, then ``id``), normalized status and
    booking attributes."""
    distinct = events.select(*[c for c in EVENT_COLUMNS if c != "notes"]).distinct()
    positioned = position_within_key(distinct, "shard_key", LATEST, F.date_trunc("hour", F.col("created_at")))
    bookings = service_requests.select(F.col("sr_id"), "client_id", "sr_type")
    joined = positioned.join(bookings, positioned["shard_key"] == bookings["sr_id"], "left")
    d = direction(F.col("sr_type"))
    return joined.select(
        "id", "shard_key", "seq", "status",
        normalize_status(F.col("status"), d).alias("normalized_status"),
        "time", "created_at", "location", "origin_system", "client_id", "sr_type", d.alias("direction"),
    )


def write_enriched_events(df: DataFrame, path: str) -> None:
    """Write the fact table partitioned by the date of ``created_at``."""
    write_partitioned(df.withColumn("created_day", F.to_date("created_at")), path, ["created_day"], whole=True)


ENRICHED_TRACKING_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY shard_key ORDER BY created_at, id) AS INTEGER) AS seq FROM d),
j AS (SELECT p.*, s.client_id, s.sr_type,
             CASE WHEN coalesce(contains(s.sr_type, 'RVP'), false) THEN 'REVERSE' ELSE 'FORWARD' END AS direction
      FROM p LEFT JOIN service_requests s ON s.sr_id = p.shard_key)
SELECT id, shard_key, seq, status,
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
    ELSE 'Created' END AS normalized_status,
  time, created_at, location, origin_system, client_id, sr_type, direction
FROM j
"""


def status_periods(events: DataFrame) -> DataFrame:
    """Each booking's status history as periods: the longest runs of scans with the
    same status in ingest order, ignoring case and surrounding white space.

    ``valid_to`` is exclusive and NULL for the current period, so the status at any
    past time ``t`` is the period with ``valid_from <= t < valid_to``."""
    distinct = events.select("id", "shard_key", "created_at", "status").distinct()
    runs = runs_within_key(distinct, "shard_key", LATEST, F.date_trunc("hour", F.col("created_at")), _folded(F.col("status")))
    return runs.select(
        "shard_key",
        F.col("run").alias("period_no"),
        "status",
        F.col("created_at").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"),
        F.col("rows").alias("events"),
    )


STATUS_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events),
f AS (SELECT *, lower(trim(status, E' \\t\\n\\r\\f\\v')) AS folded FROM d),
s AS (SELECT *, CASE WHEN lag(folded) OVER w IS NOT DISTINCT FROM folded AND lag(id) OVER w IS NOT NULL THEN 0 ELSE 1 END AS starts
      FROM f WINDOW w AS (PARTITION BY shard_key ORDER BY created_at, id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY shard_key ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS period_no FROM s),
p AS (SELECT shard_key, CAST(period_no AS BIGINT) AS period_no, arg_min(status, (created_at, id)) AS status,
             min(created_at) AS valid_from, count(*) AS events FROM n GROUP BY shard_key, n.period_no)
SELECT shard_key, period_no, status, valid_from, lead(valid_from) OVER (PARTITION BY shard_key ORDER BY period_no) AS valid_to, events FROM p
"""


def hub_moves(events: DataFrame) -> DataFrame:
    """Every move of a booking from one hub to another: ``(from_hub, to_hub, shard_key,
    micros)``, from consecutive located scans in the order of their event times."""
    located = events.where("time IS NOT NULL AND location IS NOT NULL").select("id", "shard_key", "time", "location").distinct()
    paired = with_previous(located, "shard_key", ["time", "id"], F.date_trunc("hour", F.col("time")), ["time", "location"])
    return paired.where(F.col("previous.location") != F.col("location")).select(
        F.col("previous.location").alias("from_hub"), F.col("location").alias("to_hub"), "shard_key",
        micros_between(F.col("time"), F.col("previous.time")).alias("micros"),
    )


def hub_lane_transit(moves: DataFrame) -> DataFrame:
    """Per lane between two hubs: moves, bookings, exact median and greatest hours.

    ``moves`` (see :func:`hub_moves`) is read twice, so it is best stored first."""
    lane = ["from_hub", "to_hub"]
    per_booking = moves.groupBy(*lane, "shard_key").agg(F.count("*").alias("n"), F.max("micros").alias("longest"))
    lanes = per_booking.groupBy(*lane).agg(F.sum("n").alias("moves"), F.count("*").alias("bookings"), F.max("longest").alias("longest"))
    medians = exact_median(moves, lane, "micros", width=60_000_000)
    hours = lambda c: F.col(c) / F.lit(3_600_000_000.0)
    return lanes.join(medians, lane).select(*lane, "moves", "bookings", hours("median").alias("median_hours"), hours("longest").alias("max_hours"))


HUB_LANE_TRANSIT_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events WHERE time IS NOT NULL AND location IS NOT NULL),
p AS (SELECT shard_key, location, time, lag(location) OVER w AS from_hub, lag(time) OVER w AS left_at
      FROM d WINDOW w AS (PARTITION BY shard_key ORDER BY time, id)),
m AS (SELECT from_hub, location AS to_hub, shard_key, (epoch_us(time) - epoch_us(left_at)) / 3600000000.0 AS hours
      FROM p WHERE from_hub <> location)
SELECT from_hub, to_hub, count(*) AS moves, count(DISTINCT shard_key) AS bookings, median(hours) AS median_hours, max(hours) AS max_hours
FROM m GROUP BY from_hub, to_hub
"""


def failed_delivery_attempts(events: DataFrame) -> DataFrame:
    """Keys with failed delivery attempts: count, first and last attempt
    times, and whether the key was finally delivered or sent back."""
    attempt = F.col("status") == "ShipmentUndeliveredAttempted"
    relevant = distinct_events(
        events.where(F.col("status").isin("ShipmentUndeliveredAttempted", "ShipmentDelivered", "ShipmentRtoConfirmed")).select(
            "id", "shard_key", "status", "time"
        )
    )
    grouped = relevant.groupBy("shard_key").agg(
        F.count(F.when(attempt, F.lit(1))).alias("attempts"),
        F.min(F.when(attempt, F.col("time"))).alias("first_attempt_at"),
        F.max(F.when(attempt, F.col("time"))).alias("last_attempt_at"),
        F.max(F.col("status") == "ShipmentDelivered").alias("delivered"),
        F.max(F.col("status") == "ShipmentRtoConfirmed").alias("returned"),
    )
    return grouped.where(F.col("attempts") > 0)


FAILED_DELIVERY_ATTEMPTS_SQL = """
SELECT shard_key,
  count(DISTINCT id) FILTER (WHERE status = 'ShipmentUndeliveredAttempted') AS attempts,
  min(time) FILTER (WHERE status = 'ShipmentUndeliveredAttempted') AS first_attempt_at,
  max(time) FILTER (WHERE status = 'ShipmentUndeliveredAttempted') AS last_attempt_at,
  bool_or(status = 'ShipmentDelivered') AS delivered,
  bool_or(status = 'ShipmentRtoConfirmed') AS returned
FROM tracking_events GROUP BY shard_key
HAVING count(*) FILTER (WHERE status = 'ShipmentUndeliveredAttempted') > 0
"""


# --------------------------------------------------------------------------
# Booking-level timings


def transit_times(service_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Hours from the first pickup scan to the first delivery scan per booking."""
    relevant = events.where(F.col("status").isin("PickupReceived", "ShipmentDelivered"))
    per_key = relevant.groupBy("shard_key").agg(
        F.min(F.when(F.col("status") == "PickupReceived", F.col("time"))).alias("pickup_at"),
        F.min(F.when(F.col("status") == "ShipmentDelivered", F.col("time"))).alias("delivered_at"),
    ).where(F.col("pickup_at").isNotNull() & F.col("delivered_at").isNotNull())
    joined = service_requests.select("sr_id", "client_id", "sr_type").join(
        per_key, F.col("sr_id") == F.col("shard_key")
    )
    return joined.select(
        "sr_id", "client_id", "sr_type", "pickup_at", "delivered_at",
        hours_between(F.col("delivered_at"), F.col("pickup_at")).alias("transit_hours"),
    )


TRANSIT_TIMES_SQL = """
WITH m AS (
  SELECT shard_key,
    min(time) FILTER (WHERE status = 'PickupReceived') AS pickup_at,
    min(time) FILTER (WHERE status = 'ShipmentDelivered') AS delivered_at
  FROM tracking_events GROUP BY shard_key)
SELECT s.sr_id, s.client_id, s.sr_type, m.pickup_at, m.delivered_at,
       (epoch_us(m.delivered_at) - epoch_us(m.pickup_at)) / 3600000000.0 AS transit_hours
FROM service_requests s JOIN m ON m.shard_key = s.sr_id
WHERE m.pickup_at IS NOT NULL AND m.delivered_at IS NOT NULL
"""


def approx_transit_quantiles(transit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per client: exact booking count, approximate median and 90th percentile
    of transit hours (``percentile_approx``: a mergeable sketch, partial per task)."""
    return transit.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx("transit_hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("transit_hours", 0.9, accuracy).alias("p90_hours"),
    )


def promise_adherence(service_requests: DataFrame, events: DataFrame, as_of: _dt.datetime = DEFAULT_RUN.as_of) -> DataFrame:
    """Per client and promised day: bookings delivered by their promise, late, or not at all."""
    due = service_requests.where(
        F.col("service_completion_date").isNotNull() & (F.col("service_completion_date") < F.to_date(ntz(as_of)).cast("timestamp_ntz"))
    ).select("sr_id", "client_id", "service_completion_date")
    delivered = events.where(F.col("status") == "ShipmentDelivered").groupBy("shard_key").agg(
        F.min("time").alias("delivered_at")
    )
    joined = due.join(delivered, F.col("sr_id") == F.col("shard_key"), "left")
    on_time = F.col("delivered_at") <= F.col("service_completion_date")
    return joined.groupBy("client_id", F.to_date("service_completion_date").alias("due_day")).agg(
        F.count(F.lit(1)).alias("due"),
        F.count(F.when(on_time, F.lit(1))).alias("on_time"),
        F.count(F.when(~on_time, F.lit(1))).alias("late"),
        F.count(F.when(F.col("delivered_at").isNull(), F.lit(1))).alias("not_delivered"),
    )


PROMISE_ADHERENCE_SQL = """
WITH d AS (SELECT shard_key, min(time) AS delivered_at FROM tracking_events WHERE status = 'ShipmentDelivered' GROUP BY shard_key)
SELECT s.client_id, CAST(s.service_completion_date AS DATE) AS due_day, count(*) AS due,
  count(*) FILTER (WHERE d.delivered_at <= s.service_completion_date) AS on_time,
  count(*) FILTER (WHERE d.delivered_at > s.service_completion_date) AS late,
  count(*) FILTER (WHERE d.delivered_at IS NULL) AS not_delivered
FROM service_requests s LEFT JOIN d ON d.shard_key = s.sr_id
WHERE s.service_completion_date IS NOT NULL AND CAST(s.service_completion_date AS DATE) < DATE '2024-03-01'
GROUP BY 1, 2
"""


def rto_rate_by_client(service_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Per client and booking week (Monday start): share of forward bookings
    that turned into a return to origin."""
    forward = service_requests.where(~F.col("sr_type").contains("RVP")).select("sr_id", "client_id", "created_at")
    rto_keys = events.where(F.col("status") == "ShipmentRtoConfirmed").select(F.col("shard_key").alias("__k")).distinct()
    flagged = forward.join(rto_keys.withColumn("__rto", F.lit(True)), F.col("sr_id") == F.col("__k"), "left")
    grouped = flagged.groupBy("client_id", F.date_trunc("week", F.col("created_at")).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count(F.col("__rto")).alias("rto_bookings")
    )
    return grouped.withColumn("rto_rate", F.col("rto_bookings").cast("double") / F.col("bookings"))


RTO_RATE_BY_CLIENT_SQL = """
SELECT client_id, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS bookings,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.status = 'ShipmentRtoConfirmed')) AS rto_bookings,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tracking_events e WHERE e.shard_key = s.sr_id AND e.status = 'ShipmentRtoConfirmed'))::DOUBLE / count(*) AS rto_rate
FROM service_requests s WHERE NOT contains(sr_type, 'RVP')
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Hub workload


def late_event_report(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day and hub: scans, scans ingested over an hour late, worst lag."""
    timed = distinct_events(events.where(F.col("time").isNotNull()).select("id", "time", "created_at", "location"))
    lag_micros = micros_between(F.col("created_at"), F.col("time"))
    grouped = timed.withColumn("__lag", lag_micros).groupBy(F.to_date("time").alias("event_day"), "location").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("__lag") > late_after_seconds * 1_000_000, F.lit(1))).alias("late_events"),
        F.max("__lag").alias("__max"),
    )
    return grouped.select(
        "event_day", "location", "events", "late_events", F.floor(F.col("__max") / 1_000_000).cast("bigint").alias("max_lag_seconds")
    )


LATE_EVENT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events WHERE time IS NOT NULL)
SELECT CAST(time AS DATE) AS event_day, location, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(time) > 3600000000) AS late_events,
  CAST(floor(max(epoch_us(created_at) - epoch_us(time)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM d GROUP BY 1, 2
"""


def hub_daily_scans(events: DataFrame) -> DataFrame:
    """Per hub and event day: scans, distinct bookings, first and last scan."""
    located = distinct_events(
        events.where(F.col("time").isNotNull() & F.col("location").isNotNull()).select("id", "shard_key", "time", "location")
    )
    # Per (hub, day, booking) first, then per (hub, day): one scan, and a
    # busy hub's day is spread over tasks by booking.
    per_booking = located.groupBy("location", F.to_date("time").alias("event_day"), "shard_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("lo"), F.max("time").alias("hi")
    )
    return per_booking.groupBy("location", "event_day").agg(
        F.sum("n").alias("scans"),
        F.count(F.lit(1)).alias("bookings"),
        F.min("lo").alias("first_scan_at"),
        F.max("hi").alias("last_scan_at"),
    )


HUB_DAILY_SCANS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM tracking_events WHERE time IS NOT NULL AND location IS NOT NULL)
SELECT location, CAST(time AS DATE) AS event_day, count(*) AS scans, count(DISTINCT shard_key) AS bookings,
       min(time) AS first_scan_at, max(time) AS last_scan_at
FROM d GROUP BY 1, 2
"""


def top_hubs_by_scans(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest hubs by distinct scans, ranked 1..k (ties by location).

    The per-hub count is a partial aggregate; the top-k is Spark's
    ``TakeOrderedAndProject`` (a bounded heap per task), and the rank window
    sees only the ``k`` survivors.
    """
    located = distinct_events(events.where(F.col("location").isNotNull()).select("id", "location"))
    counts = located.groupBy("location").agg(F.count(F.lit(1)).alias("scans"))
    top = counts.orderBy(F.col("scans").desc(), F.col("location").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("scans").desc(), F.col("location").asc()))
    return top.select(rank.cast("int").alias("rank"), "location", "scans")


TOP_HUBS_BY_SCANS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT id) DESC, location) AS INTEGER) AS rank, location, count(DISTINCT id) AS scans
FROM tracking_events WHERE location IS NOT NULL GROUP BY location
ORDER BY scans DESC, location LIMIT 20
"""


def distinct_estimate(column: str, lg_config_k: int = 14):
    """Approximate distinct count from a DataSketches HLL sketch.

    Sketches start in an exact sparse mode for small sets, aggregate
    partially per task, and can be stored and merged later (``hll_union_agg``)
    for dashboards over longer ranges.  ``lg_config_k`` 14 gives a relative
    standard error of about 0.8%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k)).cast("double")


def approx_daily_active_bookings(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct bookings scanned per event day."""
    return events.where(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("event_day")).agg(
        distinct_estimate("shard_key", lg_config_k).alias("bookings")
    )


def approx_hub_distinct_bookings(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per hub: exact distinct scans and approximate distinct bookings."""
    located = distinct_events(events.where(F.col("location").isNotNull()).select("id", "location", "shard_key"))
    return located.groupBy("location").agg(
        F.count(F.lit(1)).alias("scans"),
        distinct_estimate("shard_key", lg_config_k).alias("bookings"),
    )


# --------------------------------------------------------------------------
# Sessions


def scan_sessions(events: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Split each key's scans into sessions separated by more than ``gap_hours``.

    Scans are first reduced per (key, calendar day) to first/last time and
    count: within one day every gap is under 24 hours, so a session boundary
    can only fall between days.  The boundary test and running session number
    then run over one row per (key, day), which is small even for a hot key,
    and a final aggregate folds days into sessions.
    """
    timed = distinct_events(events.where(F.col("time").isNotNull()).select("id", "shard_key", "time"))
    daily = timed.groupBy("shard_key", F.to_date("time").alias("__day")).agg(
        F.min("time").alias("__first"), F.max("time").alias("__last"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy("shard_key").orderBy("__day")
    prev_last = F.lag("__last").over(w)
    gap = micros_between(F.col("__first"), prev_last)
    starts = daily.withColumn("__new", F.when(prev_last.isNull() | (gap > gap_hours * 3_600_000_000), 1).otherwise(0))
    numbered = starts.withColumn("__session", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("shard_key", "__session").agg(
        F.min("__first").alias("session_start"), F.max("__last").alias("session_end"), F.sum("__n").alias("scans")
    ).select("shard_key", "session_start", "session_end", F.col("scans").cast("bigint").alias("scans"))


SCAN_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (id) id, shard_key, time FROM tracking_events WHERE time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(time) OVER (PARTITION BY shard_key ORDER BY time, id) IS NULL
                       OR epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY shard_key ORDER BY time, id)) > 86400000000
                     THEN 1 ELSE 0 END AS new_session FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY shard_key ORDER BY time, id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT shard_key, min(time) AS session_start, max(time) AS session_end, count(*) AS scans FROM s GROUP BY shard_key, session
"""


# --------------------------------------------------------------------------
# Jobs


def ingest_tracking_events_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_tracking_events(Tables(spark, root).tracking_events)[0]


def event_repeat_report_job(spark: SparkSession, root: str) -> DataFrame:
    return event_repeat_report(Tables(spark, root).tracking_events)


def milestone_times_job(spark: SparkSession, root: str) -> DataFrame:
    return milestone_times_report(Tables(spark, root).tracking_events)


def latest_scans_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_scans(t.service_requests, t.tracking_events)


def last_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return last_transitions(Tables(spark, root).tracking_events)


def status_drift_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return status_drift(t.service_requests, t.tracking_events)


def enriched_tracking_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enriched_tracking_events(t.tracking_events, t.service_requests)


def status_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return status_periods(Tables(spark, root).tracking_events)


def hub_lane_transit_job(spark: SparkSession, root: str) -> DataFrame:
    moves = hub_moves(Tables(spark, root).tracking_events)
    path = scratch_path(spark, "hub_moves")
    moves.write.parquet(path)
    return hub_lane_transit(spark.read.schema(moves.schema).parquet(path))


def failed_delivery_attempts_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_delivery_attempts(Tables(spark, root).tracking_events)


def transit_times_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return transit_times(t.service_requests, t.tracking_events)


def approx_transit_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_transit_quantiles(transit_times(t.service_requests, t.tracking_events))


def promise_adherence_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return promise_adherence(t.service_requests, t.tracking_events)


def rto_rate_by_client_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rto_rate_by_client(t.service_requests, t.tracking_events)


def late_event_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_event_report(Tables(spark, root).tracking_events)


def hub_daily_scans_job(spark: SparkSession, root: str) -> DataFrame:
    return hub_daily_scans(Tables(spark, root).tracking_events)


def top_hubs_by_scans_job(spark: SparkSession, root: str) -> DataFrame:
    return top_hubs_by_scans(Tables(spark, root).tracking_events)


def approx_daily_active_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_bookings(Tables(spark, root).tracking_events)


def approx_hub_distinct_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_hub_distinct_bookings(Tables(spark, root).tracking_events)


def scan_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_sessions(Tables(spark, root).tracking_events)
