"""Reverse bookings: address checks and rollback of bookings stuck in SentToAssets.

Listed tracking IDs are resolved to request documents with a join: each
document's last payload element is exploded into the tracking IDs it names
(pickup vendor and every vendor), semi-joined to the listed keys, so the
explode runs once per document and the key list can be broadcast or
shuffled as its size dictates.  The rollback is planned as data (one outcome
per key), then turned into commands, a new request snapshot and an opt-in
history delete, each a join against the plan's ok rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, ROLLBACK_BAD_STATUS, ROLLBACK_ORIGIN, ROLLBACK_STATE_MACHINES
from waybill.functions.json import array_at, has_key, is_json_object, parse_document
from waybill.functions.payload import command_id, json_body, request_id
from waybill.operators.filters import mismatch
from waybill.operators.joins import apply_updates
from waybill.schemas import REQUEST_DOC_JSON
from waybill.sources.sheets import sheet_keys
from waybill.sources.sinks import write_ledger, write_table_version
from waybill.sources.tables import Tables


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


LAST_FIELDS = [
    "has_status_code", "pickup_tracking_id", "source_address_id", "return_address_id", "history",
    "client_id", "merchant_reference_id", "vendor_id", "vendor_code", "vendor_name", "vendor_tracking_id",
]


def last_elements(request_docs: DataFrame) -> DataFrame:
    """Per request document that is JSON with at least one payload element:
    the fields of its last element as flat columns, whether the body has a
    ``statusCode`` key, and every tracking ID the last element names."""
    parsed = request_docs.where(is_json_object("body")).select(
        "sr_id", has_key("body", "statusCode").alias("has_status_code"), parse_document("body", REQUEST_DOC_JSON)["payload"].alias("payload")
    )
    last = array_at(F.col("payload"), -1)
    sr = last["serviceRequest"]
    d = sr["serviceRequestData"]
    vendor = array_at(d["vendors"], 1)
    named = F.array_distinct(
        F.concat(
            F.coalesce(d["pickupVendor"]["trackingIds"], _empty_strings()),
            F.coalesce(F.flatten(F.transform(d["vendors"], lambda v: F.coalesce(v["trackingIds"], _empty_strings()))), _empty_strings()),
        )
    )
    flat = parsed.where(F.coalesce(F.size("payload"), F.lit(0)) > 0).select(
        "sr_id",
        "has_status_code",
        array_at(d["pickupVendor"]["trackingIds"], 1).alias("pickup_tracking_id"),
        d["source"]["address"]["addressId"].alias("source_address_id"),
        d["returnLocation"]["address"]["addressId"].alias("return_address_id"),
        F.transform(last["serviceRequestsTrackData"], lambda x: x["status"]).alias("history"),
        sr["clientId"].alias("client_id"),
        sr["clientServiceRequestId"].alias("merchant_reference_id"),
        vendor["vendorId"].alias("vendor_id"),
        vendor["vendorCode"].alias("vendor_code"),
        vendor["name"].alias("vendor_name"),
        array_at(vendor["trackingIds"], 1).alias("vendor_tracking_id"),
        named.alias("named"),
    )
    return flat


def resolve_keys(keys: DataFrame, request_docs: DataFrame) -> DataFrame:
    """Every listed key with each booking whose document names it: one row
    per (key, sr_id), or one row with NULL ``sr_id`` for a key no document
    names.  The documents' names are first cut down to the listed keys, an inner
    join in which the short key list can be broadcast."""
    docs = last_elements(request_docs)
    named = docs.select("sr_id", *LAST_FIELDS, F.explode("named").alias("key")).join(keys.select("key"), "key")
    return keys.join(named.dropDuplicates(["key", "sr_id"]), "key", "left")


def address_mismatches(request_docs: DataFrame, upload_rows: DataFrame, list_name: str = "address_check") -> tuple[DataFrame, DataFrame]:
    """``(mismatches, ledger)``: listed reverse bookings whose pickup source
    address differs from their return address (two NULLs equal, one NULL
    differs), and one ledger row per key (``not_found`` or ``processed``)."""
    keys = sheet_keys(upload_rows, list_name)
    resolved = resolve_keys(keys, request_docs)
    checked = resolved.where(F.col("sr_id").isNotNull() & F.col("has_status_code")).select(
        "key", "sr_id", F.col("pickup_tracking_id").alias("tracking_id"), "source_address_id", "return_address_id"
    )
    mismatches = checked.where(mismatch(F.col("source_address_id"), F.col("return_address_id")))
    ledger = resolved.groupBy("key").agg(
        F.when(F.max(F.col("sr_id").isNotNull()), F.lit("processed")).otherwise(F.lit("not_found")).alias("outcome")
    )
    return mismatches, ledger


def run_address_mismatches(request_docs: DataFrame, upload_rows: DataFrame, out: str, run_id: str = DEFAULT_RUN.run_id) -> int:
    """Write the mismatch report and the run's ledger (not_found and processed keys)."""
    from waybill.sources.sinks import write_report

    mismatches, ledger = address_mismatches(request_docs, upload_rows)
    summary = write_report(mismatches, f"{out}/report")
    write_ledger(ledger.select(F.lit(run_id).alias("run_id"), "outcome", "key"), f"{out}/ledger", run_id, "address_check")
    return summary.rows


def rollback_plan(
    request_docs: DataFrame, upload_rows: DataFrame, bad_status: str = ROLLBACK_BAD_STATUS, list_name: str = "rollback"
) -> DataFrame:
    """One outcome per listed key and resolved booking; the first failing test names it."""
    keys = sheet_keys(upload_rows, list_name)
    resolved = resolve_keys(keys, request_docs)
    history = F.col("history")
    n = F.coalesce(F.size(history), F.lit(0))
    outcome = (
        F.when(F.col("sr_id").isNull(), F.lit("not_found"))
        .when(~F.col("has_status_code"), F.lit("bad_document"))
        .when(n < 2, F.lit("too_few_events"))
        .when(~F.coalesce(array_at(history, -1) == bad_status, F.lit(False)), F.lit("not_bad_status"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("outcome") == "ok"
    return resolved.withColumn("outcome", outcome).select(
        F.col("key").alias("tracking_id"),
        "sr_id",
        "outcome",
        F.when(ok, array_at(history, -2)).alias("previous_status"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ["client_id", "merchant_reference_id", "vendor_id", "vendor_code", "vendor_name", "vendor_tracking_id"]],
    )


def rollback_ledger(plan: DataFrame, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """One outcome per key for the ledger: ``ok`` when any of its bookings is
    rolled back, otherwise the outcome of its first booking by ``sr_id``;
    ``bookings`` counts the bookings the key resolved to and ``first_sr_id``
    names the first of them."""
    per_key = plan.groupBy(F.col("tracking_id").alias("key")).agg(
        F.max(F.col("outcome") == "ok").alias("__any_ok"),
        F.min_by("outcome", F.col("sr_id")).alias("__first"),
        F.count("sr_id").alias("bookings"),
        F.min("sr_id").alias("first_sr_id"),
    )
    return per_key.select(
        F.lit(run_id).alias("run_id"),
        F.when(F.col("__any_ok"), F.lit("ok")).otherwise(F.coalesce("__first", F.lit("not_found"))).alias("outcome"),
        "key",
        "bookings",
        "first_sr_id",
    )


def approved(plan: DataFrame) -> DataFrame:
    """One row per rolled-back booking; if keys disagree on the previous
    status, the greatest in binary order wins."""
    ok = plan.where(F.col("outcome") == "ok")
    return ok.groupBy("sr_id").agg(F.max(F.struct("previous_status", *[c for c in ok.columns if c not in ("sr_id", "previous_status")])).alias("p")).select(
        "sr_id", "p.*"
    )


def rollback_commands(
    plan: DataFrame, run_id: str = DEFAULT_RUN.run_id, origin: str = ROLLBACK_ORIGIN, state_machines: list[str] = ROLLBACK_STATE_MACHINES
) -> DataFrame:
    """State-transition events that move each approved booking back to its previous state."""
    ok = approved(plan)
    lookup = F.create_map(*[x for sm in state_machines for x in (F.lit(sm), F.lit(ROLLBACK_BAD_STATUS))])
    prev = F.col("previous_status")
    body = F.struct(
        request_id("rollback-", F.lit("rollback_event"), F.col("sr_id"), F.lit(run_id), length=32).alias("requestId"),
        F.col("sr_id").alias("srId"),
        prev.alias("status"),
        lookup.alias("smIdToStateIdLookup"),
        F.create_map(
            F.lit("shipping_submitted"),
            F.struct(
                F.col("sr_id").alias("service_request_id"),
                F.col("merchant_reference_id"),
                F.col("vendor_id"),
                F.col("vendor_tracking_id"),
                F.col("vendor_name"),
                F.col("vendor_code"),
            ),
        ).alias("eventMap"),
        F.struct(
            prev.alias("status"),
            F.lit(origin).alias("originSystem"),
            F.substring(request_id("", F.lit("rollback_hash"), F.col("sr_id"), F.lit(run_id), length=32), 1, 32).alias("uniqueIdHash"),
        ).alias("trackingData"),
        F.lit(False).alias("suppressError"),
        F.lit(origin).alias("originSystem"),
        prev.alias("name"),
    )
    return ok.select(
        command_id("rollback_event", F.col("sr_id"), run_id).alias("command_id"),
        F.lit(run_id).alias("run_id"),
        F.lit("rollback_event").alias("kind"),
        F.lit("POST").alias("method"),
        F.col("sr_id").alias("key"),
        prev.alias("previous_status"),
        json_body(body).alias("body"),
    )


def rollback_request_snapshot(service_requests: DataFrame, plan: DataFrame) -> DataFrame:
    """The bookings table with rolled-back statuses applied; idempotent."""
    return apply_updates(service_requests, approved(plan), "sr_id", "status", "previous_status")


def rollback_event_delete(tracking_events: DataFrame, plan: DataFrame, bad_status: str = ROLLBACK_BAD_STATUS) -> DataFrame:
    """The history without the exact ``bad_status`` scans of rolled-back bookings."""
    # Only scans with that status are shuffled; the rest of the history passes through.
    bad = F.col("status") == bad_status
    left = tracking_events.where(bad).join(approved(plan).select(F.col("sr_id").alias("shard_key")), "shard_key", "left_anti")
    return tracking_events.where(~F.coalesce(bad, F.lit(False))).unionByName(left.select(*tracking_events.columns))


def run_rollback(
    spark: SparkSession,
    service_requests: DataFrame,
    tracking_events: DataFrame,
    request_docs: DataFrame,
    upload_rows: DataFrame,
    out: str,
    run_id: str = DEFAULT_RUN.run_id,
    delete_events: bool = False,
) -> DataFrame:
    """Plan, record and apply a rollback run.

    Writes the ledger, the outbox, and a new version of the bookings table
    (older versions stay readable).  The history delete runs only when
    ``delete_events`` is switched on.  Returns the plan.
    """
    from waybill.sources.sinks import write_outbox

    plan = rollback_plan(request_docs, upload_rows).checkpoint()
    write_ledger(rollback_ledger(plan, run_id), f"{out}/ledger", run_id, "rollback")
    write_outbox(rollback_commands(plan, run_id), f"{out}/outbox", run_id, "rollback")
    write_table_version(rollback_request_snapshot(service_requests, plan), f"{out}/service_requests", run_id)
    if delete_events:
        write_table_version(rollback_event_delete(tracking_events, plan), f"{out}/tracking_events", run_id)
    return plan


# Reference SQL: resolution by unnesting the last element's tracking IDs.
_RESOLVE_SQL = """
docs AS (
  SELECT sr_id, body, json_exists(body, '$.statusCode') AS has_status_code,
         json_extract(body, '$.payload[' || (json_array_length(body, '$.payload') - 1) || ']') AS l
  FROM request_docs
  WHERE coalesce(try(json_type(body)) = 'OBJECT', false) AND coalesce(try(json_array_length(body, '$.payload')), 0) > 0
), named AS (
  SELECT DISTINCT sr_id, has_status_code, l, unnest(list_concat(
      coalesce(json_extract_string(l, '$.serviceRequest.serviceRequestData.pickupVendor.trackingIds[*]'), []),
      coalesce(json_extract_string(l, '$.serviceRequest.serviceRequestData.vendors[*].trackingIds[*]'), []))) AS key
  FROM docs
), resolved AS (SELECT n.* FROM named n JOIN keys k ON k.key = n.key)"""

_KEYS_SQL = """keys AS (
  SELECT DISTINCT trim(tracking_id) AS key FROM upload_rows
  WHERE list_name = '{list}' AND trim(tracking_id) <> '' AND trim(tracking_id) <> 'tracking_id')"""

ADDRESS_MISMATCHES_SQL = f"""
WITH {_KEYS_SQL.format(list="address_check")}, {_RESOLVE_SQL}
SELECT key, sr_id,
  json_extract_string(l, '$.serviceRequest.serviceRequestData.pickupVendor.trackingIds[0]') AS tracking_id,
  json_extract_string(l, '$.serviceRequest.serviceRequestData.source.address.addressId') AS source_address_id,
  json_extract_string(l, '$.serviceRequest.serviceRequestData.returnLocation.address.addressId') AS return_address_id
FROM resolved
WHERE has_status_code AND json_extract_string(l, '$.serviceRequest.serviceRequestData.source.address.addressId')
  IS DISTINCT FROM json_extract_string(l, '$.serviceRequest.serviceRequestData.returnLocation.address.addressId')
"""

ROLLBACK_PLAN_SQL = f"""
WITH {_KEYS_SQL.format(list="rollback")}, {_RESOLVE_SQL},
h AS (
  SELECT *, coalesce(json_extract_string(l, '$.serviceRequestsTrackData[*].status'), []) AS hist FROM resolved
), o AS (
  SELECT *, CASE WHEN NOT has_status_code THEN 'bad_document'
                 WHEN len(hist) < 2 THEN 'too_few_events'
                 WHEN coalesce(hist[-1] <> 'SentToAssets', true) THEN 'not_bad_status'
                 ELSE 'ok' END AS outcome FROM h
)
SELECT key AS tracking_id, sr_id, outcome,
  CASE WHEN outcome = 'ok' THEN hist[-2] END AS previous_status,
  CASE WHEN outcome = 'ok' THEN json_extract_string(l, '$.serviceRequest.clientId') END AS client_id,
  CASE WHEN outcome = 'ok' THEN json_extract_string(l, '$.serviceRequest.clientServiceRequestId') END AS merchant_reference_id,
  CASE WHEN outcome = 'ok' THEN json_extract_string(l, '$.serviceRequest.serviceRequestData.vendors[0].vendorId') END AS vendor_id,
  CASE WHEN outcome = 'ok' THEN json_extract_string(l, '$.serviceRequest.serviceRequestData.vendors[0].vendorCode') END AS vendor_code,
  CASE WHEN outcome = 'ok' THEN json_extract_string(l, '$.serviceRequest.serviceRequestData.vendors[0].name') END AS vendor_name,
  CASE WHEN outcome = 'ok' THEN json_extract_string(l, '$.serviceRequest.serviceRequestData.vendors[0].trackingIds[0]') END AS vendor_tracking_id
FROM o
UNION ALL
SELECT key, NULL, 'not_found', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM keys WHERE key NOT IN (SELECT key FROM named)
"""


ROLLBACK_REQUEST_SNAPSHOT_SQL = f"""
WITH plan AS ({ROLLBACK_PLAN_SQL}),
ok AS (SELECT sr_id, max(previous_status) AS p FROM plan WHERE outcome = 'ok' GROUP BY sr_id)
SELECT s.sr_id, s.client_service_request_id, s.client_id, s.sr_type, coalesce(ok.p, s.status) AS status, s.tier,
       s.created_at, s.updated_at, s.service_completion_date, s.shard
FROM service_requests s LEFT JOIN ok ON ok.sr_id = s.sr_id
"""

ROLLBACK_EVENT_DELETE_SQL = f"""
WITH plan AS ({ROLLBACK_PLAN_SQL})
SELECT * FROM tracking_events e
WHERE NOT (e.status = 'SentToAssets' AND e.shard_key IN (SELECT sr_id FROM plan WHERE outcome = 'ok' AND sr_id IS NOT NULL))
"""


def _plan(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, root)
    return t, rollback_plan(t.request_docs, t.upload_rows)


def address_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return address_mismatches(t.request_docs, t.upload_rows)[0]


def rollback_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root)[1]


def rollback_commands_job(spark: SparkSession, root: str) -> DataFrame:
    return rollback_commands(_plan(spark, root)[1])


def rollback_request_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    t, plan = _plan(spark, root)
    return rollback_request_snapshot(t.service_requests, plan)


def rollback_event_delete_job(spark: SparkSession, root: str) -> DataFrame:
    t, plan = _plan(spark, root)
    return rollback_event_delete(t.tracking_events, plan)
