"""Shipping-system reports: pickup-attempt rules, route reconciliation,
reference lookups and the bulk state export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, PARTNER_RULE, REATTEMPT_STATUS, RTO_FLAGS, RTO_RULES, RTO_STATES, RtoRule
from waybill.functions.payload import command_id, json_body
from waybill.functions.time import day_start, ntz
from waybill.operators.joins import anti_join, exists_flag, semi_join
from waybill.operators.sets import symmetric_difference
from waybill.sources.sheets import sheet_keys
from waybill.sources.sinks import raise_alert, write_chunked, write_outbox, write_report
from waybill.sources.tables import Tables

# --------------------------------------------------------------------------
# Pickup attempts


def reattempt_counts(status_history: DataFrame, shipments: DataFrame | None = None) -> DataFrame:
    """Number of ``pickup_reattempt`` history rows per shipment (exact status).

    When ``shipments`` is given, the history is first restricted to them with
    a semi join, so only the candidates' history is aggregated.
    """
    reattempts = status_history.where(F.col("new_status") == REATTEMPT_STATUS).select("shipment_id")
    if shipments is not None:
        reattempts = semi_join(reattempts, shipments, "shipment_id", "id")
    return reattempts.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("attempts"))


def _rule_condition(rule: RtoRule, as_of: _dt.datetime):
    cond = F.col("updated_at") >= day_start(as_of, rule.days_back)
    if rule.include_merchants:
        cond = cond & F.col("merchant_code").isin(list(rule.include_merchants))
    if rule.exclude_merchants:
        cond = cond & ~F.col("merchant_code").isin(list(rule.exclude_merchants))
    return cond & (F.col("attempts") >= rule.min_attempts)


def rto_candidates(
    shipments: DataFrame,
    status_history: DataFrame,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    rules: list[RtoRule] = RTO_RULES,
) -> DataFrame:
    """Shipments out of pickup attempts, one row per matching rule and shipment.

    Shipments are filtered once by state, flags (exact codes, not bits) and
    the widest day window of all rules; the history is counted only for
    those, then every rule is a filter over the same joined frame.
    """
    widest = max(r.days_back for r in rules)
    base = shipments.where(
        F.col("state").isin(RTO_STATES) & F.col("flags").isin(RTO_FLAGS) & (F.col("updated_at") >= day_start(as_of, widest))
    ).select("id", "merchant_reference_id", "vendor_tracking_id", "merchant_code", "updated_at")
    counts = reattempt_counts(status_history, base)
    joined = base.join(counts, base["id"] == counts["shipment_id"], "left").select(
        base["*"], F.coalesce(counts["attempts"], F.lit(0)).cast("bigint").alias("attempts")
    )
    # One pass over the joined frame: each shipment is exploded into the
    # names of the rules it meets (usually none or one).
    matched = F.filter(
        F.array(*[F.when(_rule_condition(rule, as_of), F.lit(rule.name)) for rule in rules]), lambda r: r.isNotNull()
    )
    return joined.select(
        F.explode(matched).alias("rule"),
        F.col("id").alias("shipment_id"),
        "merchant_reference_id", "vendor_tracking_id", "merchant_code", "attempts",
    )


def rto_rule_summary(candidates: DataFrame, rules: list[RtoRule] = RTO_RULES) -> list[tuple[str, int, bool]]:
    """Row count per rule, with an alert flag for a rule that found nothing.

    The counts are one small grouped aggregate (one row per rule)."""
    counts = {r["rule"]: r["rows"] for r in candidates.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).collect()}
    return [(r.name, int(counts.get(r.name, 0)), raise_alert(f"rto_candidates:{r.name}", int(counts.get(r.name, 0)))) for r in rules]


def rto_commands(candidates: DataFrame, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """Outbox rows for the candidates: a POST per distinct merchant reference,
    and a PUT per distinct (tracking ID, reference) of partner candidates."""
    # Each candidate row yields its POST and, for a partner rule, its PUT;
    # one distinct over the exploded rows then keeps one command each.
    post = F.when(
        F.col("merchant_reference_id").isNotNull(),
        F.struct(
            F.lit("rto_request").alias("kind"),
            F.lit("POST").alias("method"),
            F.col("merchant_reference_id").alias("key"),
            json_body(F.struct(F.col("merchant_reference_id"), F.lit("attempts_exhausted").alias("reason"))).alias("body"),
        ),
    )
    put = F.when(
        F.col("rule") == PARTNER_RULE,
        F.struct(
            F.lit("partner_rto_update").alias("kind"),
            F.lit("PUT").alias("method"),
            F.col("vendor_tracking_id").alias("key"),
            json_body(
                F.struct(
                    F.array(
                        F.struct(
                            F.col("vendor_tracking_id").alias("tracking_id"),
                            F.col("merchant_reference_id"),
                            F.lit("Pickup reattempts exceeded").alias("reason"),
                        )
                    ).alias("request_details")
                )
            ).alias("body"),
        ),
    )
    exploded = candidates.select(F.explode(F.filter(F.array(post, put), lambda c: c.isNotNull())).alias("c"))
    commands = exploded.select("c.kind", "c.method", "c.key", "c.body").distinct()
    return commands.select(
        command_id(F.col("kind"), F.col("key"), run_id).alias("command_id"),
        F.lit(run_id).alias("run_id"),
        "kind", "method", "key", "body",
    )


def run_rto(
    shipments: DataFrame, status_history: DataFrame, out: str, as_of: _dt.datetime = DEFAULT_RUN.as_of, run_id: str = DEFAULT_RUN.run_id
) -> list[tuple[str, int, bool]]:
    """Write the candidates report and the outbox; returns per-rule counts and alerts.

    The candidates are checkpointed once (to the shared checkpoint folder) so
    the report, the counts and the commands read the same rows.
    """
    from waybill.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(shipments.sparkSession)
    candidates = rto_candidates(shipments, status_history, as_of).checkpoint()
    write_report(candidates, f"{out}/candidates")
    write_outbox(rto_commands(candidates, run_id), f"{out}/outbox", run_id, "rto")
    return rto_rule_summary(candidates)


def attempt_histogram(shipments: DataFrame, status_history: DataFrame) -> DataFrame:
    """Per merchant code, how many shipments awaiting pickup have each number of reattempts."""
    waiting = shipments.where(F.col("state").isin(RTO_STATES)).select("id", "merchant_code")
    counts = reattempt_counts(status_history, waiting)
    joined = waiting.join(counts, waiting["id"] == counts["shipment_id"], "left").select(
        "merchant_code", F.coalesce(counts["attempts"], F.lit(0)).cast("bigint").alias("attempts")
    )
    return joined.groupBy("merchant_code", "attempts").agg(F.count(F.lit(1)).alias("shipments"))


RTO_CANDIDATES_SQL = """
WITH a AS (
  SELECT s.*, (SELECT count(*) FROM status_history h WHERE h.shipment_id = s.id AND h.new_status = 'pickup_reattempt') AS attempts
  FROM shipments s WHERE s.state IN ('pickup_reattempt', 'pickup_out_for_pickup') AND s.flags IN (0, 16))
SELECT 'standard' AS rule, id AS shipment_id, merchant_reference_id, vendor_tracking_id, merchant_code, attempts FROM a
  WHERE merchant_code NOT IN ('MC09', 'MC10', 'MC11', 'MC12', 'MC13', 'MC14') AND updated_at >= TIMESTAMP '2024-02-10 00:00:00' AND attempts >= 5
UNION ALL
SELECT 'partner', id, merchant_reference_id, vendor_tracking_id, merchant_code, attempts FROM a
  WHERE merchant_code = 'MC03' AND updated_at >= TIMESTAMP '2024-02-10 00:00:00' AND attempts >= 5
UNION ALL
SELECT 'lenient', id, merchant_reference_id, vendor_tracking_id, merchant_code, attempts FROM a
  WHERE merchant_code IN ('MC10', 'MC11') AND updated_at >= TIMESTAMP '2024-02-20 00:00:00' AND attempts >= 10
"""

RTO_COMMANDS_SQL = f"""
WITH c AS ({RTO_CANDIDATES_SQL}),
posts AS (SELECT DISTINCT merchant_reference_id AS k FROM c WHERE merchant_reference_id IS NOT NULL),
puts AS (SELECT DISTINCT vendor_tracking_id AS k, merchant_reference_id AS m FROM c WHERE rule = 'partner')
SELECT sha256(to_json(['rto_request', k, 'run-20240301'])) AS command_id, 'run-20240301' AS run_id, 'rto_request' AS kind,
       'POST' AS method, k AS key, json_object('merchant_reference_id', k, 'reason', 'attempts_exhausted')::VARCHAR AS body
FROM posts
UNION ALL
SELECT sha256(to_json(['partner_rto_update', k, 'run-20240301'])), 'run-20240301', 'partner_rto_update', 'PUT', k,
       json_object('request_details', [json_object('tracking_id', k, 'merchant_reference_id', m, 'reason', 'Pickup reattempts exceeded')])::VARCHAR
FROM puts
"""

ATTEMPT_HISTOGRAM_SQL = """
WITH a AS (
  SELECT s.merchant_code, (SELECT count(*) FROM status_history h WHERE h.shipment_id = s.id AND h.new_status = 'pickup_reattempt') AS attempts
  FROM shipments s WHERE s.state IN ('pickup_reattempt', 'pickup_out_for_pickup'))
SELECT merchant_code, attempts, count(*) AS shipments FROM a GROUP BY 1, 2
"""

# --------------------------------------------------------------------------
# Route reconciliation


def route_reconcile(
    shipments: DataFrame,
    route_events: DataFrame,
    vendors: tuple[int, ...] = DEFAULT_RUN.reconcile_vendors,
    since: _dt.datetime = DEFAULT_RUN.reconcile_since,
) -> DataFrame:
    """Distinct tracking IDs of the vendors' recent shipments that the routing
    system has never seen (exact comparison)."""
    recent = shipments.where(F.col("vendor_id").isin(list(vendors)) & (F.col("created_at") >= ntz(since)))
    ids = recent.select(F.col("vendor_tracking_id").alias("tracking_id")).distinct()
    return anti_join(ids, route_events, "tracking_id")


ROUTE_RECONCILE_SQL = """
SELECT DISTINCT vendor_tracking_id AS tracking_id FROM shipments
WHERE vendor_id IN (12, 38) AND created_at >= TIMESTAMP '2024-01-01 00:00:00'
  AND vendor_tracking_id NOT IN (SELECT tracking_id FROM route_events)
"""


def route_symmetric_diff(shipments: DataFrame, route_events: DataFrame) -> DataFrame:
    """Tracking IDs known to only one of the shipping and routing systems."""
    return symmetric_difference(
        shipments.select(F.col("vendor_tracking_id").alias("tracking_id")),
        route_events.select("tracking_id"),
        "tracking_id",
        "shipping",
        "routing",
    )


ROUTE_SYMMETRIC_DIFF_SQL = """
(SELECT vendor_tracking_id AS tracking_id, 'shipping' AS side FROM shipments
 EXCEPT SELECT tracking_id, 'shipping' FROM route_events)
UNION ALL
(SELECT tracking_id, 'routing' AS side FROM route_events
 EXCEPT SELECT vendor_tracking_id, 'routing' FROM shipments)
"""


def vendor_route_gaps(shipments: DataFrame, route_events: DataFrame) -> DataFrame:
    """Per vendor and shipment creation day: shipments, and those never routed."""
    flagged = exists_flag(
        shipments.select("vendor_id", "created_at", "vendor_tracking_id"), route_events, "vendor_tracking_id", "tracking_id", "routed"
    )
    return flagged.groupBy("vendor_id", F.to_date("created_at").alias("created_day")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count(F.when(~F.col("routed"), F.lit(1))).alias("unrouted")
    )


VENDOR_ROUTE_GAPS_SQL = """
SELECT vendor_id, CAST(created_at AS DATE) AS created_day, count(*) AS shipments,
  count(*) FILTER (WHERE vendor_tracking_id NOT IN (SELECT tracking_id FROM route_events)) AS unrouted
FROM shipments GROUP BY 1, 2
"""

# --------------------------------------------------------------------------
# Lookups and export


def first_shipment_per_reference(shipments: DataFrame) -> DataFrame:
    """Per merchant reference: its lowest-id shipment and how many share the reference."""
    grouped = shipments.groupBy("merchant_reference_id").agg(
        F.min_by(F.struct("id", "vendor_tracking_id", "state", "vendor_id"), F.col("id")).alias("f"),
        F.count(F.lit(1)).alias("shipments"),
    )
    return grouped.select(
        "merchant_reference_id",
        F.col("f.id").alias("shipment_id"),
        F.col("f.vendor_tracking_id").alias("vendor_tracking_id"),
        F.col("f.state").alias("state"),
        F.col("f.vendor_id").alias("vendor_id"),
        "shipments",
    )


FIRST_SHIPMENT_PER_REFERENCE_SQL = """
SELECT merchant_reference_id, arg_min(id, id) AS shipment_id, arg_min(vendor_tracking_id, id) AS vendor_tracking_id,
       arg_min(state, id) AS state, arg_min(vendor_id, id) AS vendor_id, count(*) AS shipments
FROM shipments GROUP BY merchant_reference_id
"""


def bulk_state_export(shipments: DataFrame, upload_rows: DataFrame, list_name: str = "state_export") -> DataFrame:
    """Current state of every shipment whose tracking ID is listed in the sheet."""
    keys = sheet_keys(upload_rows, list_name)
    joined = shipments.select("vendor_tracking_id", "state").join(keys, F.col("vendor_tracking_id") == F.col("key"))
    return joined.select(F.col("key").alias("tracking_id"), "state")


def run_bulk_state_export(shipments: DataFrame, upload_rows: DataFrame, path: str, max_rows: int = 200_000):
    """Export as gzipped CSV parts of at most ``max_rows`` rows, NULL written as N/A."""
    return write_chunked(bulk_state_export(shipments, upload_rows), path, max_rows=max_rows, null_value="N/A")


BULK_STATE_EXPORT_SQL = """
WITH keys AS (
  SELECT DISTINCT trim(tracking_id) AS k FROM upload_rows
  WHERE list_name = 'state_export' AND trim(tracking_id) <> '' AND trim(tracking_id) <> 'tracking_id')
SELECT k AS tracking_id, s.state FROM shipments s JOIN keys ON keys.k = s.vendor_tracking_id
"""


# --------------------------------------------------------------------------
# Jobs


def rto_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rto_candidates(t.shipments, t.status_history)


def rto_commands_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rto_commands(rto_candidates(t.shipments, t.status_history))


def attempt_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attempt_histogram(t.shipments, t.status_history)


def route_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_reconcile(t.shipments, t.route_events)


def route_symmetric_diff_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return route_symmetric_diff(t.shipments, t.route_events)


def vendor_route_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_route_gaps(t.shipments, t.route_events)


def first_shipment_per_reference_job(spark: SparkSession, root: str) -> DataFrame:
    return first_shipment_per_reference(Tables(spark, root).shipments)


def bulk_state_export_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk_state_export(t.shipments, t.upload_rows)
