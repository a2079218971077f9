"""Shipment-creation failures: flattening, unresolved failures, recovery.

Failures are stored as one dataset partitioned by ``day``; a day's report
filters on that column, which prunes partitions on a partitioned layout and
skips row groups on a flat file.  Recovered IDs are removed with an anti
join against ``created_ids`` (NULL keys dropped first), and the latest
failure per tracking ID is a partial ``max_by`` aggregate, not a window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.functions.json import is_json_object, parse_document
from waybill.functions.text import prefix_before, trimmed
from waybill.operators.aggregates import latest_row
from waybill.operators.flatten import flatten_request
from waybill.operators.joins import anti_join, exists_flag, semi_join
from waybill.schemas import CREATION_REQUEST_JSON
from waybill.sources.sheets import sheet_keys
from waybill.sources.sinks import raise_alert, write_partitioned, write_report
from waybill.sources.tables import Tables, scan_day

FLAT_COLUMNS = [
    "service_code", "service_leg", "client_reference_id", "source_location_code", "source_pincode",
    "destination_pincode", "return_location_code", "return_pincode",
]


def flatten_creation_requests(creation_failures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every failed request flattened to one row per service detail, and the
    quarantine of rows whose request is NULL or not a JSON object."""
    flat = flatten_request(creation_failures.select("id", "tracking_id", "day", "client_request"), keep=["id", "tracking_id", "day"])
    out = flat.select(
        "id", "tracking_id", "day", "service_index", "detail_index", "client_name", "service_code",
        "inner_tracking_id", "client_reference_id", "service_leg", "fulfillment_type", "source_location_code",
        "source_pincode", "destination_pincode", "return_location_code", "return_pincode",
    )
    quarantine = creation_failures.where(~is_json_object("client_request")).select("id", "tracking_id", "day", "client_request")
    return out, quarantine


def write_flat_requests(flat: DataFrame, quarantine: DataFrame, path: str) -> None:
    write_partitioned(flat, f"{path}/details", ["day"], whole=True)
    quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")


def latest_failure_per_id(failures: DataFrame) -> DataFrame:
    """The failure row with the greatest ``id`` per tracking ID."""
    return latest_row(failures, "tracking_id", ["id"])


def unresolved_failures(
    creation_failures: DataFrame,
    created_ids: DataFrame,
    day: _dt.date = DEFAULT_RUN.failure_day,
    client: str = DEFAULT_RUN.failure_client,
) -> DataFrame:
    """A day's creation failures for one client that never succeeded later.

    Order matters: recovered IDs are removed and the latest failure per ID is
    chosen *before* the client filter, so an ID whose latest retry came from
    another client is not reported.
    """
    todays = scan_day(creation_failures, day)
    unresolved = anti_join(todays, created_ids, "tracking_id")
    latest = latest_failure_per_id(unresolved)
    flat = flatten_request(latest, keep=["tracking_id", "reason", "created_at"])
    mine = flat.where((F.col("client_name") == client) & (F.col("inner_tracking_id") == F.col("tracking_id")))
    return mine.select(
        "tracking_id",
        F.lit("serviceability failure").alias("failure_type"),
        "reason",
        F.col("created_at").alias("created_date_time"),
        F.col("service_code").alias("shipment_type"),
        *FLAT_COLUMNS[1:],
    )


UNRESOLVED_HEADERS = [
    "TrackingId", "FailureType", "Reason", "CreatedDateTime", "ShipmentType", "ServiceLeg",
    "ClientReferenceId", "SourceLocationCode", "SourcePincode", "DestinationPincode",
    "ReturnLocationCode", "ReturnPincode",
]


def run_unresolved_failures(creation_failures: DataFrame, created_ids: DataFrame, path: str, **params) -> tuple[int, bool]:
    """Write the report and raise an alert when it is empty; returns (rows, alert)."""
    summary = write_report(unresolved_failures(creation_failures, created_ids, **params), path, UNRESOLVED_HEADERS)
    return summary.rows, raise_alert("unresolved_failures", summary.rows)


def failure_details(creation_failures: DataFrame, upload_rows: DataFrame, list_name: str = "failure_lookup") -> DataFrame:
    """Flattened request details for a listed set of failed tracking IDs,
    without client filter or recovery check."""
    keys = sheet_keys(upload_rows, list_name)
    listed = semi_join(creation_failures, keys, "tracking_id", "key")
    latest = latest_failure_per_id(listed)
    flat = flatten_request(latest, keep=[])
    return flat.select(F.col("inner_tracking_id").alias("tracking_id"), *FLAT_COLUMNS)


def latest_failures(creation_failures: DataFrame, created_ids: DataFrame) -> DataFrame:
    """Per failed tracking ID: its latest failure over all days, the number of
    attempts, the requesting client and whether it was later created."""
    per_id = creation_failures.groupBy("tracking_id").agg(
        F.max_by(F.struct("id", "reason", "created_at", "day", "client_request"), F.col("id")).alias("l"),
        F.count(F.lit(1)).alias("attempts"),
    )
    flagged = exists_flag(per_id, created_ids, "tracking_id", "tracking_id", "recovered")
    return flagged.select(
        "tracking_id",
        F.col("l.id").alias("id"),
        F.col("l.reason").alias("reason"),
        F.col("l.created_at").alias("created_at"),
        F.col("l.day").alias("day"),
        "attempts",
        parse_document(F.col("l.client_request"), CREATION_REQUEST_JSON)["client_name"].alias("client_name"),
        "recovered",
    )


def pincode_failure_hotspots(creation_failures: DataFrame, created_ids: DataFrame) -> DataFrame:
    """Destination postal codes and reasons behind unresolved failures, by
    distinct tracking ID."""
    unresolved = anti_join(creation_failures, created_ids, "tracking_id")
    latest = latest_failure_per_id(unresolved)
    flat = flatten_request(latest, keep=["tracking_id", "reason"])
    pairs = flat.select("destination_pincode", "reason", "tracking_id").distinct()
    return pairs.groupBy("destination_pincode", "reason").agg(F.count(F.lit(1)).alias("unresolved_ids"))


def failure_recovery_rates(creation_failures: DataFrame, created_ids: DataFrame) -> DataFrame:
    """Per day: distinct failed tracking IDs, how many were later created, how many were not."""
    per_day = creation_failures.select("day", "tracking_id").distinct()
    flagged = exists_flag(per_day, created_ids, "tracking_id", "tracking_id", "recovered")
    grouped = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("failed_ids"), F.count(F.when(F.col("recovered"), F.lit(1))).alias("recovered_ids")
    )
    return grouped.withColumn("unresolved_ids", F.col("failed_ids") - F.col("recovered_ids"))


def failure_spikes(creation_failures: DataFrame, days_before: int = 7, times_usual: int = 3) -> DataFrame:
    """Per day and reason code: distinct failed tracking IDs, their mean over the calendar
    days before (days without failures count as 0), and whether the day stands out.

    The table's first ``days_before`` days have no full history and only serve as such."""
    code = trimmed(prefix_before(F.col("reason"), ":"))
    ids = creation_failures.select("day", code.alias("reason_code"), "tracking_id").distinct()
    daily = ids.groupBy("day", "reason_code").agg(F.count("*").alias("failed_ids"))
    # A frame over calendar days, not rows: absent days add nothing to the sum.
    week = Window.partitionBy("reason_code").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    before = F.coalesce(F.sum("failed_ids").over(week), F.lit(0))
    first_day = creation_failures.agg(F.min("day")).scalar()
    return daily.select(
        "day", "reason_code", "failed_ids", (before / F.lit(float(days_before))).alias("usual_ids"),
        (F.col("failed_ids") * days_before > before * times_usual).alias("is_spike"),
    ).where(F.date_diff("day", first_day) >= days_before)


FAILURE_SPIKES_SQL = """
WITH d AS (
  SELECT day, trim(split_part(reason, ':', 1), E' \\t\\n\\r\\f\\v') AS reason_code, count(DISTINCT tracking_id) AS failed_ids
  FROM creation_failures GROUP BY 1, 2),
u AS (
  SELECT d.*, (SELECT coalesce(sum(b.failed_ids), 0) FROM d b WHERE b.reason_code IS NOT DISTINCT FROM d.reason_code
                AND b.day BETWEEN d.day - 7 AND d.day - 1) AS before FROM d)
SELECT day, reason_code, failed_ids, before / 7.0::DOUBLE AS usual_ids, failed_ids * 7 > before * 3 AS is_spike
FROM u WHERE day >= (SELECT min(day) FROM creation_failures) + 7
"""


def daily_failure_partitions(creation_failures: DataFrame) -> DataFrame:
    """Size of each day of the failure dataset."""
    # Per (day, tracking ID) first: spreads a day with an outage over all
    # tasks; the per-day roll-up then sees one row per ID.
    per_id = creation_failures.groupBy("day", "tracking_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")
    )
    return per_id.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.count(F.col("tracking_id")).alias("tracking_ids"),
        F.min("lo").alias("first_id"),
        F.max("hi").alias("last_id"),
    )


def write_failure_days(creation_failures: DataFrame, path: str) -> None:
    """Store failures partitioned by day.  Writing a frame that holds one day
    replaces only that day's folder (dynamic partition overwrite)."""
    write_partitioned(creation_failures, path, ["day"])


# Reference SQL.  The flattening is shared: one row per service detail of
# every request that is a JSON object.
_FLAT_SQL = """
parsed AS (
  SELECT f.*, try(from_json(f.client_request, '{"client_name":"VARCHAR","services":[{"service_code":"VARCHAR","service_details":[{"service_leg":"VARCHAR","shipment":{"tracking_id":"VARCHAR","client_reference_id":"VARCHAR"},"service_data":{"fulfillment_type":"VARCHAR","source":{"location_code":"VARCHAR","seller_location_id":"VARCHAR","address":{"pincode":"VARCHAR"}},"destination":{"location_code":"VARCHAR","address":{"pincode":"VARCHAR"}},"return_location":{"location_code":"VARCHAR","seller_location_id":"VARCHAR","address":{"pincode":"VARCHAR"}}}}]}]}')) AS r
  FROM base f WHERE coalesce(try(json_type(f.client_request)) = 'OBJECT', false)
), svc AS (
  SELECT parsed.*, unnest(range(len(r.services))) AS service_index FROM parsed
), det AS (
  SELECT svc.*, r.services[service_index + 1] AS s, unnest(range(len(r.services[service_index + 1].service_details))) AS detail_index FROM svc
), flat AS (
  SELECT det.*, r.client_name AS client_name, s.service_code AS service_code, s.service_details[detail_index + 1] AS d FROM det
), cols AS (
  SELECT flat.*,
    d.shipment.tracking_id AS inner_tracking_id, d.shipment.client_reference_id AS client_reference_id,
    d.service_leg AS service_leg, d.service_data.fulfillment_type AS fulfillment_type,
    CASE WHEN d.service_data.fulfillment_type = 'fbf' THEN d.service_data.source.location_code ELSE d.service_data.source.seller_location_id END AS source_location_code,
    d.service_data.source.address.pincode AS source_pincode,
    CASE WHEN d.service_leg = 'FORWARD' THEN d.service_data.destination.address.pincode ELSE d.service_data.destination.location_code END AS destination_pincode,
    CASE WHEN d.service_data.fulfillment_type = 'fbf' THEN d.service_data.return_location.location_code ELSE d.service_data.return_location.seller_location_id END AS return_location_code,
    d.service_data.return_location.address.pincode AS return_pincode
  FROM flat
)"""

FLATTEN_CREATION_REQUESTS_SQL = f"""
WITH base AS (SELECT * FROM creation_failures), {_FLAT_SQL}
SELECT id, tracking_id, day, CAST(service_index AS INTEGER) AS service_index, CAST(detail_index AS INTEGER) AS detail_index,
  client_name, service_code, inner_tracking_id, client_reference_id, service_leg, fulfillment_type, source_location_code,
  source_pincode, destination_pincode, return_location_code, return_pincode
FROM cols
"""

UNRESOLVED_FAILURES_SQL = f"""
WITH day_rows AS (
  SELECT * FROM creation_failures WHERE day = DATE '2024-02-29'
    AND tracking_id NOT IN (SELECT tracking_id FROM created_ids WHERE tracking_id IS NOT NULL)
), base AS (
  SELECT * FROM day_rows d WHERE d.id = (SELECT max(id) FROM day_rows x WHERE x.tracking_id = d.tracking_id)
), {_FLAT_SQL}
SELECT tracking_id, 'serviceability failure' AS failure_type, reason, created_at AS created_date_time,
  service_code AS shipment_type, service_leg, client_reference_id, source_location_code, source_pincode,
  destination_pincode, return_location_code, return_pincode
FROM cols WHERE client_name = 'C2' AND inner_tracking_id = tracking_id
"""

FAILURE_DETAILS_SQL = f"""
WITH keys AS (
  SELECT DISTINCT trim(tracking_id) AS k FROM upload_rows
  WHERE list_name = 'failure_lookup' AND trim(tracking_id) <> '' AND trim(tracking_id) <> 'tracking_id'
), base AS (
  SELECT f.* FROM creation_failures f JOIN keys ON keys.k = f.tracking_id
  WHERE f.id = (SELECT max(id) FROM creation_failures x WHERE x.tracking_id = f.tracking_id)
), {_FLAT_SQL}
SELECT inner_tracking_id AS tracking_id, service_code, service_leg, client_reference_id, source_location_code,
  source_pincode, destination_pincode, return_location_code, return_pincode
FROM cols
"""

LATEST_FAILURES_SQL = """
WITH l AS (
  SELECT f.*, (SELECT count(*) FROM creation_failures x WHERE x.tracking_id = f.tracking_id) AS attempts
  FROM creation_failures f
  WHERE f.id = (SELECT max(id) FROM creation_failures x WHERE x.tracking_id = f.tracking_id))
SELECT tracking_id, id, reason, created_at, day, attempts,
  CASE WHEN coalesce(try(json_type(client_request)) = 'OBJECT', false)
       THEN json_extract_string(client_request, '$.client_name') END AS client_name,
  tracking_id IN (SELECT tracking_id FROM created_ids) AS recovered
FROM l
"""


PINCODE_FAILURE_HOTSPOTS_SQL = f"""
WITH unresolved AS (
  SELECT * FROM creation_failures WHERE tracking_id NOT IN (SELECT tracking_id FROM created_ids WHERE tracking_id IS NOT NULL)
), base AS (
  SELECT * FROM unresolved u WHERE u.id = (SELECT max(id) FROM unresolved x WHERE x.tracking_id = u.tracking_id)
), {_FLAT_SQL}
SELECT destination_pincode, reason, count(DISTINCT tracking_id) AS unresolved_ids FROM cols GROUP BY 1, 2
"""

FAILURE_RECOVERY_RATES_SQL = """
WITH d AS (SELECT DISTINCT day, tracking_id FROM creation_failures)
SELECT day, count(*) AS failed_ids,
  count(*) FILTER (WHERE tracking_id IN (SELECT tracking_id FROM created_ids)) AS recovered_ids,
  count(*) FILTER (WHERE tracking_id NOT IN (SELECT tracking_id FROM created_ids)) AS unresolved_ids
FROM d GROUP BY day
"""

DAILY_FAILURE_PARTITIONS_SQL = """
SELECT day, count(*) AS rows, count(DISTINCT tracking_id) AS tracking_ids, min(id) AS first_id, max(id) AS last_id
FROM creation_failures GROUP BY day
"""


def flatten_creation_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_creation_requests(Tables(spark, root).creation_failures)[0]


def unresolved_failures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unresolved_failures(t.creation_failures, t.created_ids)


def failure_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return failure_details(t.creation_failures, t.upload_rows)


def latest_failures_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_failures(t.creation_failures, t.created_ids)


def pincode_failure_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pincode_failure_hotspots(t.creation_failures, t.created_ids)


def failure_recovery_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return failure_recovery_rates(t.creation_failures, t.created_ids)


def failure_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_spikes(Tables(spark, root).creation_failures)


def daily_failure_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_failure_partitions(Tables(spark, root).creation_failures)
