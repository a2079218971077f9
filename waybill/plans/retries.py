"""Creation requests that failed and never succeeded, ready to be sent again.

A tracking ID is retried with its latest request that is complete: one JSON object that names
the ID.  Requests come from the failures table, or from files with one request per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.functions.json import is_whole_json_object, parse_document
from waybill.functions.payload import command_id
from waybill.operators.joins import anti_join
from waybill.session import scratch_path
from waybill.sources.sinks import write_ledger, write_outbox, write_table
from waybill.sources.tables import Tables

REQUEST_IDS_JSON = "services ARRAY<STRUCT<service_details: ARRAY<STRUCT<shipment: STRUCT<tracking_id: STRING>>>>>"


def _named_ids(request: Column) -> Column:
    """Every tracking ID that a request's details name."""
    services = F.coalesce(parse_document(request, REQUEST_IDS_JSON)["services"], F.array().cast("array<struct<service_details: array<struct<shipment: struct<tracking_id: string>>>>>"))
    details = F.transform(services, lambda s: F.coalesce(s["service_details"], F.array().cast("array<struct<shipment: struct<tracking_id: string>>>")))
    return F.transform(F.flatten(details), lambda d: d["shipment"]["tracking_id"])


def read_request_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Failed requests from files with one per line, as ``(failures, unreadable)``.

    ``failures`` has a row for each tracking ID that a request names, with the columns that the
    jobs on failures read; ``id`` follows the order of the lines.  ``unreadable`` keeps the text of the lines that
    are not a JSON object."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("id"), F.col("value").alias("client_request"))
    whole = is_whole_json_object("client_request")
    ids = F.explode(F.array_distinct(F.filter(_named_ids(F.col("client_request")), lambda i: i.isNotNull())))
    failures = lines.where(whole).select("id", ids.alias("tracking_id"), F.lit(None).cast("date").alias("day"), "client_request")
    return failures, lines.where(~whole).select("id", F.col("client_request").alias("text"))


def creation_retries(creation_failures: DataFrame, created_ids: DataFrame, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """One row per failed tracking ID that was never created: the request to send again, or
    the outcome ``no_request`` if none of its requests is usable."""
    open_ = anti_join(creation_failures.select("id", "tracking_id", "client_request"), created_ids, "tracking_id")
    usable = is_whole_json_object("client_request") & F.coalesce(F.array_contains(_named_ids(F.col("client_request")), F.col("tracking_id")), F.lit(False))
    latest = open_.groupBy("tracking_id").agg(
        F.max(F.when(usable, F.struct("id", "client_request"))).alias("request"), F.count("*").alias("attempts")
    )
    found = F.col("request").isNotNull()
    return latest.select(
        "tracking_id",
        F.when(found, F.lit("retry")).otherwise(F.lit("no_request")).alias("outcome"),
        F.col("request.id").alias("failure_id"),
        "attempts",
        F.when(found, command_id("creation_retry", F.col("tracking_id"), run_id)).alias("command_id"),
        F.col("request.client_request").alias("body"),
    )


def run_creation_retries(creation_failures: DataFrame, created_ids: DataFrame, out: str, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """Write the retries to the outbox and the IDs without a usable request to the ledger."""
    spark = creation_failures.sparkSession
    path = scratch_path(spark, "creation_retries")
    retries = creation_retries(creation_failures, created_ids, run_id)
    write_table(retries, path)
    retries = spark.read.schema(retries.schema).parquet(path)
    commands = retries.where("outcome = 'retry'").select(
        "command_id", F.lit(run_id).alias("run_id"), F.lit("creation_retry").alias("kind"), F.lit("POST").alias("method"), F.col("tracking_id").alias("key"), "body"
    )
    write_outbox(commands, f"{out}/outbox", run_id, "creation_retries")
    write_ledger(retries.where("outcome = 'no_request'").select(F.col("tracking_id").alias("key"), "outcome", "attempts"), f"{out}/ledger", run_id, "creation_retries")
    return retries


def creation_retries_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return run_creation_retries(t.creation_failures, t.created_ids, scratch_path(spark, "retries"))


CREATION_RETRIES_SQL = """
WITH f AS (
  SELECT id, tracking_id, client_request, try_cast(client_request AS JSON) AS r FROM creation_failures
  WHERE tracking_id NOT IN (SELECT tracking_id FROM created_ids WHERE tracking_id IS NOT NULL)),
u AS (SELECT *, coalesce(json_type(r) = 'OBJECT' AND
        list_contains(json_extract_string(r, '$.services[*].service_details[*].shipment.tracking_id'), tracking_id), false) AS usable FROM f),
l AS (SELECT tracking_id, count(*) AS attempts, max(id) FILTER (WHERE usable) AS failure_id, arg_max(client_request, id) FILTER (WHERE usable) AS body
      FROM u GROUP BY tracking_id)
SELECT tracking_id, CASE WHEN failure_id IS NULL THEN 'no_request' ELSE 'retry' END AS outcome, failure_id, attempts,
  CASE WHEN failure_id IS NOT NULL THEN sha256(to_json(['creation_retry', tracking_id, 'run-20240301'])) END AS command_id, body
FROM l
"""
