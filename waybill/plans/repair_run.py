"""All repair jobs of a day in one run: commands to send, address checks and the state export.

The run takes the reference time, a run ID, the tables and the operators' sheets; nothing reads
the clock.  Outputs go below one folder by run ID:

    outbox/run_id=…/job=…     commands to review and send
    ledger/run_id=…/job=…     what became of each listed key or sheet line
    reports/run_id=…/…        address mismatches (CSV) and the state export (gzipped CSV parts)
    manifest/run_id=…         one row per job with its rows and distinct keys

A run empties its manifest first and writes it last.  A manifest with rows thus means that all
outputs are complete and from the same run, also after a rerun that was cut short.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.operators.aggregates import count_distinct_by
from waybill.plans import rollback, shipping
from waybill.plans.sheet_run import run_sheet_commands
from waybill.session import scratch_path
from waybill.sources.sinks import write_chunked, write_ledger, write_outbox, write_report
from waybill.sources.tables import Tables

# Each job of the run and the folder of its output below the outbox.
OUTBOX_JOBS = {
    "rto_commands": "rto",
    "rollback_commands": "rollback",
    "status_update_commands": "status_update",
    "dispatch_event_commands": "dispatch",
    "mark_delivered_commands": "mark_delivered",
}
MANIFEST = "job STRING, rows BIGINT, keys BIGINT"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, to be both written and counted."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_repairs(
    shipments: DataFrame,
    status_history: DataFrame,
    request_docs: DataFrame,
    upload_rows: DataFrame,
    out: str,
    as_of: _dt.datetime = DEFAULT_RUN.as_of,
    run_id: str = DEFAULT_RUN.run_id,
) -> DataFrame:
    """Run every repair job, write its outputs and return the manifest."""
    spark = shipments.sparkSession
    outbox, ledger, reports = f"{out}/outbox", f"{out}/ledger", f"{out}/reports/run_id={run_id}"
    manifest = f"{out}/manifest/run_id={run_id}"
    spark.createDataFrame([], MANIFEST).write.mode("overwrite").parquet(manifest)

    write_outbox(shipping.rto_commands(shipping.rto_candidates(shipments, status_history, as_of), run_id), outbox, run_id, "rto")
    plan = _stored(rollback.rollback_plan(request_docs, upload_rows), "rollback_plan")
    write_outbox(rollback.rollback_commands(plan, run_id), outbox, run_id, "rollback")
    write_ledger(rollback.rollback_ledger(plan, run_id), ledger, run_id, "rollback")
    run_sheet_commands(upload_rows, out, as_of, run_id)

    mismatches, checked = rollback.address_mismatches(request_docs, upload_rows)
    mismatches = _stored(mismatches, "address_mismatches")
    write_report(mismatches, f"{reports}/address_mismatches")
    write_ledger(checked, ledger, run_id, "address_check")
    states = _stored(shipping.bulk_state_export(shipments, upload_rows), "state_export")
    write_chunked(states, f"{reports}/bulk_state_export")

    written = [
        spark.read.schema("key STRING").parquet(f"{outbox}/run_id={run_id}/job={folder}").select(F.lit(job).alias("job"), "key")
        for job, folder in OUTBOX_JOBS.items()
    ]
    written.append(mismatches.select(F.lit("address_mismatches").alias("job"), "key"))
    written.append(states.select(F.lit("bulk_state_export").alias("job"), F.col("tracking_id").alias("key")))
    keyed = written[0]
    for rows in written[1:]:
        keyed = keyed.unionByName(rows)
    jobs = spark.createDataFrame([(job,) for job in (*OUTBOX_JOBS, "address_mismatches", "bulk_state_export")], "job STRING")
    counts = keyed.groupBy("job").agg(F.count("*").alias("rows")).join(count_distinct_by(keyed, ["job"], "key", "keys"), "job", "left")
    none = F.lit(0).cast("bigint")
    complete = jobs.join(counts, "job", "left").select("job", F.coalesce("rows", none).alias("rows"), F.coalesce("keys", none).alias("keys"))
    complete.coalesce(1).write.mode("overwrite").parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def repair_run_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return run_repairs(t.shipments, t.status_history, t.request_docs, t.upload_rows, scratch_path(spark, "repair_run"))


REPAIR_RUN_SQL = f"""
WITH rto AS ({shipping.RTO_COMMANDS_SQL}), plan AS ({rollback.ROLLBACK_PLAN_SQL}),
addresses AS ({rollback.ADDRESS_MISMATCHES_SQL}), states AS ({shipping.BULK_STATE_EXPORT_SQL}),
lines AS (
  SELECT DISTINCT list_name, trim(CASE WHEN list_name = 'dispatch' THEN sr_id ELSE tracking_id END) AS key,
    CASE list_name WHEN 'dispatch' THEN [trim(merchant_reference_id)] WHEN 'status_update' THEN [sr_id, creation_date, status] END AS rest
  FROM upload_rows WHERE list_name IN ('status_update', 'dispatch', 'mark_delivered')
    AND (list_name <> 'dispatch' OR trim(merchant_reference_id) <> '')),
commands AS (SELECT * FROM lines WHERE key <> '' AND key <> CASE WHEN list_name = 'dispatch' THEN 'sr_id' ELSE 'tracking_id' END)
SELECT 'rto_commands' AS job, count(*) AS rows, count(DISTINCT key) AS keys FROM rto
UNION ALL SELECT 'rollback_commands', count(DISTINCT sr_id), count(DISTINCT sr_id) FROM plan WHERE outcome = 'ok'
UNION ALL SELECT 'status_update_commands', count(*), count(DISTINCT key) FROM commands WHERE list_name = 'status_update'
UNION ALL SELECT 'dispatch_event_commands', count(*), count(DISTINCT key) FROM commands WHERE list_name = 'dispatch'
UNION ALL SELECT 'mark_delivered_commands', count(*), count(DISTINCT key) FROM commands WHERE list_name = 'mark_delivered'
UNION ALL SELECT 'address_mismatches', count(*), count(DISTINCT key) FROM addresses
UNION ALL SELECT 'bulk_state_export', count(*), count(DISTINCT tracking_id) FROM states
"""
