"""From operators' sheets to commands in one run, with an outcome for every sheet line.

The outbox says what will be sent; the ledger says what became of each line: the
``command`` it gave, the earlier line's command that it is a ``repeat`` of, or ``no_command``
if it names nothing to act on.  Command and line share the command's ID, so an operator can follow
a line to its effect and back.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN
from waybill.functions.payload import stable_hash
from waybill.functions.text import null_if_blank
from waybill.plans.commands import dispatch_event_commands, mark_delivered_commands, status_update_commands
from waybill.schemas import table_schema
from waybill.session import scratch_path
from waybill.sources.sheets import read_sheet_csv
from waybill.sources.sinks import write_ledger, write_outbox
from waybill.sources.tables import Tables

BUILDERS = {
    "status_update": status_update_commands,
    "dispatch": dispatch_event_commands,
    "mark_delivered": mark_delivered_commands,
}


def line_outcomes(upload_rows: DataFrame, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """Every line of the command sheets with its outcome and the ID of its command.

    A line's command ID is computed from the line alone.  Of the lines that share one,
    the first is the command, found as a grouped minimum."""
    lines = upload_rows.where(F.col("list_name").isin(list(BUILDERS)))
    dispatch = F.col("list_name") == "dispatch"
    key = null_if_blank(F.when(dispatch, F.col("sr_id")).otherwise(F.col("tracking_id")))
    reference = null_if_blank(F.col("merchant_reference_id"))
    header = F.when(dispatch, F.lit("sr_id")).otherwise(F.lit("tracking_id"))
    ids = (
        F.when(dispatch, stable_hash(F.lit("dispatch_event"), key, reference, F.lit(run_id)))
        .when(F.col("list_name") == "status_update", stable_hash(F.lit("status_update"), key, F.col("sr_id"), F.col("creation_date"), F.col("status"), F.lit(run_id)))
        .otherwise(stable_hash(F.lit("mark_delivered"), key, F.lit(run_id)))
    )
    usable = (key != header) & (~dispatch | reference.isNotNull())
    lines = lines.select("list_name", "line_no", key.alias("key"), F.when(usable, ids).alias("command_id"))
    given = lines.where("command_id IS NOT NULL")
    first = given.groupBy(F.col("command_id").alias("_id")).agg(F.min("line_no").alias("_first"))
    outcome = F.when(F.col("line_no") == F.col("_first"), F.lit("command")).otherwise(F.lit("repeat"))
    given = given.join(first, F.col("command_id") == F.col("_id")).select("list_name", "line_no", "key", outcome.alias("outcome"), "command_id")
    none = lines.where("command_id IS NULL").select("list_name", "line_no", "key", F.lit("no_command").alias("outcome"), "command_id")
    return given.unionByName(none)


def read_sheets(spark: SparkSession, sheets: Mapping[str, str]) -> DataFrame:
    """CSV sheets by list name as one table of upload rows."""
    rows = spark.createDataFrame([], table_schema("upload_rows")).drop("uploaded_at")
    for list_name, path in sheets.items():
        rows = rows.unionByName(read_sheet_csv(spark, path, list_name))
    return rows


def run_sheet_commands(upload_rows: DataFrame, out: str, as_of: _dt.datetime = DEFAULT_RUN.as_of, run_id: str = DEFAULT_RUN.run_id) -> DataFrame:
    """Write the commands of all sheets to the outbox and every line's outcome to the
    ledger; returns the ledger's rows of this run.

    Both are written for every kind of sheet, also for one that is absent now, so a rerun leaves
    nothing of an earlier one."""
    outcomes = line_outcomes(upload_rows, run_id)
    for list_name, commands in BUILDERS.items():
        write_outbox(commands(upload_rows, as_of, run_id), f"{out}/outbox", run_id, list_name)
        write_ledger(outcomes.where(F.col("list_name") == list_name), f"{out}/ledger", run_id, list_name)
    spark = upload_rows.sparkSession
    folders = [f"{out}/ledger/run_id={run_id}/job={list_name}" for list_name in BUILDERS]
    written = [spark.read.schema(outcomes.schema).parquet(folder) for folder in folders]
    return written[0].unionByName(written[1]).unionByName(written[2]).select(*outcomes.columns)


def sheet_command_run_job(spark: SparkSession, root: str) -> DataFrame:
    return run_sheet_commands(Tables(spark, root).upload_rows, scratch_path(spark, "sheet_command_run"))


SHEET_COMMAND_RUN_SQL = """
WITH l AS (
  SELECT list_name, line_no, nullif(trim(CASE WHEN list_name = 'dispatch' THEN sr_id ELSE tracking_id END), '') AS key,
         nullif(trim(merchant_reference_id), '') AS reference, sr_id, creation_date, status
  FROM upload_rows WHERE list_name IN ('status_update', 'dispatch', 'mark_delivered')),
i AS (
  SELECT list_name, line_no, key, CASE
    WHEN key IS NULL OR key = CASE WHEN list_name = 'dispatch' THEN 'sr_id' ELSE 'tracking_id' END THEN NULL
    WHEN list_name = 'dispatch' THEN CASE WHEN reference IS NOT NULL THEN to_json(['dispatch_event', key, reference, 'run-20240301']) END
    WHEN list_name = 'status_update' THEN to_json(['status_update', key, sr_id, creation_date, status, 'run-20240301'])
    ELSE to_json(['mark_delivered', key, 'run-20240301']) END AS command FROM l)
SELECT list_name, line_no, key,
  CASE WHEN command IS NULL THEN 'no_command'
       WHEN line_no = min(line_no) OVER (PARTITION BY list_name, command) THEN 'command' ELSE 'repeat' END AS outcome,
  sha256(command) AS command_id
FROM i
"""
