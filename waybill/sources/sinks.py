"""Writers: CSV reports, capped export parts, outbox and ledger tables.

All writers are plain DataFrame writes, so they run as distributed tasks and
use Spark's commit protocol: a job's files appear only when it commits, and a
rerun of a task after an executor loss does not leave partial output.
Reruns are idempotent: the same job with the same run ID replaces exactly what
it wrote before.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("waybill")

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _csv_writer(df: DataFrame, compression: str | None, null_value: str | None = None):
    writer = (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", REPORT_TIME_FORMAT)
        .option("timestampFormat", REPORT_TIME_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
    )
    if compression:
        writer = writer.option("compression", compression)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    return writer


@dataclass
class WriteSummary:
    """Row count observed while a report was written."""

    path: str
    rows: int

    @property
    def is_empty(self) -> bool:
        return self.rows == 0


def sort_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Ascending text order on ``columns`` (default: every column, key first),
    applied just before a sink; a global sort is a range-partitioned shuffle."""
    return df.orderBy(*[F.col(c).cast("string").asc_nulls_first() for c in (columns or df.columns)])


def write_report(
    df: DataFrame,
    path: str,
    headers: Sequence[str] | None = None,
    gzip: bool = False,
    sort_by: Sequence[str] | None = None,
) -> WriteSummary:
    """Write a headed, quoted CSV report with a fixed column order.

    ``headers`` renames the columns for display (the DataFrame keeps its
    snake_case names); ``sort_by`` orders the rows first.  The row count is
    observed during the write itself, so no second pass over the data is
    needed.
    """
    if sort_by is not None:
        df = sort_report(df, sort_by)
    out = df.toDF(*headers) if headers else df
    observation = Observation(f"rows:{path}")
    observed = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    _csv_writer(observed, "gzip" if gzip else None).csv(path)
    return WriteSummary(path, int(observation.get.get("rows", 0)))


def write_chunked(
    df: DataFrame,
    path: str,
    max_rows: int = 200_000,
    null_value: str = "N/A",
) -> WriteSummary:
    """Write gzipped CSV parts of at most ``max_rows`` rows, each with the header.

    Only real NULLs become ``null_value``; the text "NULL" is data and stays.
    Every row is exported in one pass: each task writes its rows into parts
    capped by ``maxRecordsPerFile``, and a task with no rows writes nothing,
    so no part is empty.  An empty result (checked by fetching one row)
    leaves no parts at all, earlier ones included.  The row count is observed during the write.
    """
    if df.isEmpty():
        # Without rows a partitioned write has no parts, and overwriting removes those there were.
        none = df.where("false").withColumn("_part", F.lit(0))
        _csv_writer(none, "gzip").option("partitionOverwriteMode", "static").partitionBy("_part").csv(path)
        return WriteSummary(path, 0)
    observation = Observation(f"rows:{path}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        _csv_writer(observed, "gzip", null_value=null_value)
        .option("maxRecordsPerFile", str(max_rows))
        .option("emptyValue", "")
        .csv(path)
    )
    return WriteSummary(path, int(observation.get.get("rows", 0)))


def _replace_run(rows: DataFrame, path: str, run_id: str, job: str, by: str) -> None:
    """Replace all that ``job`` wrote under ``run_id``, kinds of rows that are gone included."""
    (
        rows.drop("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(f"{path.rstrip('/')}/run_id={run_id}/job={job}")
    )


def write_outbox(commands: DataFrame, path: str, run_id: str, job: str) -> None:
    """Write a run's command rows, partitioned by ``run_id``, ``job`` and ``kind``.

    A rerun replaces everything the job wrote in that run, so a command that is
    no longer called for cannot stay behind and be sent."""
    _replace_run(commands, path, run_id, job, "kind")


def write_ledger(outcomes: DataFrame, path: str, run_id: str, job: str) -> None:
    """Record per-key outcomes (processed, not_found, rejected, ...).

    The ledger accumulates across runs and jobs; a rerun replaces what the job
    recorded in that run, and jobs that share a ledger keep their own rows."""
    _replace_run(outcomes, path, run_id, job, "outcome")


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], whole: bool = False) -> None:
    """Write a table partitioned by ``columns``.

    ``df`` replaces the partitions it has rows for, or, if it is the ``whole``
    table, all that was there before."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_with_quarantine(parsed: DataFrame, quarantine: DataFrame, path: str) -> None:
    """Write a parsed table and, beside it, the raw rows that did not parse."""
    write_table(parsed, f"{path}/parsed")
    write_table(quarantine, f"{path}/quarantine")


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key``.

    Later aggregations and joins on ``key`` between tables bucketed the same
    way read co-located buckets and skip the shuffle, which is the layout
    wanted for the scan history (keyed by booking).  ``path`` places the
    files (shared storage on a cluster); otherwise the warehouse is used.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def write_table_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new version of a table; earlier versions stay readable."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def raise_alert(report: str, rows: int, min_rows: int = 1) -> bool:
    """Log an alert when a report has fewer than ``min_rows`` rows."""
    alert = rows < min_rows
    if alert:
        log.warning("report %s has %d rows (expected at least %d)", report, rows, min_rows)
    return alert
