"""Operator-supplied upload sheets.

A sheet is a headerless positional CSV of ``tracking_id, sr_id,
merchant_reference_id, creation_date, status`` (columns a list does not use
are empty).  Sheets arrive dirty: padded values, blank lines, header lines
pasted in the middle, and repeated lines.  Sheets that were already loaded
into one table (``list_name, line_no`` plus the five values) are read the
same way, with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.text import trimmed
from waybill.schemas import UPLOAD_SHEET

SHEET_VALUES = ["tracking_id", "sr_id", "merchant_reference_id", "creation_date", "status"]


def read_sheet_csv(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one headerless CSV sheet with the declared positional schema.

    Quoted fields may contain commas or JSON.  ``line_no`` is an increasing
    BIGINT in file order (not contiguous across input splits); it is only
    used to order lines when marking repeats.
    """
    raw = (
        spark.read.schema(UPLOAD_SHEET)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(
        F.lit(list_name).alias("list_name"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        *SHEET_VALUES,
    )


def sheet_lines(upload_rows: DataFrame, list_name: str) -> DataFrame:
    """The raw lines of one sheet from the loaded sheets table."""
    return upload_rows.where(F.col("list_name") == list_name)


def _clean(column: str):
    value = trimmed(F.col(column))
    return F.when(value == "", F.lit(None)).otherwise(value)


def clean_sheet_lines(upload_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trim every value, drop blank and pasted header lines, and mark repeats.

    Returns ``(clean, dropped)``.  ``clean`` has one row per kept line with
    ``is_repeat`` true when an earlier line of the same sheet has the same
    five cleaned values (NULLs equal).  ``dropped`` holds the removed lines
    with a ``drop_reason`` of ``blank`` or ``header``.

    Repeats are found with a grouped minimum of ``line_no`` per sheet and
    cleaned line (partial aggregation, no per-sheet sort), then joined back.
    """
    cleaned = upload_rows.select(
        "list_name", "line_no", *[_clean(c).alias(c) for c in SHEET_VALUES]
    )
    blank = F.coalesce(*[F.col(c) for c in SHEET_VALUES]).isNull()
    header = F.coalesce(
        F.col("tracking_id") == "tracking_id", F.lit(False)
    ) | F.coalesce(F.col("sr_id") == "sr_id", F.lit(False))
    reason = F.when(blank, F.lit("blank")).when(header, F.lit("header"))
    tagged = cleaned.withColumn("drop_reason", reason)
    dropped = tagged.where(F.col("drop_reason").isNotNull())
    kept = tagged.where(F.col("drop_reason").isNull()).drop("drop_reason")
    # Null-safe grouping: groupBy treats NULLs as one group, which is what
    # "NULLs comparing equal" asks for.
    keys = ["list_name", *SHEET_VALUES]
    first_line = kept.groupBy(*keys).agg(F.min("line_no").alias("_first_line"))
    first_line = first_line.select(*[F.col(c).alias(f"_f_{c}") for c in keys], "_first_line")
    keyed = kept.join(first_line, [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in keys], "inner").select(
        "list_name", "line_no", *SHEET_VALUES, (F.col("line_no") > F.col("_first_line")).alias("is_repeat")
    )
    return keyed, dropped


def sheet_keys(upload_rows: DataFrame, list_name: str, column: str = "tracking_id") -> DataFrame:
    """Distinct trimmed keys of one sheet column.

    Blank, NULL and the column's own name (a pasted header) are not keys.
    """
    key = trimmed(F.col(column))
    return (
        sheet_lines(upload_rows, list_name)
        .select(key.alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != "") & (F.col("key") != column))
        .distinct()
    )
