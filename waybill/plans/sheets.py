"""Clean operator upload sheets into one table of usable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.sheets import clean_sheet_lines
from waybill.sources.tables import Tables


def load_upload_sheets(upload_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, dropped)``: trimmed lines with a repeat flag, and the blank
    and pasted-header lines that were removed."""
    return clean_sheet_lines(upload_rows)


def write_upload_sheets(clean: DataFrame, dropped: DataFrame, path: str) -> None:
    clean.write.mode("overwrite").partitionBy("list_name").parquet(f"{path}/lines")
    dropped.write.mode("overwrite").parquet(f"{path}/dropped")


LOAD_UPLOAD_SHEETS_SQL = """
WITH c AS (
  SELECT list_name, line_no,
    nullif(trim(tracking_id), '') AS tracking_id, nullif(trim(sr_id), '') AS sr_id,
    nullif(trim(merchant_reference_id), '') AS merchant_reference_id, nullif(trim(creation_date), '') AS creation_date,
    nullif(trim(status), '') AS status
  FROM upload_rows
), k AS (
  SELECT * FROM c
  WHERE coalesce(tracking_id, sr_id, merchant_reference_id, creation_date, status) IS NOT NULL
    AND coalesce(tracking_id <> 'tracking_id', true) AND coalesce(sr_id <> 'sr_id', true)
)
SELECT list_name, line_no, tracking_id, sr_id, merchant_reference_id, creation_date, status,
  EXISTS (SELECT 1 FROM k e WHERE e.list_name = k.list_name AND e.line_no < k.line_no
          AND e.tracking_id IS NOT DISTINCT FROM k.tracking_id AND e.sr_id IS NOT DISTINCT FROM k.sr_id
          AND e.merchant_reference_id IS NOT DISTINCT FROM k.merchant_reference_id
          AND e.creation_date IS NOT DISTINCT FROM k.creation_date AND e.status IS NOT DISTINCT FROM k.status) AS is_repeat
FROM k
"""


def load_upload_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return load_upload_sheets(Tables(spark, root).upload_rows)[0]
