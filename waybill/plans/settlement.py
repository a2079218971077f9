"""Cash collected on delivery: what carriers hand over, and what clients are owed.

The amount and the client come from the tracking document of the delivered parcel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.json import is_whole_json_object, parse_document
from waybill.operators.sequence import running_totals
from waybill.schemas import COLLECTION_JSON
from waybill.session import scratch_path
from waybill.sources.sinks import WriteSummary, write_report
from waybill.sources.tables import Tables

REMITTANCE_HEADERS = ["Client", "Line", "Tracking_ID", "Amount", "Balance"]


def collections(tracking_docs: DataFrame) -> DataFrame:
    """``(tracking_id, client_id, amount)`` of every document that is valid JSON."""
    parsed = tracking_docs.where(is_whole_json_object("body")).select("tracking_id", parse_document("body", COLLECTION_JSON)["payload"]["serviceRequest"].alias("r"))
    return parsed.select("tracking_id", F.col("r.clientId").alias("client_id"), F.col("r.serviceRequestData.shipment.payment.amountToCollect.value").alias("amount"))


def cod_settlement(shipments: DataFrame, tracking_docs: DataFrame) -> DataFrame:
    """Per carrier and client: delivered shipments, those paid in cash, those whose amount is
    unknown, and the exact sum due.  Shipments of unknown clients form a group per carrier."""
    delivered = shipments.where("state = 'delivered'").select("vendor_id", F.col("vendor_tracking_id").alias("tracking_id")).distinct()
    priced = delivered.join(collections(tracking_docs), "tracking_id", "left")
    return priced.groupBy("vendor_id", "client_id").agg(
        F.count("*").alias("shipments"),
        F.count(F.when(F.col("amount") > 0, 1)).alias("cod_shipments"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unknown_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount_due"),
    )


_COLLECTIONS_SQL = """
docs AS (
  SELECT tracking_id, json_extract_string(b, '$.payload.serviceRequest.clientId') AS client_id,
    CAST(json_extract_string(b, '$.payload.serviceRequest.serviceRequestData.shipment.payment.amountToCollect.value') AS DECIMAL(18, 2)) AS amount
  FROM (SELECT tracking_id, try_cast(body AS JSON) AS b FROM tracking_docs))"""

COD_SETTLEMENT_SQL = f"""
WITH {_COLLECTIONS_SQL},
s AS (SELECT DISTINCT vendor_id, vendor_tracking_id FROM shipments WHERE state = 'delivered')
SELECT vendor_id, client_id, count(*) AS shipments, count(*) FILTER (WHERE amount > 0) AS cod_shipments,
  count(*) FILTER (WHERE amount IS NULL) AS unknown_amounts, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_due
FROM s LEFT JOIN docs ON tracking_id = vendor_tracking_id GROUP BY vendor_id, client_id
"""


def cash_parcels(shipments: DataFrame, tracking_docs: DataFrame) -> DataFrame:
    """Delivered parcels that were paid in cash, once each: ``(client_id, tracking_id, amount)``."""
    delivered = shipments.where("state = 'delivered'").select(F.col("vendor_tracking_id").alias("tracking_id")).distinct()
    owed = collections(tracking_docs).where("client_id IS NOT NULL AND amount > 0")
    return owed.join(delivered, "tracking_id").select("client_id", "tracking_id", "amount")


def client_remittance(parcels: DataFrame, stretch: str) -> DataFrame:
    """Each client's parcels as numbered lines with the balance so far, by tracking ID.

    ``stretch`` numbers consecutive ranges of (client, tracking ID), so that a client with
    many parcels is summed in many tasks."""
    lines = running_totals(parcels, "client_id", ["tracking_id"], stretch, {"line_no": F.lit(1), "balance": F.col("amount")})
    return lines.select("client_id", "line_no", "tracking_id", "amount", F.col("balance").cast("decimal(28,2)").alias("balance"))


def run_client_remittance(shipments: DataFrame, tracking_docs: DataFrame, out: str) -> tuple[DataFrame, WriteSummary]:
    """Write all statements as one CSV report, sorted by client and line from the first part
    file to the last; returns the lines too."""
    spark = shipments.sparkSession
    ranged = cash_parcels(shipments, tracking_docs).repartitionByRange("client_id", "tracking_id").withColumn("stretch", F.spark_partition_id())
    # Stored, as the ranges are drawn from a sample of the rows and must not change between reads.
    path = scratch_path(spark, "cash_parcels")
    ranged.write.parquet(path)
    lines = client_remittance(spark.read.schema(ranged.schema).parquet(path), "stretch")
    return lines, write_report(lines.orderBy("client_id", "line_no"), out, REMITTANCE_HEADERS)


CLIENT_REMITTANCE_SQL = f"""
WITH {_COLLECTIONS_SQL},
p AS (SELECT client_id, tracking_id, amount FROM docs WHERE client_id IS NOT NULL AND amount > 0
      AND tracking_id IN (SELECT vendor_tracking_id FROM shipments WHERE state = 'delivered'))
SELECT client_id, row_number() OVER w AS line_no, tracking_id, amount, CAST(sum(amount) OVER w AS DECIMAL(28, 2)) AS balance
FROM p WINDOW w AS (PARTITION BY client_id ORDER BY tracking_id ROWS UNBOUNDED PRECEDING)
"""


def cod_settlement_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cod_settlement(t.shipments, t.tracking_docs)


def client_remittance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return run_client_remittance(t.shipments, t.tracking_docs, scratch_path(spark, "client_remittance"))[0]
