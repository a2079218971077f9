"""Parcels standing at each hub, day by day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.text import trimmed
from waybill.sources.tables import Tables

AT_HUB = ["inscannedatfacility", "inscanathub", "inscannedatdh"]
FIRST_DAY, LAST_DAY = _dt.date(2024, 1, 1), _dt.date(2024, 2, 29)


def hub_daily_stock(events: DataFrame, first_day: _dt.date = FIRST_DAY, last_day: _dt.date = LAST_DAY) -> DataFrame:
    """Per day and hub, the parcels whose latest scan by midnight is an arrival there.

    Of each parcel's scans only the last of each day matters, and it holds until the day of
    the next one.  Stays are summed by hub, first and last day before they are spread over
    the days between, so what is spread does not grow with the number of parcels."""
    first, last = F.lit(first_day), F.lit(last_day)
    scans = events.where("time IS NOT NULL").select("shard_key", F.to_date("time").alias("since"), "time", "id", "status", "location")
    closing = scans.groupBy("shard_key", "since").agg(F.max(F.struct("time", "id", "status", "location")).alias("scan"))
    following = F.lead("since").over(Window.partitionBy("shard_key").orderBy("since"))
    stays = closing.withColumn("until", F.least(F.coalesce(F.date_sub(following, 1), last), last))
    stays = stays.where(F.lower(trimmed(F.col("scan.status"))).isin(AT_HUB) & (F.col("until") >= F.greatest("since", first)))
    # Days before the first one all count as the day before it.
    since = F.greatest("since", F.date_sub(first, 1)).alias("since")
    summed = stays.groupBy(F.col("scan.location").alias("hub"), since, "until").agg(F.count("*").alias("n"), F.min("scan.time").alias("oldest"))
    days = summed.withColumn("day", F.explode(F.sequence(F.greatest("since", first), F.col("until"))))
    return days.groupBy("day", "hub").agg(
        F.sum("n").alias("parcels"),
        F.coalesce(F.sum(F.when(F.col("since") < F.col("day"), F.col("n"))), F.lit(0)).alias("unmoved"),
        F.min("oldest").alias("oldest_scan_at"),
    )


HUB_DAILY_STOCK_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-03-01', INTERVAL 1 DAY)),
latest AS (
  SELECT day, shard_key, arg_max({'s': lower(trim(status)), 'hub': location, 'at': time}, (time, id)) AS e
  FROM days JOIN tracking_events ON time < day + INTERVAL 1 DAY GROUP BY day, shard_key)
SELECT day, e.hub AS hub, count(*) AS parcels, count(*) FILTER (WHERE e.at < day) AS unmoved, min(e.at) AS oldest_scan_at
FROM latest WHERE e.s IN ('inscannedatfacility', 'inscanathub', 'inscannedatdh') GROUP BY day, e.hub
"""


def hub_daily_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return hub_daily_stock(Tables(spark, root).tracking_events)
