"""When bookings under way will be delivered, learned from past deliveries.

A forecast is made from what had been ingested by its moment.  To learn in the same
way, past bookings are looked at once a day, at the clock time of the forecast: each booking then
under way and delivered since is an example, with the stage it had reached, how long it had been
silent and the hours that were left.

The examples are summed to a histogram of the hours left by stage and silence.  The forecast
is the median of the booking's cell, or of its stage or of all if a cell has few examples, as the
median has the least absolute error.  Counts are exact, so equal tables give equal forecasts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.config import DEFAULT_RUN, DIRECTIONAL_STATUS_MAP, STATUS_MAP
from waybill.functions.text import trimmed
from waybill.functions.time import hours_between, ntz
from waybill.session import scratch_path
from waybill.sources.sinks import write_table
from waybill.sources.tables import Tables

# Statuses after which a forward booking is no longer under way to its customer.
CLOSING = ["ShipmentDelivered", "ShipmentLost", "ShipmentRtoConfirmed", "ShipmentRtoCompleted", "PickupCancelled"]
DELIVERED = "ShipmentDelivered"
SILENCE_HOURS = [6, 12, 18, 24, 36, 48, 72, 120]
LEVELS = [["stage", "silence"], ["stage"], []]
MIN_EXAMPLES = 30
DAY_MICROS = 86_400_000_000


def daily_states(service_requests: DataFrame, events: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Forward bookings by day with scans: the last scan of the day, and when the booking
    was delivered and closed, if it was by ``as_of``.

    ``days_ago`` counts days that end at the clock time of ``as_of``; a day's state lasts
    until the next day with scans, ``until``."""
    forward = service_requests.where(~F.col("sr_type").contains("RVP")).select("sr_id", F.col("service_completion_date").alias("promised_at"))
    folded = F.lower(trimmed(F.col("status")))
    known = events.where(F.col("created_at") <= ntz(as_of)).select("shard_key", "id", "created_at", "time", folded.alias("stage"))
    delivered = F.col("stage") == DELIVERED.lower()
    days_ago = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), ntz(as_of)) / DAY_MICROS).cast("int")
    daily = known.groupBy("shard_key", days_ago.alias("days_ago")).agg(
        F.max(F.struct("created_at", "id", "stage")).alias("last"),
        F.min(F.when(delivered, F.coalesce("time", "created_at"))).alias("delivered_at"),
        F.max(F.when(F.col("stage").isin([s.lower() for s in CLOSING]), days_ago)).alias("closed"),
    )
    key = Window.partitionBy("shard_key")
    states = daily.select(
        "shard_key", "days_ago", "last",
        F.coalesce(F.lead("days_ago").over(key.orderBy(F.desc("days_ago"))) + 1, F.lit(0)).alias("until"),
        F.min("delivered_at").over(key).alias("delivered_at"),
        F.max(F.when(F.col("delivered_at").isNotNull(), F.col("days_ago"))).over(key).alias("known_ago"),
        F.max("closed").over(key).alias("closed"),
    )
    return forward.join(states, F.col("sr_id") == F.col("shard_key"))


def with_features(states: DataFrame, moment: Column) -> DataFrame:
    """The ``stage`` a booking has reached, and the class of its ``silence`` up to ``moment``."""
    stages = [s.lower() for s in (*STATUS_MAP, *DIRECTIONAL_STATUS_MAP)]
    silent = hours_between(moment, F.col("last.created_at"))
    silence = sum(((silent >= h).cast("int") for h in SILENCE_HOURS), F.lit(0))
    stage = F.when(F.col("last.stage").isin(stages), F.col("last.stage")).otherwise(F.lit("other"))
    return states.withColumn("stage", stage).withColumn("silence", silence)


def past_examples(states: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every daily look at a booking under way that has been delivered since:
    ``(days_ago, known_ago, stage, silence, hours)``; ``known_ago`` is the look by which the delivery was known."""
    looks = states.where("delivered_at IS NOT NULL AND days_ago > closed").withColumn("look", F.explode(F.expr("sequence(greatest(until, closed + 1), days_ago)")))
    moment = ntz(as_of) - F.make_dt_interval(F.col("look"))
    left = F.greatest(hours_between(F.col("delivered_at"), moment), F.lit(0.0))
    return with_features(looks, moment).select(F.col("look").alias("days_ago"), "known_ago", "stage", "silence", left.alias("hours"))


def typical_hours(examples: DataFrame, levels: Sequence[Sequence[str]] = LEVELS) -> list[DataFrame]:
    """The median hours left by the columns of each level, from cells with enough examples.

    The histogram has a row for each stage, class of silence and hour, however many
    bookings there are."""
    histogram = examples.groupBy("stage", "silence", F.floor("hours").alias("hour")).agg(F.count("*").alias("n"))
    medians = []
    for columns in levels:
        cell = Window.partitionBy(*columns)
        bins = histogram.groupBy(*columns, "hour").agg(F.sum("n").alias("n"))
        bins = bins.select("*", F.sum("n").over(cell.orderBy("hour")).alias("upto"), F.sum("n").over(cell).alias("all"))
        middle = bins.where("2 * upto >= all").groupBy(*columns).agg(F.min("hour").alias("hour"), F.max("all").alias("all"))
        enough = middle.where(F.col("all") >= MIN_EXAMPLES) if columns else middle.where("hour IS NOT NULL")
        medians.append(enough.select(*columns, (F.col("hour") + 0.5).alias(f"typical_{len(columns)}")))
    return medians


def expected_hours(rows: DataFrame, medians: list[DataFrame], levels: Sequence[Sequence[str]] = LEVELS) -> DataFrame:
    """``rows`` with the hours left by the finest level that has them, and by the coarsest one alone."""
    for columns, median in zip(levels, medians):
        # A few hundred rows at most: one for each stage and class of silence.
        rows = rows.join(F.broadcast(median), list(columns), "left") if columns else rows.join(F.broadcast(median), F.lit(True), "left")
    names = [f"typical_{len(columns)}" for columns in levels]
    return rows.withColumn("expected", F.coalesce(*names, F.lit(0.0))).withColumn("constant", F.coalesce(names[-1], F.lit(0.0))).drop(*names)


def forecast_errors(examples: DataFrame, test_days: int = 14) -> DataFrame:
    """Mean absolute error in hours of forecasts made in the last ``test_days`` days, learned
    only from deliveries known before them, beside that of one constant for all."""
    medians = typical_hours(examples.where(F.col("known_ago") >= test_days))
    later = expected_hours(examples.where(F.col("days_ago") < test_days), medians)
    error = lambda c: F.avg(F.abs(F.col("hours") - F.col(c)))
    return later.agg(F.count("*").alias("forecasts"), error("expected").alias("error_hours"), error("constant").alias("constant_error_hours"))


def delivery_forecast(states: DataFrame, examples: DataFrame, as_of: _dt.datetime = DEFAULT_RUN.as_of) -> DataFrame:
    """Expected delivery of each forward booking under way at ``as_of``, and whether it
    is likely to miss its promised date."""
    open_now = with_features(states.where("until = 0 AND closed IS NULL"), ntz(as_of))
    expected = expected_hours(open_now, typical_hours(examples))
    forecast = ntz(as_of) + F.make_dt_interval(secs=F.round(F.col("expected") * 3600, 0).cast("decimal(18,6)"))
    return expected.withColumn("forecast_at", forecast).select(
        "sr_id", F.col("last.created_at").alias("last_scan_at"), "promised_at", "forecast_at", (F.col("forecast_at") > F.col("promised_at")).alias("is_at_risk")
    )


def run_delivery_forecast(service_requests: DataFrame, events: DataFrame, out: str, as_of: _dt.datetime = DEFAULT_RUN.as_of) -> DataFrame:
    """Write the forecasts, and beside them the error measured on later deliveries; returns the forecasts."""
    spark = events.sparkSession
    path = scratch_path(spark, "booking_states")
    states = daily_states(service_requests, events, as_of)
    states.write.parquet(path)
    states = spark.read.schema(states.schema).parquet(path)
    examples = past_examples(states, as_of)
    write_table(forecast_errors(examples), f"{out}/errors")
    forecasts = delivery_forecast(states, examples, as_of)
    write_table(forecasts, f"{out}/forecasts")
    return spark.read.schema(forecasts.schema).parquet(f"{out}/forecasts")


def delivery_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return run_delivery_forecast(t.service_requests, t.tracking_events, scratch_path(spark, "delivery_forecast"))
