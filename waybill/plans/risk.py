"""Return-to-origin risk for open forward bookings.

A naive Bayes model over categorical booking features, learned from forward
bookings whose outcome is known (returned to origin = 1, delivered = 0).
Training is a handful of grouped counts per (feature, value); scoring
explodes each open booking into its feature values, joins the weight table
and sums log-likelihood ratios per booking.  The weight table has one row
per distinct feature value, so it stays small whatever the data size, and
every step is an aggregate or an equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.aggregates import earliest_row
from waybill.sources.tables import Tables

FEATURES = ["client_id", "sr_type", "tier", "merchant_code", "vendor_id", "failed_attempts"]


def booking_features(service_requests: DataFrame, tracking_events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Forward bookings with their categorical features and known outcome (NULL when open)."""
    forward = service_requests.where(~F.col("sr_type").contains("RVP")).select("sr_id", "client_id", "sr_type", "tier", "client_service_request_id")
    relevant = tracking_events.where(
        F.col("status").isin("ShipmentRtoConfirmed", "ShipmentDelivered", "ShipmentUndeliveredAttempted")
    ).select("id", "shard_key", "status").dropDuplicates(["id"])
    outcomes = relevant.groupBy(F.col("shard_key").alias("sr_id")).agg(
        F.max(F.col("status") == "ShipmentRtoConfirmed").alias("rto"),
        F.max(F.col("status") == "ShipmentDelivered").alias("delivered"),
        F.count(F.when(F.col("status") == "ShipmentUndeliveredAttempted", F.lit(1))).alias("failed"),
    )
    merchant = earliest_row(
        shipments.select(F.col("merchant_reference_id").alias("client_service_request_id"), "id", "merchant_code", "vendor_id"),
        "client_service_request_id",
        ["id"],
    )
    joined = forward.join(outcomes, "sr_id", "left").join(merchant, "client_service_request_id", "left")
    label = F.when(F.coalesce(F.col("rto"), F.lit(False)), F.lit(1)).when(F.coalesce(F.col("delivered"), F.lit(False)), F.lit(0))
    return joined.select(
        "sr_id",
        F.col("client_id"),
        F.col("sr_type"),
        F.coalesce(F.col("tier"), F.lit("NA")).alias("tier"),
        F.coalesce(F.col("merchant_code"), F.lit("NA")).alias("merchant_code"),
        F.coalesce(F.col("vendor_id").cast("string"), F.lit("NA")).alias("vendor_id"),
        F.coalesce(F.col("failed"), F.lit(0)).alias("failed_attempts"),
        label.alias("label"),
    )


def _long(features: DataFrame, extra: list[str]) -> DataFrame:
    # Three or more failed attempts weigh the same.
    level = lambda f: F.least(F.col(f), F.lit(3)) if f == "failed_attempts" else F.col(f)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), level(f).cast("string").alias("value")) for f in FEATURES])
    return features.select(*extra, F.explode(pairs).alias("fv")).select(*extra, "fv.feature", "fv.value")


def fit(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, float]:
    """Per (feature, value) log-likelihood ratio weights, and the prior log odds."""
    totals = labelled.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).collect()[0]
    pos = float(totals["pos"] or 0)
    neg = float(totals["n"] or 0) - pos
    counts = _long(labelled, ["label"]).groupBy("feature", "value").agg(
        F.sum("label").alias("pos"), (F.count(F.lit(1)) - F.sum("label")).alias("neg")
    )
    cardinality = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
    weights = counts.join(cardinality, "feature").select(
        "feature",
        "value",
        (
            F.log((F.col("pos") + alpha) / (F.lit(pos) + alpha * F.col("k")))
            - F.log((F.col("neg") + alpha) / (F.lit(neg) + alpha * F.col("k")))
        ).alias("weight"),
    )
    prior = math.log((pos + alpha) / (neg + alpha))
    return weights, prior


def score(features: DataFrame, weights: DataFrame, prior: float) -> DataFrame:
    """Probability of return to origin per booking; unseen values weigh 0."""
    long = _long(features, ["sr_id"])
    # One weight per distinct feature value: a few common values cover most
    # bookings; adaptive execution broadcasts the weights or splits these values.
    summed = long.join(weights, ["feature", "value"], "left").groupBy("sr_id").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("w"))
    return summed.select("sr_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("w") + F.lit(prior))))).alias("rto_score"))


def rto_risk_scores(service_requests: DataFrame, tracking_events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Score every open forward booking, learning from all closed ones."""
    features = booking_features(service_requests, tracking_events, shipments).checkpoint()
    weights, prior = fit(features.where(F.col("label").isNotNull()))
    open_ = features.where(F.col("label").isNull())
    scored = score(open_, weights, prior)
    return open_.join(scored, "sr_id").select("sr_id", "client_id", "sr_type", "merchant_code", "failed_attempts", "rto_score")


def rto_risk_scores_job(spark: SparkSession, root: str) -> DataFrame:
    from waybill.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    return rto_risk_scores(t.service_requests, t.tracking_events, t.shipments)
