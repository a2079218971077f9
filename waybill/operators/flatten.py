"""Flattening of shipment-creation requests into one row per service detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.json import is_json_object, parse_document
from waybill.schemas import CREATION_REQUEST_JSON


def party_location_code(party: Column, fulfillment_type: Column) -> Column:
    """``location_code`` when the detail is fulfilled by the platform (exactly
    ``fbf``), otherwise the seller's ``seller_location_id``."""
    return F.when(F.coalesce(fulfillment_type == "fbf", F.lit(False)), party["location_code"]).otherwise(
        party["seller_location_id"]
    )


def destination_code(destination: Column, leg: Column) -> Column:
    """The destination postal code on a FORWARD leg, otherwise its location code."""
    return F.when(F.coalesce(leg == "FORWARD", F.lit(False)), destination["address"]["pincode"]).otherwise(
        destination["location_code"]
    )


def flatten_request(df: DataFrame, json_col: str = "client_request", keep: list[str] | None = None) -> DataFrame:
    """One row per ``services[].service_details[]`` element of each JSON request.

    Rows whose request is NULL, not a JSON object, or has no details give no
    row.  ``keep`` columns of the input are carried along.  Output adds
    ``client_name, service_index, detail_index, service_code,
    inner_tracking_id, client_reference_id, service_leg, fulfillment_type,
    source_location_code, source_pincode, destination_pincode,
    return_location_code, return_pincode``.

    ``posexplode`` is a generator inside the same stage: no shuffle.
    """
    keep = keep or [c for c in df.columns if c != json_col]
    parsed = df.where(is_json_object(json_col)).select(
        *keep, parse_document(json_col, CREATION_REQUEST_JSON).alias("__req")
    )
    services = parsed.select(
        *keep,
        F.col("__req.client_name").alias("client_name"),
        F.posexplode("__req.services").alias("service_index", "__svc"),
    )
    details = services.select(
        *keep,
        "client_name",
        "service_index",
        F.col("__svc.service_code").alias("service_code"),
        F.posexplode("__svc.service_details").alias("detail_index", "__d"),
    )
    d = F.col("__d")
    data = d["service_data"]
    ftype = data["fulfillment_type"]
    return details.select(
        *keep,
        "client_name",
        F.col("service_index").cast("int").alias("service_index"),
        F.col("detail_index").cast("int").alias("detail_index"),
        "service_code",
        d["shipment"]["tracking_id"].alias("inner_tracking_id"),
        d["shipment"]["client_reference_id"].alias("client_reference_id"),
        d["service_leg"].alias("service_leg"),
        ftype.alias("fulfillment_type"),
        party_location_code(data["source"], ftype).alias("source_location_code"),
        data["source"]["address"]["pincode"].alias("source_pincode"),
        destination_code(data["destination"], d["service_leg"]).alias("destination_pincode"),
        party_location_code(data["return_location"], ftype).alias("return_location_code"),
        data["return_location"]["address"]["pincode"].alias("return_pincode"),
    )
