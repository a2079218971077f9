"""Declared schemas of the input tables and of the JSON documents they carry.

Every reader uses these; nothing is inferred.  JSON schemas list only the
fields the jobs read, so ``from_json`` materializes no more than needed.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLES: dict[str, str] = {
    "service_requests": (
        "sr_id STRING, client_service_request_id STRING, client_id STRING, sr_type STRING, "
        "status STRING, tier STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
        "service_completion_date TIMESTAMP_NTZ, shard STRING"
    ),
    "tracking_events": (
        "id BIGINT, shard_key STRING, status STRING, time TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, "
        "location STRING, origin_system STRING, notes STRING"
    ),
    "sent_commands": "command_id STRING, run_id STRING, kind STRING, method STRING, key STRING, sent_at TIMESTAMP_NTZ",
    "command_replies": "id BIGINT, command_id STRING, body STRING, received_at TIMESTAMP_NTZ",
    "request_blobs": "shard_key STRING, blobs STRING",
    "shipments": (
        "id BIGINT, vendor_tracking_id STRING, merchant_reference_id STRING, merchant_code STRING, "
        "vendor_id INT, state STRING, flags INT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "status_history": "id BIGINT, shipment_id BIGINT, new_status STRING, created_at TIMESTAMP_NTZ",
    "route_events": "tracking_id STRING, hub STRING, created_at TIMESTAMP_NTZ",
    "creation_failures": (
        "id BIGINT, tracking_id STRING, reason STRING, created_at TIMESTAMP_NTZ, "
        "client_request STRING, day DATE"
    ),
    "created_ids": "tracking_id STRING, created_at TIMESTAMP_NTZ",
    "outbound_messages": "group_id STRING, message STRING, day DATE",
    "tracking_docs": "tracking_id STRING, body STRING",
    "request_docs": "sr_id STRING, body STRING",
    "upload_rows": (
        "list_name STRING, line_no INT, tracking_id STRING, sr_id STRING, "
        "merchant_reference_id STRING, creation_date STRING, status STRING, uploaded_at TIMESTAMP_NTZ"
    ),
}

# Positional layout of an operator upload sheet (one CSV per list).
UPLOAD_SHEET = (
    "tracking_id STRING, sr_id STRING, merchant_reference_id STRING, creation_date STRING, status STRING"
)

# request_blobs.blobs
BLOB_JSON = (
    "shipment STRUCT<shipmentId: STRING, payment: STRUCT<"
    "paymentDetails: ARRAY<STRUCT<type: STRING>>, totalAmount: STRUCT<value: DECIMAL(18,2)>>>, "
    "source STRUCT<address: STRUCT<pincode: STRING>>, "
    "customer STRUCT<shippingAddress: STRUCT<pincode: STRING>>, "
    "attributes ARRAY<STRUCT<name: STRING, type: STRING, value: STRING>>"
)

# tracking_docs.body
_AMOUNT = "STRUCT<value: DECIMAL(18,2)>"
_MEASURE = "STRUCT<value: DECIMAL(18,3)>"
_ADDRESS = "STRUCT<address: STRUCT<pincode: STRING, state: STRING>>"
TRACKING_DOC_JSON = (
    "payload STRUCT<serviceRequest: STRUCT<"
    "serviceRequestType: STRING, status: STRING, serviceStartDate: STRING, "
    "clientId: STRING, clientServiceRequestId: STRING, "
    f"serviceRequestData: STRUCT<source: {_ADDRESS}, destination: {_ADDRESS}, "
    "shipment: STRUCT<"
    f"payment: STRUCT<paymentDetails: ARRAY<STRUCT<type: STRING>>, totalAmount: {_AMOUNT}, "
    f"amountToCollect: {_AMOUNT}>, "
    f"shipmentWeight: {_MEASURE}, "
    f"shipmentDimension: STRUCT<length: {_MEASURE}, breadth: {_MEASURE}, height: {_MEASURE}, "
    f"volumetricWeight: {_MEASURE}>, "
    f"shipmentItems: ARRAY<STRUCT<item: STRUCT<itemWeight: {_MEASURE}, "
    f"payment: STRUCT<totalAmount: {_AMOUNT}>>, totalPayment: STRUCT<amountToCollect: {_AMOUNT}>>>"
    ">>>>"
)

# The part of tracking_docs.body that says who is owed the cash collected on delivery.
COLLECTION_JSON = (
    "payload STRUCT<serviceRequest: STRUCT<clientId: STRING, serviceRequestData: STRUCT<"
    f"shipment: STRUCT<payment: STRUCT<amountToCollect: {_AMOUNT}>>>>>"
)

# request_docs.body
REQUEST_DOC_JSON = (
    "statusCode STRING, payload ARRAY<STRUCT<"
    "serviceRequest: STRUCT<clientId: STRING, clientServiceRequestId: STRING, "
    "serviceRequestData: STRUCT<"
    "vendors: ARRAY<STRUCT<vendorId: STRING, vendorCode: STRING, name: STRING, trackingIds: ARRAY<STRING>>>, "
    "pickupVendor: STRUCT<trackingIds: ARRAY<STRING>>, "
    "source: STRUCT<address: STRUCT<addressId: STRING>>, "
    "returnLocation: STRUCT<address: STRUCT<addressId: STRING>>>>, "
    "serviceRequestsTrackData: ARRAY<STRUCT<status: STRING>>>>"
)

# creation_failures.client_request
_PARTY = "STRUCT<location_code: STRING, seller_location_id: STRING, address: STRUCT<pincode: STRING>>"
CREATION_REQUEST_JSON = (
    "client_name STRING, services ARRAY<STRUCT<service_code: STRING, service_details: ARRAY<STRUCT<"
    "service_leg: STRING, "
    "shipment: STRUCT<tracking_id: STRING, client_reference_id: STRING>, "
    f"service_data: STRUCT<fulfillment_type: STRING, source: {_PARTY}, "
    "destination: STRUCT<location_code: STRING, address: STRUCT<pincode: STRING>>, "
    f"return_location: {_PARTY}>>>>>"
)

# outbound_messages.message
PUSH_MESSAGE_JSON = "tracking_id STRING, event STRING, remarks STRING, event_time STRING"


def table_schema(name: str) -> StructType:
    """The declared ``StructType`` of an input table."""
    return StructType.fromDDL(TABLES[name])
