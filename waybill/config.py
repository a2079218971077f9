"""Business constants shared by the reports and command builders.

Values here must stay exactly as written: they are the status vocabulary,
milestone names, merchant rules and state-machine identifiers that the
downstream services and reports agree on.  Run parameters (reference time,
client, window) default to the values of the standard daily run and can be
overridden per call.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Raw scan status -> normalized status, for statuses whose mapping does not
# depend on the shipment direction.  Anything not listed (NULL included)
# normalizes to "Created".
STATUS_MAP: dict[str, str] = {
    "PickupRescheduledEvent": "pickup_reattempt",
    "PickupReceived": "shipment_pickup_complete",
    "PickupCancelled": "pickup_cancelled",
    "PickupCancel": "pickup_cancelled",
    "InscannedAtDH": "received_at_dh",
    "ShipmentOutForDelivery": "shipment_out_for_delivery",
    "ShipmentUndeliveredAttempted": "shipment_undelivered_attempted",
    "ShipmentDelivered": "shipment_delivered",
    "ShipmentLost": "shipment_lost",
    "ShipmentRtoConfirmed": "shipment_rto_confirmed",
    "ShipmentRtoCompleted": "shipment_rto_completed",
    "RtoCancelled": "shipment_rto_cancelled",
    "NotPickedAttemptedEvent": "pickup_not_picked_attempted",
    "NotPickedNotAttemptedEvent": "pickup_not_picked_unattempted",
    "PickedComplete": "pickup_done",
    "ReturnOutForDelivery": "return_out_for_delivery",
    "ReturnUndeliveredAttempted": "return_undelivered_attempted",
    "ShipmentRvpCompleted": "return_delivered",
}

# Statuses whose normalized value depends on direction: (reverse, forward).
DIRECTIONAL_STATUS_MAP: dict[str, tuple[str, str]] = {
    "OutForPickupEvent": ("out_for_pickup", "pickup_out_for_pickup"),
    "InScanAtHub": ("return_received", "received"),
}

DEFAULT_NORMALIZED_STATUS = "Created"

# Milestone scan statuses and the column each one fills, in report order.
MILESTONES: list[tuple[str, str]] = [
    ("pickup_at", "PickupReceived"),
    ("mh_in_scan_at", "InscannedAtFacility"),
    ("dh_in_scan_at", "InscannedAtDH"),
    ("rto_requested_at", "ShipmentRtoConfirmed"),
    ("delivered_at", "ShipmentDelivered"),
]

# Key partner events that an audit of pushed messages looks for.
KEY_PUSH_EVENTS = ["pickup_done", "pickup_cancelled", "shipment_dispatched", "shipment_delivered"]

# Booking types of the large-parcel billing and delivery extracts.
LARGE_TYPES = ["NONFA_FORWARD_LARGE", "NONFA_RVP_LARGE"]
LARGE_FORWARD_TYPE = "NONFA_FORWARD_LARGE"
IN_HOUSE_CLIENT = "C1"

# Booking types watched by the hub backlog report.
BACKLOG_TYPES = [
    "FA_FORWARD_DIRECT", "FWD_DIRECT", "NONFA_FORWARD_DIRECT", "FA_FORWARD_HANDOVER",
    "FA_RVP_HANDOVER", "FA_RVP_DIRECT", "NONFA_FORWARD_HANDOVER", "NONFA_FORWARD_PARTNER",
    "NONFA_RVP_HANDOVER", "NONFA_RVP_DIRECT",
]
# Current statuses that take a booking off the backlog (compared case-insensitively).
BACKLOG_EXCLUDED_STATUSES = [
    "ShipmentDelivered", "ShipmentRtoCompleted", "PickupCancelled",
    "ShipmentRtoConfirmed", "ShipmentUndeliveredAttempted", "ShipmentOutForDelivery",
]
# Shipment states that take a booking off the backlog.
BACKLOG_EXCLUDED_STATES = ["returned_to_seller", "not_received"]
REPROMISE_NOTE = "REPROMISE_REQUEST"


@dataclass(frozen=True)
class RtoRule:
    """A merchant rule for return-to-origin after exhausted pickup attempts."""

    name: str
    days_back: int
    min_attempts: int
    include_merchants: tuple[str, ...] = ()
    exclude_merchants: tuple[str, ...] = ()


# The three merchant rules of the pickup-reattempt check.
RTO_RULES: list[RtoRule] = [
    RtoRule("standard", 20, 5, exclude_merchants=("MC09", "MC10", "MC11", "MC12", "MC13", "MC14")),
    RtoRule("partner", 20, 5, include_merchants=("MC03",)),
    RtoRule("lenient", 10, 10, include_merchants=("MC10", "MC11")),
]
RTO_STATES = ["pickup_reattempt", "pickup_out_for_pickup"]
RTO_FLAGS = [0, 16]
REATTEMPT_STATUS = "pickup_reattempt"
PARTNER_RULE = "partner"

# Rollback of reverse bookings stuck in SentToAssets.
ROLLBACK_BAD_STATUS = "SentToAssets"
ROLLBACK_ORIGIN = "shipping-core"
# State-machine id -> version key of the transition lookup sent with a rollback.
ROLLBACK_STATE_MACHINES: list[str] = [
    "NONFA_FORWARD_HANDOVER:2.0.0", "NONFA_FORWARD_DIRECT:2.0.0", "NONFA_RVP_DIRECT:all",
    "NONFA_RVP_HANDOVER:all", "FA_FORWARD_DIRECT:all", "FA_FORWARD_HANDOVER:all",
    "FA_RVP_DIRECT:all", "FA_RVP_HANDOVER:all", "EXT_RVP_DIRECT:all",
]

# Zone offset used when rendering instants for the downstream services.
SERVICE_ZONE = "+05:30"


@dataclass(frozen=True)
class RunParams:
    """Parameters of one daily run; defaults are the standard run."""

    as_of: _dt.datetime = _dt.datetime(2024, 3, 1, 12, 0, 0)
    run_id: str = "run-20240301"
    backlog_client: str = "C2"
    failure_client: str = "C2"
    failure_day: _dt.date = _dt.date(2024, 2, 29)
    push_day: _dt.date = _dt.date(2024, 2, 29)
    push_prefix: str = "PA"
    billing_start: _dt.datetime = _dt.datetime(2024, 1, 1, 0, 0, 0)
    billing_end: _dt.datetime = _dt.datetime(2024, 1, 15, 23, 59, 59)
    delivery_start: _dt.datetime = _dt.datetime(2024, 1, 1, 0, 0, 0)
    delivery_end: _dt.datetime = _dt.datetime(2024, 3, 1, 23, 59, 59)
    reconcile_vendors: tuple[int, ...] = (12, 38)
    reconcile_since: _dt.datetime = _dt.datetime(2024, 1, 1, 0, 0, 0)
    stuck_status: str = "SentToShipping"


DEFAULT_RUN = RunParams()
