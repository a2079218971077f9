"""Status vocabulary: direction, normalized status, seller type."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.config import DEFAULT_NORMALIZED_STATUS, DIRECTIONAL_STATUS_MAP, LARGE_FORWARD_TYPE, STATUS_MAP


def direction(sr_type: Column) -> Column:
    """REVERSE when the booking type contains RVP, else FORWARD (NULL type too)."""
    return F.when(F.coalesce(sr_type.contains("RVP"), F.lit(False)), F.lit("REVERSE")).otherwise(F.lit("FORWARD"))


def large_shipment_type(request_type: Column) -> Column:
    """FORWARD for the large forward type, REVERSE for any other type, NULL when absent."""
    return F.when(request_type.isNull(), F.lit(None).cast("string")).when(
        request_type == LARGE_FORWARD_TYPE, F.lit("FORWARD")
    ).otherwise(F.lit("REVERSE"))


def _status_lookup() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(STATUS_MAP.items())])


def normalize_status(status: Column, direction_col: Column) -> Column:
    """Map a raw status, exactly as stored, to the normalized vocabulary."""
    out = F.try_element_at(_status_lookup(), status)
    for raw, (reverse, forward) in DIRECTIONAL_STATUS_MAP.items():
        out = F.when(status == raw, F.when(direction_col == "REVERSE", F.lit(reverse)).otherwise(F.lit(forward))).otherwise(out)
    return F.coalesce(out, F.lit(DEFAULT_NORMALIZED_STATUS))


def seller_type(sr_type: Column) -> Column:
    """FBF for types starting with FA_ (a literal prefix, not a LIKE pattern), else NFBF."""
    return F.when(F.coalesce(sr_type.startswith("FA_"), F.lit(False)), F.lit("FBF")).otherwise(F.lit("NFBF"))
