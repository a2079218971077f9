"""Time helpers for zoneless (``TIMESTAMP_NTZ``) values, read as UTC.

Durations and epoch values are computed with ``timestamp_diff`` on the
zoneless values themselves, never by casting to a zoned timestamp, so they
do not depend on the session time zone (and no daylight-saving jump can
shift them).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.config import SERVICE_ZONE


EPOCH = "1970-01-01 00:00:00"


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A zoneless timestamp literal (built from text, so no time zone applies)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f" if value.microsecond else "%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def day_start(as_of: _dt.datetime, days_back: int) -> Column:
    """Midnight ``days_back`` calendar days before ``as_of``'s date, zoneless."""
    return F.date_sub(F.to_date(ntz(as_of)), days_back).cast("timestamp_ntz")


def relative_day_range(ts: Column, as_of: _dt.datetime, from_days: int, to_days: int | None = None) -> Column:
    """Half-open calendar-day window on a raw timestamp column.

    Covers the dates from ``from_days`` to ``to_days`` days before ``as_of``'s
    date, both included; with ``to_days`` None the window is open-ended.
    Written as a range on the raw column so it can be pushed to the scan.
    """
    cond = ts >= day_start(as_of, from_days)
    if to_days is not None:
        cond = cond & (ts < day_start(as_of, to_days - 1))
    return cond


def _offset_minutes(zone: str) -> int:
    """Minutes east of UTC of a fixed ``+HH:MM`` / ``-HH:MM`` offset."""
    sign = -1 if zone.startswith("-") else 1
    hours, minutes = zone.lstrip("+-").split(":")
    return sign * (int(hours) * 60 + int(minutes))


def service_time(as_of: _dt.datetime, zone: str = SERVICE_ZONE) -> Column:
    """``as_of`` (read as UTC) as ISO text at a fixed offset, e.g. ``2024-03-01T17:30:00+05:30``."""
    local = ntz(as_of) + F.make_dt_interval(mins=F.lit(_offset_minutes(zone)))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(zone))


def epoch_millis(ts: Column) -> Column:
    """Whole epoch seconds of a zoneless (UTC) timestamp times 1000."""
    return F.timestamp_diff("SECOND", ntz(EPOCH), ts) * F.lit(1000)


def format_day_key(ts: Column) -> Column:
    """``yyyyMMdd`` day key of a timestamp or date."""
    return F.date_format(ts, "yyyyMMdd")


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``; negative when reversed."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds / 3600, as a double; negative when reversed."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floor), as a BIGINT."""
    return F.floor(micros_between(later, earlier) / F.lit(1_000_000)).cast("bigint")


def shift_time(ts: Column, days: int = 0, hours: int = 0, minutes: int = 0, truncate_to_day: bool = False) -> Column:
    """Move a zoneless timestamp by whole days, hours and minutes, optionally
    truncating it to midnight first."""
    base = F.date_trunc("day", ts).cast("timestamp_ntz") if truncate_to_day else ts
    return base + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes))
