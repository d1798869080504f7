"""Calendar days of instants in a named zone.

Snapshot instants are stored as UTC timestamps. Reports count days in a zone (UTC by
default, Europe/Madrid for landing days), so the day of an instant is taken from its wall
clock in that zone. The expressions go through ``TIMESTAMP_NTZ`` and ``convert_timezone``,
which follows the zone's daylight-saving rules and gives the same day whatever the
session time zone (as long as that zone has no ambiguous wall-clock hours, e.g. UTC).
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
MADRID = "Europe/Madrid"


def _zone(zone: str | Column) -> Column:
    return zone if isinstance(zone, Column) else F.lit(zone)


def wall_clock(ts: Column, zone: str | Column = UTC) -> Column:
    """The local date-time (``TIMESTAMP_NTZ``) of instant ``ts`` in ``zone``."""
    return F.convert_timezone(None, _zone(zone), ts.cast("timestamp_ntz"))


UTC_NAMES = ("UTC", "Etc/UTC", "Z", "+00:00")
MICROS_PER_DAY = 86_400_000_000


def zoned_date(ts: Column, zone: str | Column = UTC) -> Column:
    """Calendar date of instant ``ts`` in ``zone``.

    For UTC the date is whole days since the epoch, plain arithmetic on the stored
    microseconds; other zones go through their wall clock.
    """
    if isinstance(zone, str) and zone in UTC_NAMES:
        return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.to_date(wall_clock(ts, zone))


def utc_date(ts: Column) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return zoned_date(ts, UTC)


def day_key(ts: Column, zone: str | Column = MADRID) -> Column:
    """``yyyyMMdd`` text of the calendar date of ``ts`` in ``zone`` (landing folder names)."""
    return F.date_format(wall_clock(ts, zone), "yyyyMMdd")


def day_start(day: date, zone: str = UTC) -> datetime:
    """The UTC instant at which calendar ``day`` begins in ``zone``."""
    return datetime.combine(day, time(0), tzinfo=ZoneInfo(zone)).astimezone(timezone.utc)


def instant_bounds(first_day: date, last_day: date, zone: str = UTC) -> tuple[datetime, datetime]:
    """Half-open UTC range ``[start, end)`` covering calendar days first_day..last_day in zone.

    Filtering on these literals, next to the zoned-date test, lets Parquet skip row groups
    outside the days: a comparison on a converted wall clock cannot be pushed to the scan.
    """
    return day_start(first_day, zone), day_start(last_day + timedelta(days=1), zone)
