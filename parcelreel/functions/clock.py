"""Business-time conversion of order timestamps.

``created_at`` is ISO-8601 text: a date, 'T' or one blank, HH:MM with optional
seconds and fraction, then optionally 'Z' or an offset +HH:MM / -HH:MM. Text
with an offset is an instant and is converted to the business zone with that
zone's rules on that date (older dates had daylight saving); text without one
already is business wall time. Everything else does not parse.

The conversion names both zones explicitly, so it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _read(created_at: Column) -> tuple[Column, Column, Column]:
    """The text's wall-clock time, the same in UTC (null without a valid offset), and whether it names no offset."""
    matches = created_at.rlike(ISO_LOCAL_TIME)
    day = F.regexp_extract(created_at, ISO_LOCAL_TIME, 1)
    hhmm = F.regexp_extract(created_at, ISO_LOCAL_TIME, 2)
    secs = F.regexp_extract(created_at, ISO_LOCAL_TIME, 3)
    suffix = F.regexp_extract(created_at, ISO_LOCAL_TIME, 5)
    hour_ok = F.substring(hhmm, 1, 2).cast("int") <= 23
    wall = F.concat(day, F.lit(" "), hhmm, F.when(secs == "", F.lit(":00")).otherwise(secs))
    naive = F.when(matches & hour_ok, wall.try_cast("timestamp_ntz"))
    sign = F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(suffix, 2, 2).cast("int")
    off_m = F.substring(suffix, 5, 2).cast("int")
    offset_ok = (suffix == "Z") | ((off_h <= 23) & (off_m <= 59))
    offset_minutes = F.when(suffix == "Z", F.lit(0)).otherwise(sign * (off_h * 60 + off_m))
    return naive, F.when(offset_ok, F.timestamp_add("MINUTE", -offset_minutes, naive)), suffix == ""


def business_time(created_at: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` as timestamp_ntz, or null when unparseable."""
    naive, utc, local = _read(created_at)
    return F.when(local, naive).otherwise(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def instant(created_at: Column, zone: str) -> Column:
    """The moment that the text names, or null when unparseable.

    Without an offset it is wall time in ``zone``; of a time that occurs twice
    there, the earlier moment counts.
    """
    naive, utc, local = _read(created_at)
    moment = F.when(local, F.convert_timezone(F.lit(zone), F.lit("UTC"), naive)).otherwise(utc)
    return F.concat(moment.cast("string"), F.lit("Z")).try_cast("timestamp")


def is_night(local_time: Column, start_hour: int, end_hour: int) -> Column:
    """Night window [start_hour, end_hour) across midnight; null when time is null."""
    h = F.hour(local_time)
    return (h >= start_hour) | (h < end_hour)
