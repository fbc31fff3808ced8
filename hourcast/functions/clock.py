"""Conversions between timestamps, hourly slots and calendar fields, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.schema import AREA_COL
from hourcast.spec import HOURS_PER_DAY, HourRange, to_naive_utc

# SQL expressions that derive the date and calendar fields from `slot` (hours since the epoch).
# Monday is weekday 0 and weeks are ISO weeks.
DATE_SQL = f"date_from_unix_date(int(floor(slot / {HOURS_PER_DAY})))"
CALENDAR_SQL = {
    "hour": f"bigint(pmod(slot, {HOURS_PER_DAY}))",
    "day_of_week": f"bigint(weekday({DATE_SQL}))",
    "day_of_month": f"bigint(dayofmonth({DATE_SQL}))",
    "week_number": f"bigint(weekofyear({DATE_SQL}))",
    "month": f"bigint(month({DATE_SQL}))",
}


def timestamp_ntz_literal(timestamp: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain ``lit`` would interpret the value in the local time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def loaded_before(cutoff: date | datetime) -> Column:
    """Return a predicate for rows loaded before ``cutoff``."""
    return F.col("loaded_at") < timestamp_ntz_literal(cutoff)


def date_hour_to_slot(day: Column, hour: Column) -> Column:
    """Convert a date and an hour (0 to 23) to a slot."""
    return F.unix_date(day).cast("long") * HOURS_PER_DAY + hour


def timestamp_to_slot(timestamp: Column) -> Column:
    """Return the slot that contains a TIMESTAMP_NTZ."""
    return date_hour_to_slot(timestamp.cast("date"), F.hour(timestamp))


def hours_interval(hours: int) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{hours}' HOUR")


def slot_to_timestamp(slot: Column) -> Column:
    """Return the start of a slot as a TIMESTAMP_NTZ."""
    return timestamp_ntz_literal(date(1970, 1, 1)) + slot * hours_interval(1)


def in_slot_range(slot: Column, hours: HourRange) -> Column:
    """Check whether ``slot`` is in the half-open range ``hours``."""
    return (slot >= hours.first) & (slot < hours.end)


def date_hour_columns(prefix: str = "") -> list[Column]:
    """Derive ``<prefix>date`` and ``<prefix>hour`` from the ``slot`` column."""
    return [
        F.expr(DATE_SQL).alias(f"{prefix}date"),
        F.expr(CALENDAR_SQL["hour"]).alias(f"{prefix}hour"),
    ]


def area_hour_columns() -> list[Column]:
    """Derive the ``community_area``, ``date`` and ``hour`` output columns from the area and ``slot``."""
    return [F.col(AREA_COL).alias("community_area"), *date_hour_columns()]


def calendar_fields() -> dict[str, Column]:
    """Derive all calendar fields from the ``slot`` column."""
    return {name: F.expr(sql) for name, sql in CALENDAR_SQL.items()}


def calendar_arrays() -> dict[str, Column]:
    """Derive all calendar fields element-wise from the ``slots`` array column."""
    return {
        name: F.expr(f"transform(slots, slot -> {sql})")
        for name, sql in CALENDAR_SQL.items()
    }
