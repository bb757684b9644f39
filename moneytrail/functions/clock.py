"""Helpers for hourly steps and timestamps. Calendar values are always UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOUR_MS = 3_600_000
DAY_MS = HOURS_PER_DAY * HOUR_MS


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_to(value: Column, unit: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``unit``."""
    return value - F.pmod(value, F.lit(unit))


def floor_div(value: Column, unit: int) -> Column:
    """Floor-divide ``value`` by ``unit`` with full 64-bit precision."""
    return F.call_function("div", floor_to(value, unit), F.lit(unit))


def step_number(step: Column) -> Column:
    """Parse the warehouse's hourly step. Returns null unless it is a positive 32-bit integer in ASCII digits."""
    return F.when(step.rlike(r"\A0*[1-9][0-9]*\z"), step.try_cast("int"))


def day_number(step_no: Column) -> Column:
    """Convert an hourly step to a day number: steps 1 to 24 are day 1."""
    return F.ceil(step_no / HOURS_PER_DAY).cast("int")


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_millis(moment), DAY_MS).cast("int"))


def utc_hour_label(moment: Column) -> Column:
    """The hour of a timestamp, written like ``2024-01-29T07``."""
    hour = F.pmod(floor_div(F.unix_millis(moment), HOUR_MS), F.lit(HOURS_PER_DAY))
    return F.concat(
        utc_date(moment).cast("string"), F.lit("T"), F.lpad(hour.cast("string"), 2, "0")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
