"""Duration, lifecycle and calendar expressions.

Durations are kept as integer hundredths of a day wherever they are rounded or
averaged, so that results do not depend on how an engine rounds binary
fractions on ties.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _date_lit(value: _dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


_MICROS_PER_DAY = 86_400_000_000


def _time_of_day_micros(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction, decimal(8,6)
    return (
        F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, counted on the wall clock.

    Built from the date and time-of-day fields, so it never depends on the
    session time zone (a zone with daylight saving would otherwise add or
    drop an hour around its clock changes).
    """
    ts = _c(ts)
    days = F.datediff(ts.cast("date"), F.lit(_dt.date(1970, 1, 1))).cast("long")
    return days * F.lit(_MICROS_PER_DAY) + _time_of_day_micros(ts)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (fractions cut toward zero); null if either is null."""
    diff = wall_clock_micros(end) - wall_clock_micros(start)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(F.ceil(diff / F.lit(1_000_000))).cast("long")


def completion_hundredths(start: Column | str, end: Column | str) -> Column:
    """Elapsed time in hundredths of a day, rounded half away from zero (864 s per hundredth)."""
    s = elapsed_seconds(start, end)
    return F.signum(s).cast("long") * F.floor((F.abs(s) + F.lit(432)) / F.lit(864)).cast("long")


def hundredths_to_days(h: Column | str) -> Column:
    return (_c(h) / F.lit(100.0)).cast("double")


def calendar_day_duration(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed between the dates of two timestamps, as a double."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date")).cast("double")


def round_half_away(x: Column | str) -> Column:
    """Round a double to a whole number, halves away from zero (1.5 → 2, -0.5 → -1), as int."""
    return F.round(_c(x), 0).cast("int")


def derived_closed_date(created: Column | str, completion_days: Column | str) -> Column:
    """Created date plus the rounded duration; null while the request is open."""
    d = _c(completion_days)
    return F.when(d.isNotNull(), F.date_add(_c(created), round_half_away(d)))


def open_age_days(created: Column | str, status: Column | str, as_of) -> Column:
    """Days from creation to ``as_of`` for open rows (negative if created later), else null."""
    return F.when(_c(status) == F.lit("Open"), F.datediff(_date_lit(as_of), _c(created)).cast("long"))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def decode_weekday(code: Column | str) -> Column:
    """Weekday number 1 = Sunday … 7 = Saturday to its name; other values give null."""
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    pairs = []
    for i, n in enumerate(names, start=1):
        pairs += [F.lit(i).cast("long"), F.lit(n)]
    return F.try_element_at(F.create_map(*pairs), _c(code).cast("long"))


def month_name(d: Column | str, style: str = "short") -> Column:
    """'Mar' (short) or 'March' (full)."""
    return F.date_format(_c(d), "MMM" if style == "short" else "MMMM")


def quarter_label(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def week_start(d: Column | str, first_day: str = "monday") -> Column:
    """Monday (or Sunday) on or before the date."""
    d = _c(d)
    if first_day == "monday":
        return F.trunc(d, "week")
    if first_day == "sunday":
        return F.date_sub(d, F.dayofweek(d) - 1)
    raise ValueError(f"unknown week start {first_day!r}")


def period_start(d: Column | str, unit: str) -> Column:
    """First day of the month, quarter or year, as a date."""
    return F.trunc(_c(d), unit)


def date_series(lo: Column | str, hi: Column | str) -> Column:
    """Every day from lo to hi inclusive; null (not a countdown) when the bounds are reversed or null."""
    lo, hi = _c(lo), _c(hi)
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
