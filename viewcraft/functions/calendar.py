"""Calendar expressions on dates and zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of


def day_name_short(c) -> Column:
    """Three-letter English weekday name: 'Sun' ... 'Sat'."""
    return F.date_format(col_of(c), "EEE")


def day_name_full(c) -> Column:
    """Full English weekday name: 'Sunday' ... 'Saturday'."""
    return F.date_format(col_of(c), "EEEE")


def month_name_full(c) -> Column:
    return F.date_format(col_of(c), "MMMM")


def month_name_short(c) -> Column:
    return F.date_format(col_of(c), "MMM")


def day_of_week_sunday0(c) -> Column:
    """Weekday number with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(col_of(c)) - 1


def iso_day_of_week(c) -> Column:
    """Weekday number with Monday = 1 and Sunday = 7."""
    return F.weekday(col_of(c)) + 1


def week_start_sunday(c) -> Column:
    """The Sunday on or before the date."""
    d = F.to_date(col_of(c))
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end_saturday(c) -> Column:
    """The Saturday on or after the date."""
    return F.date_add(week_start_sunday(c), 6)


def hour_start(c) -> Column:
    """The timestamp truncated to the clock hour, kept zone-less."""
    return F.date_trunc("HOUR", col_of(c)).cast("timestamp_ntz")


def hours_between_boundaries(earlier, later) -> Column:
    """Clock-hour boundaries crossed from ``earlier`` to ``later``
    (10:59 to 11:01 is one hour)."""
    return F.timestamp_diff("HOUR", hour_start(earlier), hour_start(later))


def relative_day(as_of, days: int) -> Column:
    """The date ``days`` after (negative: before) the reference date."""
    return F.date_add(F.to_date(col_of(as_of)), int(days))


def relative_week_start(as_of, weeks: int) -> Column:
    """Start (Sunday) of the week ``weeks`` after the reference date's week."""
    return F.date_add(week_start_sunday(as_of), 7 * int(weeks))


def relative_month_start(as_of, months: int) -> Column:
    """First day of the month ``months`` after the reference date's month."""
    return F.add_months(F.trunc(F.to_date(col_of(as_of)), "month"), int(months))


def periods_since(c, as_of, unit: str = "DAY") -> Column:
    """Whole ``unit`` periods elapsed from ``c`` to the reference time."""
    return F.timestamp_diff(unit, col_of(c), col_of(as_of))


def from_epoch(c, unit: str = "seconds") -> Column:
    """Zone-less timestamp (UTC wall clock) of an epoch count in seconds,
    milliseconds or microseconds."""
    fn = {"seconds": F.timestamp_seconds, "milliseconds": F.timestamp_millis, "microseconds": F.timestamp_micros}[unit]
    return F.convert_timezone(F.lit("UTC"), F.lit("UTC"), fn(col_of(c)).cast("timestamp_ntz"))


def to_epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp read as UTC."""
    return F.floor(F.unix_micros(col_of(c).cast("timestamp")) / F.lit(1_000_000)).cast("long")


def convert_zone(c, target_zone: str, source_zone: str = "UTC") -> Column:
    """Wall-clock time in ``target_zone`` of a zone-less time in ``source_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), col_of(c))


def round_to_day(c) -> Column:
    """The nearest day: the date of the time plus 12 hours."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(12), col_of(c)))
