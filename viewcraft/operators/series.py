"""Generated series: integer ranges and calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.session import as_text


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound as column ``generated_number``."""
    return spark.range(1, int(upper_bound) + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, start, end, step_days: int = 1) -> DataFrame:
    """One row per day (``date_day``) from ``start`` up to, not including, ``end``."""
    first = dt.date.fromisoformat(as_text(start)[:10])
    last = dt.date.fromisoformat(as_text(end)[:10])
    n = max(0, (last - first).days)
    return spark.range(0, n, int(step_days)).select(
        F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_day")
    )


def period_spine(spark: SparkSession, start, end, unit: str = "day") -> DataFrame:
    """One row per ``unit`` period start (``period_start``, a date) from the
    period holding ``start`` up to, not including, ``end``.  ``unit`` is
    day, week (Monday start), month, quarter or year."""
    days = date_spine(spark, start, end)
    if unit == "day":
        return days.select(F.col("date_day").alias("period_start"))
    return days.select(F.trunc("date_day", unit).alias("period_start")).distinct()


def _weeks(day: Column, prefix: str = "") -> dict[str, Column]:
    """Bounds of the weeks from Sunday and from Monday that hold ``day``."""
    sunday, monday = F.date_sub(day, F.dayofweek(day) - 1), F.date_sub(day, F.weekday(day))
    return {
        f"{prefix}week_start_date": sunday,
        f"{prefix}week_end_date": F.date_add(sunday, 6),
        f"{prefix}iso_week_start_date": monday,
        f"{prefix}iso_week_end_date": F.date_add(monday, 6),
    }


def _week_of_year(day: Column) -> Column:
    """Number of the week from Sunday; the first one of a year holds 1 January."""
    return F.ceil((F.dayofyear(day) + F.dayofweek(F.trunc(day, "year")) - 1) / 7).cast("int")


def build_date_dimension(days: DataFrame) -> DataFrame:
    """Each ``date_day`` of ``days`` with its neighbours, names, and the weeks,
    month, quarter and year that hold it, with those of the year before.

    ``prior_year_date_day`` is the same date a year earlier and
    ``prior_year_over_year_date_day`` the same weekday 364 days earlier; week
    columns of the prior year belong to the latter, month columns to the former.
    """
    d = F.col("date_day")
    last_year, same_weekday = F.add_months(d, -12), F.date_sub(d, 364)
    week, prior = _weeks(d), _weeks(same_weekday, "prior_year_")
    columns = {
        "date_day": d,
        "prior_date_day": F.date_sub(d, 1),
        "next_date_day": F.date_add(d, 1),
        "prior_year_date_day": last_year,
        "prior_year_over_year_date_day": same_weekday,
        "day_of_week": F.dayofweek(d),
        "day_of_week_iso": F.weekday(d) + 1,
        "day_of_week_name": F.date_format(d, "EEEE"),
        "day_of_week_name_short": F.date_format(d, "EEE"),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        **{c: week[c] for c in ("week_start_date", "week_end_date")},
        **{c: prior[c] for c in ("prior_year_week_start_date", "prior_year_week_end_date")},
        "week_of_year": _week_of_year(d),
        **{c: week[c] for c in ("iso_week_start_date", "iso_week_end_date")},
        **{c: prior[c] for c in ("prior_year_iso_week_start_date", "prior_year_iso_week_end_date")},
        "iso_week_of_year": F.weekofyear(d),
        "prior_year_week_of_year": _week_of_year(same_weekday),
        "prior_year_iso_week_of_year": F.weekofyear(same_weekday),
        "month_of_year": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_name_short": F.date_format(d, "MMM"),
        "month_start_date": F.trunc(d, "month"),
        "month_end_date": F.last_day(d),
        "prior_year_month_start_date": F.trunc(last_year, "month"),
        "prior_year_month_end_date": F.last_day(last_year),
        "quarter_of_year": F.quarter(d),
        "quarter_start_date": F.trunc(d, "quarter"),
        "quarter_end_date": F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1),
        "year_number": F.year(d),
        "year_start_date": F.trunc(d, "year"),
        "year_end_date": F.make_date(F.year(d), F.lit(12), F.lit(31)),
    }
    return days.select(*(value.alias(name) for name, value in columns.items()))


def missing_periods(df: DataFrame, date_col: str, start, end, unit: str = "day") -> DataFrame:
    """Periods (``period_start``) of a spine from ``start`` to ``end`` in which
    ``df`` has no row; ``unit`` is day, week, month, quarter or year."""
    spine = period_spine(df.sparkSession, start, end, unit)
    present = df.where(F.col(date_col).isNotNull()).select(
        (F.to_date(date_col) if unit == "day" else F.trunc(F.to_date(date_col), unit)).alias("period_start")
    ).distinct()
    return spine.join(present, "period_start", "left_anti")
