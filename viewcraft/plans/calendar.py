"""Calendar jobs: calendar attributes of sessions, ages relative to a
reference time, broker-time normalisation and the retail fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.functions import calendar as cal
from viewcraft.operators.series import build_date_dimension
from viewcraft.operators.windows import epoch_micros
from viewcraft.plans.models import raw_sessions, stg_sessions
from viewcraft.session import date_lit, use_utc
from viewcraft.settings import DEFAULT_AS_OF
from viewcraft.sources.broker import distinct_messages
from viewcraft.sources.tables import read_table


def build_session_calendar(fact: DataFrame) -> DataFrame:
    d = F.to_date("watch_date")
    return fact.select(
        "event_id",
        "user_id",
        "watch_date",
        F.dayofweek(d).alias("day_of_week"),
        cal.iso_day_of_week(d).alias("iso_day_of_week"),
        cal.day_name_short(d).alias("day_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        cal.week_start_sunday(d).alias("week_start"),
        cal.week_end_saturday(d).alias("week_end"),
        F.weekofyear(d).alias("iso_week_of_year"),
        cal.month_name_full(d).alias("month_name"),
        cal.month_name_short(d).alias("month_name_short"),
    )


def session_calendar(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar attributes of each fact session's watch date."""
    return build_session_calendar(stg_sessions(spark, data_dir, as_of))


def build_session_age(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    r = date_lit(as_of)
    w = F.to_date("watch_date")
    return raw.select(
        "event_id",
        "created_at",
        F.datediff(r, w).alias("days_since"),
        (F.datediff(cal.week_start_sunday(r), cal.week_start_sunday(w)) / 7).cast("int").alias("weeks_since"),
        (F.lit(12) * (F.year(r) - F.year(w)) + F.month(r) - F.month(w)).alias("months_since"),
        ((w >= F.date_sub(r, 7)) & (w < r)).alias("in_last_7_days"),
        (w == F.date_sub(r, 1)).alias("is_yesterday"),
    )


def session_age(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age of each raw session relative to ``as_of`` in days, weeks and months."""
    return build_session_age(raw_sessions(spark, data_dir), as_of)


def build_event_time_normalize(events: DataFrame, target_zone: str = "America/New_York") -> DataFrame:
    micros = epoch_micros("broker_time")
    return distinct_messages(events).select(
        "msg_partition",
        "msg_offset",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("epoch_seconds"),
        F.floor(micros / F.lit(1_000)).cast("long").alias("epoch_millis"),
        F.convert_timezone(F.lit("UTC"), F.lit(target_zone), F.col("broker_time")).alias("local_time"),
        F.to_date(F.timestamp_add("HOUR", F.lit(12), F.col("broker_time"))).alias("rounded_day"),
    )


def event_time_normalize(spark: SparkSession, data_dir: str, target_zone: str = "America/New_York") -> DataFrame:
    """Broker times as epoch seconds and milliseconds, wall-clock time in
    ``target_zone`` and the nearest day."""
    use_utc(spark)
    return build_event_time_normalize(read_table(spark, data_dir, "watch_events"), target_zone)


# ------------------------------------------------------------ fiscal calendar


def calendar_days(dates: DataFrame, date_col: str, pad_days: int = 400) -> DataFrame:
    """Every calendar day from ``pad_days`` before the earliest date of
    ``date_col`` to ``pad_days`` after the latest.  The range is generated
    from one aggregated row, so its size depends on the date span only."""
    span = dates.agg(F.min(F.to_date(date_col)).alias("_lo"), F.max(F.to_date(date_col)).alias("_hi"))
    return span.select(
        F.explode(F.sequence(F.date_sub("_lo", pad_days), F.date_add("_hi", pad_days))).alias("date_day")
    )


def build_fiscal_calendar(
    days: DataFrame, year_end_month: int = 1, week_start_day: int = 1, shift_year: int = 1
) -> DataFrame:
    """Retail 4-5-4 calendar for each day of ``days`` (column ``date_day``).

    A fiscal year ends on the last day of the week (weeks start on
    ``week_start_day``, Sunday = 1) whose end is nearest the end of
    ``year_end_month``; the fiscal year number is the calendar year of that
    month minus ``shift_year``.  Days before the first year end in range have
    no fiscal year and are dropped.  Weeks are grouped 4-5-4 into periods,
    three periods to a quarter; a 53rd week joins period 12.
    """
    d = F.col("date_day")
    # Days from the week start (0..6).
    offset = F.pmod(F.dayofweek(d) - F.lit(week_start_day), F.lit(7))
    week_start = F.date_sub(d, offset)
    # Candidate year ends: ends of weeks that start in the year-end month.
    weeks = days.select(week_start.alias("week_start_date")).distinct().select(
        "week_start_date", F.date_add("week_start_date", 6).alias("week_end_date")
    )
    candidates = weeks.where(F.month("week_start_date") == year_end_month).select(
        (F.year("week_start_date") - shift_year).alias("fiscal_year_number"),
        "week_end_date",
        F.last_day(F.make_date(F.year("week_start_date"), F.lit(year_end_month), F.lit(1))).alias("_month_end"),
    )
    # One row per fiscal year: the week end nearest the month end.
    ends = candidates.groupBy("fiscal_year_number").agg(
        F.min_by("week_end_date", F.abs(F.datediff("week_end_date", "_month_end"))).alias("fiscal_year_end_date")
    )
    years = ends.alias("e").join(
        ends.alias("p"), F.col("p.fiscal_year_number") == F.col("e.fiscal_year_number") - 1
    ).select(
        F.col("e.fiscal_year_number").alias("fiscal_year_number"),
        F.date_add(F.col("p.fiscal_year_end_date"), 1).alias("fiscal_year_start_date"),
        F.col("e.fiscal_year_end_date").alias("fiscal_year_end_date"),
    )
    # ``years`` has one row per fiscal year in the range.
    dated = days.join(
        F.broadcast(years), (d >= F.col("fiscal_year_start_date")) & (d <= F.col("fiscal_year_end_date"))
    )
    week_of_year = (F.floor(F.datediff(week_start, F.col("fiscal_year_start_date")) / 7) + 1).cast("int")
    w13 = F.pmod(week_of_year - 1, F.lit(13))
    quarter = F.least(F.floor((week_of_year - 1) / 13), F.lit(3)).cast("int")
    period_of_quarter = (
        F.when(week_of_year == 53, 3).when(w13 <= 3, 1).when(w13 <= 8, 2).otherwise(3).cast("int")
    )
    first_week_of_period = quarter * 13 + F.when(period_of_quarter == 1, 1).when(period_of_quarter == 2, 5).otherwise(10)
    return dated.select(
        "date_day",
        "fiscal_year_number",
        "fiscal_year_start_date",
        "fiscal_year_end_date",
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        week_of_year.alias("fiscal_week_of_year"),
        (week_of_year - first_week_of_period + 1).cast("int").alias("fiscal_week_of_period"),
        (quarter * 3 + period_of_quarter).cast("int").alias("fiscal_period_number"),
        (quarter + 1).alias("fiscal_quarter_number"),
        period_of_quarter.alias("fiscal_period_of_quarter"),
    )


def fiscal_calendar(
    spark: SparkSession, data_dir: str, year_end_month: int = 1, week_start_day: int = 1, shift_year: int = 1
) -> DataFrame:
    """Retail 4-5-4 fiscal years, periods and quarters for every calendar day
    in the span of the raw sessions' watch dates."""
    raw = raw_sessions(spark, data_dir).where(F.col("watch_date").isNotNull())
    days = calendar_days(raw, "watch_date", pad_days=0)
    padded = calendar_days(raw, "watch_date")
    cal_ = build_fiscal_calendar(padded, year_end_month, week_start_day, shift_year)
    return cal_.join(days, "date_day", "left_semi")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension for every calendar day in the span of the raw sessions' watch dates."""
    return build_date_dimension(calendar_days(raw_sessions(spark, data_dir), "watch_date", pad_days=0))
