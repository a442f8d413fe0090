"""Calendar jobs on hand-picked dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewcraft.operators.series import build_date_dimension, date_spine
from viewcraft.plans.calendar import build_fiscal_calendar, build_session_age


def test_retail_fiscal_calendar(spark):
    days = date_spine(spark, "2022-06-01", "2025-03-31")
    cal = {r.date_day: r for r in build_fiscal_calendar(days).collect()}
    first, last = cal[dt.date(2023, 1, 29)], cal[dt.date(2024, 2, 3)]
    assert first.fiscal_year_number == 2023 and first.fiscal_week_of_year == 1
    assert first.fiscal_period_number == 1 and first.fiscal_quarter_number == 1
    assert last.fiscal_year_number == 2023 and last.fiscal_week_of_year == 53
    assert last.fiscal_period_number == 12 and last.fiscal_week_of_period == 5 and last.fiscal_quarter_number == 4
    # 4-5-4: weeks 5..9 are period 2, weeks 10..13 period 3.
    week5 = cal[dt.date(2023, 1, 29) + dt.timedelta(weeks=4)]
    week10 = cal[dt.date(2023, 1, 29) + dt.timedelta(weeks=9)]
    assert (week5.fiscal_period_number, week5.fiscal_week_of_period) == (2, 1)
    assert (week10.fiscal_period_number, week10.fiscal_period_of_quarter) == (3, 3)
    assert cal[dt.date(2024, 2, 4)].fiscal_year_number == 2024
    # Days before the first year end in range have no fiscal year.
    assert dt.date(2022, 6, 1) not in cal


def test_session_age_boundaries(spark):
    rows = [(i, dt.datetime(2024, 3, 1), d) for i, d in enumerate([
        dt.datetime(2024, 3, 31, 23, 0), dt.datetime(2024, 3, 25, 0, 0), dt.datetime(2024, 3, 24, 23, 59),
        dt.datetime(2024, 4, 2, 8, 0), None, dt.datetime(2023, 12, 31, 0, 0),
    ])]
    df = spark.createDataFrame(rows, "event_id long, created_at timestamp_ntz, watch_date timestamp_ntz")
    got = {r.event_id: r for r in build_session_age(df, "2024-04-01 10:00:00").collect()}
    assert got[0].days_since == 1 and got[0].is_yesterday and got[0].in_last_7_days
    assert got[1].in_last_7_days and not got[2].in_last_7_days
    assert got[3].days_since == -1 and not got[3].in_last_7_days
    assert got[4].days_since is None and got[4].is_yesterday is None
    # 2024-03-31 is a Sunday: the week of 2024-03-30 (Saturday) started the week before.
    assert got[0].weeks_since == 0 and got[2].weeks_since == 1
    assert got[5].months_since == 4


def test_calendar_columns(spark):
    from viewcraft.functions import calendar as cal

    df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 10, 0),)], "d timestamp_ntz")
    r = df.select(
        cal.week_start_sunday("d").alias("ws"), cal.week_end_saturday("d").alias("we"),
        cal.iso_day_of_week("d").alias("iso"), cal.day_of_week_sunday0("d").alias("dow"),
        cal.hour_start(F.col("d")).alias("h"),
    ).first()
    assert r.ws == dt.date(2024, 2, 25) and r.we == dt.date(2024, 3, 2) and r.iso == 6 and r.dow == 6
    assert r.h == dt.datetime(2024, 3, 2, 10, 0)


def test_epochs_zones_and_missing_periods(spark):
    from viewcraft.functions import calendar as cal
    from viewcraft.operators.series import missing_periods

    df = spark.createDataFrame([(1704067200123,)], "ms long")
    r = df.select(
        cal.from_epoch(F.col("ms"), "milliseconds").alias("t"),
        cal.to_epoch_seconds(cal.from_epoch(F.col("ms"), "milliseconds")).alias("s"),
        cal.convert_zone(cal.from_epoch(F.col("ms"), "milliseconds"), "America/New_York").alias("ny"),
        cal.round_to_day(cal.from_epoch(F.col("ms"), "milliseconds")).alias("d"),
    ).first()
    assert r.t == dt.datetime(2024, 1, 1, 0, 0, 0, 123000) and r.s == 1704067200
    assert r.ny == dt.datetime(2023, 12, 31, 19, 0, 0, 123000) and r.d == dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 5),), (dt.datetime(2024, 3, 9),)], "t timestamp_ntz")
    months = [r.period_start for r in missing_periods(rows, "t", "2024-01-01", "2024-05-01", "month").collect()]
    assert sorted(months) == [dt.date(2024, 2, 1), dt.date(2024, 4, 1)]


def test_date_dimension(spark):
    found = {r.date_day: r for r in build_date_dimension(date_spine(spark, "2023-12-01", "2025-01-15")).collect()}
    day = dt.timedelta(days=1)
    for d, r in found.items():
        sunday, monday, past = d - d.isoweekday() % 7 * day, d - d.weekday() * day, d - 364 * day
        year_ago = d.replace(year=d.year - 1, day=28 if (d.month, d.day) == (2, 29) else d.day)
        assert (r.prior_date_day, r.next_date_day, r.prior_year_date_day) == (d - day, d + day, year_ago)
        assert r.prior_year_over_year_date_day == past and past.weekday() == d.weekday()
        assert (r.day_of_week, r.day_of_week_iso) == (d.isoweekday() % 7 + 1, d.isoweekday())
        assert (r.day_of_week_name, r.day_of_week_name_short) == (d.strftime("%A"), d.strftime("%a"))
        assert (r.month_name, r.month_name_short) == (d.strftime("%B"), d.strftime("%b"))
        assert (r.week_start_date, r.week_end_date) == (sunday, sunday + 6 * day)
        assert (r.iso_week_start_date, r.iso_week_end_date) == (monday, monday + 6 * day)
        assert (r.prior_year_week_start_date, r.prior_year_iso_week_end_date) == (sunday - 364 * day, monday - 358 * day)
        assert (r.iso_week_of_year, r.prior_year_iso_week_of_year) == (d.isocalendar()[1], past.isocalendar()[1])
        assert r.month_start_date == d.replace(day=1) and r.month_end_date.month == d.month
        assert (r.month_end_date + day).day == 1 and (r.prior_year_month_end_date + day).day == 1
        assert r.prior_year_month_start_date == year_ago.replace(day=1)
        assert r.quarter_start_date == dt.date(d.year, 3 * r.quarter_of_year - 2, 1)
        assert (r.quarter_end_date + day).day == 1 and r.quarter_end_date.month == 3 * r.quarter_of_year
        assert (r.year_start_date, r.year_end_date) == (dt.date(d.year, 1, 1), dt.date(d.year, 12, 31))
    weeks = [found[dt.date(2024, 1, n)].week_of_year for n in (1, 6, 7)]
    assert weeks == [1, 1, 2] and len(found) == 411
