"""Dashboard and API reports over the session fact and the marts.

Every report is a function of ``(spark, data_dir, **parameters)`` that reads
the raw session table.  Fact reports use none of the fact's window columns, so
they start from the staged sessions, which hold the same rows; the
``build_*`` variants take an already built DataFrame, so a deployment that
stores the models can run the reports over the stored tables instead.

Trailing periods start at midnight of ``as_of``'s date minus ``days`` and
have no upper bound.  Top-k reports break ties on the entity key so that
results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.functions import calendar as cal
from viewcraft.functions import scores
from viewcraft.functions.numeric import exact_avg, exact_sum
from viewcraft.functions.text import nan_to_null
from viewcraft.operators.topk import global_row_number, top_k, top_k_per_group
from viewcraft.plans.models import (
    mart_content_analytics,
    mart_user_analytics,
    raw_sessions,
    stg_sessions,
)
from viewcraft.session import date_lit, days_before_midnight
from viewcraft.settings import DEFAULT_AS_OF

MINUTES = "watch_duration_minutes"


def _hours() -> F.Column:
    return (exact_sum(MINUTES) / F.lit(60.0)).alias("total_hours")


def in_period(as_of, days: int) -> F.Column:
    """Rows from midnight of ``as_of``'s date minus ``days`` on, with no upper bound."""
    return F.col("watch_date") >= days_before_midnight(as_of, days)


def _binges() -> F.Column:
    return F.count_if(F.col("is_binge_session") == 1).alias("binge_sessions")


# ------------------------------------------------------------ mart reports


def build_engagement_level_counts(user_mart: DataFrame) -> DataFrame:
    return user_mart.groupBy("engagement_level").agg(F.count(F.lit(1)).alias("user_count"))


def engagement_level_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of users at each engagement level of the user mart."""
    return build_engagement_level_counts(mart_user_analytics(spark, data_dir, as_of))


def build_retention_breakdown(user_mart: DataFrame) -> DataFrame:
    per_status = user_mart.groupBy("retention_status").agg(F.count(F.lit(1)).alias("user_count"))
    # At most three statuses, so the total is a window over three rows.
    total = F.sum("user_count").over(Window.partitionBy())
    return per_status.select(
        "retention_status", "user_count", scores.percentage(F.col("user_count"), total).alias("percentage")
    )


def retention_breakdown(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users and their share per retention status."""
    return build_retention_breakdown(mart_user_analytics(spark, data_dir, as_of))


def build_stickiness_breakdown(content_mart: DataFrame) -> DataFrame:
    return content_mart.groupBy("content_stickiness").agg(
        F.count(F.lit(1)).alias("show_count"), exact_avg("avg_views_per_viewer").alias("avg_views_per_viewer")
    )


def stickiness_breakdown(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shows and mean views per viewer for each stickiness class."""
    return build_stickiness_breakdown(mart_content_analytics(spark, data_dir, as_of))


def show_performance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-show mean engagement, mean completion and popularity class."""
    mart = mart_content_analytics(spark, data_dir, as_of)
    return mart.select("show_name", "avg_engagement_score", "avg_completion_rate", "popularity_category")


def build_top_users_by_engagement(user_mart: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(user_mart, [F.col("avg_engagement_score").desc(), F.col("user_id").asc()], k)
    return ranked.select(
        "rank", "user_id", "avg_engagement_score", "total_watch_time_minutes", "total_sessions",
        "total_binge_sessions", "engagement_level",
    )


def top_users_by_engagement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The users with the highest mean engagement, from the user mart."""
    return build_top_users_by_engagement(mart_user_analytics(spark, data_dir, as_of), k)


def build_top_shows_by_views(content_mart: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(content_mart, [F.col("total_views").desc(), F.col("show_name").asc()], k)
    return ranked.select("rank", "show_name", "total_views", "avg_engagement_score", "popularity_category")


def top_shows_by_views(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 15) -> DataFrame:
    """The most-viewed shows with mean engagement and popularity class."""
    return build_top_shows_by_views(mart_content_analytics(spark, data_dir, as_of), k)


# ------------------------------------------------------------ fact reports


def build_show_engagement(fact: DataFrame) -> DataFrame:
    return fact.groupBy("show_name").agg(
        exact_avg("engagement_score").alias("avg_engagement"),
        exact_avg(MINUTES).alias("avg_duration"),
        F.count(F.lit(1)).alias("sessions"),
    )


def show_engagement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-show mean engagement and mean watch minutes."""
    return build_show_engagement(stg_sessions(spark, data_dir, as_of))


def build_hourly_pattern(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    rows = fact if days is None else fact.where(in_period(as_of, days))
    return rows.groupBy("watch_hour").agg(
        F.count(F.lit(1)).alias("sessions"), exact_avg(MINUTES).alias("avg_duration")
    )


def hourly_pattern(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int | None = None) -> DataFrame:
    """Sessions and mean minutes by hour of day, optionally over a trailing period."""
    return build_hourly_pattern(stg_sessions(spark, data_dir, as_of), as_of, days)


def build_weekday_pattern(fact: DataFrame) -> DataFrame:
    wd = F.col("watch_date")
    return fact.groupBy(
        cal.iso_day_of_week(wd).alias("weekday_number"), cal.day_name_full(wd).alias("day_name")
    ).agg(F.count(F.lit(1)).alias("sessions"), _binges())


def weekday_pattern(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions and binge sessions by weekday, Monday = 1."""
    return build_weekday_pattern(stg_sessions(spark, data_dir, as_of))


def build_freshness_summary(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    wd = F.col("watch_date")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(wd >= days_before_midnight(as_of, 1)).alias("rows_last_day"),
        F.count_if(wd >= days_before_midnight(as_of, 7)).alias("rows_last_week"),
        F.min(wd).alias("earliest_watch"),
        F.max(wd).alias("latest_watch"),
    )


def freshness_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row counts since yesterday and last week, with earliest and latest watch times."""
    return build_freshness_summary(raw_sessions(spark, data_dir), as_of)


HISTOGRAM_BINS = (("watch_duration_minutes", 30), ("engagement_score", 20))


def build_metric_histogram(fact: DataFrame, metrics: Sequence[tuple[str, int]] = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from each metric's minimum to maximum; the maximum
    falls in the last bin and a constant metric fills bin 1."""
    stacked = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(n).alias("n"), F.col(m).cast("double").alias("x"))
                      for m, n in metrics])
        ).alias("_m")
    ).select("_m.*").where(F.col("x").isNotNull())
    # One row per metric: the range, broadcast to every task.
    bounds = stacked.groupBy("metric").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    binned = stacked.join(F.broadcast(bounds), "metric")
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor(F.col("n") * (F.col("x") - F.col("lo")) / width) + 1
    bin_ = F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.col("n"))).cast("int")
    counted = binned.groupBy("metric", "n", "lo", "hi", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("sessions"))
    return counted.select(
        "metric",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.col("n")).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.col("n")).alias("upper"),
        "sessions",
    )


def metric_histogram(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Equal-width histograms of session minutes (30 bins) and engagement (20 bins)."""
    return build_metric_histogram(stg_sessions(spark, data_dir, as_of))


def build_engaged_users(fact: DataFrame, min_sessions: int = 5) -> DataFrame:
    per_user = fact.groupBy("user_id").agg(
        exact_avg("engagement_score").alias("avg_engagement"),
        F.count(F.lit(1)).alias("sessions"),
        _binges(),
    ).where(F.col("sessions") > min_sessions)
    ranked = global_row_number(per_user, [F.col("avg_engagement").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "avg_engagement", "sessions", "binge_sessions")


def engaged_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, min_sessions: int = 5) -> DataFrame:
    """Users with more than five sessions, ranked by mean engagement."""
    return build_engaged_users(stg_sessions(spark, data_dir, as_of), min_sessions)


def _kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        _hours(),
        exact_avg("engagement_score").alias("avg_engagement"),
        _binges(),
        F.count_distinct("user_id").alias("unique_users"),
    )


def build_period_kpis(
    fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, user_id: str | None = None, show_name: str | None = None
) -> DataFrame:
    rows = fact.where(in_period(as_of, days))
    if user_id is not None:
        rows = rows.where(F.col("user_id") == user_id)
    if show_name is not None:
        rows = rows.where(F.col("show_name") == show_name)
    return _kpis(rows)


def period_kpis(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7,
    user_id: str | None = None, show_name: str | None = None,
) -> DataFrame:
    """Headline KPIs for a trailing period, optionally for one user or show."""
    return build_period_kpis(stg_sessions(spark, data_dir, as_of), as_of, days, user_id, show_name)


def build_top_shows_by_sessions(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    per_show = fact.where(in_period(as_of, days)).groupBy("show_name").agg(
        F.count(F.lit(1)).alias("sessions"), _hours(), exact_avg("engagement_score").alias("avg_engagement")
    )
    ranked = top_k(per_show, [F.col("sessions").desc(), F.col("show_name").asc()], k)
    return ranked.select("rank", "show_name", "sessions", "total_hours", "avg_engagement")


def top_shows_by_sessions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """The shows with the most sessions in a trailing period."""
    return build_top_shows_by_sessions(stg_sessions(spark, data_dir, as_of), as_of, days, k)


def build_recent_activity(stg: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 20) -> DataFrame:
    rows = stg.where(in_period(as_of, days))
    order = [F.col("watch_date").desc(), F.col("event_id").desc(), F.col("created_at").desc()]
    ranked = top_k(rows, order, k)
    return ranked.select("rank", "event_id", "user_id", "show_name", "watch_duration_minutes", "watch_date")


def recent_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 20) -> DataFrame:
    """The latest sessions of the fact in a trailing period.  The fact has a
    row for each staged session, so the staged rows (which keep the load
    time used as the last tie-breaker) are ranked."""
    return build_recent_activity(stg_sessions(spark, data_dir, as_of), as_of, days, k)


def build_user_summary(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, user_id: str | None = None) -> DataFrame:
    rows = fact.where(in_period(as_of, days))
    if user_id is not None:
        rows = rows.where(F.col("user_id") == user_id)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        _hours(),
        exact_avg("engagement_score").alias("avg_engagement"),
        _binges(),
        exact_avg("completion_rate").alias("avg_completion_rate"),
    )


def user_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, user_id: str | None = None) -> DataFrame:
    """Per-user activity summary over a trailing period."""
    return build_user_summary(stg_sessions(spark, data_dir, as_of), as_of, days, user_id)


def build_user_favorite_shows(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    pairs = fact.where(in_period(as_of, days)).groupBy("user_id", "show_name").agg(
        F.count(F.lit(1)).alias("sessions"), _hours(), exact_avg("engagement_score").alias("avg_engagement")
    )
    ranked = top_k_per_group(pairs, ["user_id"], [F.col("sessions").desc(), F.col("show_name").asc()], k)
    return ranked.select("user_id", "rank", "show_name", "sessions", "total_hours", "avg_engagement")


def user_favorite_shows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    """Each user's most-watched shows in a trailing period."""
    return build_user_favorite_shows(stg_sessions(spark, data_dir, as_of), as_of, days, k)


def build_show_summary(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, show_name: str | None = None) -> DataFrame:
    rows = fact.where(in_period(as_of, days))
    if show_name is not None:
        rows = rows.where(F.col("show_name") == show_name)
    return rows.groupBy("show_name").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        _hours(),
        exact_avg("engagement_score").alias("avg_engagement"),
        _binges(),
        exact_avg("completion_rate").alias("avg_completion_rate"),
        F.count_distinct("user_id").alias("unique_viewers"),
    )


def show_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, show_name: str | None = None) -> DataFrame:
    """Per-show activity summary over a trailing period."""
    return build_show_summary(stg_sessions(spark, data_dir, as_of), as_of, days, show_name)


def build_show_top_viewers(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    # Grouping by (show, user) first spreads a hot show over many tasks;
    # the per-show ranking then sees one row per viewer.
    pairs = fact.where(in_period(as_of, days)).groupBy("show_name", "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), _hours(), exact_avg("engagement_score").alias("avg_engagement")
    )
    ranked = top_k_per_group(pairs, ["show_name"], [F.col("sessions").desc(), F.col("user_id").asc()], k)
    return ranked.select("show_name", "rank", "user_id", "sessions", "total_hours", "avg_engagement")


def show_top_viewers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    """Each show's heaviest viewers by sessions in a trailing period."""
    return build_show_top_viewers(stg_sessions(spark, data_dir, as_of), as_of, days, k)


def build_slice_kpis(fact: DataFrame, start_date, end_date, users="All", shows="All") -> DataFrame:
    d = F.to_date("watch_date")
    rows = fact.where((d >= date_lit(start_date)) & (d <= date_lit(end_date)))
    if users != "All" and users is not None:
        rows = rows.where(F.col("user_id").isin(list(users)))
    if shows != "All" and shows is not None:
        rows = rows.where(F.col("show_name").isin(list(shows)))
    return rows.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        _hours(),
        exact_avg("engagement_score").alias("avg_engagement"),
        _binges(),
    )


def slice_kpis(
    spark: SparkSession, data_dir: str, start_date="2024-01-01", end_date="2024-03-31",
    users="All", shows="All", as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """KPIs for a dashboard slice: inclusive date range, optional user and show lists."""
    return build_slice_kpis(stg_sessions(spark, data_dir, as_of), start_date, end_date, users, shows)


def build_table_stats(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        exact_avg(nan_to_null(F.col(MINUTES))).alias("avg_watch_duration"),
        F.max("watch_date").alias("latest_watch"),
    )


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct users, mean minutes and latest watch of the raw table."""
    return build_table_stats(raw_sessions(spark, data_dir))


def build_fact_overview(fact: DataFrame) -> DataFrame:
    totals = fact.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count(F.lit(1)).alias("total_sessions"),
        exact_sum(MINUTES).alias("total_watch_time"),
        exact_avg("engagement_score").alias("avg_engagement"),
        _binges(),
    )
    return totals.withColumn("binge_percentage", scores.percentage("binge_sessions", "total_sessions"))


def fact_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users, sessions, minutes, mean engagement and binge share of the fact."""
    return build_fact_overview(stg_sessions(spark, data_dir, as_of))


def build_top_shows_by_watch_time(fact: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    per_show = fact.where(in_period(as_of, days)).groupBy("show_name").agg(
        exact_sum(MINUTES).alias("total_minutes"), F.count(F.lit(1)).alias("sessions")
    )
    ranked = top_k(per_show, [F.col("total_minutes").desc(), F.col("show_name").asc()], k)
    return ranked.select("rank", "show_name", "total_minutes", "sessions")


def top_shows_by_watch_time(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    """The shows with the most watch minutes over the last 30 days."""
    return build_top_shows_by_watch_time(stg_sessions(spark, data_dir, as_of), as_of, days, k)


def build_top_shows_by_engagement(fact: DataFrame, k: int = 10) -> DataFrame:
    per_show = fact.groupBy("show_name").agg(
        exact_avg("engagement_score").alias("avg_engagement"), F.count(F.lit(1)).alias("sessions")
    )
    ranked = top_k(per_show, [F.col("avg_engagement").desc(), F.col("show_name").asc()], k)
    return ranked.select("rank", "show_name", "avg_engagement", "sessions")


def top_shows_by_engagement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The shows with the highest mean engagement."""
    return build_top_shows_by_engagement(stg_sessions(spark, data_dir, as_of), k)


def build_activity_distribution(fact: DataFrame, k: int = 10) -> DataFrame:
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    per_count = per_user.groupBy("sessions").agg(F.count(F.lit(1)).alias("user_count"))
    ranked = top_k(per_count, [F.col("user_count").desc(), F.col("sessions").asc()], k)
    return ranked.select("rank", "sessions", "user_count")


def activity_distribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The most common sessions-per-user counts and how many users have each."""
    return build_activity_distribution(stg_sessions(spark, data_dir, as_of), k)


def build_user_binge_ratio(fact: DataFrame) -> DataFrame:
    per_user = fact.groupBy("user_id").agg(_binges(), F.count(F.lit(1)).alias("total_sessions"))
    return per_user.withColumn("binge_ratio", F.col("binge_sessions") / F.col("total_sessions"))


def user_binge_ratio(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-user binge sessions, total sessions and their ratio."""
    return build_user_binge_ratio(stg_sessions(spark, data_dir, as_of))


def build_show_completion(fact: DataFrame) -> DataFrame:
    return fact.groupBy("show_name").agg(
        exact_avg("completion_rate").alias("avg_completion_rate"), F.count(F.lit(1)).alias("views")
    )


def show_completion(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-show mean completion rate and view count."""
    return build_show_completion(stg_sessions(spark, data_dir, as_of))


def build_distinct_values(fact: DataFrame) -> DataFrame:
    """Sorted distinct show names and user ids, each numbered from 1."""
    values = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit("show").alias("kind"), F.col("show_name").alias("value")),
                F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value")),
            )
        ).alias("_v")
    ).select("_v.*").distinct()
    numbered = global_row_number(values, [F.col("kind").asc(), F.col("value").asc()], "_n")
    # Each kind's first number comes from a two-row table.
    firsts = numbered.groupBy("kind").agg(F.min("_n").alias("_first"))
    return numbered.join(F.broadcast(firsts), "kind").select(
        "kind", (F.col("_n") - F.col("_first") + 1).alias("position"), "value"
    )


def distinct_shows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sorted lists of distinct show names and users, as dashboard filters use."""
    return build_distinct_values(stg_sessions(spark, data_dir, as_of))


def build_weekday_minutes_pivot(fact: DataFrame) -> DataFrame:
    names = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]
    dow = cal.day_of_week_sunday0("watch_date")
    return fact.groupBy("user_id").agg(
        *[
            F.coalesce(exact_sum(F.when(dow == i, F.col(MINUTES))), F.lit(0.0)).alias(f"minutes_{n}")
            for i, n in enumerate(names)
        ]
    )


def weekday_minutes_pivot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's watch minutes pivoted into one column per weekday."""
    return build_weekday_minutes_pivot(stg_sessions(spark, data_dir, as_of))


def build_capped_scores(stg: DataFrame) -> DataFrame:
    return stg.select(
        "event_id", "user_id", "show_name", "watch_date",
        scores.capped_engagement("watch_duration_minutes", "completion_rate", "is_binge_session").alias(
            "capped_engagement"
        ),
    )


def engagement_capped_score(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every staged session scored with the capped engagement formula."""
    return build_capped_scores(stg_sessions(spark, data_dir, as_of))


def engagement_blend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw session scored with the blended 0-1 engagement formula."""
    raw = raw_sessions(spark, data_dir)
    return raw.select(
        "event_id", "created_at",
        scores.blended_engagement("watch_duration_minutes", "completion_rate").alias("blended_engagement"),
    )

