"""The modelled star: staging and intermediate views, the session fact, the
user and show dimensions and the two marts.

Each model is a ``DataFrame -> DataFrame`` function; ``model_build`` writes
them in dependency order.  Per-entity statistics are computed in one
aggregation (``user_rollup``, ``show_rollup``) that feeds both the dimension
and its mart, so the fact is grouped once per entity, with partial
aggregation before the shuffle.  Global ranks and percentile tiers use the
range-partitioned operators in ``viewcraft.operators.ranks`` instead of an
unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.functions import calendar as cal
from viewcraft.functions import scores
from viewcraft.functions.text import nan_to_null
from viewcraft.functions.numeric import exact_avg, exact_sum, scaled_avg, scaled_sum
from viewcraft.operators.ranks import add_percent_ranks
from viewcraft.session import as_text, date_lit, days_before_midnight, folder_exists, stored, stored_slices, ts_lit, use_utc, work_dir
from viewcraft.settings import BINGE_MINUTES, DEFAULT_AS_OF
from viewcraft.sources.tables import read_table, table_path

# ---------------------------------------------------------------- staging


def build_stg_sessions(raw: DataFrame, as_of=DEFAULT_AS_OF, binge_minutes: float = BINGE_MINUTES) -> DataFrame:
    """Sessions with a user, show and date; null metrics become 0; binge flag
    (0/1) and calendar parts added.  Repeats are kept and text is untouched."""
    minutes = nan_to_null(F.col("watch_duration_minutes"))
    wd = F.col("watch_date")
    return raw.where(
        F.col("user_id").isNotNull() & F.col("show_name").isNotNull() & wd.isNotNull()
    ).select(
        "event_id",
        "created_at",
        "user_id",
        "show_name",
        "watch_date",
        F.coalesce(minutes, F.lit(0.0)).alias("watch_duration_minutes"),
        F.coalesce(F.col("engagement_score"), F.lit(0.0)).alias("engagement_score"),
        F.coalesce(F.col("completion_rate"), F.lit(0.0)).alias("completion_rate"),
        F.when(minutes >= binge_minutes, 1).otherwise(0).cast("int").alias("is_binge_session"),
        F.to_date(wd).alias("watch_date_only"),
        F.hour(wd).alias("watch_hour"),
        cal.day_of_week_sunday0(wd).alias("day_of_week"),
        cal.day_name_short(wd).alias("day_name"),
        F.month(wd).alias("month"),
        F.quarter(wd).alias("quarter"),
        F.year(wd).alias("year"),
        ts_lit(as_of).alias("processed_at"),
    )


# ---------------------------------------------------------- intermediate

# Sessions are ordered by (watch_date, event_id, created_at); the remaining
# columns break ties between rows that agree on all three, so that running
# and rolling values never depend on partitioning.
SESSION_ORDER = (
    "watch_date", "event_id", "created_at", "show_name", "watch_duration_minutes", "engagement_score",
    "completion_rate",
)


def _user_sessions() -> Window:
    return Window.partitionBy("user_id").orderBy(*SESSION_ORDER)


# A user with more sessions than this is windowed in range slices, so that
# no task orders more than about this many of one user's sessions.
HOT_USER_ROWS = 2_000_000

# Sessions that one task windows, on average. Larger tables get more tasks, so
# that sorting fits in memory at every size.
TASK_ROWS = 250_000


# Window sums run on values scaled to whole numbers (six decimal places): exact
# and independent of the order rows are added.  Values that are no number, or too
# large for 38 digits, count as zero, as missing ones do.
SCALE = 1_000_000
WHOLE = "decimal(38,0)"


def _dec(c: str):
    return F.coalesce(F.rint(F.col(c) * F.lit(SCALE)).try_cast(WHOLE), F.lit(0).cast(WHOLE))


def _unscaled(total, count=None):
    divisor = F.lit(float(SCALE)) if count is None else count.cast("double") * F.lit(float(SCALE))
    return total.cast("double") / divisor


def _ordinary_windows(stg: DataFrame, rolling_rows: int) -> DataFrame:
    """Running and rolling columns with one window per user."""
    w = _user_sessions()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = w.rowsBetween(-(rolling_rows - 1), Window.currentRow)
    count = F.count(F.lit(1)).over(rolling)
    return stg.select(
        "*",
        _unscaled(F.sum(_dec("watch_duration_minutes")).over(running)).alias("cumulative_watch_time"),
        F.row_number().over(w).cast("long").alias("session_number"),
        _unscaled(F.sum(_dec("engagement_score")).over(rolling), count).alias("rolling_avg_engagement_7sessions"),
        _unscaled(F.sum(_dec("watch_duration_minutes")).over(rolling), count).alias("rolling_avg_duration_7sessions"),
        F.sum("is_binge_session").over(rolling).cast("long").alias("binge_sessions_last_7"),
        F.lag("watch_date").over(w).alias("previous_session_date"),
    )


def _sliced_windows(stg: DataFrame, rolling_rows: int, num_parts: int | None = None) -> DataFrame:
    """The same columns for users too large for one task.

    Rows are range-partitioned on (user, session order), so one user's
    sessions spread over consecutive slices.  Each slice windows its own
    rows; a small table with one row per (slice, user) then carries, from
    all earlier slices of the user, the session count, the minutes total and
    the last ``rolling_rows - 1`` sessions (the halo), which complete the
    running values, the rolling frames and the previous session.
    """
    halo = rolling_rows - 1
    ranged = stored_slices(stg, ["user_id", *SESSION_ORDER], num_parts)
    w = Window.partitionBy("_part", "user_id").orderBy(*SESSION_ORDER)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = w.rowsBetween(-halo, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("_part", "user_id")).alias("_n"),
        F.sum(_dec("watch_duration_minutes")).over(running).alias("_cum"),
        F.sum(_dec("engagement_score")).over(rolling).alias("_rs_e"),
        F.sum(_dec("watch_duration_minutes")).over(rolling).alias("_rs_m"),
        F.sum("is_binge_session").over(rolling).alias("_rs_b"),
        F.count(F.lit(1)).over(rolling).alias("_rc"),
        F.lag("watch_date").over(w).alias("_prev"),
    )
    # One row per (slice, user) with at most ``halo`` trailing sessions.
    tails = local.where(F.col("_rn") > F.col("_n") - halo).groupBy("_part", "user_id").agg(
        F.max("_n").alias("_cnt"),
        F.max_by("_cum", "_rn").alias("_total"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("_rn").alias("rn"),
                    _dec("watch_duration_minutes").alias("m"),
                    _dec("engagement_score").alias("e"),
                    F.col("is_binge_session").alias("b"),
                    F.col("watch_date").alias("d"),
                )
            )
        ).alias("_tail"),
    )
    earlier = Window.partitionBy("user_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    gathered = F.flatten(F.collect_list("_tail").over(earlier))
    incoming = tails.select(
        "_part",
        "user_id",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_cnt_before"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0).cast(WHOLE)).alias("_total_before"),
        gathered.alias("_earlier"),
    ).select(
        "_part",
        "user_id",
        "_cnt_before",
        "_total_before",
        F.slice("_earlier", F.greatest(F.size("_earlier") - halo + 1, F.lit(1)), halo).alias("_halo"),
    )
    # ``incoming`` has one row per (slice, user) of the large users only.
    joined = local.join(F.broadcast(incoming), ["_part", "user_id"])
    take = F.least(F.greatest(F.lit(rolling_rows) - F.col("_rn"), F.lit(0)), F.size("_halo"))
    extra = F.when(take > 0, F.slice("_halo", F.size("_halo") - take + 1, take)).otherwise(F.slice("_halo", 1, 0))

    def total(field: str):
        return F.aggregate(extra, F.lit(0).cast(WHOLE), lambda acc, x: (acc + x[field]).cast(WHOLE))

    count = F.col("_rc") + F.size(extra)
    return joined.select(
        *stg.columns,
        _unscaled(F.col("_cum") + F.col("_total_before")).alias("cumulative_watch_time"),
        (F.col("_rn") + F.col("_cnt_before")).cast("long").alias("session_number"),
        _unscaled(F.col("_rs_e") + total("e"), count).alias("rolling_avg_engagement_7sessions"),
        _unscaled(F.col("_rs_m") + total("m"), count).alias("rolling_avg_duration_7sessions"),
        (F.col("_rs_b") + F.aggregate(extra, F.lit(0).cast("long"), lambda acc, x: acc + x["b"])).cast("long").alias(
            "binge_sessions_last_7"
        ),
        F.when(F.col("_rn") == 1, F.try_element_at("_halo", F.lit(-1))["d"]).otherwise(F.col("_prev")).alias(
            "previous_session_date"
        ),
    )


def _by_user(stg: DataFrame, rows: int, task_rows: int | None) -> DataFrame:
    """``stg`` brought together by user in tasks of about ``task_rows`` sessions.

    Spark chooses their number where no more tasks are needed than run at once, and
    without ``task_rows``, which suits sessions that a join has just brought together.
    """
    tasks = -(-rows // task_rows) if task_rows else 0
    return stg.repartition(tasks, "user_id") if tasks > stg.sparkSession.sparkContext.defaultParallelism else stg


def add_session_windows(
    stg: DataFrame, rolling_rows: int = 7, hot_rows: int = HOT_USER_ROWS, task_rows: int | None = TASK_ROWS
) -> DataFrame:
    """Per-user running and rolling columns over sessions in time order.

    Users with at most ``hot_rows`` sessions (almost all) are windowed in one
    pass per user; the few larger ones, found by a per-user count and stored,
    are windowed in range slices.  Their list is broadcast: it holds at most
    (rows / ``hot_rows``) users.
    """
    seen = Observation()
    sizes = stg.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).observe(seen, F.sum("_n").alias("rows"))
    hot, found = stored(sizes.where(F.col("_n") > hot_rows).select("user_id"), "busy_users")
    rows = seen.get["rows"] or 0
    if found == 0:
        return _ordinary_windows(_by_user(stg, rows, task_rows), rolling_rows)
    marked = F.broadcast(hot)
    ordinary = _ordinary_windows(_by_user(stg.join(marked, "user_id", "left_anti"), rows, task_rows), rolling_rows)
    sliced = _sliced_windows(stg.join(marked, "user_id", "left_semi"), rolling_rows)
    return ordinary.unionByName(sliced)


def build_user_engagement(stg: DataFrame, task_rows: int | None = TASK_ROWS) -> DataFrame:
    """Intermediate model: window columns and the three behaviour segments."""
    win = add_session_windows(stg, task_rows=task_rows)
    gap = cal.hours_between_boundaries(F.col("previous_session_date"), F.col("watch_date"))
    return win.withColumn("hours_since_last_session", gap).select(
        "event_id",
        "user_id",
        "show_name",
        "watch_date",
        "watch_duration_minutes",
        "engagement_score",
        "completion_rate",
        "is_binge_session",
        "cumulative_watch_time",
        "session_number",
        "rolling_avg_engagement_7sessions",
        "rolling_avg_duration_7sessions",
        "binge_sessions_last_7",
        "previous_session_date",
        "hours_since_last_session",
        scores.engagement_segment("rolling_avg_engagement_7sessions").alias("engagement_segment"),
        scores.binge_segment("binge_sessions_last_7").alias("binge_segment"),
        scores.frequency_segment("hours_since_last_session").alias("frequency_segment"),
        # carried for the fact's calendar columns
        "watch_hour",
        "day_of_week",
        "day_name",
        "month",
        "quarter",
        "year",
    )


USER_ENGAGEMENT_COLUMNS = [
    "event_id", "user_id", "show_name", "watch_date", "watch_duration_minutes", "engagement_score",
    "completion_rate", "is_binge_session", "cumulative_watch_time", "session_number",
    "rolling_avg_engagement_7sessions", "rolling_avg_duration_7sessions", "binge_sessions_last_7",
    "previous_session_date", "hours_since_last_session", "engagement_segment", "binge_segment",
    "frequency_segment",
]

FACT_COLUMNS = [
    "event_id", "user_id", "show_name", "watch_date", "watch_hour", "day_of_week", "day_name", "month",
    "quarter", "year", "watch_duration_minutes", "engagement_score", "completion_rate", "is_binge_session",
    "cumulative_watch_time", "session_number", "rolling_avg_engagement_7sessions",
    "rolling_avg_duration_7sessions", "binge_sessions_last_7", "hours_since_last_session",
    "engagement_segment", "binge_segment", "frequency_segment",
]


def build_fact_sessions(stg: DataFrame, task_rows: int | None = TASK_ROWS) -> DataFrame:
    """Session fact: keys, calendar parts, metrics, window columns, segments."""
    return build_user_engagement(stg, task_rows).select(*FACT_COLUMNS)


# ------------------------------------------------------------- user side

USER_DIM_COLUMNS = [
    "user_id", "total_sessions", "total_watch_time_minutes", "avg_session_duration", "avg_engagement_score",
    "avg_completion_rate", "total_binge_sessions", "binge_session_ratio", "first_watch_date",
    "last_watch_date", "days_active", "unique_shows_watched", "unique_watch_days", "most_common_watch_hour",
    "most_common_watch_day", "current_engagement_segment", "current_binge_segment",
    "current_frequency_segment", "days_since_last_watch", "activity_status", "watch_time_percentile",
    "engagement_percentile", "binge_percentile", "watch_intensity", "engagement_level",
]

USER_MART_COLUMNS = [
    "user_id", "total_sessions", "total_watch_time_minutes", "avg_session_duration", "avg_engagement_score",
    "avg_completion_rate", "total_binge_sessions", "binge_session_ratio", "unique_shows_watched",
    "days_active", "activity_status", "watch_intensity", "engagement_level", "watch_time_percentile",
    "engagement_percentile", "binge_percentile", "sessions_last_7_days", "watch_time_last_7_days",
    "engagement_last_7_days", "sessions_last_30_days", "watch_time_last_30_days", "top_shows",
    "most_common_watch_hour", "most_common_watch_day", "first_watch_date", "last_watch_date",
    "days_since_last_watch", "avg_rolling_engagement", "avg_rolling_duration",
    "avg_binge_sessions_per_week", "retention_status",
]


def _tier(value: str, p70: str, p90: str, top: str, mid: str, low: str):
    return (
        F.when(F.col(value) >= F.col(p90), top).when(F.col(value) >= F.col(p70), mid).otherwise(low)
    )


def user_aggregates(fact: DataFrame, as_of=DEFAULT_AS_OF, with_mart: bool = True) -> DataFrame:
    """Per-user aggregated columns and the labels that need no global rank.

    Sums and means use scaled integers (a user's totals are far from
    overflowing them).  Distinct shows and distinct days are the sizes of
    collected sets: both are bounded (by the show catalogue and the
    calendar), merge partially before the shuffle, and avoid the row
    expansion of exact distinct counts.  The show set is also the mart's
    full show list.
    """
    d7 = days_before_midnight(as_of, 7)
    d30 = days_before_midnight(as_of, 30)
    wd = F.col("watch_date")
    minutes = F.col("watch_duration_minutes")
    shows = F.collect_set("show_name")
    aggs = [
        F.count(F.lit(1)).alias("total_sessions"),
        scaled_sum(minutes).alias("total_watch_time_minutes"),
        scaled_avg(minutes).alias("avg_session_duration"),
        scaled_avg("engagement_score").alias("avg_engagement_score"),
        scaled_avg("completion_rate").alias("avg_completion_rate"),
        F.sum("is_binge_session").cast("long").alias("total_binge_sessions"),
        F.min(wd).alias("first_watch_date"),
        F.max(wd).alias("last_watch_date"),
        F.size(shows).cast("long").alias("unique_shows_watched"),
        F.size(F.collect_set(F.to_date(wd))).cast("long").alias("unique_watch_days"),
        F.mode("watch_hour", deterministic=True).alias("most_common_watch_hour"),
        F.mode("day_name", deterministic=True).alias("most_common_watch_day"),
        F.max("engagement_segment").alias("current_engagement_segment"),
        F.max("binge_segment").alias("current_binge_segment"),
        F.max("frequency_segment").alias("current_frequency_segment"),
    ]
    if with_mart:
        aggs += [
            F.count_if(wd >= d7).alias("sessions_last_7_days"),
            scaled_sum(F.when(wd >= d7, minutes)).alias("watch_time_last_7_days"),
            scaled_avg(F.when(wd >= d7, F.col("engagement_score"))).alias("engagement_last_7_days"),
            F.count_if(wd >= d30).alias("sessions_last_30_days"),
            scaled_sum(F.when(wd >= d30, minutes)).alias("watch_time_last_30_days"),
            F.array_sort(shows).alias("top_shows"),
            scaled_avg("rolling_avg_engagement_7sessions").alias("avg_rolling_engagement"),
            scaled_avg("rolling_avg_duration_7sessions").alias("avg_rolling_duration"),
            scaled_avg("binge_sessions_last_7").alias("avg_binge_sessions_per_week"),
        ]
    per_user = fact.groupBy("user_id").agg(*aggs)
    idle = F.datediff(date_lit(as_of), F.to_date("last_watch_date"))
    derived = [
        scores.percentage("total_binge_sessions", "total_sessions").alias("binge_session_ratio"),
        F.datediff(F.to_date("last_watch_date"), F.to_date("first_watch_date")).alias("days_active"),
        idle.alias("days_since_last_watch"),
        scores.activity_status(idle).alias("activity_status"),
        scores.user_engagement_level("avg_engagement_score").alias("engagement_level"),
    ]
    if with_mart:
        derived.append(scores.retention_status(idle).alias("retention_status"))
    return per_user.select("*", *derived)


def user_rollup(fact: DataFrame, as_of=DEFAULT_AS_OF, with_mart: bool = True) -> DataFrame:
    """Everything the user dimension and user mart need, per user, from one
    aggregation of the fact plus one ranking pass.  The per-user table is
    stored first: the ranking reads it several times, and the stored copy
    keeps every read identical and the plan short."""
    per_user, rows = stored(user_aggregates(fact, as_of, with_mart), "user_rollup")
    ranked = add_percent_ranks(
        per_user,
        "user_id",
        [
            ("total_watch_time_minutes", "watch_time_percentile"),
            ("avg_engagement_score", "engagement_percentile"),
            ("binge_session_ratio", "binge_percentile"),
        ],
        percentiles=[("total_watch_time_minutes", 0.7, "_p70"), ("total_watch_time_minutes", 0.9, "_p90")],
        known_rows=rows,
    )
    return ranked.withColumn(
        "watch_intensity",
        _tier("total_watch_time_minutes", "_p70", "_p90", "Heavy Watcher", "Regular Watcher", "Light Watcher"),
    ).drop("_p70", "_p90")


def build_dim_users(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return user_rollup(fact, as_of, with_mart=False).select(*USER_DIM_COLUMNS)


def build_mart_user_analytics(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return user_rollup(fact, as_of, with_mart=True).select(*USER_MART_COLUMNS)


# ------------------------------------------------------------- show side

SHOW_DIM_COLUMNS = [
    "show_name", "total_views", "unique_viewers", "total_watch_time_minutes", "avg_watch_duration",
    "avg_engagement_score", "avg_completion_rate", "total_binge_sessions", "binge_session_ratio",
    "first_watched_date", "last_watched_date", "days_in_catalog", "avg_views_per_viewer",
    "avg_watch_time_per_viewer", "unique_watch_days", "avg_daily_views", "most_common_watch_hour",
    "most_common_watch_day", "days_since_last_view", "views_percentile", "engagement_percentile",
    "binge_percentile", "popularity_category", "engagement_level", "binge_category", "trend_status",
]

SHOW_MART_COLUMNS = [
    "show_name", "total_views", "unique_viewers", "total_watch_time_minutes", "avg_watch_duration",
    "avg_engagement_score", "avg_completion_rate", "total_binge_sessions", "binge_session_ratio",
    "avg_views_per_viewer", "avg_watch_time_per_viewer", "avg_daily_views", "popularity_category",
    "engagement_level", "binge_category", "trend_status", "views_last_7_days", "unique_viewers_last_7_days",
    "engagement_last_7_days", "views_last_30_days", "unique_viewers_last_30_days", "most_common_watch_hour",
    "most_common_watch_day", "first_watched_date", "last_watched_date", "days_in_catalog",
    "days_since_last_view", "total_unique_viewers", "avg_sessions_per_viewer", "avg_viewer_engagement",
    "avg_viewer_duration", "avg_binge_sessions_per_viewer", "content_stickiness",
]


def show_aggregates(fact: DataFrame, as_of=DEFAULT_AS_OF, with_mart: bool = True) -> DataFrame:
    """Per-show aggregated columns and the labels that need no global rank.

    Distinct viewers come from a (show, user) pre-aggregation: a show
    watched by a large share of all users is then counted by many tasks
    instead of collecting its viewers in one place.  Distinct watch days are
    a collected set, bounded by the calendar.
    """
    d7 = days_before_midnight(as_of, 7)
    d30 = days_before_midnight(as_of, 30)
    wd = F.col("watch_date")
    minutes = F.col("watch_duration_minutes")
    aggs = [
        F.count(F.lit(1)).alias("total_views"),
        exact_sum(minutes).alias("total_watch_time_minutes"),
        exact_avg(minutes).alias("avg_watch_duration"),
        exact_avg("engagement_score").alias("avg_engagement_score"),
        exact_avg("completion_rate").alias("avg_completion_rate"),
        F.sum("is_binge_session").cast("long").alias("total_binge_sessions"),
        F.min(wd).alias("first_watched_date"),
        F.max(wd).alias("last_watched_date"),
        F.size(F.collect_set(F.to_date(wd))).cast("long").alias("unique_watch_days"),
        F.mode("watch_hour", deterministic=True).alias("most_common_watch_hour"),
        F.mode("day_name", deterministic=True).alias("most_common_watch_day"),
    ]
    if with_mart:
        aggs += [
            F.count_if(wd >= d7).alias("views_last_7_days"),
            exact_avg(F.when(wd >= d7, F.col("engagement_score"))).alias("engagement_last_7_days"),
            F.count_if(wd >= d30).alias("views_last_30_days"),
            exact_avg("rolling_avg_engagement_7sessions").alias("avg_viewer_engagement"),
            exact_avg("rolling_avg_duration_7sessions").alias("avg_viewer_duration"),
            exact_avg("binge_sessions_last_7").alias("avg_binge_sessions_per_viewer"),
        ]
    per_show = fact.groupBy("show_name").agg(*aggs)
    pairs = fact.groupBy("show_name", "user_id").agg(
        F.max(wd >= d7).alias("_seen_7"), F.max(wd >= d30).alias("_seen_30")
    )
    viewer_aggs = [F.count(F.lit(1)).alias("unique_viewers")]
    if with_mart:
        viewer_aggs += [
            F.count_if("_seen_7").alias("unique_viewers_last_7_days"),
            F.count_if("_seen_30").alias("unique_viewers_last_30_days"),
        ]
    viewers = pairs.groupBy("show_name").agg(*viewer_aggs)
    per_show = per_show.join(viewers, "show_name")
    idle = F.datediff(date_lit(as_of), F.to_date("last_watched_date"))
    ratio = scores.percentage("total_binge_sessions", "total_views")
    per_viewer = scores.ratio_rounded("total_views", "unique_viewers")
    derived = [
        ratio.alias("binge_session_ratio"),
        F.datediff(F.to_date("last_watched_date"), F.to_date("first_watched_date")).alias("days_in_catalog"),
        per_viewer.alias("avg_views_per_viewer"),
        scores.ratio_rounded("total_watch_time_minutes", "unique_viewers", exact_type="decimal(38,9)").alias(
            "avg_watch_time_per_viewer"
        ),
        scores.ratio_rounded("total_views", "unique_watch_days").alias("avg_daily_views"),
        idle.alias("days_since_last_view"),
        scores.show_engagement_level("avg_engagement_score").alias("engagement_level"),
        scores.binge_category(ratio).alias("binge_category"),
        scores.trend_status(idle).alias("trend_status"),
    ]
    if with_mart:
        derived += [
            F.col("unique_viewers").alias("total_unique_viewers"),
            per_viewer.alias("avg_sessions_per_viewer"),
            scores.content_stickiness(per_viewer).alias("content_stickiness"),
        ]
    return per_show.select("*", *derived)


def show_rollup(fact: DataFrame, as_of=DEFAULT_AS_OF, with_mart: bool = True) -> DataFrame:
    """Everything the show dimension and content mart need, per show: one
    aggregation of the fact, the viewer pre-aggregation and one ranking
    pass over the stored per-show table."""
    per_show, rows = stored(show_aggregates(fact, as_of, with_mart), "show_rollup")
    ranked = add_percent_ranks(
        per_show,
        "show_name",
        [
            ("total_views", "views_percentile"),
            ("avg_engagement_score", "engagement_percentile"),
            ("binge_session_ratio", "binge_percentile"),
        ],
        percentiles=[("total_views", 0.7, "_p70"), ("total_views", 0.9, "_p90")],
        known_rows=rows,
    )
    return ranked.withColumn(
        "popularity_category", _tier("total_views", "_p70", "_p90", "Blockbuster", "Hit", "Regular")
    ).drop("_p70", "_p90")


def build_dim_shows(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return show_rollup(fact, as_of, with_mart=False).select(*SHOW_DIM_COLUMNS)


def build_mart_content_analytics(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return show_rollup(fact, as_of, with_mart=True).select(*SHOW_MART_COLUMNS)


# ------------------------------------------------------------------ jobs


def raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "watch_sessions")


def write_by_date(sessions: DataFrame, path: str, unit: str = "month", keep_others: bool = False) -> DataFrame:
    """Write sessions clustered by watch date and, within a date, by user.

    Each ``unit`` (day or month) is a partition, named ``watch_day`` or ``watch_month``.
    Spark splits the rows of a busy date over several files and writes quiet dates in
    one task, so readers of a period skip the files of other dates.  The table is
    replaced in full, or, with ``keep_others``, only in the partitions that
    ``sessions`` has rows for.
    """
    day, part = F.to_date("watch_date"), f"watch_{unit}"
    dated = sessions.withColumn(part, day if unit == "day" else F.trunc(day, unit))
    ordered = dated.withColumn("_day", day).hint("rebalance", "_day").sortWithinPartitions(part, "_day", "user_id").drop("_day")
    replace = "dynamic" if keep_others else "static"
    ordered.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(part).parquet(path)
    # The schema is given because a table without rows has no files to read it from.
    return sessions.sparkSession.read.schema(dated.schema).parquet(path).select(*dated.columns)


def write_whole(table: DataFrame, path: str) -> DataFrame:
    """Write a table that is read as a whole."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


# Stored models of this process: (application, input snapshot, as_of, model) -> folder and table.
_STORED_MODELS: dict[tuple, tuple] = {}


def _snapshot(spark: SparkSession, path: str) -> tuple:
    """Identity of the files of a table, from their names, sizes and modification times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(state)).first())


def stored_model(
    spark: SparkSession, data_dir: str, as_of, name: str, build: Callable[[], DataFrame], write=write_whole, anew: bool = False
) -> DataFrame:
    """Model ``name`` of the raw session table, built once per input snapshot.

    The first call writes the model to the shared checkpoint folder; later
    calls for the same unchanged input and ``as_of`` read the stored copy, as
    models downstream of a materialised table do.  With ``anew`` it is always
    built and later calls read the new copy.
    """
    key = (spark.sparkContext.applicationId, _snapshot(spark, table_path(data_dir, "watch_sessions")), as_text(as_of), name)
    path, table = _STORED_MODELS.get(key, (None, None))
    if anew or table is None or not folder_exists(spark, path):
        path = work_dir(spark, name)
        table = write(build(), path)
        _STORED_MODELS[key] = path, table
    return table


def session_windows_from_raw(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, anew: bool = False) -> DataFrame:
    """Staged sessions with every window, segment and calendar column, clustered by date and user."""
    return stored_model(
        spark, data_dir, as_of, "session_windows",
        lambda: build_user_engagement(build_stg_sessions(raw_sessions(spark, data_dir), as_of)), write_by_date, anew,
    )


def fact_from_raw(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The session fact of the raw table (stored once per input snapshot)."""
    return session_windows_from_raw(spark, data_dir, as_of).select(*FACT_COLUMNS)


def unstored_fact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The session fact of the raw table for jobs that read it once.

    It is computed while it is read, with the columns that the job uses, and its rows
    are still together by user, so totals per user need no second shuffle.
    """
    return build_fact_sessions(build_stg_sessions(raw_sessions(spark, data_dir), as_of))


def user_rollup_from_raw(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-user dimension and mart columns (stored once per input snapshot)."""
    return stored_model(
        spark, data_dir, as_of, "user_rollup", lambda: user_rollup(unstored_fact(spark, data_dir, as_of), as_of)
    )


def show_rollup_from_raw(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-show dimension and mart columns (stored once per input snapshot)."""
    return stored_model(
        spark, data_dir, as_of, "show_rollup", lambda: show_rollup(fact_from_raw(spark, data_dir, as_of), as_of)
    )


def stg_sessions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staging model over the raw session table."""
    return build_stg_sessions(raw_sessions(spark, data_dir), as_of)


def user_engagement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Intermediate model over the raw session table."""
    return session_windows_from_raw(spark, data_dir, as_of).select(*USER_ENGAGEMENT_COLUMNS)


def fact_sessions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the session fact of the raw session table and store it clustered by
    watch date and user."""
    return session_windows_from_raw(spark, data_dir, as_of, anew=True).select(*FACT_COLUMNS)


def dim_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """User dimension over the raw session table."""
    return user_rollup_from_raw(spark, data_dir, as_of).select(*USER_DIM_COLUMNS)


def dim_shows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Show dimension over the raw session table."""
    return show_rollup_from_raw(spark, data_dir, as_of).select(*SHOW_DIM_COLUMNS)


def mart_user_analytics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """User mart over the raw session table."""
    return user_rollup_from_raw(spark, data_dir, as_of).select(*USER_MART_COLUMNS)


def mart_content_analytics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Content mart over the raw session table."""
    return show_rollup_from_raw(spark, data_dir, as_of).select(*SHOW_MART_COLUMNS)


# ----------------------------------------------------------------- build

MODEL_ORDER = [
    ("stg_sessions", "view"),
    ("user_engagement", "view"),
    ("fact_sessions", "table"),
    ("dim_users", "table"),
    ("dim_shows", "table"),
    ("mart_user_analytics", "table"),
    ("mart_content_analytics", "table"),
]


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``out_dir`` and register a view over it."""
    path = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    table = df.sparkSession.read.parquet(path).select(*df.columns)
    table.createOrReplaceTempView(name)
    return table


def write_entities(fact: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Write both dimensions and both marts of a stored session fact."""
    users = user_rollup(fact, as_of, with_mart=True).persist()
    shows = show_rollup(fact, as_of, with_mart=True).persist()
    try:
        return {
            "dim_users": write_table(users.select(*USER_DIM_COLUMNS), out_dir, "dim_users"),
            "dim_shows": write_table(shows.select(*SHOW_DIM_COLUMNS), out_dir, "dim_shows"),
            "mart_user_analytics": write_table(users.select(*USER_MART_COLUMNS), out_dir, "mart_user_analytics"),
            "mart_content_analytics": write_table(shows.select(*SHOW_MART_COLUMNS), out_dir, "mart_content_analytics"),
        }
    finally:
        users.unpersist()
        shows.unpersist()


def write_models(spark: SparkSession, raw: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Build every model from ``raw`` in dependency order.

    The two views are registered as temporary views; the five tables are
    written as Parquet under ``out_dir`` (each replaced in full) and
    registered as views over the written files, so later models read the
    stored fact rather than recomputing its windows.
    """
    stg = build_stg_sessions(raw, as_of)
    stg.createOrReplaceTempView("stg_sessions")
    inter = build_user_engagement(spark.table("stg_sessions"))
    inter.select(*USER_ENGAGEMENT_COLUMNS).createOrReplaceTempView("user_engagement")

    models: dict[str, DataFrame] = {
        "stg_sessions": spark.table("stg_sessions"),
        "user_engagement": spark.table("user_engagement"),
    }

    fact = write_by_date(build_fact_sessions(spark.table("stg_sessions")), f"{out_dir}/fact_sessions").select(*FACT_COLUMNS)
    fact.createOrReplaceTempView("fact_sessions")
    models["fact_sessions"] = fact

    models.update(write_entities(fact, out_dir, as_of))
    return models


def model_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Build the star from the raw session table and report each model's
    kind and row count.  ``out_dir`` defaults to a fresh folder under the
    session's shared checkpoint folder."""
    use_utc(spark)
    target = out_dir or work_dir(spark, "models")
    models = write_models(spark, raw_sessions(spark, data_dir), target, as_of)
    parts = [
        models[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count"
        )
        for name, kind in MODEL_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

