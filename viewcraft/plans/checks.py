"""Declared tests and distribution checks over the session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.functions.numeric import exact_sum
from viewcraft.functions.text import nan_to_null
from viewcraft.operators import checks as ck
from viewcraft.operators.series import date_spine
from viewcraft.plans.models import dim_shows, dim_users, fact_from_raw, raw_sessions, stg_sessions, unstored_fact
from viewcraft.session import day_start, days_before_midnight, ts_lit
from viewcraft.settings import DEFAULT_AS_OF, MAX_MINUTES
from viewcraft.sources.tables import read_table


def _explode_counts(wide: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("long").alias(value)) for n in names])
        ).alias("_e")
    ).select("_e.*")


# ------------------------------------------------------------ source tests


def build_source_checks(raw: DataFrame) -> DataFrame:
    """The raw table's eight declared tests with their failure counts."""
    minutes = nan_to_null(F.col("watch_duration_minutes"))
    eng = nan_to_null(F.col("engagement_score"))
    comp = nan_to_null(F.col("completion_rate"))
    counts = raw.agg(
        F.count_if(F.col("user_id").isNull()).alias("not_null_user_id"),
        F.count_if(F.col("show_name").isNull()).alias("not_null_show_name"),
        F.count_if(minutes.isNull()).alias("not_null_watch_duration_minutes"),
        F.count_if(F.col("watch_date").isNull()).alias("not_null_watch_date"),
        F.count_if((minutes < 0) | (minutes > MAX_MINUTES)).alias("range_watch_duration_minutes"),
        F.count_if((eng < 0) | (eng > 100)).alias("range_engagement_score"),
        F.count_if((comp < 0) | (comp > 100)).alias("range_completion_rate"),
    )
    repeated = (
        raw.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("unique_user_id"))
    )
    # Both sides are single rows.
    wide = counts.crossJoin(repeated)
    order = [
        "not_null_user_id", "not_null_show_name", "not_null_watch_duration_minutes", "not_null_watch_date",
        "unique_user_id", "range_watch_duration_minutes", "range_engagement_score", "range_completion_rate",
    ]
    return _explode_counts(wide, order, "test", "failures").withColumn("passed", F.col("failures") == 0)


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw session table's declared tests and count failures."""
    return build_source_checks(raw_sessions(spark, data_dir))


# -------------------------------------------------------------- fact tests


def build_fact_checks(fact: DataFrame, dim_users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    m, e, c = F.col("watch_duration_minutes"), F.col("engagement_score"), F.col("completion_rate")
    counts = fact.agg(
        F.count_if(F.col("user_id").isNull() | (F.col("user_id") == "")).alias("missing_user_ids"),
        F.count_if((m < 0) | (m > MAX_MINUTES)).alias("invalid_durations"),
        F.count_if((e < 0) | (e > 100)).alias("invalid_engagement_scores"),
        F.count_if((c < 0) | (c > 100)).alias("invalid_completion_rates"),
        F.count_if(F.col("watch_date") < days_before_midnight(as_of, 90)).alias("stale_data"),
    )
    orphans = dim_users.join(fact.select("user_id").distinct(), "user_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphaned_user_records")
    )
    wide = counts.crossJoin(orphans)
    order = [
        "missing_user_ids", "invalid_durations", "invalid_engagement_scores", "invalid_completion_rates",
        "orphaned_user_records", "stale_data",
    ]
    return _explode_counts(wide, order, "check", "failures")


def fact_checks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six count checks on the session fact and the user dimension."""
    fact = unstored_fact(spark, data_dir, as_of)
    return build_fact_checks(fact, dim_users(spark, data_dir, as_of), as_of)


def build_model_checks(fact: DataFrame, dim_users: DataFrame, dim_shows: DataFrame) -> DataFrame:
    counts = fact.agg(
        F.count_if(
            F.col("user_id").isNull() | F.col("show_name").isNull() | F.col("watch_date").isNull()
        ).alias("null_fact_keys"),
        F.count_if((F.col("completion_rate") < 0) | (F.col("completion_rate") > 1)).alias("completion_out_of_range"),
    )

    def dup(dim: DataFrame, key: str, name: str) -> DataFrame:
        return dim.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias(name))

    def orphan(key: str, dim: DataFrame, name: str) -> DataFrame:
        return fact.join(dim.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias(name))

    wide = (
        counts.crossJoin(dup(dim_users, "user_id", "duplicate_user_keys"))
        .crossJoin(dup(dim_shows, "show_name", "duplicate_show_keys"))
        .crossJoin(orphan("user_id", dim_users, "fact_user_without_dim"))
        .crossJoin(orphan("show_name", dim_shows, "fact_show_without_dim"))
    )
    order = [
        "null_fact_keys", "duplicate_user_keys", "duplicate_show_keys", "fact_user_without_dim",
        "fact_show_without_dim", "completion_out_of_range",
    ]
    return _explode_counts(wide, order, "test", "violations")


def model_checks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six model tests over the fact and both dimensions.  Every input of the
    cross joins is a single aggregated row."""
    fact = fact_from_raw(spark, data_dir, as_of)
    return build_model_checks(fact, dim_users(spark, data_dir, as_of), dim_shows(spark, data_dir, as_of))


# -------------------------------------------------------------- check suite


def session_suite(as_of=DEFAULT_AS_OF) -> list:
    """The checks declared for the raw session table."""
    as_of_ts = ts_lit(as_of)
    return [
        ck.column_exists_check("column_exists_user_id", "user_id"),
        ck.column_exists_check("column_exists_show_name", "show_name"),
        ck.column_type_check("type_watch_date", "watch_date", ["timestamp_ntz", "timestamp"]),
        ck.column_type_check("type_watch_duration_minutes", "watch_duration_minutes", ["double", "float"]),
        ck.column_count_check("column_count_between_4_and_20", 4, 20),
        ck.columns_match_check(
            "columns_contain_core", ["user_id", "show_name", "watch_duration_minutes", "watch_date"], mode="contain"
        ),
        ck.not_null_check("not_null_event_id", "event_id"),
        ck.not_null_check("not_null_created_at", "created_at"),
        ck.not_blank_check("not_blank_user_id", "user_id"),
        ck.not_blank_check("not_blank_show_name", "show_name"),
        ck.range_check("range_watch_duration_minutes", "watch_duration_minutes", 0, MAX_MINUTES),
        ck.range_check("range_engagement_score", "engagement_score", 0, 100),
        ck.range_check("range_completion_rate", "completion_rate", 0, 1),
        ck.regex_check("user_id_format", "user_id", [r"^user_\d+$"]),
        ck.pair_check("loaded_after_watch", "created_at", "watch_date", ">="),
        ck.null_share_check("user_id_mostly_present", "user_id", at_least=0.95),
        ck.row_count_check("row_count_positive", low=1),
        ck.statistic_check("mean_minutes_between_1_and_600", "watch_duration_minutes", "mean", 1, 600),
        ck.recency_check("recent_watch_within_7_days", "watch_date", as_of_ts, 7 * 86400),
        ck.UniqueCheck("unique_event_version", ["event_id", "created_at"]),
    ]


def session_check_suite(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the raw session table's declared generic checks (schema shape,
    nulls, ranges, formats, recency, uniqueness) in one aggregation plus one
    grouped pass for the uniqueness check."""
    raw = raw_sessions(spark, data_dir)
    return ck.run_checks(raw, session_suite(as_of))


# ---------------------------------------------------- cross-table checks


def build_fact_reconcile(raw: DataFrame, fact: DataFrame) -> DataFrame:
    raw_counts = raw.groupBy("show_name").agg(F.count(F.lit(1)).alias("raw_rows"))
    fact_counts = fact.groupBy("show_name").agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = raw_counts.join(fact_counts, raw_counts["show_name"].eqNullSafe(fact_counts["show_name"]), "full")
    out = joined.select(
        F.coalesce(raw_counts["show_name"], fact_counts["show_name"]).alias("show_name"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"),
    ).withColumn("difference", F.col("raw_rows") - F.col("fact_rows"))
    return out.where(F.col("difference") != 0)


def fact_reconcile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-show row counts that differ between the raw table and the fact."""
    return build_fact_reconcile(raw_sessions(spark, data_dir), fact_from_raw(spark, data_dir, as_of))


def build_show_recency_check(raw: DataFrame, as_of=DEFAULT_AS_OF, max_age_days: int = 30) -> DataFrame:
    as_of_ts = ts_lit(as_of)
    wd = F.col("watch_date")
    latest = raw.where(F.col("show_name").isNotNull()).groupBy("show_name").agg(
        F.max(F.when(wd <= as_of_ts, wd)).alias("latest_watch")
    )
    limit = F.timestamp_add("DAY", F.lit(-int(max_age_days)), as_of_ts)
    return latest.where(F.col("latest_watch").isNull() | (F.col("latest_watch") < limit))


def show_recency_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, max_age_days: int = 30) -> DataFrame:
    """Shows whose latest past session is older than ``max_age_days``."""
    return build_show_recency_check(raw_sessions(spark, data_dir), as_of, max_age_days)


def build_daily_minutes_anomalies(
    fact: DataFrame, as_of=DEFAULT_AS_OF, test_days: int = 14, trend_days: int = 7, sigma: float = 3.0
) -> DataFrame:
    """Moving z-scores of daily watch minutes, on differences of logs.

    The per-day series has one row per calendar day with sessions, so the
    ordered window over it handles at most a few thousand rows whatever the
    size of the fact.
    """
    daily = fact.groupBy(F.to_date("watch_date").alias("watch_day")).agg(
        exact_sum("watch_duration_minutes").alias("total_minutes")
    )
    order = Window.orderBy("watch_day")
    s = F.col("total_minutes")
    v = F.when(s > 0, F.log(s)).otherwise(F.lit(0.0))
    series = daily.withColumn("_v", v).withColumn(
        "metric_value", F.col("_v") - F.coalesce(F.lag("_v").over(order), F.lit(0.0))
    )
    trend = order.rowsBetween(-trend_days, -1)
    scored = series.withColumn("_m", F.avg("metric_value").over(trend)).withColumn(
        "_sd", F.stddev_samp("metric_value").over(trend)
    )
    scored = scored.withColumn(
        "sigma",
        F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(None).cast("double")).otherwise(
            (F.col("metric_value") - F.col("_m")) / F.col("_sd")
        ),
    )
    end = F.to_date(day_start(as_of))
    window = (F.col("watch_day") >= F.date_sub(end, test_days)) & (F.col("watch_day") < end)
    return scored.where(window & (F.abs(F.col("sigma")) > sigma)).select(
        "watch_day", "total_minutes", "metric_value", "sigma"
    )


def daily_minutes_anomalies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days of the last two complete weeks whose watch minutes deviate more
    than three moving standard deviations."""
    return build_daily_minutes_anomalies(stg_sessions(spark, data_dir, as_of), as_of)


def build_show_zscore_outliers(fact: DataFrame, sigma: float = 3.0) -> DataFrame:
    totals = fact.groupBy("show_name").agg(exact_sum("watch_duration_minutes").alias("total_minutes"))
    # One row: mean and deviation of the show totals.
    stats = totals.agg(F.avg("total_minutes").alias("_m"), F.stddev_samp("total_minutes").alias("_sd"))
    scored = totals.crossJoin(F.broadcast(stats)).withColumn("z", (F.col("total_minutes") - F.col("_m")) / F.col("_sd"))
    return scored.where(F.abs(F.col("total_minutes") - F.col("_m")) > F.lit(sigma) * F.col("_sd")).select(
        "show_name", "total_minutes", "z"
    )


def show_zscore_outliers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, sigma: float = 3.0) -> DataFrame:
    """Shows whose total minutes lie more than ``sigma`` deviations from the mean."""
    return build_show_zscore_outliers(stg_sessions(spark, data_dir, as_of), sigma)


def build_show_casing_conflicts(raw: DataFrame) -> DataFrame:
    names = raw.where(F.col("show_name").isNotNull()).groupBy("show_name").agg(F.count(F.lit(1)).alias("_rows"))
    grouped = names.groupBy(F.lower("show_name").alias("show_key")).agg(
        F.array_sort(F.collect_list("show_name")).alias("variants"),
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.where(F.col("_spellings") > 1).drop("_spellings")


def show_casing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show names that occur in several spellings differing only in case."""
    return build_show_casing_conflicts(raw_sessions(spark, data_dir))


def build_missing_watch_days(raw: DataFrame, start_date="2024-01-01", end_date="2024-04-01") -> DataFrame:
    spark = raw.sparkSession
    spine = date_spine(spark, start_date, end_date).withColumnRenamed("date_day", "watch_day")
    seen = raw.where(F.col("watch_date").isNotNull()).select(F.to_date("watch_date").alias("watch_day")).distinct()
    return spine.join(seen, "watch_day", "left_anti")


def missing_watch_days(spark: SparkSession, data_dir: str, start_date="2024-01-01", end_date="2024-04-01") -> DataFrame:
    """Calendar days in [start_date, end_date) on which no session was watched."""
    return build_missing_watch_days(raw_sessions(spark, data_dir), start_date, end_date)


def build_stream_offset_gaps(events: DataFrame) -> DataFrame:
    """Gaps and repeats in broker offsets.

    An offset whose successor is absent starts a gap, and one whose
    predecessor is absent ends one; both are found with equi anti joins, so
    no task holds a whole broker partition.  Only these boundary offsets are
    ordered, to pair the i-th gap start with the next gap end.
    """
    copies = events.groupBy("msg_partition", "msg_offset").agg(F.count(F.lit(1)).alias("_copies"))
    present = copies.select("msg_partition", "msg_offset")
    after = present.select("msg_partition", (F.col("msg_offset") - 1).alias("msg_offset"))
    before = present.select("msg_partition", (F.col("msg_offset") + 1).alias("msg_offset"))
    starts = present.join(after, ["msg_partition", "msg_offset"], "left_anti")
    ends = present.join(before, ["msg_partition", "msg_offset"], "left_anti")
    order = Window.partitionBy("msg_partition").orderBy("msg_offset")
    starts = starts.withColumn("_i", F.row_number().over(order))
    ends = ends.withColumn("_i", F.row_number().over(order) - 1)
    gaps = starts.join(ends.withColumnRenamed("msg_offset", "next_offset"), ["msg_partition", "_i"]).select(
        "msg_partition",
        F.col("msg_offset").alias("after_offset"),
        "next_offset",
        (F.col("next_offset") - F.col("msg_offset") - 1).alias("missing"),
    )
    repeats = copies.where(F.col("_copies") > 1).select(
        "msg_partition",
        F.col("msg_offset").alias("after_offset"),
        F.col("msg_offset").alias("next_offset"),
        (F.lit(1) - F.col("_copies")).cast("long").alias("missing"),
    )
    return gaps.unionByName(repeats)


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker offsets that skip values within a partition, and offsets
    delivered more than once."""
    return build_stream_offset_gaps(read_table(spark, data_dir, "watch_events"))

