"""Data-quality scoring of session tables.

All scores of a table come from one aggregation (one scan plus the shuffle
that exact distinct counts need), which ``dq_report`` unpivots into
``(aspect, field, score)`` rows and ``dq_trend`` evaluates per load date.
Scores are percentages of all rows; a null fails accuracy and timeliness and
stays in the denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.functions.calendar import hour_start
from viewcraft.functions.text import nan_to_null
from viewcraft.operators.joins import bounded_broadcast
from viewcraft.plans.models import raw_sessions
from viewcraft.session import ts_lit, work_dir
from viewcraft.settings import DEFAULT_AS_OF, MAX_MINUTES
from viewcraft.sources.tables import read_table

SESSION_COLUMNS = [
    "event_id", "user_id", "show_name", "watch_duration_minutes", "watch_date", "engagement_score",
    "completion_rate", "created_at",
]

# Weights of the aspects in the overall score.
ASPECT_WEIGHTS = {
    "completeness": 0.25,
    "accuracy": 0.30,
    "consistency": 0.20,
    "uniqueness": 0.15,
    "timeliness": 0.10,
}



def _present(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        col = nan_to_null(col)
    return col.isNotNull()


def _pct(count: Column, total: Column) -> Column:
    return F.lit(100.0) * count / total


def quality_counts(df: DataFrame, as_of: Column, group: list[str] | None = None) -> DataFrame:
    """Per group (or for the whole table), the row count and the count behind
    every score, in one aggregation.  ``as_of`` may refer to group columns."""
    wd = F.col("watch_date")
    minutes = F.col("watch_duration_minutes")
    user = F.col("user_id")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_present(df, c)).alias(f"completeness__{c}") for c in df.columns if c in SESSION_COLUMNS]
    aggs += [
        F.count_if(user.isNotNull() & (user != "")).alias("accuracy__user_id"),
        F.count_if((minutes > 0) & (minutes <= MAX_MINUTES) & ~F.isnan(minutes)).alias(
            "accuracy__watch_duration_minutes"
        ),
        F.count_if(
            (wd >= F.timestamp_add("YEAR", F.lit(-1), as_of)) & (wd <= F.timestamp_add("YEAR", F.lit(1), as_of))
        ).alias("accuracy__watch_date"),
        F.count_if(user.isNotNull()).alias("consistency__user_id"),
        # A double column holds numbers (or null) only.
        F.count(F.lit(1)).alias("consistency__watch_duration_minutes"),
        F.count_distinct(F.struct(*[F.col(c) for c in df.columns if c in SESSION_COLUMNS])).alias(
            "uniqueness__rows"
        ),
        F.count_distinct(user).alias("uniqueness__user_id"),
        F.count_if(wd >= F.timestamp_add("HOUR", F.lit(-24), as_of)).alias("timeliness__within_24h"),
        F.count_if(wd >= F.timestamp_add("DAY", F.lit(-30), as_of)).alias("timeliness__within_30d"),
    ]
    return (df.groupBy(*group) if group else df).agg(*aggs)


def _score_columns(counts: DataFrame) -> list[tuple[str, str]]:
    return [tuple(c.split("__", 1)) for c in counts.columns if "__" in c]


def quality_scores(counts: DataFrame) -> DataFrame:
    """Turn the counts of :func:`quality_counts` into percentages plus the
    mean of each aspect and the weighted overall score (wide form)."""
    pairs = _score_columns(counts)
    keys = [c for c in counts.columns if "__" not in c and c != "_rows"]
    total = F.col("_rows")
    scored = counts.select(
        *keys, *[_pct(F.col(f"{a}__{f}"), total).alias(f"{a}__{f}") for a, f in pairs]
    )
    means = {}
    for aspect in ASPECT_WEIGHTS:
        cols = [F.col(f"{a}__{f}") for a, f in pairs if a == aspect]
        means[aspect] = sum(cols[1:], cols[0]) / F.lit(float(len(cols)))
    overall = sum((F.lit(w) * means[a] for a, w in ASPECT_WEIGHTS.items()), F.lit(0.0))
    return scored.select(
        "*", *[means[a].alias(f"mean__{a}") for a in ASPECT_WEIGHTS], overall.alias("overall__all")
    )


def build_dq_report(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Long report ``(aspect, field, score)`` with an ``('overall', 'all')`` row."""
    wide = quality_scores(quality_counts(df, ts_lit(as_of)))
    pairs = [tuple(c.split("__", 1)) for c in wide.columns if "__" in c and not c.startswith("mean__")]
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("aspect"), F.lit(f).alias("field"), F.col(f"{a}__{f}").alias("score"))
                    for a, f in pairs
                ]
            )
        ).alias("_r")
    ).select("_r.aspect", "_r.field", F.col("_r.score").cast("double").alias("score"))


def dq_report(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, history_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Score the raw session table's quality; append the report, stamped with
    ``as_of`` and a run id, to the quality history table, and export the
    analysed rows as CSV with a header.  Returns this run's report as read
    back from the history."""
    raw = raw_sessions(spark, data_dir)
    history = history_dir or work_dir(spark, "quality_history")
    export = export_dir or work_dir(spark, "quality_export")
    run_id = F.lit(_run_id())
    report = build_dq_report(raw, as_of).select(
        "*", ts_lit(as_of).alias("as_of"), run_id.alias("run_id")
    )
    report.write.mode("append").parquet(history)
    raw.write.mode("overwrite").option("header", True).csv(export)
    stored = spark.read.parquet(history)
    return stored.where(stored["run_id"] == run_id).select("aspect", "field", "score")


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex


THRESHOLDS = {
    # aspect: (issue below, 'High' below, recommendation)
    "completeness": (95.0, 80.0, "Fill or reject rows with missing values at the source"),
    "accuracy": (90.0, 70.0, "Validate value ranges before loading"),
    "consistency": (95.0, None, "Enforce one type and format per field"),
}


def build_dq_threshold_issues(report: DataFrame) -> DataFrame:
    aspect, score = F.col("aspect"), F.col("score")
    flagged = None
    severity = None
    recommendation = None
    for name, (limit, high, advice) in THRESHOLDS.items():
        cond = (aspect == name) & (score < limit)
        flagged = cond if flagged is None else flagged | cond
        sev = F.lit("Medium") if high is None else F.when(score < high, "High").otherwise("Medium")
        severity = F.when(aspect == name, sev) if severity is None else severity.when(aspect == name, sev)
        recommendation = (
            F.when(aspect == name, advice) if recommendation is None else recommendation.when(aspect == name, advice)
        )
    return report.where(flagged).select(
        aspect.alias("type"),
        "field",
        "score",
        severity.alias("severity"),
        F.format_string("%s of %s is %.2f%%", aspect, F.col("field"), score).alias("description"),
        recommendation.alias("recommendation"),
    )


def dq_threshold_issues(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quality scores below their thresholds, as issues with a severity."""
    return build_dq_threshold_issues(build_dq_report(raw_sessions(spark, data_dir), as_of))


def build_dq_row_issues(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    c = F.col("completion_rate")
    counts = df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(x) for x in df.columns]))).alias("duplicates"),
        F.count_if((c < 0) | (c > 1)).alias("bad_completion"),
        F.count_if(F.col("watch_date") > ts_lit(as_of)).alias("future_dates"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("duplicates").alias("issue_type"),
                    F.col("duplicates").alias("affected_rows"),
                    F.when(F.col("duplicates") > 10, "High").otherwise("Medium").alias("severity"),
                ),
                F.struct(
                    F.lit("bad_completion").alias("issue_type"),
                    F.col("bad_completion").alias("affected_rows"),
                    F.lit("High").alias("severity"),
                ),
                F.struct(
                    F.lit("future_dates").alias("issue_type"),
                    F.col("future_dates").alias("affected_rows"),
                    F.lit("Medium").alias("severity"),
                ),
            )
        ).alias("_i")
    ).select("_i.*")
    return rows.where(F.col("affected_rows") > 0)


def dq_row_issues(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Duplicate rows, completion outside 0-1 and future dates, with counts."""
    return build_dq_row_issues(raw_sessions(spark, data_dir), as_of)


def build_dq_burst_users(df: DataFrame, threshold: int = 10) -> DataFrame:
    rows = df.where(F.col("user_id").isNotNull() & F.col("watch_date").isNotNull())
    per_hour = rows.groupBy("user_id", hour_start("watch_date").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return per_hour.where(F.col("sessions") > threshold).withColumn("severity", F.lit("Medium"))


def dq_burst_users(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """User-hours with more sessions than ``threshold``."""
    return build_dq_burst_users(raw_sessions(spark, data_dir), threshold)


def build_dq_unknown_shows(df: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.select("show_name").distinct()
    unknown = df.join(bounded_broadcast(known), "show_name", "left_anti")
    return unknown.groupBy("show_name").agg(F.count(F.lit(1)).alias("affected_rows")).withColumn(
        "severity", F.lit("Low")
    )


def dq_unknown_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose show is null or not spelled exactly as in the show catalogue."""
    return build_dq_unknown_shows(raw_sessions(spark, data_dir), read_table(spark, data_dir, "show_catalog"))


def build_dq_trend(df: DataFrame, runs: int = 10) -> DataFrame:
    """Quality of the rows loaded on each of the latest ``runs`` load dates,
    each judged as of the midnight after its load date."""
    loaded = df.withColumn("run_date", F.to_date("created_at"))
    # At most ``runs`` dates.
    latest = loaded.select("run_date").distinct().orderBy(F.col("run_date").desc()).limit(runs)
    recent = loaded.join(F.broadcast(latest), "run_date", "left_semi")
    as_of = F.to_timestamp_ntz(F.date_add(F.col("run_date"), 1).cast("string"))
    wide = quality_scores(quality_counts(recent, as_of, ["run_date"]))
    return wide.select(
        "run_date",
        F.col("overall__all").alias("overall"),
        F.col("mean__completeness").alias("completeness"),
        F.col("mean__accuracy").alias("accuracy"),
        F.col("mean__consistency").alias("consistency"),
    )


def dq_trend(spark: SparkSession, data_dir: str, runs: int = 10, history_dir: str | None = None) -> DataFrame:
    """Quality trend over the latest load dates; the runs are appended to an
    append-only history table and read back."""
    history = history_dir or work_dir(spark, "quality_trend")
    run_id = F.lit(_run_id())
    build_dq_trend(raw_sessions(spark, data_dir), runs).withColumn("run_id", run_id).write.mode(
        "append"
    ).parquet(history)
    stored = spark.read.parquet(history)
    return stored.where(stored["run_id"] == run_id).drop("run_id")


def build_dq_snapshot(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    cols = [c for c in df.columns if c in SESSION_COLUMNS]
    rows = F.count(F.lit(1))
    completeness = [F.lit(100.0) * F.count_if(_present(df, c)) / rows for c in cols]
    elapsed = F.timestamp_diff("MICROSECOND", F.max("watch_date"), ts_lit(as_of))
    return df.agg(
        (sum(completeness[1:], completeness[0]) / F.lit(float(len(cols)))).alias("avg_completeness"),
        (
            F.lit(100.0)
            * F.count_if((F.col("watch_duration_minutes") > 0) & ~F.isnan("watch_duration_minutes"))
            / rows
        ).alias("positive_minutes_pct"),
        F.count_distinct("user_id").alias("unique_users"),
        # Whole days, rounded down as elapsed-time day counts are.
        F.floor(elapsed / F.lit(86_400_000_000)).cast("int").alias("days_since_latest"),
    )


def dq_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-line snapshot: mean completeness, share of positive minutes,
    distinct users and staleness in days."""
    return build_dq_snapshot(raw_sessions(spark, data_dir), as_of)
