"""Session ETL: landed CSV rows to session features, a partitioned Parquet
dataset and a small star (watch facts, user and show dimensions).

Per-user statistics are computed with a grouped aggregation joined back to
the sessions (not a window), so a user with a very large share of sessions
is pre-aggregated before the shuffle and a null user simply finds no
statistics.  In the chunked run every statistic is also keyed by the chunk
(``source_file``), which keeps chunks independent: they can be computed in
one parallel job and give the same result as processing them one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.functions import calendar as cal
from viewcraft.functions.keys import show_id
from viewcraft.functions.numeric import exact_avg, exact_sum
from viewcraft.functions.text import normalize_show_name
from viewcraft.session import use_utc, work_dir
from viewcraft.settings import BINGE_MINUTES
from viewcraft.sources.landing import landing_stream, type_landing_rows
from viewcraft.sources.tables import read_table

TYPED_FIELDS = ["user_id", "show_name", "watch_duration_minutes", "watch_date", "platform"]

FEATURE_COLUMNS = [
    "user_id", "show_name", "watch_duration_minutes", "watch_date", "platform", "watch_hour", "watch_day",
    "watch_month", "is_binge_session", "total_watch_time", "avg_watch_time", "total_sessions", "binge_sessions",
    "completion_rate", "is_binge_watcher", "engagement_score", "is_weekend", "is_primetime",
]


def clean_sessions(typed: DataFrame, chunk: Sequence[str] = ()) -> DataFrame:
    """Drop repeats equal in the five typed fields (within a chunk), then fill
    null minutes with 0 and null shows with 'Unknown' and clean show names.
    Repeats are dropped first, so rows that differ only in case survive."""
    deduped = typed.dropDuplicates([*chunk, *TYPED_FIELDS])
    return deduped.select(
        *chunk,
        "user_id",
        normalize_show_name(F.coalesce(F.col("show_name"), F.lit("Unknown"))).alias("show_name"),
        F.coalesce(F.col("watch_duration_minutes"), F.lit(0.0)).alias("watch_duration_minutes"),
        "watch_date",
        "platform",
    )


def session_features(
    clean: DataFrame, chunk: Sequence[str] = (), binge_minutes: float = BINGE_MINUTES
) -> DataFrame:
    """Time parts, binge flag, per-user statistics, completion, engagement
    and the weekend and prime-time flags.  Statistics and the largest user
    total are taken within ``chunk`` (or over the whole input)."""
    chunk = list(chunk)
    minutes = F.col("watch_duration_minutes")
    wd = F.col("watch_date")
    base = clean.select(
        "*",
        F.hour(wd).alias("watch_hour"),
        cal.day_name_full(wd).alias("watch_day"),
        cal.month_name_full(wd).alias("watch_month"),
        (minutes >= binge_minutes).alias("is_binge_session"),
    )
    stats = (
        base.where(F.col("user_id").isNotNull())
        .groupBy(*chunk, "user_id")
        .agg(
            exact_sum(minutes).alias("total_watch_time"),
            exact_avg(minutes).alias("avg_watch_time"),
            F.count(F.lit(1)).alias("total_sessions"),
            F.count_if("is_binge_session").alias("binge_sessions"),
        )
    )
    # One row per chunk (or a single row): the largest user total.
    top = stats.groupBy(*chunk).agg(F.max("total_watch_time").alias("_max_total"))
    enriched = base.join(stats, [*chunk, "user_id"], "left")
    enriched = enriched.join(top, chunk, "left") if chunk else enriched.crossJoin(F.broadcast(top))
    share = F.try_divide(F.col("binge_sessions"), F.col("total_sessions"))
    completion = minutes / F.lit(60.0)
    engagement = (
        F.lit(0.4) * F.try_divide(F.col("total_watch_time"), F.col("_max_total"))
        + F.lit(0.3) * share
        + F.lit(0.3) * completion
    )
    hour = F.col("watch_hour")
    dow = F.dayofweek(wd)
    return enriched.select(
        *chunk,
        *FEATURE_COLUMNS[:9],
        "total_watch_time",
        "avg_watch_time",
        "total_sessions",
        "binge_sessions",
        completion.alias("completion_rate"),
        F.coalesce(share > 0.5, F.lit(False)).alias("is_binge_watcher"),
        engagement.alias("engagement_score"),
        F.coalesce(dow.isin(1, 7), F.lit(False)).alias("is_weekend"),
        F.coalesce(hour.between(19, 23), F.lit(False)).alias("is_primetime"),
    )


def quarantined(typed: DataFrame) -> DataFrame:
    """Rows that broke a typing rule, with the rule and their original text."""
    return typed.where(F.col("rule").isNotNull())


# ------------------------------------------------------------- star tables

STAR_SCHEMAS = {
    "watch_facts": (
        "watch_id STRING, user_id STRING, show_id STRING, show_name STRING, watch_date TIMESTAMP_NTZ, "
        "watch_duration_minutes DOUBLE, completion_rate DOUBLE, is_binge_session BOOLEAN, "
        "engagement_score DOUBLE, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "user_dim": (
        "user_id STRING, total_watch_time DOUBLE, avg_watch_time DOUBLE, total_sessions BIGINT, "
        "binge_sessions BIGINT, is_binge_watcher BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "show_dim": (
        "show_id STRING, show_name STRING, total_watch_time DOUBLE, total_views BIGINT, "
        "avg_completion_rate DOUBLE, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
}


def create_star_tables(spark: SparkSession, star_dir: str) -> None:
    """Create the three star tables as empty Parquet tables if absent."""
    for name, ddl in STAR_SCHEMAS.items():
        path = f"{star_dir}/{name}"
        try:
            spark.read.schema(ddl).parquet(path).limit(0).collect()
            exists = True
        except AnalysisException:
            exists = False
        if not exists:
            spark.createDataFrame([], ddl).write.mode("overwrite").parquet(path)


def _stamped(df: DataFrame) -> DataFrame:
    now = F.current_timestamp().cast("timestamp_ntz")
    return df.withColumn("created_at", now).withColumn("updated_at", now)


def star_rows(features: DataFrame) -> dict[str, DataFrame]:
    """The rows appended to the star tables: one fact per session with a
    deterministic id, and per-user and per-show dimension rows computed from
    the sessions."""
    facts = features.select(
        F.md5(
            F.concat_ws(
                "|",
                F.coalesce("user_id", F.lit("")),
                "show_name",
                F.coalesce(F.col("watch_date").cast("string"), F.lit("")),
                F.col("watch_duration_minutes").cast("string"),
                F.coalesce("platform", F.lit("")),
            )
        ).alias("watch_id"),
        "user_id",
        show_id("show_name").alias("show_id"),
        "show_name",
        "watch_date",
        "watch_duration_minutes",
        "completion_rate",
        "is_binge_session",
        "engagement_score",
    )
    minutes = F.col("watch_duration_minutes")
    users = features.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        exact_sum(minutes).alias("total_watch_time"),
        exact_avg(minutes).alias("avg_watch_time"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if("is_binge_session").alias("binge_sessions"),
    ).withColumn("is_binge_watcher", F.col("binge_sessions") / F.col("total_sessions") > 0.5)
    shows = features.groupBy("show_name").agg(
        exact_sum(minutes).alias("total_watch_time"),
        F.count(F.lit(1)).alias("total_views"),
        exact_avg("completion_rate").alias("avg_completion_rate"),
    ).select(show_id("show_name").alias("show_id"), "*")
    return {"watch_facts": _stamped(facts), "user_dim": _stamped(users), "show_dim": _stamped(shows)}


# --------------------------------------------------------------------- jobs


def run_batch_etl(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Type and validate ``rows``, quarantine rule breakers, derive features
    over the whole input, write the processed dataset partitioned by month
    and weekday name, and append the star tables.  Returns the processed
    rows as stored."""
    use_utc(spark)
    typed = type_landing_rows(rows)
    quarantined(typed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = typed.where(F.col("rule").isNull()).select(*TYPED_FIELDS)
    features = session_features(clean_sessions(valid))
    processed = f"{out_dir}/processed"
    # ``rebalance`` clusters rows by the partition values but lets adaptive
    # execution split a value holding a large share of the rows over several
    # writers (and merge small ones), so no single task writes a hot month.
    features.hint("rebalance", "watch_month", "watch_day").write.mode("overwrite").partitionBy(
        "watch_month", "watch_day"
    ).parquet(processed)
    stored = spark.read.parquet(processed).select(*FEATURE_COLUMNS)
    star_dir = f"{out_dir}/star"
    create_star_tables(spark, star_dir)
    for name, df in star_rows(stored).items():
        df.select(*[c.split()[0] for c in STAR_SCHEMAS[name].split(", ")]).write.mode("append").parquet(
            f"{star_dir}/{name}"
        )
    return stored


def etl_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ETL over the landed CSV rows."""
    rows = read_table(spark, data_dir, "session_csv_rows")
    return run_batch_etl(spark, rows, out_dir or work_dir(spark, "etl_batch"))


def run_incremental_etl(
    spark: SparkSession, rows: DataFrame, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Process the landed files not yet committed, each file as an
    independent chunk, and append them to the partitioned output.

    A run picks the pending files in ``source_file`` order (at most
    ``max_files``), writes their chunk outputs into per-file partitions with
    dynamic partition overwrite (a rerun replaces a file's partition instead
    of adding it twice), then records the files in the commit log.  Files
    in the log are never processed again, so a run stopped part-way resumes
    where it stopped.  Returns the union of all committed chunk outputs.
    """
    use_utc(spark)
    log_path = f"{out_dir}/_committed"
    try:
        committed = spark.read.parquet(log_path)
    except AnalysisException:
        committed = None
    files = rows.select("source_file").distinct()
    pending = files if committed is None else files.join(committed, "source_file", "left_anti")
    pending = pending.orderBy("source_file")
    if max_files is not None:
        pending = pending.limit(int(max_files))
    # One row per pending file: adaptive execution broadcasts it when its
    # measured size is small and shuffles otherwise.
    batch = rows.join(pending, "source_file", "left_semi")
    typed = type_landing_rows(batch)
    chunk = ["source_file"]
    (
        quarantined(typed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(f"{out_dir}/quarantine")
    )
    valid = typed.where(F.col("rule").isNull()).select(*chunk, *TYPED_FIELDS)
    features = session_features(clean_sessions(valid, chunk), chunk)
    processed = f"{out_dir}/processed"
    (
        features.hint("rebalance", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(processed)
    )
    pending.write.mode("append").parquet(log_path)
    return spark.read.schema(features.schema).parquet(processed).select("source_file", *FEATURE_COLUMNS)


def etl_incremental_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Chunked ETL over the landed CSV rows, one chunk per source file."""
    rows = read_table(spark, data_dir, "session_csv_rows")
    return run_incremental_etl(spark, rows, out_dir or work_dir(spark, "etl_incremental"), max_files)


RAW_TABLE_DDL = (
    "user_id STRING, show_name STRING, watch_duration_minutes DOUBLE, watch_date TIMESTAMP_NTZ, "
    "engagement_score DOUBLE, completion_rate DOUBLE, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)


def load_raw_sessions(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Append ``batch`` to the raw session table at ``table_dir``: missing
    score columns become null, NaN minutes become null and ``updated_at`` is
    the load time.  Returns the load report (rows loaded, rows with a null
    score, distinct users) of this load."""
    use_utc(spark)
    cols = [c.split()[0] for c in RAW_TABLE_DDL.split(", ")]
    shaped = batch
    for name, kind in (c.split() for c in RAW_TABLE_DDL.split(", ")):
        if name not in shaped.columns:
            shaped = shaped.withColumn(name, F.lit(None).cast(kind.lower()))
    shaped = shaped.withColumn(
        "watch_duration_minutes",
        F.when(F.isnan("watch_duration_minutes"), F.lit(None).cast("double")).otherwise(F.col("watch_duration_minutes")),
    ).withColumn("updated_at", F.current_timestamp().cast("timestamp_ntz"))
    tag = uuid.uuid4().hex
    shaped.select(*cols).withColumn("_load", F.lit(tag)).write.mode("append").partitionBy("_load").parquet(table_dir)
    loaded = spark.read.parquet(table_dir).where(F.col("_load") == tag)
    return loaded.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("engagement_score").isNull() | F.col("completion_rate").isNull()).alias(
            "rows_with_null_scores"
        ),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def raw_sessions_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the session rows into an (initially empty) raw session table and
    report the rows loaded."""
    batch = read_table(spark, data_dir, "watch_sessions")
    return load_raw_sessions(spark, batch, table_dir or work_dir(spark, "raw_sessions"))


# Display names used by the flat export, by session column.
EXPORT_NAMES = {
    "user_id": "User ID",
    "show_name": "Show Name",
    "watch_duration_minutes": "Watch Duration (min)",
    "watch_date": "Watch Date",
}


def export_transform(sessions: DataFrame, binge_minutes: float = 180.0) -> DataFrame:
    """The flat export: rows with all four session fields, renamed to their
    display names, with completion capped at 1 and binge above
    ``binge_minutes``."""
    kept = sessions.dropna(subset=list(EXPORT_NAMES))
    minutes = F.col("watch_duration_minutes")
    return kept.select(
        *[F.col(c).alias(name) for c, name in EXPORT_NAMES.items()],
        F.least(minutes / F.lit(60.0), F.lit(1.0)).alias("Completion Rate"),
        (minutes > binge_minutes).alias("Binge Session"),
    )


def watch_data_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the complete, readable landing rows for export.

    Rows without user, show, minutes or date are dropped; of the others, those
    whose minutes or date can't be read go to ``quarantine`` with the ``reason`` and
    their text.  Texts stay as landed, and neither ranges nor repeats are checked.
    An earlier export in ``out_dir`` is replaced.
    """
    use_utc(spark)
    target = out_dir or work_dir(spark, "export")
    typed = type_landing_rows(read_table(spark, data_dir, "session_csv_rows"))
    whole = typed.dropna(subset=["user_id", "show_name", "_minutes_text", "_date_text"]).drop("rule")
    minutes = F.col("watch_duration_minutes")
    reason = F.when(minutes.isNull(), "minutes_not_numeric").when(F.col("watch_date").isNull(), "date_unparsable")
    whole = whole.withColumn("reason", reason)
    whole.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{target}/quarantine")
    rows = whole.where("reason IS NULL").select(
        "line_no", "source_file", "user_id", "show_name", "watch_duration_minutes", "watch_date", "platform",
        F.least(minutes / 60.0, F.lit(1.0)).alias("completion_rate"),
        (minutes > 180).alias("is_binge_session"),
    )
    rows.write.mode("overwrite").parquet(f"{target}/sessions")
    return spark.read.parquet(f"{target}/sessions")


class ValidationError(ValueError):
    """Raised when session rows break a validation rule."""


def validate_rules(rows: DataFrame, mode: str = "raise") -> DataFrame:
    """Check typed landing rows: the four session columns exist, ids are at
    least one character, minutes are numbers in [0, 1440] and dates parse.
    Nulls pass.  All rules are counted in one aggregation.  With
    ``mode='raise'`` the first broken rule raises :class:`ValidationError`;
    with ``mode='quarantine'`` the valid rows are returned."""
    missing = [c for c in EXPORT_NAMES if c not in rows.columns]
    if missing:
        raise ValidationError(f"missing columns: {missing}")
    typed = type_landing_rows(rows) if "rule" not in rows.columns else rows
    checks = typed.agg(
        F.count_if(F.length("user_id") < 1).alias("user_id_empty"),
        F.count_if(F.length("show_name") < 1).alias("show_name_empty"),
        F.count_if(F.col("rule") == "minutes_not_numeric").alias("minutes_not_numeric"),
        F.count_if(F.col("rule") == "minutes_out_of_range").alias("minutes_out_of_range"),
        F.count_if(F.col("rule") == "date_unparsable").alias("date_unparsable"),
    ).first()
    if mode == "raise":
        for rule, count in checks.asDict().items():
            if count:
                raise ValidationError(f"{count} rows break rule {rule}")
        return typed.drop("rule", "_minutes_text", "_date_text")
    ok = F.col("rule").isNull() & F.coalesce(F.length("user_id") >= 1, F.lit(True))
    ok = ok & F.coalesce(F.length("show_name") >= 1, F.lit(True))
    return typed.where(ok).drop("rule", "_minutes_text", "_date_text")


def start_landing_stream(
    spark: SparkSession, landing_path: str, out_dir: str, files_per_batch: int = 1, trigger: dict | None = None
):
    """Process landed CSV files as they arrive, one chunk per file.

    Each micro-batch (``files_per_batch`` files) is typed, quarantined and
    enriched with per-file statistics, then written into per-file partitions
    with dynamic overwrite, so a replayed batch replaces its own files.  The
    stream's checkpoint records which files were processed."""
    use_utc(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = type_landing_rows(batch)
        chunk = ["source_file"]
        (
            quarantined(typed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file").parquet(f"{out_dir}/quarantine")
        )
        valid = typed.where(F.col("rule").isNull()).select(*chunk, *TYPED_FIELDS)
        features = session_features(clean_sessions(valid, chunk), chunk)
        (
            features.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file").parquet(f"{out_dir}/processed")
        )

    return (
        landing_stream(spark, landing_path, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
