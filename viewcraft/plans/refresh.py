"""Bringing the stored model up to date after a load.

The stored session fact has one partition for each watch date.  New sessions
change the running values of their users from the first new session on, so
only those users are windowed again, and only the dates from there on that
hold sessions of theirs are rewritten.  Dimensions and marts are computed
from the updated fact: their ranks, tiers and trailing periods can change for
everyone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.plans.models import (
    FACT_COLUMNS, build_fact_sessions, build_stg_sessions, raw_sessions, write_by_date, write_entities,
)
from viewcraft.session import as_text, stable, ts_lit, work_dir
from viewcraft.settings import DEFAULT_AS_OF

DEFAULT_LOADED_SINCE = "2024-03-25 00:00:00"


def _with_day(fact: DataFrame) -> DataFrame:
    return fact.withColumn("watch_day", F.to_date("watch_date"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def refresh_models(raw: DataFrame, model_dir: str, loaded_since=DEFAULT_LOADED_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Update the model in ``model_dir`` with the rows loaded since ``loaded_since``.

    ``raw`` is the whole session table.  Where there is no model yet, the fact is
    first built from the earlier rows.  If the last refresh ended before
    ``loaded_since``, rows loaded in between are taken as new too.  Everything
    written depends on ``raw`` alone, so a run that was stopped can be repeated.

    Returns one row (``model``, ``part``, ``row_count``, ``touched``) for each
    rewritten watch date and for each dimension and mart: its rows afterwards and,
    of the new sessions, those of the date or the distinct users or shows.
    """
    spark, fact_path, loads_path = raw.sparkSession, f"{model_dir}/fact_sessions", f"{model_dir}/loads"
    loads = _read_or_none(spark, loads_path)
    if loads is None:
        earlier = build_stg_sessions(raw.where(F.col("created_at") < ts_lit(loaded_since)), as_of)
        write_by_date(build_fact_sessions(earlier), fact_path, "day")
        since = as_text(loaded_since)
    else:
        since = min(as_text(loaded_since), as_text(loads.agg(F.max("loaded_until")).first()[0] or loaded_since))

    sessions = build_stg_sessions(raw, as_of)
    new = sessions.where(F.col("created_at") >= ts_lit(since))
    new = stable(new.select("user_id", "show_name", F.to_date("watch_date").alias("watch_day")), "new_sessions")
    touched = stable(new.groupBy("user_id").agg(F.min("watch_day").alias("first_day")), "touched_users")
    again = _with_day(build_fact_sessions(sessions.join(touched, "user_id", "left_semi"), task_rows=None))
    again = stable(again.join(touched, "user_id").where("watch_day >= first_day").drop("first_day"), "changed_sessions")

    # Other rows of the changed dates stay as they are stored.
    days = again.select("watch_day").distinct()
    stored = _stored_fact(spark, fact_path, again)
    if stored is not None:
        known = touched.withColumnRenamed("user_id", "touched_id")
        changed = (F.col("user_id") == F.col("touched_id")) & (F.col("watch_day") >= F.col("first_day"))
        rest = stored.join(F.broadcast(days), "watch_day", "left_semi").join(known, changed, "left_anti")
        # Dates are replaced only once all rows are written, so the stored ones can be read meanwhile.
        again = again.unionByName(rest)
    write_by_date(again, fact_path, "day", keep_others=True)

    fact = _stored_fact(spark, fact_path, again)
    fact = spark.createDataFrame([], again.schema) if fact is None else fact
    counts = fact.join(F.broadcast(days), "watch_day", "left_semi").groupBy("watch_day").agg(F.count("*").alias("row_count"))
    counts = stable(counts, "changed_day_counts")
    entities = write_entities(fact.select(*FACT_COLUMNS), model_dir, as_of)
    until = raw.agg(F.max("created_at").alias("loaded_until"), ts_lit(as_of).alias("as_of"))
    until.write.mode("append").parquet(loads_path)

    added = new.groupBy("watch_day").agg(F.count("*").alias("touched"))
    report = counts.join(added, "watch_day", "left").select(
        F.lit("fact_sessions").alias("model"), F.col("watch_day").cast("string").alias("part"), "row_count",
        F.coalesce("touched", F.lit(0)).alias("touched"),
    )
    for name, table in entities.items():
        key = table.columns[0]  # user_id or show_name
        rows = table.agg(F.count("*").alias("row_count"))
        distinct = new.select(key).distinct().agg(F.count("*").alias("touched"))
        # Both sides are single rows.
        part = rows.crossJoin(distinct).select(F.lit(name).alias("model"), F.lit("all").alias("part"), "row_count", "touched")
        report = report.unionByName(part)
    return report


def _stored_fact(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """The stored fact with its ``watch_day``; None if it holds no rows yet."""
    if _read_or_none(spark, path) is None:
        return None
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def model_build_incremental(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, loaded_since=DEFAULT_LOADED_SINCE, model_dir: str | None = None
) -> DataFrame:
    """Refresh the stored model with the latest load of the raw session table.

    ``model_dir`` defaults to a fresh folder, for which the model of the earlier
    rows is built first.
    """
    return refresh_models(raw_sessions(spark, data_dir), model_dir or work_dir(spark, "models"), loaded_since, as_of)
