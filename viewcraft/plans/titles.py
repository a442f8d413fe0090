"""Catalogue titles: which one a spelling means, and how much each will be watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.functions.text import strip_space
from viewcraft.plans.models import stg_sessions
from viewcraft.session import as_text, stable, ts_lit, use_utc, work_dir
from viewcraft.sources.tables import read_table

#: A forecast looks back this many days; a day's weight halves every HALF_LIFE days.
HISTORY_DAYS = 84
HALF_LIFE = 28


def _compared(name: str) -> Column:
    return F.lower(F.regexp_replace(strip_space(name), r"(?U)\s+", " "))


def _pieces(size: Column, edits: int) -> Column:
    """First character and length of the ``edits + 1`` pieces of a text of ``size`` characters."""
    cut = lambda i: F.floor(size * i / (edits + 1)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.lit(edits)), lambda i: F.struct(i.alias("piece"), (cut(i) + 1).alias("at"), (cut(i + 1) - cut(i)).alias("length"))
    )


def close_titles(names: DataFrame, titles: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of ``name`` and ``title`` that differ by at most ``max_edits`` characters.

    Both tables hold distinct texts in these columns.  A title is cut into one more
    piece than there can be edits, so that one piece stands unchanged in the name,
    moved by at most the number of edits.  Names and titles are joined on such pieces.
    """
    part = lambda text, p: F.substr(text, p["at"], p["length"])
    size = F.length("title")
    keyed = titles.select("title", size.alias("size"), F.explode(_pieces(size, max_edits)).alias("p"))
    keyed = keyed.select("title", "size", "p.piece", part(F.col("title"), F.col("p")).alias("text"))

    length = F.length("name")
    sizes = F.sequence(F.greatest(length - max_edits, F.lit(1)), length + max_edits)
    parts = names.select("name", F.explode(sizes).alias("size"))
    parts = parts.select("name", "size", F.explode(_pieces(F.col("size"), max_edits)).alias("p"))
    moves = F.sequence(F.greatest(F.col("p.at") - max_edits, F.lit(1)), F.col("p.at") + max_edits)
    parts = parts.select("name", "size", "p.piece", "p.length", F.explode(moves).alias("at"))
    parts = parts.select("name", "size", "piece", F.substr("name", "at", "length").alias("text")).distinct()
    pairs = parts.join(keyed, ["size", "piece", "text"]).select("name", "title").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "title", max_edits)).where("edits >= 0")


def resolve_names(sessions: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """The catalogue title that each spelling in ``sessions`` stands for.

    A name spelled like a title means that title.  Others are compared without case
    and extra white space, and get the nearest title if only one is that near.
    """
    names = sessions.where("show_name is not null").groupBy("show_name").agg(F.count_distinct("event_id").alias("sessions"))
    names = stable(names.withColumn("name", _compared("show_name")), "show_names")
    titles = catalog.select(F.col("show_name").alias("catalogue_title"), _compared("show_name").alias("title"))
    pairs = close_titles(names.where("name <> ''").select("name").distinct(), titles.select("title").distinct(), max_edits)
    nearest = pairs.join(titles, "title").groupBy("name", "edits").agg(F.count("*").alias("candidates"), F.min("catalogue_title").alias("title"))
    nearest = nearest.groupBy("name").agg(F.min(F.struct("edits", "candidates", "title")).alias("near"))
    exact = catalog.select("show_name", F.lit(True).alias("exact"))
    near = F.when(F.col("exact"), F.struct(F.lit(0).alias("edits"), F.lit(1).cast("long").alias("candidates"), F.col("show_name").alias("title")))
    found = names.join(nearest, "name", "left").join(exact, "show_name", "left").withColumn("near", F.coalesce(near, "near"))
    return found.select(
        "show_name",
        "sessions",
        F.coalesce("near.candidates", F.lit(0)).alias("candidates"),
        "near.edits",
        F.when(F.col("near.candidates") == 1, F.col("near.title")).alias("catalogue_title"),
    )


def show_name_resolution(spark: SparkSession, data_dir: str, max_edits: int = 2, out_dir: str | None = None) -> DataFrame:
    """Write the mapping from spellings to catalogue titles as a table."""
    path = out_dir or work_dir(spark, "show_names")
    mapping = resolve_names(read_table(spark, data_dir, "watch_sessions"), read_table(spark, data_dir, "show_catalog"), max_edits)
    mapping.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_demand(sessions: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Expected sessions of each title on each of the seven days from ``as_of`` on.

    A title's weighted mean over the last days is spread over the week as all
    viewing is.  Only rows watched and loaded before ``as_of`` are used.
    """
    start = dt.date.fromisoformat(as_text(as_of)[:10])
    history = [start - dt.timedelta(days=k) for k in range(1, HISTORY_DAYS + 1)]
    title = F.lower(strip_space("show_name")).alias("title")
    known = sessions.where((F.col("watch_date") < ts_lit(as_of)) & (F.col("created_at") < ts_lit(as_of)))
    known = known.where(F.col("watch_date") >= F.lit(history[-1])).groupBy(title, F.to_date("watch_date").alias("day"))
    daily = stable(known.agg(F.count_distinct("event_id").alias("sessions")), "daily_demand")

    # At most one row for each day of the history.
    totals = {r.day: r.total for r in daily.groupBy("day").agg(F.sum("sessions").alias("total")).collect()}
    days = [d for d in history if d >= min(totals, default=start)]
    mean = sum(totals.values()) / max(len(days), 1)
    # A week's worth of average days steadies the weekday factors of short histories.
    weekday = [[totals.get(d, 0) for d in days if d.weekday() == k] for k in range(7)]
    factor = [(sum(w) + mean) / (mean * (len(w) + 1)) if mean else 1.0 for w in weekday]
    weight = {d: 0.5 ** ((start - d).days / HALF_LIFE) for d in days}
    whole = sum(w * factor[d.weekday()] for d, w in weight.items()) or 1.0

    age = F.date_diff(F.lit(start), "day")
    rates = daily.groupBy("title").agg((F.sum(F.col("sessions") * F.pow(F.lit(0.5), age / HALF_LIFE)) / whole).alias("rate"))
    week = [start + dt.timedelta(days=k) for k in range(7)]
    ahead = F.explode(F.array(*(F.struct(F.lit(d).alias("day"), F.lit(factor[d.weekday()]).alias("factor")) for d in week)))
    rows = catalog.select("show_name", title).join(rates, "title", "left").select("show_name", "rate", ahead.alias("f"))
    expected = F.coalesce(F.col("rate") * F.col("f.factor"), F.lit(0.0))
    return rows.select("show_name", F.col("f.day").alias("forecast_date"), expected.alias("expected_sessions"))


def show_demand_forecast(spark: SparkSession, data_dir: str, as_of="2024-03-25 00:00:00") -> DataFrame:
    """Sessions to expect for each catalogue title in the week from ``as_of``, a midnight, on."""
    use_utc(spark)
    return forecast_demand(stg_sessions(spark, data_dir), read_table(spark, data_dir, "show_catalog"), as_of)
