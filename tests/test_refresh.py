"""A refreshed model equals one built anew."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from viewcraft.plans import models, refresh
from viewcraft.plans.refresh import refresh_models
from viewcraft.session import stable, work_dir

TABLES = ["fact_sessions", "dim_users", "dim_shows", "mart_user_analytics", "mart_content_analytics"]


def rows(spark, folder, name, columns):
    return Counter(map(str, spark.read.parquet(f"{folder}/{name}").select(columns).collect()))


@pytest.mark.parametrize("since", ["2024-03-25 00:00:00", "1990-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_refresh_equals_full_build(spark, odd_dir, since):
    raw = models.raw_sessions(spark, odd_dir)
    full, kept = work_dir(spark, "full"), work_dir(spark, "kept")
    built = models.write_models(spark, raw, full)
    report = refresh_models(raw, kept, since).collect()
    for name in TABLES:
        assert rows(spark, kept, name, built[name].columns) == rows(spark, full, name, built[name].columns), name
    stored = spark.read.parquet(f"{kept}/fact_sessions")
    days = {str(r[0]): r[1] for r in stored.groupBy("watch_day").count().collect()}
    written = {r.part: r.row_count for r in report if r.model == "fact_sessions"}
    assert written.items() <= days.items()
    new = models.build_stg_sessions(raw).where(F.col("created_at") >= since)
    assert sum(r.touched for r in report if r.model == "fact_sessions") == new.count()
    assert {r.touched for r in report if r.model == "dim_users"} == {new.select("user_id").distinct().count()}


def test_late_sessions_in_several_loads(spark, small_dir):
    """Loads one after the other, a repeated one and a skipped one end in the same model."""
    raw = models.raw_sessions(spark, small_dir)
    kept = work_dir(spark, "kept")
    refresh_models(raw.where("created_at < '2024-03-01'"), kept, "2024-02-20")
    before = spark.read.parquet(f"{kept}/fact_sessions").count()
    # The load of 10 March was never refreshed by itself.
    for _ in range(2):
        report = refresh_models(raw, kept, "2024-03-10").collect()
    fact = models.build_fact_sessions(models.build_stg_sessions(raw))
    assert rows(spark, kept, "fact_sessions", fact.columns) == Counter(map(str, fact.collect()))
    assert before < fact.count() and len(report) > 5


def test_unchanged_sessions_are_not_copied_first(spark, monkeypatch):
    """Of the changed dates, only the sessions windowed again are stored apart from the fact."""
    copied = []

    def counted(df, name):
        table = stable(df, name)
        if "event_id" in table.columns:
            copied.append(table.count())
        return table

    # Made-up sessions of one day: the third was loaded later than the others.
    raw = spark.sql("""
        SELECT id AS event_id, user_id, 'Show' AS show_name, 30.0D AS watch_duration_minutes,
               TIMESTAMP_NTZ '2024-03-20 10:00:00' AS watch_date, 50.0D AS engagement_score, 0.5D AS completion_rate,
               loaded AS created_at
        FROM VALUES (1L, 'a', TIMESTAMP_NTZ '2024-03-20 12:00:00'), (2L, 'b', TIMESTAMP_NTZ '2024-03-20 12:00:00'),
                    (3L, 'c', TIMESTAMP_NTZ '2024-03-26 12:00:00') AS t(id, user_id, loaded)
    """)
    monkeypatch.setattr(refresh, "stable", counted)
    report = refresh_models(raw, work_dir(spark, "kept")).collect()
    assert [(r.part, r.row_count, r.touched) for r in report if r.model == "fact_sessions"] == [("2024-03-20", 3, 1)]
    assert copied == [1]
