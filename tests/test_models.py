"""The modelled star against its reference SQL, plus hand-computed boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewcraft.plans import models
from viewcraft.plans.sql import load_sql
from viewcraft.session import work_dir

MODELS = [
    "stg_sessions", "user_engagement", "fact_sessions", "dim_users", "dim_shows", "mart_user_analytics",
    "mart_content_analytics", "model_build",
]


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_reference_sql(spark, mid_dir, name):
    assert_same_rows(getattr(models, name)(spark, mid_dir), load_sql(name), mid_dir)


@pytest.mark.parametrize("name", ["fact_sessions", "dim_users", "dim_shows"])
def test_model_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(models, name)(spark, odd_dir), load_sql(name), odd_dir)


SESSION_DDL = (
    "event_id BIGINT, user_id STRING, show_name STRING, watch_duration_minutes DOUBLE, "
    "watch_date TIMESTAMP_NTZ, engagement_score DOUBLE, completion_rate DOUBLE, created_at TIMESTAMP_NTZ"
)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, SESSION_DDL)


def test_staging_boundaries(spark):
    nan = float("nan")
    load = _ts("2024-03-01 00:00:00")
    rows = [
        (1, "u1", "A", 120.0, _ts("2024-03-02 18:59:00"), None, None, load),
        (2, "u1", "A", 119.99, _ts("2024-03-03 19:00:00"), 50.0, 0.5, load),
        (3, "u1", "A", nan, _ts("2024-03-04 23:59:00"), 50.0, 0.5, load),
        (4, None, "A", 10.0, _ts("2024-03-04 10:00:00"), 50.0, 0.5, load),
        (5, "u2", None, 10.0, _ts("2024-03-04 10:00:00"), 50.0, 0.5, load),
        (6, "u2", "B", 10.0, None, 50.0, 0.5, load),
        (7, "", " b\t", 181.0, _ts("2024-03-09 00:00:00"), 150.0, 95.0, load),
    ]
    out = {r.event_id: r for r in models.build_stg_sessions(_sessions(spark, rows)).collect()}
    assert set(out) == {1, 2, 3, 7}
    assert out[1].is_binge_session == 1 and out[2].is_binge_session == 0 and out[3].is_binge_session == 0
    assert out[1].engagement_score == 0.0 and out[1].completion_rate == 0.0
    assert out[3].watch_duration_minutes == 0.0
    assert out[1].day_of_week == 6 and out[1].day_name == "Sat"
    assert out[2].day_of_week == 0 and out[2].day_name == "Sun" and out[2].watch_hour == 19
    assert out[7].show_name == " b\t" and out[7].user_id == "" and out[7].engagement_score == 150.0
    assert out[7].processed_at == _ts("2024-04-01 00:00:00")


def test_session_windows_and_segments(spark):
    load = _ts("2024-03-01 00:00:00")
    times = [
        "2024-03-01 10:59:00", "2024-03-01 11:01:00", "2024-03-02 11:01:00", "2024-03-03 12:00:00",
        "2024-03-10 12:00:00", "2024-03-17 13:00:00", "2024-03-17 13:00:00", "2024-03-17 14:00:00",
    ]
    rows = [
        (i + 1, "u1", "S", 120.0 if i in (0, 2, 4) else 30.0, _ts(t), 80.0 if i < 4 else 60.0, 0.5, load)
        for i, t in enumerate(times)
    ]
    fact = models.build_fact_sessions(models.build_stg_sessions(_sessions(spark, rows)))
    got = sorted(fact.collect(), key=lambda r: r.session_number)
    assert [r.session_number for r in got] == list(range(1, 9))
    assert [r.hours_since_last_session for r in got] == [None, 1, 24, 25, 168, 169, 0, 1]
    assert [r.frequency_segment for r in got] == [
        "Occasional User", "Daily User", "Daily User", "Weekly User", "Weekly User", "Occasional User",
        "Daily User", "Daily User",
    ]
    assert [r.binge_sessions_last_7 for r in got] == [1, 1, 2, 2, 3, 3, 3, 2]
    assert got[2].binge_segment == "Occasional Binge" and got[4].binge_segment == "Binge Watcher"
    assert got[0].engagement_segment == "High Engagement"
    # The 8th row's 7-row window holds rows 2..8: engagement 80 x 3 and 60 x 4.
    assert got[7].rolling_avg_engagement_7sessions == pytest.approx((80 * 3 + 60 * 4) / 7)
    assert got[7].cumulative_watch_time == pytest.approx(120 * 3 + 30 * 5)


def test_user_dimension_labels_ties_and_tiers(spark):
    load = _ts("2024-03-01 00:00:00")
    rows = []
    # Five users with totals 10, 20, 20, 30, 40 minutes; ties share a rank.
    for i, (user, minutes, day) in enumerate(
        [("a", 10.0, "2024-03-31"), ("b", 20.0, "2024-03-30"), ("c", 20.0, "2024-03-24"),
         ("d", 30.0, "2024-03-01"), ("e", 40.0, "2024-05-01")]
    ):
        rows.append((i, user, "S", minutes, _ts(day + " 20:00:00"), 80.0 if user == "a" else 60.0, 1.0, load))
    dim = {r.user_id: r for r in models.build_dim_users(models.build_fact_sessions(models.build_stg_sessions(
        _sessions(spark, rows))), "2024-04-01").collect()}
    assert dim["a"].watch_time_percentile == 0.0
    assert dim["b"].watch_time_percentile == dim["c"].watch_time_percentile == 0.25
    assert dim["e"].watch_time_percentile == 1.0
    # p90 of (10, 20, 20, 30, 40) is 36, p70 is 28.
    assert dim["e"].watch_intensity == "Heavy Watcher" and dim["d"].watch_intensity == "Regular Watcher"
    assert dim["c"].watch_intensity == "Light Watcher"
    assert dim["a"].activity_status == "Active" and dim["a"].days_since_last_watch == 1
    assert dim["b"].activity_status == "Recent" and dim["c"].activity_status == "Occasional"
    assert dim["d"].activity_status == "Inactive" and dim["e"].days_since_last_watch < 0
    assert dim["a"].engagement_level == "Highly Engaged" and dim["b"].engagement_level == "Moderately Engaged"


def test_model_build_writes_every_model(spark, small_dir, tmp_path):
    out = models.model_build(spark, small_dir, out_dir=str(tmp_path / "star"))
    counts = {r.model: (r.kind, r.row_count) for r in out.collect()}
    assert list(counts) == [m for m, _ in models.MODEL_ORDER]
    assert counts["stg_sessions"][1] == counts["fact_sessions"][1]
    fact = spark.read.parquet(str(tmp_path / "star" / "fact_sessions"))
    dims = spark.read.parquet(str(tmp_path / "star" / "dim_users"))
    assert fact.select("user_id").distinct().count() == dims.count() == counts["dim_users"][1]
    # Dimension totals equal fact totals.
    assert fact.agg(F.sum("watch_duration_minutes")).first()[0] == pytest.approx(
        dims.agg(F.sum("total_watch_time_minutes")).first()[0]
    )
    again = models.model_build(spark, small_dir, out_dir=str(tmp_path / "star"))
    assert {r.model: r.row_count for r in again.collect()} == {m: c for m, (_, c) in counts.items()}


def test_sliced_windows_match_ordinary_windows(spark, mid_dir):
    stg = models.stg_sessions(spark, mid_dir)
    # Every user with more than 100 sessions goes through range slices.
    sliced = models.add_session_windows(stg, hot_rows=100)
    plain = models.add_session_windows(stg)
    cols = ["cumulative_watch_time", "session_number", "rolling_avg_engagement_7sessions",
            "rolling_avg_duration_7sessions", "binge_sessions_last_7", "previous_session_date"]
    key = ["user_id", *models.SESSION_ORDER]
    a = sliced.select(*key, *cols).exceptAll(plain.select(*key, *cols))
    b = plain.select(*key, *cols).exceptAll(sliced.select(*key, *cols))
    assert a.count() == 0 and b.count() == 0
    assert stg.groupBy("user_id").count().where("count > 100").count() > 0


def test_stored_fact_is_clustered_by_date_and_user(spark, small_dir):
    fact = models.build_fact_sessions(models.stg_sessions(spark, small_dir))
    for unit, most in [("day", 1), ("month", 31)]:
        stored = models.write_by_date(fact, work_dir(spark, "clustered"), unit)
        file = F.col("_metadata.file_path").alias("file")
        files = stored.groupBy(file).agg(F.count_distinct(F.to_date("watch_date")).alias("dates")).collect()
        assert max(f.dates for f in files) <= most
        # A week's sessions lie in a few files, and Spark prunes the other partitions.
        first = "2024-03-11" if unit == "day" else "2024-03-01"
        week = stored.where(f"watch_{unit} BETWEEN '{first}' AND '2024-03-17'")
        assert 0 < week.select(file).distinct().count() <= len(files) / 2
        assert f"PartitionFilters: [isnotnull(watch_{unit}" in week._jdf.queryExecution().toString()
        rows = spark.read.parquet(files[0].file).select(F.to_date("watch_date"), "user_id").collect()
        assert rows == sorted(rows)
    assert stored.drop("watch_month").exceptAll(fact).count() == 0 and stored.count() == fact.count()


def test_model_build_replaces_the_whole_fact(spark, small_dir):
    raw, out = models.raw_sessions(spark, small_dir), work_dir(spark, "rebuilt")
    models.write_models(spark, raw, out)
    built = models.write_models(spark, raw.where("watch_date < '2024-02-01'"), out)["fact_sessions"]
    assert built.where("watch_date >= '2024-02-01'").count() == 0 < built.count()


def test_user_mart_adds_up_sessions_where_they_are_windowed(spark, small_dir, tmp_path):
    models.raw_sessions(spark, small_dir).write.parquet(str(tmp_path / "watch_sessions.parquet"))
    assert models.mart_user_analytics(spark, str(tmp_path)).count() > 0
    snapshot = models._snapshot(spark, str(tmp_path / "watch_sessions.parquet"))
    # No copy of all sessions was written on the way.
    assert {key[-1] for key in models._STORED_MODELS if key[1] == snapshot} == {"user_rollup"}


def test_more_sessions_are_windowed_in_more_tasks(spark, mid_dir):
    stg = models.stg_sessions(spark, mid_dir)
    many, plain = models.add_session_windows(stg, task_rows=500), models.add_session_windows(stg)
    assert many.rdd.getNumPartitions() >= stg.count() / 500
    assert many.exceptAll(plain).count() == 0 and many.count() == plain.count()
