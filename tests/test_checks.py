"""Generic checks: each fires on breaking rows and stays silent on clean ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewcraft.operators import checks as ck
from viewcraft.plans import models
from viewcraft.plans.checks import build_stream_offset_gaps, fact_checks
from viewcraft.plans.quality import build_dq_report, build_dq_row_issues


def _table(spark):
    rows = [
        (1, "a", 10.0, dt.datetime(2024, 3, 30)),
        (2, "b", 20.0, dt.datetime(2024, 3, 31)),
        (3, None, 2000.0, dt.datetime(2024, 3, 31)),
        (3, "", -1.0, None),
    ]
    return spark.createDataFrame(rows, "id long, name string, x double, t timestamp_ntz")


def test_run_checks_counts_violations(spark):
    df = _table(spark)
    as_of = F.to_timestamp_ntz(F.lit("2024-04-01 00:00:00"))
    suite = [
        ck.range_check("x_range", "x", 0, 1440),
        ck.not_null_check("name_present", "name"),
        ck.not_blank_check("name_not_blank", "name"),
        ck.value_set_check("name_known", "name", ["a", "b"]),
        ck.regex_check("name_letters", "name", [r"^[a-z]+$"]),
        ck.UniqueCheck("unique_id", ["id"]),
        ck.row_count_check("four_rows", 4, 4),
        ck.statistic_check("max_x", "x", "max", None, 100),
        ck.recency_check("recent", "t", as_of, 86400),
        ck.column_exists_check("has_t", "t"),
        ck.column_type_check("x_double", "x", ["double"]),
        ck.columns_match_check("exact_columns", ["id", "name", "x", "t"], ordered=True),
    ]
    got = {r.check: (r.failures, r.passed) for r in ck.run_checks(df, suite).collect()}
    assert got == {
        "x_range": (2, False), "name_present": (1, False), "name_not_blank": (1, False),
        "name_known": (2, False), "name_letters": (1, False), "unique_id": (1, False), "four_rows": (0, True),
        "max_x": (1, False), "recent": (0, True), "has_t": (0, True), "x_double": (0, True),
        "exact_columns": (0, True),
    }


def test_quality_report_on_hand_rows(spark):
    nan = float("nan")
    t = dt.datetime(2024, 3, 31, 12, 0)
    rows = [
        (1, "u1", "S", 30.0, t, 50.0, 0.5, t),
        (1, "u1", "S", 30.0, t, 50.0, 0.5, t),
        (2, "", "S", nan, dt.datetime(2022, 1, 1), None, 1.5, t),
        (3, None, None, 0.0, None, 10.0, 0.2, t),
    ]
    df = spark.createDataFrame(rows, "event_id long, user_id string, show_name string, "
                                     "watch_duration_minutes double, watch_date timestamp_ntz, "
                                     "engagement_score double, completion_rate double, created_at timestamp_ntz")
    report = {(r.aspect, r.field): r.score for r in build_dq_report(df, "2024-04-01").collect()}
    assert report[("completeness", "watch_duration_minutes")] == 75.0
    assert report[("accuracy", "user_id")] == 50.0
    assert report[("accuracy", "watch_duration_minutes")] == 50.0
    assert report[("accuracy", "watch_date")] == 50.0
    assert report[("uniqueness", "rows")] == 75.0 and report[("uniqueness", "user_id")] == 50.0
    assert report[("timeliness", "within_24h")] == 50.0
    issues = {r.issue_type: (r.affected_rows, r.severity) for r in build_dq_row_issues(df, "2024-04-01").collect()}
    assert issues == {"duplicates": (1, "Medium"), "bad_completion": (1, "High")}


def test_offset_gaps_and_repeats(spark):
    rows = [(0, o) for o in [0, 1, 2, 5, 6, 6, 6, 9]] + [(1, o) for o in [3, 4]]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long")
    got = sorted(tuple(r) for r in build_stream_offset_gaps(df).collect())
    assert got == [(0, 2, 5, 2), (0, 6, 6, -2), (0, 6, 9, 2)]


def test_table_level_checks(spark):
    df = _table(spark)
    got = {r.check: r.failures for r in ck.run_checks(df, [
        ck.at_least_one_check("some_names", "name"), ck.not_constant_check("varied_x", "x"),
    ]).collect()}
    assert got == {"some_names": 0, "varied_x": 0}
    found = {(r.value, r.problem) for r in ck.distinct_set_violations(df, "name", ["a", "b", "c"], "equal").collect()}
    assert found == {(None, "unexpected"), ("", "unexpected"), ("c", "missing")}
    assert ck.most_common_violations(df, "id", [3]).count() == 0
    assert ck.most_common_violations(df, "id", [1]).count() == 1
    parent = spark.createDataFrame([(1,), (2,)], "pid long")
    assert ck.relationship_violations(df, "id", parent, "pid").count() == 2
    assert ck.sum_total_violations(df, ["x"], 2029.0).count() == 0
    other = df.where("id < 3")
    assert ck.reconcile_violations(df, other, F.count(F.lit(1)), group=["id"]).count() == 1
    assert ck.row_count_violations(df, other).count() == 1
    assert ck.row_count_violations(other, df, fewer=True).count() == 0


def test_fact_checks_write_no_copy_of_the_sessions(spark, small_dir, tmp_path):
    models.raw_sessions(spark, small_dir).write.parquet(str(tmp_path / "watch_sessions.parquet"))
    assert fact_checks(spark, str(tmp_path)).count() == 6
    snapshot = models._snapshot(spark, str(tmp_path / "watch_sessions.parquet"))
    assert {key[-1] for key in models._STORED_MODELS if key[1] == snapshot} == {"user_rollup"}
