"""Retention of stored datasets and checks of input tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewcraft.plans import input_checks
from viewcraft.plans.retention import enforce_retention
from viewcraft.session import work_dir
from viewcraft.sources.tables import TABLE_SCHEMAS


def test_second_run_removes_nothing(spark, odd_dir):
    store = work_dir(spark, "retention")
    first = {r.dataset_name: r for r in enforce_retention(spark, odd_dir, store).collect()}
    second = {r.dataset_name: r for r in enforce_retention(spark, odd_dir, store).collect()}
    later = {r.dataset_name: r for r in enforce_retention(spark, odd_dir, store, "2030-01-01").collect()}
    assert any(r.rows_removed for r in first.values())
    for name, r in second.items():
        assert (r.rows_removed, r.rows_kept, r.oldest_kept) == (0, first[name].rows_kept, first[name].oldest_kept)
        assert later[name].rows_removed + later[name].rows_kept == r.rows_kept
        assert spark.read.parquet(later[name].location).count() == later[name].rows_kept
    assert spark.read.parquet(f"{store}/audit").count() == 9


T = dt.datetime(2024, 1, 1)
# Small tables that pass every check.
GOOD = {
    "show_catalog": [("A show", "drama", "series", "tv", 30, None)],
    "data_policies": [("p", "sessions", 10, True, ["analyst"])],
    "request_log": [(i, T + dt.timedelta(seconds=i), "10.0.0.1", None, "GET", "/", 200, 0.1, None, None) for i in (1, 2)],
    "access_log": [(i, T, "u", "sessions", kind, None) for i, kind in enumerate(["read", "write"])],
    "lineage_sources": [("s", "sessions", "s", "csv", None, None, None, T, T)],
    "lineage_steps": [(str(i), "sessions", "s", "load", "", [], [], {}, T + dt.timedelta(seconds=i), 1.0, 1, 0) for i in (1, 2)],
}
# For each check, a table and a change to one of its columns that breaks this check alone.
FAULTS = {
    "runtime_positive": ("show_catalog", "episode_minutes", "0"),
    "title_length": ("show_catalog", "show_name", "repeat('x', 201)"),
    "access_type_known": ("access_log", "access_type", "nullif(access_type, 'write')"),
    "access_has_policy": ("access_log", "dataset_name", "if(access_id = 0, 'Sessions', dataset_name)"),
    "access_mostly_read": ("access_log", "access_type", "'write'"),
    "path_rooted": ("request_log", "path", "if(request_id = 1, 'health', path)"),
    "methods_known": ("request_log", "method", "'get'"),
    "request_id_sequential": ("request_log", "request_id", "2 * request_id"),
    "request_time_rising": ("request_log", "request_time", "timestamp_ntz'2024-01-01 00:00:00'"),
    "update_after_creation": ("lineage_sources", "updated_at", "created_at - interval 1 second"),
    "steps_exclusive": ("lineage_steps", "duration_seconds", "1.5D"),
    "fewer_sources": ("lineage_steps", None, None),
}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in GOOD.items()}


def test_good_tables_pass(spark, tables):
    found = input_checks.check_tables(tables, work_dir(spark, "failing"))
    assert {r.check_name: r.failures for r in found.collect()} == dict.fromkeys(FAULTS, 0)


def test_each_fault_is_found_and_kept(spark, tables):
    for name, (table, column, value) in FAULTS.items():
        changed = tables[table].limit(1) if column is None else tables[table].withColumn(column, F.expr(value))
        faulty = {check: df for check, _, df in input_checks.table_violations(tables | {table: changed})}
        assert faulty[name].count() == 1, name
    out = work_dir(spark, "failing")
    faulty = tables["show_catalog"].withColumn("episode_minutes", F.lit(-5))
    input_checks.check_tables(tables | {"show_catalog": faulty}, out)
    kept = spark.read.parquet(out).collect()
    assert [r.check_name for r in kept] == ["runtime_positive"] and '"episode_minutes":-5' in kept[0].failing
