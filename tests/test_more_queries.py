"""Queries without reference SQL, checked against independent computations."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from viewcraft.functions.geo import haversine_distance
from viewcraft.plans import lineage, quality
from viewcraft.plans.quality import build_dq_report, build_dq_threshold_issues


def test_threshold_issues_follow_report(spark, mid_dir):
    report = build_dq_report(spark.read.parquet(f"{mid_dir}/watch_sessions.parquet"))
    issues = {(r.type, r.field): r.severity for r in build_dq_threshold_issues(report).collect()}
    expected = {}
    for r in report.collect():
        if r.aspect == "completeness" and r.score < 95:
            expected[(r.aspect, r.field)] = "High" if r.score < 80 else "Medium"
        if r.aspect == "accuracy" and r.score < 90:
            expected[(r.aspect, r.field)] = "High" if r.score < 70 else "Medium"
        if r.aspect == "consistency" and r.score < 95:
            expected[(r.aspect, r.field)] = "Medium"
    assert issues == expected and len(expected) > 0


def test_quality_trend_scores_each_load_day(spark, small_dir):
    trend = {r.run_date: r for r in quality.dq_trend(spark, small_dir).collect()}
    raw = pd.read_parquet(f"{small_dir}/watch_sessions.parquet")
    days = sorted(raw.created_at.dt.date.unique())[-10:]
    assert sorted(trend) == days
    last = days[-1]
    rows = raw[raw.created_at.dt.date == last]
    assert trend[last].completeness == pytest.approx(
        100.0 * sum(rows[c].notna().sum() for c in rows.columns) / (len(rows) * len(rows.columns))
    )


def test_checksum_ignores_row_order(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/watch_sessions.parquet")
    one = lineage.content_checksum(df).first()
    shuffled = lineage.content_checksum(df.repartition(7).orderBy(F.rand(3))).first()
    changed = lineage.content_checksum(df.limit(df.count() - 1)).first()
    assert one == shuffled and one.checksum != changed.checksum and len(one.checksum) == 16


def test_lineage_record_registers_tables(spark, small_dir, tmp_path):
    rec = {r.name: r for r in lineage.lineage_record(spark, small_dir, log_dir=str(tmp_path / "log")).collect()}
    assert rec["watch_sessions"].row_count == spark.read.parquet(f"{small_dir}/watch_sessions.parquet").count()
    assert rec["session_csv_rows"].schema_fields["line_no"] == "bigint"
    steps = spark.read.parquet(str(tmp_path / "log" / "steps")).first()
    assert steps.records_processed == sum(r.row_count for r in rec.values())


def test_file_inventory_counts_rows(spark, small_dir):
    inv = {r.table_name: r for r in lineage.file_inventory(spark, small_dir).collect()}
    con = duckdb.connect()
    for name, r in inv.items():
        n = con.sql(f"select count(*) from '{small_dir}/{name}.parquet'").fetchall()[0][0]
        assert r.row_count == n and r.row_groups >= 1 and r.file_name == f"{name}.parquet"


def test_file_inventory_skips_absent_tables(spark, small_dir):
    found = lineage.file_inventory(spark, small_dir, ("absent", "show_catalog")).collect()
    assert {r.table_name for r in found} == {"show_catalog"}


def test_haversine_matches_python(spark):
    pairs = [(48.8566, 2.3522, 52.52, 13.405), (0.0, 0.0, 0.0, 180.0), (-33.9, 18.4, 40.7, -74.0), (1.0, 1.0, 1.0, 1.0)]

    def python_miles(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 3961 * math.asin(math.sqrt(h))

    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = df.select(
        haversine_distance("a", "b", "c", "d").alias("mi"), haversine_distance("a", "b", "c", "d", "km").alias("km")
    ).collect()
    for (a, b, c, d), r in zip(pairs, got):
        assert r.mi == pytest.approx(python_miles(a, b, c, d)) and r.km == pytest.approx(r.mi * 1.60934)


def test_landing_csv_reader_matches_table(spark, small_dir, tmp_path):
    from viewcraft.sources.landing import read_landing_csv, type_landing_rows

    rows = spark.read.parquet(f"{small_dir}/session_csv_rows.parquet")
    folder = tmp_path / "csv"
    folder.mkdir()
    rows.drop("line_no", "source_file").toPandas().to_csv(folder / "day.csv", index=False)
    landed = read_landing_csv(spark, str(folder))
    assert landed.count() == rows.count()
    cols = ["user_id", "show_name", "watch_duration_minutes", "watch_date", "rule"]
    a = type_landing_rows(landed).select(*cols)
    b = type_landing_rows(rows).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
