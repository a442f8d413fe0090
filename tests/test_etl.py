"""Batch and chunked ETL against a pandas implementation of the same rules."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from viewcraft.plans import etl

TOKENS = {"", "NA", "N/A", "null", "NULL", "NaN", "nan", "None", "n/a", "<NA>"}


def _pandas_features(rows: pd.DataFrame, chunk=None) -> pd.DataFrame:
    df = rows.copy()
    for c in ["user_id", "show_name", "watch_duration_minutes", "watch_date", "platform"]:
        df[c] = df[c].map(lambda v: None if v is None or v in TOKENS else v)

    def minutes(v):
        if v is None:
            return None
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v):
            return "bad"
        return float(v)

    def date(v):
        if v is None:
            return None
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?", v):
            return "bad"
        try:
            return pd.Timestamp(v.replace("T", " "))
        except ValueError:
            return "bad"

    df["m"] = df.watch_duration_minutes.map(minutes)
    df["d"] = df.watch_date.map(date)
    ok = df.m.map(lambda v: v != "bad" and (v is None or 0 <= v <= 1440)) & df.d.map(lambda v: not isinstance(v, str))
    df = df[ok]
    keys = ([chunk] if chunk else []) + ["user_id", "show_name", "m", "d", "platform"]
    df = df.drop_duplicates(subset=keys)
    df["m"] = df.m.map(lambda v: 0.0 if v is None else v)
    df["show"] = df.show_name.fillna("Unknown").map(lambda s: s.strip().title())
    df["binge"] = df.m >= 120
    groups = ([chunk] if chunk else []) + ["user_id"]
    stats = df[df.user_id.notna()].groupby(groups).agg(
        total=("m", "sum"), n=("m", "size"), binges=("binge", "sum")).reset_index()
    top = stats.groupby(chunk)["total"].max() if chunk else stats.total.max()
    out = df.merge(stats, on=groups, how="left")
    mx = out[chunk].map(top) if chunk else top
    out["eng"] = 0.4 * out.total / mx + 0.3 * out.binges / out.n + 0.3 * out.m / 60
    return out


def _key(r):
    d = r["d"]
    return ("", str(r["user_id"]), r["show"], r["m"],
            "" if d is None or (isinstance(d, float) and math.isnan(d)) else str(pd.Timestamp(d)), str(r["platform"]))


def test_batch_etl_matches_pandas(spark, small_dir, tmp_path):
    rows = pd.read_parquet(f"{small_dir}/session_csv_rows.parquet")
    expected = _pandas_features(rows)
    got = etl.etl_batch_run(spark, small_dir, out_dir=str(tmp_path / "etl")).toPandas()
    assert len(got) == len(expected)
    exp = {_key(r): r for _, r in expected.iterrows()}
    for _, r in got.iterrows():
        k = (str(r.user_id), r.show_name, r.watch_duration_minutes,
             "" if pd.isna(r.watch_date) else str(pd.Timestamp(r.watch_date)), str(r.platform))
        e = exp[("",) + k]
        if e.user_id is None:
            assert pd.isna(r.total_watch_time) and not r.is_binge_watcher and pd.isna(r.engagement_score)
        else:
            assert r.total_sessions == e.n and r.engagement_score == pytest.approx(e.eng)
    star = tmp_path / "etl" / "star"
    assert spark.read.parquet(str(star / "watch_facts")).count() == len(expected)
    assert spark.read.parquet(str(star / "user_dim")).count() == expected.user_id.dropna().nunique()


def test_incremental_etl_is_chunk_local_and_resumable(spark, small_dir, tmp_path):
    rows = pd.read_parquet(f"{small_dir}/session_csv_rows.parquet")
    expected = _pandas_features(rows, chunk="source_file")
    out = str(tmp_path / "inc")
    first = etl.etl_incremental_run(spark, small_dir, out_dir=out, max_files=1)
    files = sorted(rows.source_file.unique())
    assert {r.source_file for r in first.select("source_file").distinct().collect()} == {files[0]}
    full = etl.etl_incremental_run(spark, small_dir, out_dir=out)
    again = etl.etl_incremental_run(spark, small_dir, out_dir=out)
    assert full.count() == again.count() == len(expected)
    got = full.toPandas()
    exp = {(r.source_file, str(r.user_id), r.show, r.m, str(r.d), str(r.platform)): r for _, r in expected.iterrows()}
    for _, r in got[got.user_id.notna()].iterrows():
        e = exp[(r.source_file, str(r.user_id), r.show_name, r.watch_duration_minutes,
                 str(pd.Timestamp(r.watch_date)) if not pd.isna(r.watch_date) else "None", str(r.platform))]
        assert r.total_sessions == e.n and r.engagement_score == pytest.approx(e.eng)


def test_raw_load_appends_every_row(spark, small_dir, tmp_path):
    table = str(tmp_path / "raw")
    first = etl.raw_sessions_load(spark, small_dir, table_dir=table).first()
    n = spark.read.parquet(f"{small_dir}/watch_sessions.parquet").count()
    assert first.rows_loaded == n
    etl.raw_sessions_load(spark, small_dir, table_dir=table)
    assert spark.read.parquet(table).count() == 2 * n


def test_export_transform_and_validation(spark):
    import datetime as dt

    from viewcraft.plans.etl import ValidationError, export_transform, validate_rules

    t = dt.datetime(2024, 1, 1, 20, 0)
    sessions = spark.createDataFrame(
        [("u1", "A", 180.0, t), ("u2", "B", 180.01, t), (None, "C", 30.0, t), ("u4", "D", 30.0, None)],
        "user_id string, show_name string, watch_duration_minutes double, watch_date timestamp_ntz",
    )
    out = {r["User ID"]: r for r in export_transform(sessions).collect()}
    assert set(out) == {"u1", "u2"}
    assert out["u1"]["Completion Rate"] == 1.0 and not out["u1"]["Binge Session"] and out["u2"]["Binge Session"]
    landing = spark.createDataFrame(
        [("u1", "A", "30", "2024-01-01"), ("u2", "B", "abc", "2024-01-01")],
        "user_id string, show_name string, watch_duration_minutes string, watch_date string",
    )
    with pytest.raises(ValidationError):
        validate_rules(landing)
    assert validate_rules(landing, mode="quarantine").count() == 1


def test_landing_stream_equals_chunked_run(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{small_dir}/session_csv_rows.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    # Land each source file's rows as its own CSV file, as text.
    for i, f in enumerate(sorted(r[0] for r in rows.select("source_file").distinct().collect())):
        part = rows.where(F.col("source_file") == f).drop("source_file", "line_no")
        part.toPandas().to_csv(landing / f"chunk_{i:03d}.csv", index=False)
    out = str(tmp_path / "out")
    etl.start_landing_stream(spark, str(landing), out).awaitTermination()
    streamed = spark.read.parquet(f"{out}/processed")
    batch = etl.etl_incremental_run(spark, small_dir, out_dir=str(tmp_path / "inc"))
    cols = ["user_id", "show_name", "watch_duration_minutes", "watch_date", "total_sessions", "engagement_score"]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0

