"""Streaming ingestion: one fact per distinct valid message, dead letters for
the rest, and no duplicates after a restart."""

from __future__ import annotations
from viewcraft.streaming import requests


def test_rate_audit_restart_does_not_double_count(spark, small_dir, tmp_path):
    out = str(tmp_path / "rate")
    first = {tuple(r) for r in requests.stream_rate_audit(spark, small_dir, out_dir=out).collect()}
    second = {tuple(r) for r in requests.stream_rate_audit(spark, small_dir, out_dir=out).collect()}
    assert first == second and len(first) > 0


def test_streaming_admission_equals_batch_replay(spark, mid_dir, tmp_path):
    from viewcraft.plans import audit

    got = {r.request_id: r.admitted
           for r in requests.stream_rate_admission(spark, mid_dir, out_dir=str(tmp_path / "adm")).collect()}
    expected = {r.request_id: r.admitted for r in audit.rate_admission(spark, mid_dir).collect()}
    assert got == expected and not all(expected.values())


def test_admission_goes_on_in_later_batches_with_little_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(requests, "KEY_GROUPS", 4)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    # 30 requests of each of 40 clients, one a second; a path without its own limit admits 20 a minute.
    log = spark.range(1200).selectExpr(
        "id as request_id", "timestampadd(SECOND, cast(id / 40 as int), timestamp_ntz'2024-01-01') as request_time",
        "concat('client', id % 40) as client_ip", "cast(null as string) as user_id", "'/other' as path",
    )
    log.where("request_id < 600").coalesce(1).write.parquet(source)
    log.where("request_id >= 600").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(source)
    query = requests.run_admission_stream(spark, stream, out)
    query.awaitTermination()
    admitted = {r.request_id for r in spark.read.parquet(f"{out}/decisions").where("admitted").collect()}
    assert admitted == set(range(800))
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 4
