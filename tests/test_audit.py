"""Request-log replays against plain Python replays of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque

import pandas as pd

from viewcraft.plans import audit

LIMITS = {"/health": 100, "/events": 100, "/users": 50, "/shows": 50, "/analytics": 30}


def _replay(log: pd.DataFrame):
    log = log.assign(
        rate_key=log.user_id.fillna(log.client_ip) + ":" + log.path,
        limit=log.path.map(LIMITS).fillna(20).astype(int),
    ).sort_values(["request_time", "request_id"])
    window = pd.Timedelta(seconds=60)
    prior, admitted = {}, {}
    for _, g in log.groupby("rate_key"):
        times, ids, limits = list(g.request_time), list(g.request_id), list(g["limit"])
        kept: deque = deque()
        for i, (t, rid, limit) in enumerate(zip(times, ids, limits)):
            prior[rid] = sum(1 for j in range(i) if times[j] > t - window)
            while kept and kept[0] < t - window:
                kept.popleft()
            admitted[rid] = len(kept) < limit
            if admitted[rid]:
                kept.append(t)
    return prior, admitted


def _requests(spark, rows):
    return spark.createDataFrame(
        rows,
        "request_id long, request_time timestamp_ntz, client_ip string, user_id string, method string, path string, "
        "status_code int, response_time double, user_agent string, referrer string",
    )


def _burst_rows():
    # Made-up requests: a burst of 45 requests in 40 seconds to a 30-per-minute
    # path, equal timestamps, a second key, and a quiet gap.
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = []
    for i in range(45):
        rows.append((i + 1, base + dt.timedelta(seconds=i * 40 // 45), "10.0.0.1", None, "GET", "/analytics",
                     200, 0.1, "agent", None))
    for i in range(5):
        rows.append((100 + i, base + dt.timedelta(seconds=30), "10.0.0.2", "u1", "GET", "/analytics", 200, 0.1,
                     None, None))
    rows.append((200, base + dt.timedelta(seconds=59, microseconds=999999), "10.0.0.1", None, "GET", "/analytics",
                 200, 0.1, "", None))
    rows.append((201, base + dt.timedelta(minutes=5), "10.0.0.1", None, "GET", "/analytics", 200, 0.1, None, None))
    return rows


def test_window_and_admission_match_replay_on_bursts(spark):
    rows = _burst_rows()
    expected_prior, expected_admitted = _replay(pd.DataFrame(rows, columns=[
        "request_id", "request_time", "client_ip", "user_id", "method", "path", "status_code", "response_time",
        "user_agent", "referrer"]))
    log = _requests(spark, rows)
    got_prior = {r.request_id: r.prior_requests for r in audit.build_rate_window_audit(log).collect()}
    got_admitted = {r.request_id: r.admitted for r in audit.build_rate_admission(log).collect()}
    assert got_prior == expected_prior
    assert got_admitted == expected_admitted
    assert not got_admitted[31] and got_admitted[201]


def test_replays_match_on_request_log(spark, small_dir):
    log = pd.read_parquet(f"{small_dir}/request_log.parquet")
    expected_prior, expected_admitted = _replay(log)
    got_prior = {r.request_id: r.prior_requests for r in audit.rate_window_audit(spark, small_dir).collect()}
    got_admitted = {r.request_id: r.admitted for r in audit.rate_admission(spark, small_dir).collect()}
    assert got_prior == expected_prior and got_admitted == expected_admitted


def test_suspicious_client_blocked_at_eleventh(spark):
    base = dt.datetime(2024, 3, 1)
    rows = []
    agents = ["python-requests", "", None, "python-requests/2.31", "Mozilla"]
    for i in range(30):
        rows.append((i + 1, base + dt.timedelta(minutes=i), "9.9.9.9", None, "GET", "/x", 200, 0.1,
                     agents[i % 5], None))
    got = audit.build_suspicious_clients(_requests(spark, rows)).collect()
    # Three suspicious agents in every five requests (ids 1-3, 6-8, 11-13, 16-17):
    # the 11th is request 17, and requests 17..30 are rejected.
    assert [(r.client_ip, r.blocked_request_id, r.rejected_requests) for r in got] == [("9.9.9.9", 17, 14)]


def test_business_metrics_rollup_totals(spark, small_dir):
    out = audit.business_metrics_rollup(spark, small_dir)
    rows = {(r.metric, r.dimension): r.value for r in out.collect()}
    events = spark.read.parquet(f"{small_dir}/watch_events.parquet").dropDuplicates(["msg_partition", "msg_offset"])
    assert rows[("events_by_status", "valid")] + rows[("events_by_status", "invalid")] == events.count()
    stream_errors = sum(v for (m, d), v in rows.items() if m == "validation_errors" and d.startswith("stream: "))
    assert stream_errors == rows[("events_by_status", "invalid")]
    assert any(m == "engagement_by_content_type" for m, _ in rows)
