"""Segment history and simultaneous streams against plain Python replays."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewcraft.operators.intervals import DAY, most_at_once


def replay(intervals: list[tuple[int, int]]) -> tuple[int, int, int]:
    edges = sorted({t for pair in intervals for t in pair})
    running = [sum(a <= t < b for a, b in intervals) for t in edges]
    shared = sum(b - a for a, b, n in zip(edges, edges[1:], running) if n > 1)
    return max(running), edges[running.index(max(running))], shared


spans = st.lists(st.tuples(st.integers(-30, 60), st.integers(1, 40)), min_size=1, max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(spans, min_size=30, max_size=30))
def test_most_at_once(spark, users):
    """Intervals of up to 40 hours around midnight, many with equal times."""
    hour = DAY // 24
    rows = [(k, a * hour, (a + n) * hour) for k, own in enumerate(users) for a, n in own]
    found = most_at_once(spark.createDataFrame([*rows, (0, 5, 5)], "k int, a long, b long"), "k", "a", "b").collect()
    expected = {k: replay([(a, b) for i, a, b in rows if i == k]) for k in range(len(users))}
    assert {r.k: (r.peak, r.peak_at, r.shared) for r in found} == expected
