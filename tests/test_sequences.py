"""Ordered-value checks against plain Python over the same rows."""

from __future__ import annotations

import random

from viewcraft.operators.sequences import (
    consecutive_pairs,
    monotonic_violations,
    overlapping_ranges,
    sequential_violations,
)


def _rows():
    rng = random.Random(7)
    # Made-up series: one group holds most rows, values rise with some dips.
    rows = []
    for g, n in (("hot", 900), ("a", 40), ("b", 1)):
        v = 0
        for i in range(n):
            v += rng.choice([1, 1, 1, 2, 0, -1])
            rows.append((g, i, v))
    return rows


def test_consecutive_pairs_cover_every_neighbour(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "t", ["v"], ["g"], num_parts=9).collect())
    expected = []
    for g in ("hot", "a", "b"):
        series = [r for r in rows if r[0] == g]
        expected += [(g, a[2], b[2]) for a, b in zip(series, series[1:])]
    assert got == sorted(expected)


def test_monotonic_and_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = monotonic_violations(df, "v", "t", group=["g"]).count()
    expected = 0
    for g in ("hot", "a", "b"):
        series = [r[2] for r in rows if r[0] == g]
        expected += sum(1 for a, b in zip(series, series[1:]) if not b > a)
    assert got == expected
    seq = spark.createDataFrame([(i,) for i in [1, 2, 3, 5, 6, 6, 7]], "x long")
    assert sequential_violations(seq, "x").count() == 2


def test_overlapping_ranges(spark):
    ranges = [(0, 5), (5, 9), (8, 12), (14, 20), (20, 20), (None, 3)]
    df = spark.createDataFrame(ranges, "lo long, hi long")
    got = overlapping_ranges(df, "lo", "hi").select("problem").collect()
    assert sorted(r.problem for r in got) == ["bounds", "bounds", "overlap_or_gap"]
    strict = overlapping_ranges(df.where("lo is not null and lo < hi"), "lo", "hi", gaps="not_allowed")
    assert strict.count() == 2
