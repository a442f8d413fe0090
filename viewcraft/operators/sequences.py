"""Checks on ordered values without a one-task window.

An unpartitioned ``lag`` orders a whole table in one task, and a grouped one
orders a whole group.  Here rows are range-partitioned on (group, order), so
each task holds a contiguous slice; consecutive pairs inside a slice come
from a window per (slice, group), and the pair that straddles two slices
comes from a table holding the first and last row of every (slice, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewcraft.session import stored_slices


def consecutive_pairs(
    df: DataFrame, order: str, values: Sequence[str], group: Sequence[str] = (), num_parts: int | None = None
) -> DataFrame:
    """Every pair of consecutive rows in ``order`` within each group:
    ``group`` columns, then ``prev_<v>`` and ``<v>`` for each value column.
    Rows are ordered by ``order`` (nulls are left out); equal order values
    keep their relative order arbitrary."""
    group = list(group)
    rows = df.where(F.col(order).isNotNull()).select(*group, F.col(order).alias("_o"), *[F.col(v) for v in values])
    ranged = stored_slices(rows, [*group, "_o"], num_parts)
    w = Window.partitionBy("_part", *group).orderBy("_o")
    local = ranged.select(
        "*",
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("_part", *group)).alias("_n"),
    )
    inner = local.where(F.col("_rn") > 1).select(*group, *[c for v in values for c in (f"prev_{v}", v)])
    # First and last row of every (slice, group): at most two rows each.
    ends = local.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_n"))).select(
        "_part", *group, "_rn", "_n", *values
    )
    firsts = ends.where(F.col("_rn") == 1)
    lasts = ends.where(F.col("_rn") == F.col("_n"))
    # The last row of the previous slice holding the group precedes the
    # first row of this slice.
    stitched = (
        firsts.select("_part", *group, F.lit(0).alias("_kind"), *values)
        .unionByName(lasts.select("_part", *group, F.lit(1).alias("_kind"), *values))
    )
    ordered = Window.partitionBy(*group).orderBy("_part", "_kind")
    paired = stitched.select(
        "*", *[F.lag(v).over(ordered).alias(f"prev_{v}") for v in values], F.lag("_kind").over(ordered).alias("_pk"),
        F.lag("_part").over(ordered).alias("_pp"),
    ).where((F.col("_kind") == 0) & (F.col("_pk") == 1) & (F.col("_pp") < F.col("_part")))
    boundary = paired.select(*group, *[c for v in values for c in (f"prev_{v}", v)])
    return inner.unionByName(boundary)


def monotonic_violations(
    df: DataFrame, column: str, sort_column: str, increasing: bool = True, strictly: bool = True,
    group: Sequence[str] = (), step: float | None = None,
) -> DataFrame:
    """Consecutive pairs (by ``sort_column``) where ``column`` does not rise
    (or fall), strictly or not, or does not change by exactly ``step``."""
    pairs = consecutive_pairs(df, sort_column, [column], group)
    prev, cur = F.col(f"prev_{column}"), F.col(column)
    diff = cur - prev if increasing else prev - cur
    if step is not None:
        ok = diff == F.lit(step)
    else:
        ok = diff > 0 if strictly else diff >= 0
    return pairs.where(~F.coalesce(ok, F.lit(True)))


def sequential_violations(
    df: DataFrame, column: str, interval: int = 1, datepart: str | None = None, group: Sequence[str] = ()
) -> DataFrame:
    """Consecutive sorted values where the next is not the previous plus
    ``interval`` (of ``datepart`` for timestamps and dates)."""
    pairs = consecutive_pairs(df, column, [column], group)
    prev, cur = F.col(f"prev_{column}"), F.col(column)
    expected = prev + F.lit(interval) if datepart is None else F.timestamp_add(datepart, F.lit(interval), prev)
    same = cur.cast("timestamp_ntz") == expected.cast("timestamp_ntz") if datepart else cur == expected
    return pairs.where(~same)


def overlapping_ranges(
    df: DataFrame, lower: str, upper: str, group: Sequence[str] = (), gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Ranges that break the rules: a null bound, lower above upper (or equal
    unless ``zero_length_allowed``), overlap with the next range in lower
    bound order, and, with ``gaps`` 'not_allowed' or 'required', a gap that
    is absent or present."""
    bad_bounds = df.where(
        F.col(lower).isNull() | F.col(upper).isNull()
        | ((F.col(lower) >= F.col(upper)) if not zero_length_allowed else (F.col(lower) > F.col(upper)))
    ).select(*group, F.col(lower).alias("prev_lower"), F.col(upper).alias("prev_upper"),
             F.lit(None).cast(df.schema[lower].dataType).alias("next_lower"), F.lit("bounds").alias("problem"))
    pairs = consecutive_pairs(df, lower, [lower, upper], group)
    nxt, prev_up = F.col(lower), F.col(f"prev_{upper}")
    if gaps == "not_allowed":
        bad = nxt != prev_up
    elif gaps == "required":
        bad = nxt <= prev_up
    else:
        bad = nxt < prev_up
    breaks = pairs.where(bad).select(
        *group, F.col(f"prev_{lower}").alias("prev_lower"), F.col(f"prev_{upper}").alias("prev_upper"),
        F.col(lower).alias("next_lower"), F.lit("overlap_or_gap").alias("problem"),
    )
    return bad_bounds.unionByName(breaks)

