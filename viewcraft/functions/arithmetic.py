"""Null-safe arithmetic and equal-width buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of


def safe_add(fields: Sequence) -> Column:
    """Sum of the fields, a null field counting as 0."""
    return sum((F.coalesce(col_of(f), F.lit(0)) for f in fields), F.lit(0))


def safe_subtract(fields: Sequence) -> Column:
    """First field minus the others, a null field counting as 0."""
    first, *rest = [F.coalesce(col_of(f), F.lit(0)) for f in fields]
    for r in rest:
        first = first - r
    return first


def safe_divide(numerator, denominator) -> Column:
    """Quotient, or null when the denominator is 0 or null."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def bucketize(value, low, high, buckets: int) -> Column:
    """Equal-width bucket of ``value`` over [low, high): 0 below the range,
    ``buckets + 1`` at or above its top."""
    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    return F.width_bucket(col_of(value), as_col(low), as_col(high), F.lit(int(buckets)))
