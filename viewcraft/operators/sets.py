"""Unions and differences of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_relations(
    relations: Sequence[tuple[str, DataFrame]],
    source_column: str = "source_relation",
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
) -> DataFrame:
    """Union all by column name; a column missing from a relation is null
    there, and ``source_column`` names each row's relation.  ``include`` or
    ``exclude`` (not both) limit the columns."""
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    out = None
    for name, df in relations:
        cols = [c for c in df.columns if (not include or c in include) and (not exclude or c not in exclude)]
        part = df.select(F.lit(name).alias(source_column), *cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def table_diff(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows in only one of ``a`` and ``b`` over ``columns`` (default:
    those of ``a``), tagged ``which`` = 'a_minus_b' or 'b_minus_a'.  Nulls
    compare equal, as in set operations."""
    cols = list(columns or a.columns)
    left, right = a.select(*cols), b.select(*cols)
    return left.subtract(right).select(F.lit("a_minus_b").alias("which"), *cols).unionByName(
        right.subtract(left).select(F.lit("b_minus_a").alias("which"), *cols)
    )


def cardinality_diff(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    """(value, rows) pairs of ``column`` found in only one of ``a`` and ``b``."""
    ca = a.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    cb = b.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return table_diff(ca, cb, [column, "rows"])
