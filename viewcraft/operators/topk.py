"""Top-k reports with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcraft.session import stored_slices


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based rank (all
    rows when ``k`` is None).

    ``order`` must be total (end with a key) so that the result does not
    depend on partitioning.  Spark plans ``orderBy().limit()`` as a per-task
    top-k followed by a merge of ``k`` rows per task; the rank is then
    numbered over at most ``k`` rows.
    """
    if k is None:
        # Every row is ranked: number them in range slices instead of one task.
        return global_row_number(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    limited = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    A ``row_number`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= int(k))
    )


def global_row_number(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", num_parts: int | None = None
) -> DataFrame:
    """Number every row of ``df`` 1..n in ``order`` without a one-task window.

    Rows are range-partitioned on ``order``; each range numbers its own rows
    and adds the row count of all earlier ranges, taken from a table with one
    row per range.  ``order`` must be total for a repeatable numbering.
    """
    ranged = stored_slices(df, order, num_parts)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
