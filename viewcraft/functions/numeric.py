"""Order-independent sums and means.

Double sums depend on the order rows are added, and that order changes from
run to run after a shuffle.  Summing in decimal arithmetic gives the same
result every time, so values that are later ranked, compared with cut points
or joined on are stable.  Values are kept to six decimal places (the inputs carry at most four).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of

EXACT = "decimal(38,6)"


def exact_sum(c) -> Column:
    """Sum of the non-null values, as double; null when there are none."""
    return F.sum(col_of(c).try_cast(EXACT)).cast("double")


def exact_avg(c) -> Column:
    """Mean of the non-null values, as double; null when there are none."""
    return F.avg(col_of(c).try_cast(EXACT)).cast("double")


# Per-user totals and means run on values scaled to whole numbers.  Values that
# are no number, or too large for 38 digits, are left out.
SCALE = 1_000_000


def _scaled(c) -> Column:
    return F.rint(col_of(c) * F.lit(SCALE)).try_cast("decimal(38,0)")


def scaled_sum(c) -> Column:
    """Sum of the non-null values (six decimal places), as double; null when none."""
    return F.sum(_scaled(c)).cast("double") / F.lit(float(SCALE))


def scaled_avg(c) -> Column:
    """Mean of the non-null values (six decimal places), as double; null when none."""
    return F.sum(_scaled(c)).cast("double") / (F.count(_scaled(c)) * F.lit(float(SCALE)))
