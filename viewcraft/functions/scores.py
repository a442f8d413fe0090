"""Engagement formulas and the labels derived from thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of


def tiered(value, tiers: Sequence[tuple[float, str]], otherwise: str, op: str = ">=") -> Column:
    """First label whose threshold ``value`` meets, tried in order, else ``otherwise``.

    ``op`` is ">=" (value at or above the threshold) or "<=" (at or below).
    A null value falls through to ``otherwise``.
    """
    v = col_of(value)
    expr = None
    for threshold, label in tiers:
        cond = v >= threshold if op == ">=" else v <= threshold
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


# Session segments over a user's recent sessions.
def engagement_segment(rolling_engagement) -> Column:
    return tiered(rolling_engagement, [(80, "High Engagement"), (60, "Medium Engagement")], "Low Engagement")


def binge_segment(recent_binges) -> Column:
    return tiered(recent_binges, [(3, "Binge Watcher"), (1, "Occasional Binge")], "Regular Watcher")


def frequency_segment(hours_since_last) -> Column:
    return tiered(hours_since_last, [(24, "Daily User"), (168, "Weekly User")], "Occasional User", op="<=")


# User labels.
def activity_status(idle_days) -> Column:
    return tiered(idle_days, [(1, "Active"), (7, "Recent"), (30, "Occasional")], "Inactive", op="<=")


def user_engagement_level(avg_engagement) -> Column:
    return tiered(avg_engagement, [(80, "Highly Engaged"), (60, "Moderately Engaged")], "Low Engagement")


def retention_status(idle_days) -> Column:
    return tiered(idle_days, [(1, "Retained"), (7, "At Risk")], "Churned", op="<=")


# Show labels.
def show_engagement_level(avg_engagement) -> Column:
    return tiered(avg_engagement, [(80, "Highly Engaging"), (60, "Moderately Engaging")], "Low Engagement")


def binge_category(binge_ratio_pct) -> Column:
    return tiered(binge_ratio_pct, [(50, "Binge-Worthy"), (25, "Occasionally Binged")], "Regular Viewing")


def trend_status(idle_days) -> Column:
    return tiered(idle_days, [(1, "Trending"), (7, "Recent"), (30, "Stable")], "Declining", op="<=")


def content_stickiness(views_per_viewer) -> Column:
    return tiered(views_per_viewer, [(3, "High Stickiness"), (2, "Medium Stickiness")], "Low Stickiness")


def percentage(part, whole, places: int = 2) -> Column:
    """``round(100 * part / whole, places)`` computed in exact decimal
    arithmetic, so that halves round up the same way on every engine; null
    when ``whole`` is 0 or null."""
    num = col_of(part).cast("decimal(38,0)") * F.lit(100)
    ratio = F.try_divide(num, col_of(whole).cast("decimal(38,0)"))
    return F.round(ratio, places).cast("double")


def ratio_rounded(part, whole, places: int = 2, exact_type: str = "decimal(38,0)") -> Column:
    """``round(part / whole, places)`` in exact decimal arithmetic (halves
    round up), null when ``whole`` is 0 or null.  ``exact_type`` is the
    decimal type ``part`` is read as: whole numbers by default."""
    ratio = F.try_divide(col_of(part).cast(exact_type), col_of(whole).cast("decimal(38,0)"))
    return F.round(ratio, places).cast("double")


def capped_engagement(minutes, completion, is_binge, cap: float = 100.0) -> Column:
    """``least(cap, 50 + 0.1 * minutes + 0.3 * completion + 10 * binge)``;
    null when any input is null (``least`` alone would skip nulls)."""
    m, c, b = col_of(minutes), col_of(completion), col_of(is_binge)
    raw = F.lit(50.0) + F.lit(0.1) * m + F.lit(0.3) * c + F.lit(10.0) * b.cast("double")
    return F.when(m.isNull() | c.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(float(cap)), raw)
    )


def blended_engagement(minutes, completion, places: int = 3) -> Column:
    """``round(0.6 * minutes / 180 + 0.4 * completion, 3)``, half away from
    zero; null when either input is null or NaN."""
    m, c = col_of(minutes), col_of(completion)
    bad = m.isNull() | c.isNull() | F.isnan(m) | F.isnan(c)
    # 0.6 * m / 180 + 0.4 * c = (m + 120 c) / 300, evaluated in decimal
    # arithmetic so that exact halves round away from zero.
    numerator = m.try_cast("decimal(18,4)") + F.lit(120) * c.try_cast("decimal(18,6)")
    exact = numerator / F.lit(300).cast("decimal(3,0)")
    return F.when(bad, F.lit(None).cast("double")).otherwise(F.round(exact, places).cast("double"))
