"""Overlaps of time intervals within a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def most_at_once(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """How many intervals of each ``key`` run at once.

    ``start`` and ``end`` are microseconds; an interval holds its start and not
    its end, and empty ones count for nothing.  Returns ``key``, ``peak`` (the
    most intervals at one moment), ``peak_at`` (the first such moment) and
    ``shared`` (microseconds during which two or more run).

    Intervals are cut at midnight, and starts and ends are swept in time order
    for each key and day, so a busy key takes as many tasks as it has days.
    """
    first, last = F.floor(F.col(start) / DAY), F.floor((F.col(end) - 1) / DAY)
    days = intervals.where(F.col(end) > F.col(start)).select(key, start, end, F.explode(F.sequence(first, last)).alias("_day"))
    begin = F.greatest(F.col(start), F.col("_day") * DAY)
    stop = F.least(F.col(end), (F.col("_day") + 1) * DAY)
    edge = lambda at, step: F.struct(at.alias("at"), F.lit(step).alias("step"))
    edges = days.select(key, "_day", F.explode(F.array(edge(begin, 1), edge(stop, -1))).alias("_edge")).select(key, "_day", "_edge.*")
    # At equal times intervals end before others start.
    sweep = Window.partitionBy(key, "_day").orderBy("at", "step")
    running = F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = edges.select(key, "at", running.alias("running"), (F.lead("at").over(sweep) - F.col("at")).alias("lasts"))
    # The greatest pair has the most intervals and, among equals, the first moment.
    peak = F.max(F.struct(F.col("running"), (-F.col("at")).alias("before")))
    shared = F.coalesce(F.sum(F.when(F.col("running") > 1, F.col("lasts"))), F.lit(0))
    found = swept.groupBy(key).agg(peak.alias("_peak"), shared.alias("shared"))
    return found.select(key, F.col("_peak.running").alias("peak"), (-F.col("_peak.before")).alias("peak_at"), "shared")
