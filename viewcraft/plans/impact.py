"""Which datasets a faulty one has reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.functions.text import strip_space
from viewcraft.session import stable, use_utc
from viewcraft.sources.tables import read_table


def _next_steps(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """For each reached dataset, the first later step to each dataset that is made from it."""
    links = edges.select("dataset", "target").distinct()
    asked = reached.join(links, "dataset").where("target <> source").select("dataset", "target", "at", "source", "steps")
    made = edges.select("dataset", "target", "at", F.col("at").alias("made_at"))
    # Going back in time, the last step seen is the next one; steps at the same time come too late.
    order = Window.partitionBy("dataset", "target").orderBy(F.desc("at"), F.col("made_at").asc_nulls_first())
    both = asked.unionByName(made, allowMissingColumns=True)
    both = both.withColumn("next", F.last("made_at", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = both.where("source is not null and next is not null")
    return found.select("source", F.col("target").alias("dataset"), F.col("next").alias("at"), (F.col("steps") + 1).alias("steps"))


def trace_impact(steps: DataFrame) -> DataFrame:
    """Pairs of datasets with a chain of ever later steps from the first to the second.

    Chains grow by one step a round.  Of all chains between two datasets only the one
    that arrives first is continued, as it can take every step that the others can.
    """
    edges = steps.select("executed_at", F.explode("input_sources").alias("dataset"), "output_targets")
    edges = edges.select("dataset", F.explode("output_targets").alias("target"), F.col("executed_at").alias("at"))
    named = (strip_space("dataset") != "") & (strip_space("target") != "") & (F.col("dataset") != F.col("target"))
    edges = stable(edges.where(named & F.col("at").isNotNull()).distinct(), "impact_edges")
    reached = edges.groupBy(F.col("dataset").alias("source"), F.col("target").alias("dataset")).agg(F.min("at").alias("at"))
    reached = stable(reached.select("*", F.lit(1).alias("steps"), F.lit(1).alias("length")), "impact")
    length = 1
    while not (fresh := reached.where(F.col("length") == length)).isEmpty():
        further = _next_steps(fresh.withColumn("steps", F.col("length")).drop("length"), edges)
        length += 1
        # ``length`` is that of the chain that arrives first, ``steps`` that of the shortest.
        rows = reached.unionByName(further.withColumn("length", F.col("steps")))
        first = F.min(F.struct("at", "length")).alias("first")
        rows = rows.groupBy("source", "dataset").agg(first, F.min("steps").alias("steps"))
        reached = stable(rows.select("source", "dataset", "first.at", "steps", "first.length"), "impact")
    return reached.select(
        F.col("source").alias("source_dataset"),
        F.col("dataset").alias("affected_dataset"),
        F.col("at").alias("affected_at"),
        F.col("steps").alias("fewest_steps"),
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets that each dataset of the recorded steps has affected, and since when."""
    use_utc(spark)
    return trace_impact(read_table(spark, data_dir, "lineage_steps"))
