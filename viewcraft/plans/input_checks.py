"""Declared rules for the catalogue, policy, request, access and lineage tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.operators import checks, sequences
from viewcraft.operators.windows import epoch_micros
from viewcraft.session import use_utc, work_dir
from viewcraft.sources.tables import read_table

TABLES = ("show_catalog", "data_policies", "request_log", "access_log", "lineage_sources", "lineage_steps")
ACCESS_TYPES = ("read", "write", "export", "delete")
METHODS = ("GET", "POST", "OPTIONS")


def more_frequent_than(df: DataFrame, column: str, value: str) -> DataFrame:
    """The most frequent value of ``column`` if it is more frequent than ``value``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    most = counts.agg(
        F.max(F.struct("rows", column)).alias("most"),
        F.coalesce(F.max(F.when(F.col(column) == value, F.col("rows"))), F.lit(0)).alias("expected_rows"),
    )
    return most.where("most.rows > expected_rows").select("most.*", "expected_rows")


def overlapping_steps(steps: DataFrame) -> DataFrame:
    """Steps that end after the next step of their dataset has begun."""
    begin = epoch_micros("executed_at")
    end = begin + F.round(F.col("duration_seconds") * 1_000_000).cast("long")
    placed = steps.select("dataset_name", "step_id", F.struct("executed_at", "step_id").alias("place"), begin.alias("begin"), end.alias("end"))
    pairs = sequences.consecutive_pairs(placed, "place", ["step_id", "begin", "end"], ["dataset_name"])
    return pairs.where("prev_end > begin").select(
        "dataset_name", F.col("prev_step_id").alias("step_id"), F.col("step_id").alias("next_step_id")
    )


def table_violations(tables: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """Each check's name, its table and what breaks it: one row for each failure."""
    catalog, requests, accesses = tables["show_catalog"], tables["request_log"], tables["access_log"]
    sources, steps = tables["lineage_sources"], tables["lineage_steps"]
    row_checks = {
        "show_catalog": [
            checks.range_check("runtime_positive", "episode_minutes", low=0, strictly=True),
            checks.length_check("title_length", "show_name", 1, 200),
        ],
        "access_log": [checks.value_set_check("access_type_known", "access_type", ACCESS_TYPES)],
        "request_log": [checks.like_check("path_rooted", "path", ["/%"])],
        "lineage_sources": [checks.pair_check("update_after_creation", "updated_at", "created_at", ">=")],
    }
    rising = requests.withColumn("request_time", epoch_micros("request_time"))
    return [
        *((c.name, table, checks.violations(tables[table], c)) for table, own in row_checks.items() for c in own),
        ("access_has_policy", "access_log", checks.relationship_violations(accesses, "dataset_name", tables["data_policies"], "dataset_name")),
        ("access_mostly_read", "access_log", more_frequent_than(accesses, "access_type", "read")),
        ("methods_known", "request_log", checks.distinct_set_violations(requests, "method", METHODS)),
        ("request_id_sequential", "request_log", sequences.sequential_violations(requests, "request_id")),
        ("request_time_rising", "request_log", sequences.monotonic_violations(rising, "request_time", "request_id")),
        ("steps_exclusive", "lineage_steps", overlapping_steps(steps)),
        ("fewer_sources", "lineage_sources", checks.row_count_violations(sources, steps, fewer=True)),
    ]


def check_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Run all checks and write what fails.

    The table in ``out_dir`` has one row for each failure: ``check_name``,
    ``table_name`` and ``failing``, the row, value or pair of rows as JSON.
    """
    found = table_violations(tables)
    rows = [
        df.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), F.to_json(F.struct("*")).alias("failing"))
        for name, table, df in found
    ]
    reduce(DataFrame.unionByName, rows).write.mode("overwrite").parquet(out_dir)
    spark = tables["show_catalog"].sparkSession
    failures = spark.read.parquet(out_dir).groupBy("check_name").agg(F.count("*").alias("failures"))
    names = spark.createDataFrame([(name, table) for name, table, _ in found], "check_name string, table_name string")
    return names.join(failures, "check_name", "left").select("check_name", "table_name", F.coalesce("failures", F.lit(0)).alias("failures"))


def input_table_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the tables that jobs read, and keep the failing rows."""
    use_utc(spark)
    return check_tables({name: read_table(spark, data_dir, name) for name in TABLES}, out_dir or work_dir(spark, "failing_rows"))
