"""Lineage, governance and storage inventory.

Lineage sources and steps are append-only log tables; the summary and the
compliance report aggregate each log once and join the small per-dataset
results.  Source registration computes the row count and an
order-independent checksum in one pass over the data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.plans.models import raw_sessions
from viewcraft.session import ts_lit, use_utc, work_dir
from viewcraft.settings import DEFAULT_AS_OF
from viewcraft.sources.tables import read_table

# --------------------------------------------------------------- summary


def build_lineage_summary(sources: DataFrame, steps: DataFrame) -> DataFrame:
    per_source = sources.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("source_count"),
        F.array_sort(F.collect_set("type")).alias("source_types"),
        F.max("updated_at").alias("_last_source"),
    )
    per_step = steps.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("step_count"),
        F.array_sort(F.collect_set("type")).alias("step_types"),
        F.sum("records_processed").alias("_processed"),
        F.sum("records_failed").alias("_failed"),
        F.max("executed_at").alias("_last_step"),
    )
    both = per_source.join(per_step, "dataset_name", "full")
    empty = F.array().cast("array<string>")
    return both.select(
        "dataset_name",
        F.coalesce("source_count", F.lit(0)).cast("long").alias("source_count"),
        F.coalesce("source_types", empty).alias("source_types"),
        F.coalesce("step_count", F.lit(0)).cast("long").alias("step_count"),
        F.coalesce("step_types", empty).alias("step_types"),
        F.coalesce("_processed", F.lit(0)).cast("long").alias("total_records_processed"),
        F.coalesce("_failed", F.lit(0)).cast("long").alias("total_records_failed"),
        F.greatest("_last_source", "_last_step").alias("last_updated"),
    )


def lineage_summary(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Per dataset: registered sources, executed steps, rows processed and
    failed, and last update; the summary is exported as JSON lines and
    returned as read back from the export."""
    use_utc(spark)
    summary = build_lineage_summary(
        read_table(spark, data_dir, "lineage_sources"), read_table(spark, data_dir, "lineage_steps")
    )
    target = export_dir or work_dir(spark, "lineage_summary")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    summary.write.mode("overwrite").option("timestampNTZFormat", fmt).json(target)
    return spark.read.schema(summary.schema).option("timestampNTZFormat", fmt).json(target)


# ------------------------------------------------------------ compliance

RETENTION_DATASET = "user_watch_sessions"


def build_compliance_report(
    policies: DataFrame, access: DataFrame, sources: DataFrame, steps: DataFrame, sessions: DataFrame,
    as_of=DEFAULT_AS_OF, retention_dataset: str = RETENTION_DATASET,
) -> DataFrame:
    per_policy = policies.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.array_sort(F.collect_list("policy_name")).alias("policy_names"),
        F.min("retention_days").alias("min_retention_days"),
    )
    per_access = access.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("access_count"), F.max("access_time").alias("last_access")
    )
    with_sources = sources.select("dataset_name").distinct().withColumn("_has_source", F.lit(True))
    with_steps = steps.select("dataset_name").distinct().withColumn("_has_step", F.lit(True))
    report = (
        per_policy.join(per_access, "dataset_name", "left")
        .join(with_sources, "dataset_name", "left")
        .join(with_steps, "dataset_name", "left")
    )
    # Rows of the session table older than the retention limit; one count per
    # retention length held by the policies (a handful of values).
    as_of_ts = ts_lit(as_of)
    retention = per_policy.where(F.col("dataset_name") == retention_dataset).select("min_retention_days")
    dated = sessions.where(F.col("watch_date").isNotNull()).select("watch_date")
    past = (
        dated.crossJoin(F.broadcast(retention.where(F.col("min_retention_days").isNotNull())))
        .where(F.col("watch_date") < F.timestamp_add("DAY", -F.col("min_retention_days"), as_of_ts))
        .agg(F.count(F.lit(1)).alias("_past"))
    )
    report = report.crossJoin(F.broadcast(past))
    return report.select(
        "dataset_name",
        "policy_count",
        "policy_names",
        F.coalesce("access_count", F.lit(0)).cast("long").alias("access_count"),
        "last_access",
        (F.coalesce("_has_source", F.lit(False)) & F.coalesce("_has_step", F.lit(False))).alias("has_lineage"),
        F.col("min_retention_days").cast("int").alias("min_retention_days"),
        F.when(F.col("dataset_name") == retention_dataset, F.col("_past")).cast("long").alias("rows_past_retention"),
    )


def compliance_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per dataset with a policy: policies, accesses, lineage completeness
    and, for the session table, rows kept past retention."""
    use_utc(spark)
    return build_compliance_report(
        read_table(spark, data_dir, "data_policies"),
        read_table(spark, data_dir, "access_log"),
        read_table(spark, data_dir, "lineage_sources"),
        read_table(spark, data_dir, "lineage_steps"),
        raw_sessions(spark, data_dir),
        as_of,
    )


# ------------------------------------------------------------ registration


def content_checksum(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``checksum``, the hex form of the sum (mod
    2^64) of a 64-bit hash of every row.  A sum does not depend on row order
    or partitioning, so equal multisets of rows give equal checksums."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    total = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h).alias("_sum"))
    folded = F.pmod(F.col("_sum"), F.lit(str(2**64)).cast("decimal(38,0)"))
    return total.select(
        "row_count", F.lpad(F.lower(F.conv(folded.cast("string"), 10, 16)), 16, "0").alias("checksum")
    )


def source_record(df: DataFrame, name: str, kind: str = "parquet") -> DataFrame:
    """Lineage source record of a table: name, type, row count, schema and checksum."""
    schema = F.create_map(*[x for c, t in df.dtypes for x in (F.lit(c), F.lit(t))])
    return content_checksum(df).select(
        F.lit(name).alias("name"), F.lit(kind).alias("type"), "row_count", schema.alias("schema_fields"), "checksum"
    )


def lineage_record(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ("watch_sessions", "session_csv_rows"),
    log_dir: str | None = None,
) -> DataFrame:
    """Register each table as a lineage source (row count, schema, checksum),
    append the records to the source log and a step record (rows processed
    and failed) to the step log; returns this run's source records."""
    use_utc(spark)
    log = log_dir or work_dir(spark, "lineage_log")
    records = None
    for name in tables:
        rec = source_record(read_table(spark, data_dir, name), name)
        records = rec if records is None else records.unionByName(rec)
    run = os.urandom(8).hex()
    stamped = records.withColumn("run_id", F.lit(run)).withColumn(
        "registered_at", F.current_timestamp().cast("timestamp_ntz")
    )
    stamped.write.mode("append").parquet(f"{log}/sources")
    stored = spark.read.parquet(f"{log}/sources").where(F.col("run_id") == run)
    step = stored.agg(
        F.lit("register_sources").alias("name"),
        F.lit("extract").alias("type"),
        F.sum("row_count").alias("records_processed"),
        F.lit(0).cast("long").alias("records_failed"),
        F.max("registered_at").alias("executed_at"),
    ).withColumn("run_id", F.lit(run))
    step.write.mode("append").parquet(f"{log}/steps")
    return stored.select("name", "type", "row_count", "schema_fields", "checksum")


# -------------------------------------------------------------- inventory

INPUT_TABLES = (
    "watch_sessions", "session_csv_rows", "watch_events", "show_catalog", "request_log", "access_log",
    "data_policies", "lineage_sources", "lineage_steps",
)


def file_inventory(spark: SparkSession, data_dir: str, tables: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """One row per data file of the input tables with the rows and row groups
    recorded in its footer.  File names come from the tables' file listings;
    the footers are read by the executors, one task per group of files."""
    listed = []
    for name in tables:
        try:
            files = read_table(spark, data_dir, name).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # this folder lacks the table
        listed += [(name, f) for f in files]
    # Defined here so that it is shipped to the Python workers by value.
    def footer_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in batches:
            rows, groups = [], []
            for uri in pdf["file_path"]:
                fs, path = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(path) as fh:
                    meta = pq.ParquetFile(fh).metadata
                rows.append(meta.num_rows)
                groups.append(meta.num_row_groups)
            yield pd.DataFrame(
                {
                    "table_name": pdf["table_name"],
                    "file_name": pdf["file_path"].map(lambda p: p.rstrip("/").rsplit("/", 1)[-1]),
                    "row_count": pd.Series(rows, dtype="int64"),
                    "row_groups": pd.Series(groups, dtype="int32"),
                }
            )

    files = spark.createDataFrame(listed, "table_name string, file_path string")
    parts = max(1, min(len(listed), int(spark.conf.get("spark.sql.shuffle.partitions", "200"))))
    return files.repartition(parts).mapInPandas(
        footer_stats, "table_name string, file_name string, row_count long, row_groups int"
    )
