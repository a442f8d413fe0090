"""File readers and writers used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types (headers may hold spaces
    and brackets).  Inference reads the data once more; typed readers are
    preferred for large inputs."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_parquet_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or a partitioned folder (partition columns discovered)."""
    return spark.read.option("mergeSchema", False).parquet(path)


def write_parquet(df: DataFrame, path: str, truncate_to_millis: bool = True, mode: str = "overwrite") -> None:
    """Snappy Parquet; timestamps cut to milliseconds when asked."""
    out = df
    if truncate_to_millis:
        out = out.select(
            *[
                F.date_trunc("MILLISECOND", F.col(c)).cast(t).alias(c) if t in ("timestamp", "timestamp_ntz") else F.col(c)
                for c, t in df.dtypes
            ]
        )
    out.write.mode(mode).option("compression", "snappy").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "append") -> None:
    """Parquet partitioned by ``columns``.  Rows are clustered on them with
    the ``rebalance`` hint, so each task writes few files while a value
    holding many rows is still split over several writers."""
    df.hint("rebalance", *columns).write.mode(mode).partitionBy(*columns).parquet(path)


def append_table(df: DataFrame, path: str, stamp: bool = True) -> None:
    """Append rows to the Parquet table at ``path``, stamping ``created_at``
    and ``updated_at`` with the load time."""
    out = df
    if stamp:
        now = F.current_timestamp().cast("timestamp_ntz")
        out = out.withColumn("created_at", now).withColumn("updated_at", now)
    out.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)


def run_sql(spark: SparkSession, query: str, params: Mapping | None = None,
            views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL with named ``:parameters`` over DataFrames registered as
    temporary views under the given names."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(params or {}))
