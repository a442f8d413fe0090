"""Enforcing retention policies on stored datasets."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewcraft.session import ts_lit, use_utc, work_dir
from viewcraft.settings import DEFAULT_AS_OF
from viewcraft.sources.tables import read_table

#: Governed datasets: name in the policies, input table, and the time that ages a row.
DATASETS = (
    ("user_watch_sessions", "watch_sessions", "watch_date"),
    ("stream_watch_events", "watch_events", "broker_time"),
    ("request_audit", "request_log", "request_time"),
)
_AUDIT = (
    "dataset_name string, retention_days int, rows_removed long, rows_kept long, oldest_kept timestamp_ntz, "
    "as_of timestamp_ntz, version int, location string"
)


def store_unexpired(dataset: DataFrame, time: str, days: int | None, path: str, as_of=DEFAULT_AS_OF):
    """Write the rows of ``dataset`` that are at most ``days`` days old at ``as_of``.

    Rows without a time stay, and with ``days`` None all rows do.  Returns the rows
    removed, the rows kept and the earliest time kept, all observed while writing.
    """
    seen, kept = (Observation(f"{name}_{uuid.uuid4().hex[:8]}") for name in ("seen", "kept"))
    rows = dataset.observe(seen, F.count(F.lit(1)).alias("rows"))
    if days is not None:
        expired = F.col(time) < F.timestamp_add("DAY", F.lit(-int(days)), ts_lit(as_of))
        rows = rows.where(~F.coalesce(expired, F.lit(False)))
    rows = rows.observe(kept, F.count(F.lit(1)).alias("rows"), F.min(time).alias("oldest"))
    rows.write.parquet(path)
    return seen.get["rows"] - kept.get["rows"], kept.get["rows"], kept.get["oldest"]


def latest_versions(spark: SparkSession, audit_path: str, schema: str, name: str) -> dict:
    """Version and location in force of each dataset that an audit table names; none before the first run."""
    try:
        versions = spark.read.schema(schema).parquet(audit_path).groupBy(name)
        return {r[name]: r.last for r in versions.agg(F.max(F.struct("version", "location")).alias("last")).collect()}
    except AnalysisException:
        return {}


def enforce_retention(spark: SparkSession, data_dir: str, store_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store each governed dataset without its expired rows and record what went.

    The shortest retention among a dataset's policies holds.  Each run writes a new
    version of a dataset under ``store_dir`` from its last one (first from the input
    table) and then a row of the ``audit`` table, which names the version that holds;
    a run that is stopped in between leaves the last version in force.  Versions
    named by earlier audit rows can be deleted from storage.
    """
    use_utc(spark)
    audit_path = f"{store_dir}/audit"
    latest = latest_versions(spark, audit_path, _AUDIT, "dataset_name")
    limits = read_table(spark, data_dir, "data_policies").where(F.col("dataset_name").isin([name for name, _, _ in DATASETS]))
    limits = {r.dataset_name: r.days for r in limits.groupBy("dataset_name").agg(F.min("retention_days").alias("days")).collect()}
    records = []
    for name, table, time in DATASETS:
        version, source = latest.get(name) or (0, None)
        dataset = read_table(spark, data_dir, table) if source is None else spark.read.parquet(source)
        path = f"{store_dir}/{name}/{version + 1}-{uuid.uuid4().hex[:8]}"
        days = limits.get(name)
        records.append((name, days, *store_unexpired(dataset, time, days, path, as_of), version + 1, path))
    columns = [c for c in _AUDIT.split(", ") if not c.startswith("as_of")]
    audit = spark.createDataFrame(records, ", ".join(columns)).withColumn("as_of", ts_lit(as_of))
    audit.coalesce(1).write.mode("append").parquet(audit_path)
    return audit


def retention_enforce(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Rows removed from and kept in each governed dataset."""
    audit = enforce_retention(spark, data_dir, store_dir or work_dir(spark, "retention"), as_of)
    return audit.select("dataset_name", "retention_days", "rows_removed", "rows_kept", "oldest_kept")
