"""Streaming per-minute request counts per rate key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.plans.audit import rate_key, rate_limit_for
from viewcraft.session import use_utc, work_dir
from viewcraft.streaming.events import table_stream


def minute_counts(requests: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Requests per rate key and clock minute; windows stay open for rows up
    to ``lateness`` behind the newest request time."""
    keyed = requests.select(
        rate_key().alias("rate_key"), "path", F.col("request_time").cast("timestamp").alias("_ts")
    )
    return (
        keyed.withWatermark("_ts", lateness)
        .groupBy("rate_key", "path", F.window("_ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("rate_key", "path", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "requests")
    )


def run_rate_audit(spark: SparkSession, requests: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the minute-count query; each micro-batch's updated counts go to
    a folder named by its batch id (a replay replaces its own folder)."""
    use_utc(spark)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch_id={batch_id}"
        )

    return (
        minute_counts(requests)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest emitted count of every (rate key, minute) with its limit."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy("rate_key", "path", "window_start").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )
    limit = rate_limit_for("path")
    return latest.select(
        "rate_key", "path", "window_start", "requests", limit.alias("rate_limit"),
        (F.col("requests") > limit).alias("over_limit"),
    )


def stream_rate_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the request log and return per-minute request counts per rate
    key, flagged when above the path's limit."""
    target = out_dir or work_dir(spark, "rate_audit")
    run_rate_audit(spark, table_stream(spark, data_dir, "request_log"), target).awaitTermination()
    return latest_counts(spark, target)


ADMISSION_OUTPUT = "request_id long, rate_key string, rate_limit int, admitted boolean"
#: One entry in both arrays for each admitted request.
ADMISSION_STATE = "rate_keys array<string>, admitted_times array<long>"
#: Rate keys are decided in this many groups, as most keys have only a few requests.
KEY_GROUPS = 4096


def _admission_step(window_micros: int):
    """Per group of rate keys and micro-batch: decide this batch's requests in
    time order, starting from each key's admitted times kept in state."""

    def step(group, batches, state):
        from collections import defaultdict, deque

        import pandas as pd

        if state.hasTimedOut:
            state.remove()
            return
        kept = defaultdict(deque)
        for key, t in zip(*state.get) if state.exists else ():
            kept[key].append(t)
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(["_t", "request_id"])
        out = []
        for key, t, limit in zip(pdf["rate_key"], pdf["_t"], pdf["rate_limit"]):
            admitted = kept[key]
            while admitted and admitted[0] < t - window_micros:
                admitted.popleft()
            ok = len(admitted) < limit
            if ok:
                admitted.append(int(t))
            out.append(ok)
        # Requests from before the watermark no longer come, so older times can't count again.
        oldest = state.getCurrentWatermarkMs() * 1000 - window_micros
        times = [(key, t) for key, admitted in kept.items() for t in admitted if t >= oldest]
        state.update(([key for key, _ in times], [t for _, t in times]))
        state.setTimeoutTimestamp(int(pdf["_t"].iloc[-1] // 1000) + window_micros // 1000)
        yield pd.DataFrame(
            {
                "request_id": pdf["request_id"].astype("int64"),
                "rate_key": pdf["rate_key"],
                "rate_limit": pdf["rate_limit"].astype("int32"),
                "admitted": out,
            }
        )

    return step


def run_admission_stream(
    spark: SparkSession, requests: DataFrame, out_dir: str, window_seconds: int = 60, lateness: str = "10 minutes",
    trigger: dict | None = None,
):
    """Start the streaming in-process rate limiter.  Each rate key keeps the
    admitted request times of the last window as state (at most the limit),
    so a key's decisions continue across micro-batches; keys idle for a
    window past the watermark drop their state.  Requests of a key must
    arrive in time order across micro-batches for the decisions to equal a
    replay in time order."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    use_utc(spark)
    keyed = requests.select(
        "request_id",
        rate_key().alias("rate_key"),
        rate_limit_for("path").alias("rate_limit"),
        F.col("request_time").cast("timestamp").alias("_ts"),
        F.unix_micros(F.col("request_time").cast("timestamp")).alias("_t"),
    ).withWatermark("_ts", lateness)
    keyed = keyed.withColumn("key_group", F.pmod(F.xxhash64("rate_key"), F.lit(KEY_GROUPS)))
    decided = keyed.groupBy("key_group").applyInPandasWithState(
        _admission_step(int(window_seconds) * 1_000_000),
        ADMISSION_OUTPUT,
        ADMISSION_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/decisions/batch_id={batch_id}")

    return (
        decided.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_rate_admission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the request log through the in-process limiter and return every
    request's admission decision."""
    target = out_dir or work_dir(spark, "rate_admission")
    run_admission_stream(spark, table_stream(spark, data_dir, "request_log"), target).awaitTermination()
    return spark.read.parquet(f"{target}/decisions").select("request_id", "rate_key", "rate_limit", "admitted")
