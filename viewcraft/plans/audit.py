"""Request-log analytics: rate-limit replays, blocked clients, API and
business metric rollups and referrer breakdowns.

The rate limiter keys requests by the user (or, when anonymous, the client
address) joined with the exact path, and allows a per-path number of
requests per minute.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.functions.urls import url_host, url_parameter, url_path
from viewcraft.operators.joins import bounded_broadcast
from viewcraft.operators.windows import epoch_micros, with_bursts, with_trailing_count
from viewcraft.plans.models import stg_sessions
from viewcraft.session import stable, use_utc
from viewcraft.settings import DEFAULT_AS_OF, DEFAULT_RATE_LIMIT, ENDPOINT_RATE_LIMITS, RATE_WINDOW_SECONDS
from viewcraft.sources.broker import distinct_messages, parse_events
from viewcraft.sources.landing import type_landing_rows
from viewcraft.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "request_log")


def rate_limit_for(path) -> Column:
    """Requests allowed per minute for an exact path."""
    p = F.col(path) if isinstance(path, str) else path
    expr = None
    for endpoint, limit in ENDPOINT_RATE_LIMITS.items():
        expr = F.when(p == endpoint, limit) if expr is None else expr.when(p == endpoint, limit)
    return expr.otherwise(DEFAULT_RATE_LIMIT).cast("int")


def rate_key() -> Column:
    """The user id, or the client address when anonymous, joined with the path."""
    return F.concat_ws(":", F.coalesce(F.col("user_id"), F.col("client_ip")), F.col("path"))


def build_rate_window_audit(log: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    keyed = log.select("request_id", "request_time", "path", rate_key().alias("rate_key"))
    counted = with_trailing_count(keyed, "rate_key", "request_time", "request_id", window_seconds, "prior_requests")
    limit = rate_limit_for("path")
    return counted.select(
        "request_id",
        "rate_key",
        limit.alias("rate_limit"),
        "prior_requests",
        (F.col("prior_requests") < limit).alias("allowed"),
        F.greatest(F.lit(0), limit - F.col("prior_requests")).cast("int").alias("remaining"),
    )


def rate_window_audit(spark: SparkSession, data_dir: str, window_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Replay the request log through the shared-store limiter: requests in
    the last minute of the same key, rejected ones included, decide."""
    return build_rate_window_audit(requests(spark, data_dir), window_seconds)


def _admit_batches(window_micros: int):
    """Admission scan over congested requests sorted by (rate_key, burst, time, id).

    ``_sure`` is the number of earlier requests in the window that were
    admitted for certain; the state is the admitted congested times of the
    current burst inside the window: at most ``rate_limit`` entries.
    """

    def scan(batches):
        key = None
        admitted: deque = deque()
        for pdf in batches:
            keys = list(zip(pdf["rate_key"], pdf["_burst"]))
            times = pdf["_t"].tolist()
            limits = pdf["rate_limit"].tolist()
            sure = pdf["_sure"].tolist()
            out = []
            for k, t, limit, known in zip(keys, times, limits, sure):
                if k != key:
                    key, admitted = k, deque()
                while admitted and admitted[0] < t - window_micros:
                    admitted.popleft()
                ok = known + len(admitted) < limit
                if ok:
                    admitted.append(t)
                out.append(ok)
            yield pd.DataFrame(
                {
                    "request_id": pdf["request_id"],
                    "rate_key": pdf["rate_key"],
                    "rate_limit": pdf["rate_limit"].astype("int32"),
                    "admitted": out,
                }
            )

    return scan


def build_rate_admission(log: DataFrame, window_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Only admitted requests use up the quota, so a decision can depend on
    the earlier ones of its key.

    A request with fewer than ``rate_limit`` earlier requests of any status
    in its window is admitted whatever happened before; these are found with
    the time-bucketed trailing count, in parallel.  Only the remaining
    (congested) requests are scanned in time order, each starting from the
    number of certainly admitted requests in its window, with the admitted
    congested times as the only state.  After a full window without congested
    requests that state is empty, so a key's requests are cut there and its bursts
    are scanned in parallel.  Only a key that is never below its limit for a
    whole window stays in one task, with bounded memory.
    """
    keyed = log.select(
        "request_id",
        "request_time",
        rate_key().alias("rate_key"),
        rate_limit_for("path").alias("rate_limit"),
    )
    counted = with_trailing_count(
        keyed, "rate_key", "request_time", "request_id", window_seconds, "_all", include_start=True
    ).withColumn("_easy", F.col("_all") < F.col("rate_limit"))
    sure = with_trailing_count(
        counted.withColumn("_easy_w", F.col("_easy").cast("long")),
        "rate_key", "request_time", "request_id", window_seconds, "_sure", include_start=True, weight="_easy_w",
    )
    sure = stable(
        sure.select("request_id", "rate_key", "rate_limit", "_easy", "_sure", epoch_micros("request_time").alias("_t")),
        "counted_requests",
    )
    easy = sure.where(F.col("_easy")).select("request_id", "rate_key", "rate_limit", F.lit(True).alias("admitted"))
    congested = with_bursts(sure.where(~F.col("_easy")), "rate_key", "_t", int(window_seconds) * 1_000_000, "_burst")
    ordered = congested.repartition("rate_key", "_burst").sortWithinPartitions("rate_key", "_burst", "_t", "request_id")
    scanned = ordered.mapInPandas(
        _admit_batches(int(window_seconds) * 1_000_000),
        "request_id long, rate_key string, rate_limit int, admitted boolean",
    )
    return easy.unionByName(scanned)


def rate_admission(spark: SparkSession, data_dir: str, window_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Replay the request log through the in-process limiter, where only
    admitted requests count against the per-minute quota."""
    return build_rate_admission(requests(spark, data_dir), window_seconds)


def build_suspicious_clients(log: DataFrame, block_at: int = 11) -> DataFrame:
    agent = F.col("user_agent")
    suspicious = log.where(agent.isNull() | (agent == "") | (agent == "python-requests"))
    # A per-client limit of ``block_at`` rows lets Spark keep only that many
    # rows per client in each task before the shuffle.
    order = Window.partitionBy("client_ip").orderBy("request_time", "request_id")
    nth = (
        suspicious.select("client_ip", "request_time", "request_id")
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == block_at)
        .select(
            "client_ip",
            F.col("request_id").alias("blocked_request_id"),
            F.col("request_time").alias("blocked_at"),
        )
    )
    later = log.join(nth, "client_ip").where(
        (F.col("request_time") > F.col("blocked_at"))
        | ((F.col("request_time") == F.col("blocked_at")) & (F.col("request_id") >= F.col("blocked_request_id")))
    )
    return later.groupBy("client_ip", "blocked_request_id", "blocked_at").agg(
        F.count(F.lit(1)).alias("rejected_requests")
    )


def suspicious_clients(spark: SparkSession, data_dir: str, block_at: int = 11) -> DataFrame:
    """Clients blocked after repeated requests with an empty or script user agent."""
    return build_suspicious_clients(requests(spark, data_dir), block_at)


# Upper bounds of the response-time histogram, in seconds.
DURATION_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))


def build_ops_metrics_rollup(log: DataFrame, buckets=DURATION_BUCKETS) -> DataFrame:
    rt = F.col("response_time")
    null_int = F.lit(None).cast("int")
    null_double = F.lit(None).cast("double")
    counts = log.groupBy("method", F.col("path").alias("endpoint"), "status_code").agg(
        F.count(F.lit(1)).cast("double").alias("value")
    ).select(F.lit("requests").alias("metric"), "method", "endpoint", "status_code", null_double.alias("le"), "value")
    per_endpoint = log.groupBy("method", F.col("path").alias("endpoint")).agg(
        *[F.count_if(rt <= le).alias(f"_b{i}") for i, le in enumerate(buckets)],
        F.sum("response_time").alias("_sum"),
        F.count(F.lit(1)).alias("_count"),
    )
    entries = [
        F.struct(
            F.lit("duration_bucket").alias("metric"),
            F.lit(float(le)).alias("le"),
            F.col(f"_b{i}").cast("double").alias("value"),
        )
        for i, le in enumerate(buckets)
    ]
    entries += [
        F.struct(F.lit("duration_sum").alias("metric"), null_double.alias("le"), F.col("_sum").alias("value")),
        F.struct(
            F.lit("duration_count").alias("metric"), null_double.alias("le"), F.col("_count").cast("double").alias("value")
        ),
    ]
    histo = per_endpoint.select("method", "endpoint", F.explode(F.array(*entries)).alias("_e")).select(
        "_e.metric", "method", "endpoint", null_int.alias("status_code"), "_e.le", "_e.value"
    )
    return counts.unionByName(histo)


def ops_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts by method, path and status, and cumulative
    response-time histograms per method and path."""
    return build_ops_metrics_rollup(requests(spark, data_dir))


def build_referrer_breakdown(log: DataFrame) -> DataFrame:
    ref = F.col("referrer")
    parts = log.where(ref.isNotNull()).select(
        url_host(ref).alias("host"), url_path(ref).alias("path"), url_parameter(ref, "utm_source").alias("utm_source")
    )
    return parts.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
        F.count_if(F.col("utm_source").isNotNull()).alias("tagged_requests"),
    )


def referrer_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer URLs split into host, path and campaign source; requests per host."""
    return build_referrer_breakdown(requests(spark, data_dir))


def build_business_metrics(
    fact: DataFrame, catalog: DataFrame, parsed_events: DataFrame, typed_landing: DataFrame
) -> DataFrame:
    """Long rows ``(metric, dimension, value)``:

    * ``engagement_by_content_type`` — mean engagement of sessions per
      catalogue content type (shows not in the catalogue under 'unknown');
    * ``active_users`` — distinct users per watch day;
    * ``events_by_status`` — distinct broker messages that are valid or
      invalid;
    * ``validation_errors`` — invalid broker messages per error, and landed
      rows per broken rule (dimension prefixed by its source).
    """
    types = catalog.select("show_name", "content_type").dropDuplicates(["show_name"])
    by_type = (
        fact.join(bounded_broadcast(types), "show_name", "left")
        .groupBy(F.coalesce("content_type", F.lit("unknown")).alias("dimension"))
        .agg(F.avg("engagement_score").alias("value"))
        .select(F.lit("engagement_by_content_type").alias("metric"), "dimension", "value")
    )
    active = fact.groupBy(F.to_date("watch_date").cast("string").alias("dimension")).agg(
        F.count_distinct("user_id").cast("double").alias("value")
    ).select(F.lit("active_users").alias("metric"), "dimension", "value")
    status = parsed_events.groupBy(
        F.when(F.col("error").isNull(), "valid").otherwise("invalid").alias("dimension")
    ).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("events_by_status").alias("metric"), "dimension", "value"
    )
    event_errors = parsed_events.where(F.col("error").isNotNull()).groupBy(
        F.concat(F.lit("stream: "), F.col("error")).alias("dimension")
    ).agg(F.count(F.lit(1)).cast("double").alias("value"))
    landing_errors = typed_landing.where(F.col("rule").isNotNull()).groupBy(
        F.concat(F.lit("landing: "), F.col("rule")).alias("dimension")
    ).agg(F.count(F.lit(1)).cast("double").alias("value"))
    errors = event_errors.unionByName(landing_errors).select(
        F.lit("validation_errors").alias("metric"), "dimension", "value"
    )
    return by_type.unionByName(active).unionByName(status).unionByName(errors)


def business_metrics_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Business metrics over sessions, broker messages and landed rows."""
    use_utc(spark)
    fact = stg_sessions(spark, data_dir, as_of or DEFAULT_AS_OF)
    parsed = parse_events(distinct_messages(read_table(spark, data_dir, "watch_events")))
    landing = type_landing_rows(read_table(spark, data_dir, "session_csv_rows"))
    return build_business_metrics(fact, read_table(spark, data_dir, "show_catalog"), parsed, landing)
