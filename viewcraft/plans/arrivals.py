"""How late viewing data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.operators.windows import epoch_micros
from viewcraft.session import use_utc
from viewcraft.sources.broker import distinct_messages, parse_events
from viewcraft.sources.tables import read_table

_HOUR = 3_600_000_000


def arrival_curve(delays: DataFrame) -> DataFrame:
    """Share of each ``source`` that has arrived after so many whole hours.

    ``delays`` has a row for each arrival with its delay in microseconds; negative
    delays count as none.
    """
    hours = F.greatest(F.floor(F.col("delay") / _HOUR), F.lit(0)).cast("long")
    counts = delays.groupBy("source", hours.alias("delay_hours")).agg(F.count("*").alias("arrivals"))
    # One row for each hour that occurs.
    source = Window.partitionBy("source")
    so_far = F.sum("arrivals").over(source.orderBy("delay_hours"))
    return counts.withColumn("arrived_share", so_far / F.sum("arrivals").over(source))


def late_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the batch and stream data by hours after the session.

    An event of the session table arrives when its first version is loaded, a
    message when the broker receives it.
    """
    use_utc(spark)
    sessions = read_table(spark, data_dir, "watch_sessions").where("watch_date is not null")
    delay = lambda arrival: epoch_micros(arrival) - epoch_micros("watch_date")
    batch = sessions.groupBy("event_id").agg(F.min(delay("created_at")).alias("delay"))
    messages = parse_events(distinct_messages(read_table(spark, data_dir, "watch_events"))).where("error is null")
    stream = messages.select(F.lit("stream").alias("source"), delay("broker_time").alias("delay"))
    return arrival_curve(batch.select(F.lit("batch").alias("source"), "delay").union(stream))
