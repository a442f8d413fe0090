"""Where viewers watch from, and how far they get into a title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.functions.geo import haversine_distance
from viewcraft.sources.tables import read_table

_POINTS = ("viewer_latitude", "viewer_longitude", "site_latitude", "site_longitude")


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each viewer and the site that served them.

    Both distances are null where a coordinate is missing or off the globe.
    """
    valid = F.lit(True)
    for c in _POINTS:
        valid = valid & F.col(c).between(-90 if "latitude" in c else -180, 90 if "latitude" in c else 180)
    routes = read_table(spark, data_dir, "playback_routes")
    distances = (F.when(valid, haversine_distance(*_POINTS, unit)).alias(f"distance_{unit}") for unit in ("mi", "km"))
    return routes.select("route_id", "user_id", "site_code", *distances)


def genre_dropoff(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Sessions and viewers of each genre by the part of the runtime watched.

    Buckets 1 to ``buckets`` split the runtime evenly; 0 holds negative minutes
    and ``buckets + 1`` whole runtimes and more.  Limits are decimal, so 2.4 of 24
    minutes is exactly a tenth.
    """
    minutes, runtime = F.col("watch_duration_minutes"), F.col("episode_minutes")
    sessions = read_table(spark, data_dir, "watch_sessions").where(
        F.col("user_id").isNotNull() & F.col("watch_date").isNotNull() & minutes.isNotNull() & ~F.isnan(minutes)
    )
    catalog = read_table(spark, data_dir, "show_catalog").where("episode_minutes <> 0")
    watched = sessions.select("user_id", "show_name", minutes).join(
        catalog.select("show_name", "genre", "episode_minutes"), "show_name"
    )
    part = F.floor(minutes.try_cast("decimal(20,6)") * buckets / runtime) + 1
    bucket = F.when(minutes < 0, 0).when(minutes >= runtime, buckets + 1).otherwise(part).cast("int")
    counts = watched.groupBy("genre", bucket.alias("bucket")).agg(
        F.count("*").alias("sessions"), F.count_distinct("user_id").alias("viewers")
    )
    # One row for each genre and bucket.
    all_sessions = F.sum("sessions").over(Window.partitionBy("genre"))
    return counts.withColumn("session_share", F.col("sessions") / all_sessions)
