"""Route distances and genre drop-off."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from viewcraft.plans.audience import genre_dropoff, route_distances


def test_route_distances(spark, mid_dir):
    routes = spark.read.parquet(f"{mid_dir}/playback_routes.parquet")
    got = route_distances(spark, mid_dir)
    assert got.count() == routes.count()
    assert got.where("distance_km < 0 OR distance_km > 20040 OR isnan(distance_km)").count() == 0
    same = routes.where("viewer_latitude = site_latitude AND viewer_longitude = site_longitude AND abs(site_latitude) <= 90")
    assert got.join(same, "route_id").where("distance_mi > 0.001").count() == 0


def test_genre_dropoff_equals_plain_counts(spark, mid_dir):
    shows = spark.read.parquet(f"{mid_dir}/show_catalog.parquet").toPandas().set_index("show_name")
    rows = spark.read.parquet(f"{mid_dir}/watch_sessions.parquet").where("user_id IS NOT NULL AND watch_date IS NOT NULL")
    rows = rows.where(F.col("watch_duration_minutes").isNotNull() & ~F.isnan("watch_duration_minutes"))
    want = {}
    for r in rows.select("user_id", "show_name", "watch_duration_minutes").collect():
        if r.show_name in shows.index and (runtime := int(shows.episode_minutes[r.show_name])):
            part = Decimal(str(r.watch_duration_minutes)) * 10 / runtime
            bucket = 0 if part < 0 else min(int(part) + 1, 11)
            want.setdefault((shows.genre[r.show_name], bucket), []).append(r.user_id)
    got = {(r.genre, r.bucket): (r.sessions, r.viewers) for r in genre_dropoff(spark, mid_dir).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}
