"""Suggested titles against the promises of the job and held-out viewing."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from viewcraft.plans.models import stg_sessions
from viewcraft.plans.recommendations import recommend, title_weights, viewer_recommendations
from viewcraft.sources.tables import read_table

CATALOGUE = [(f"Title {i:02}",) for i in range(30)]


def sessions_of(spark, rows):
    return spark.createDataFrame(rows, "user_id string, show_name string")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_viewer_gets_ten_unwatched_titles(spark, request, folder):
    data = request.getfixturevalue(folder)
    watched, catalogue = defaultdict(set), {r[0] for r in read_table(spark, data, "show_catalog").select("show_name").collect()}
    for user, show in stg_sessions(spark, data).select("user_id", "show_name").distinct().collect():
        watched[user].add(show.strip().lower())
    found = defaultdict(list)
    for row in viewer_recommendations(spark, data).collect():
        found[row.user_id].append(row)
    assert set(found) == set(watched)
    for user, rows in found.items():
        rows.sort(key=lambda r: r.rank)
        names = [r.show_name for r in rows]
        assert [r.rank for r in rows] == list(range(1, 11)) and len(set(names)) == 10
        assert set(names) <= catalogue and not {n.lower() for n in names} & watched[user]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_suggestions_follow_a_viewers_taste(spark):
    """Made-up viewers watch titles of one half of the catalogue only."""
    rng = np.random.default_rng(3)
    rows = [(f"u{u}", f" title {i:02} ") for u in range(200) for i in 15 * (u % 2) + rng.choice(15, 8, replace=False)]
    found = recommend(sessions_of(spark, rows), spark.createDataFrame(CATALOGUE, "show_name string"), k=5).collect()
    assert len(found) == 1000
    assert all(int(r.show_name[-2:]) // 15 == int(r.user_id[1:]) % 2 for r in found)


def test_few_titles_left_and_viewers_without_catalogue_titles(spark):
    rows = [("all", name) for name, in CATALOGUE[:-2]] + [("none", "Unlisted"), ("one", "Title 00"), ("one", "Title 00")]
    catalogue = spark.createDataFrame(CATALOGUE, "show_name string")
    found = recommend(sessions_of(spark, rows), catalogue)
    assert Counter(r.user_id for r in found.collect()) == {"all": 2, "none": 10, "one": 10}
    assert recommend(sessions_of(spark, []), catalogue).count() == 0
    assert recommend(sessions_of(spark, rows), catalogue.limit(0)).count() == 0


def test_weights_solve_the_ridge_regression_of_each_title():
    watched = np.hstack([np.random.default_rng(1).integers(0, 2, (300, 6)), np.ones((300, 1), int)]).astype(float)
    weights = title_weights(watched.T @ watched)
    for title in range(6):
        others = [i for i in range(7) if i != title]
        x, restraint = watched[:, others], np.diag([15.0] * 5 + [1e-3])
        expected = np.linalg.solve(x.T @ x + restraint, x.T @ watched[:, title])
        assert np.allclose(weights[others, title], expected, atol=1e-5)


def test_held_out_titles_are_found_about_as_often_as_by_popularity(spark, mid_dir):
    """The title a user discovered last is held out, as in production it isn't known yet."""
    catalogue = read_table(spark, mid_dir, "show_catalog")
    sessions = stg_sessions(spark, mid_dir).join(F.broadcast(catalogue.select("show_name")), "show_name")
    first = sessions.groupBy("user_id", "show_name").agg(F.min(F.struct("watch_date", "event_id")).alias("at"))
    user = Window.partitionBy("user_id")
    last = first.withColumn("n", F.count("*").over(user)).withColumn("r", F.row_number().over(user.orderBy(F.desc("at"))))
    held = {r.user_id: r.show_name for r in last.where("r = 1 AND n >= 5").collect()}
    rest = last.where("r > 1 OR n < 5").select("user_id", "show_name").toPandas()
    popular = [name for name, _ in Counter(rest.show_name).most_common()]
    seen = rest.groupby("user_id").show_name.agg(set)
    plain = sum(held[u] in [t for t in popular if t not in seen[u]][:10] for u in held)
    found = recommend(spark.createDataFrame(rest), catalogue).collect()
    ours = sum(held.get(r.user_id) == r.show_name for r in found)
    assert ours >= 0.8 * plain
