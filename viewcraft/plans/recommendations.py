"""Titles that each viewer is likely to watch next.

A linear model over the catalogue predicts from the titles that a user has watched
how likely each other one is.  Its weights have a closed form (the shallow
autoencoder of Steck, 2019) that needs only the number of users who watched both
titles of each pair.  Spark counts the pairs and scores the users; the driver
solves for the weights, so its memory grows with the square of the catalogue
and not with the users.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.functions.text import strip_space
from viewcraft.operators.joins import bounded_broadcast
from viewcraft.plans.models import stg_sessions
from viewcraft.session import stable
from viewcraft.sources.tables import read_table

#: Weights are held back as if by this share of all users, so that chance pairs count for little.
RESTRAINT = 0.05
#: Matrix entries that a task holds at once.
BLOCK_ENTRIES = 4_000_000
#: The weights of more titles would not fit the driver.
MOST_TITLES = 20_000


def _title_key(name: str):
    return F.lower(strip_space(name))


def viewing_histories(sessions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each ``user_id`` with the set of catalogue titles they watched, as keys without
    case and surrounding space.  Users who watched none have an empty set."""
    known = catalogue.select(_title_key("show_name").alias("key")).distinct().withColumn("title", F.col("key"))
    watched = sessions.select("user_id", _title_key("show_name").alias("key")).distinct()
    return watched.join(bounded_broadcast(known), "key", "left").groupBy("user_id").agg(F.collect_set("title").alias("titles"))


def _watched_blocks(batches, keys: pa.Array):
    """User ids with a 0/1 matrix of the titles they watched; its last column is 1 for all."""
    rows = max(1, BLOCK_ENTRIES // (len(keys) + 1))
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            titles = part.column("titles")
            watched = np.zeros((len(part), len(keys) + 1), np.float32)
            watched[:, -1] = 1
            watched[pc.list_parent_indices(titles), pc.index_in(pc.list_flatten(titles), keys)] = 1
            yield part.column("user_id"), watched


def _pair_counts(histories: DataFrame, keys: pa.Array) -> np.ndarray:
    """How many users watched both titles of each pair; the last row and column count one title's users."""

    def count(batches):
        both = np.zeros((len(keys) + 1, len(keys) + 1))
        for _, watched in _watched_blocks(batches, keys):
            both += watched.T @ watched
        a, b = np.nonzero(np.triu(both))
        for start in range(0, len(a), 100_000):
            i, j = a[start : start + 100_000], b[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both[i, j].astype(np.int64))], ["a", "b", "users"])

    pairs = histories.mapInArrow(count, "a long, b long, users long").groupBy("a", "b").agg(F.sum("users").alias("users"))
    table = pairs.toArrow()
    a, b, users = (table.column(c).to_numpy() for c in ("a", "b", "users"))
    both = np.zeros((len(keys) + 1, len(keys) + 1))
    both[a, b] = both[b, a] = users
    return both


def title_weights(both: np.ndarray) -> np.ndarray:
    """How much each watched title (row) speaks for each other one (column).

    The last row holds every title's general appeal.
    """
    restraint = np.full(len(both), max(1.0, RESTRAINT * both[-1, -1]))
    restraint[-1] = 1e-3
    inverse = np.linalg.inv(both + np.diag(restraint))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights[:, :-1].astype(np.float32)


def recommend(sessions: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best unwatched titles of each user in ``sessions``, best first.

    Names are compared without case and surrounding space, and catalogue titles
    that are then equal count as one.  Equal scores are ranked by title.  A user has
    fewer than ``k`` rows only if fewer unwatched titles exist.
    """
    spark = sessions.sparkSession
    titles = catalogue.where("show_name IS NOT NULL").groupBy(_title_key("show_name").alias("key")).agg(F.min("show_name").alias("name"))
    titles = titles.orderBy("name").limit(MOST_TITLES + 1).toArrow()
    if len(titles) > MOST_TITLES:
        raise ValueError(f"the catalogue has more than {MOST_TITLES} titles")
    keys, names = (titles.column(c).combine_chunks() for c in ("key", "name"))
    histories = stable(viewing_histories(sessions, catalogue), "viewing_histories")
    model = spark.sparkContext.broadcast(title_weights(_pair_counts(histories, keys)))

    def suggest(batches):
        for users, watched in _watched_blocks(batches, keys):
            scores = watched @ model.value
            scores[watched[:, :-1] > 0] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(scores, best, axis=1)
            row, place = np.nonzero(np.isfinite(score))
            yield pa.RecordBatch.from_arrays(
                [
                    users.take(pa.array(row)),
                    pa.array((place + 1).astype(np.int32)),
                    names.take(pa.array(best[row, place])),
                    pa.array(score[row, place].astype(np.float64)),
                ],
                ["user_id", "rank", "show_name", "score"],
            )

    return histories.mapInArrow(suggest, "user_id string, rank int, show_name string, score double")


def viewer_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten catalogue titles that each viewer is most likely to watch next."""
    return recommend(stg_sessions(spark, data_dir), read_table(spark, data_dir, "show_catalog"), k)
