"""Results that only go wrong on inputs too large to be sampled whole, on late
deliveries or on values that are no usable numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from viewcraft.operators.sequences import consecutive_pairs
from viewcraft.operators.topk import global_row_number
from viewcraft.plans import models
from viewcraft.session import stable
from viewcraft.sources.tables import read_table

ROWS = 400_000


@pytest.fixture(scope="module")
def many(spark):
    """Shuffled numbers with columns that aren't part of the order."""
    return spark.range(ROWS).select(
        (F.col("id") * 7919 % ROWS).alias("n"), F.xxhash64("id").alias("extra"), F.lit("x").alias("more")
    )


def test_row_numbers_of_many_rows(many):
    ranked = global_row_number(many, [F.col("n")], num_parts=16)
    assert ranked.where(F.col("rank") != F.col("n") + 1).count() == 0


def test_neighbours_of_many_rows(many):
    pairs = consecutive_pairs(many, "n", ["n", "extra"], num_parts=16)
    assert pairs.count() == ROWS - 1
    assert pairs.where("n <> prev_n + 1").count() == 0


def test_sliced_session_windows_equal_ordinary_ones(spark, mid_dir):
    staged = models.build_stg_sessions(read_table(spark, mid_dir, "watch_sessions"))
    staged = stable(staged.dropDuplicates(["event_id"]))
    ordinary = models.add_session_windows(staged)
    sliced = models._sliced_windows(staged, 7, num_parts=16)
    assert ordinary.exceptAll(sliced.select(ordinary.columns)).count() == 0


def test_odd_numbers_pass_through_the_fact(spark, mid_dir):
    raw = read_table(spark, mid_dir, "watch_sessions").limit(200)
    odd = raw.withColumn("engagement_score", F.lit(float("nan"))).withColumn("watch_duration_minutes", F.lit(1e13))
    built = models.build_user_engagement(models.build_stg_sessions(odd))
    assert built.agg(F.max("cumulative_watch_time")).first()[0] >= 1e13
