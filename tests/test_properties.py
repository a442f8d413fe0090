"""Property-based checks of small building blocks against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewcraft.functions.text import title_case

TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ éÉß-'1 2_.ōŌ\t")), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_title_case_is_python_title(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(title_case("t").alias("x")).collect()]
    assert got == [t.title() for t in texts]


def test_top_k_without_limit_numbers_every_row(spark):
    from pyspark.sql import functions as F

    from viewcraft.operators.topk import top_k

    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "g int, id int")
    got = [(r["rank"], r.id) for r in top_k(df, [F.col("g").desc(), F.col("id").asc()], None).orderBy("rank").collect()]
    expected = sorted(range(200), key=lambda i: (-(i % 7), i))
    assert got == list(zip(range(1, 201), expected))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=120), st.integers(1, 9))
def test_global_row_number_is_sorted_position(spark, values, parts):
    from pyspark.sql import functions as F

    from viewcraft.operators.topk import global_row_number

    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    got = {r.i: r.n for r in global_row_number(df, [F.col("v").asc(), F.col("i").desc()], "n", num_parts=parts)
           .collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], -i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}
