"""Landing-row typing, broker message validation and text helpers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from viewcraft.functions.text import normalize_show_name, title_case
from viewcraft.functions.urls import url_host, url_parameter, url_path
from viewcraft.sources.landing import type_landing_rows


@pytest.mark.parametrize(
    "text", ["sci-fi", "o'neil", "1st place", "ÉCOLE du ciel", "mixed CASE words", "a-b c", "Ōtsuki tales", ""]
)
def test_title_case_matches_python(spark, text):
    got = spark.range(1).select(title_case(F.lit(text)).alias("t")).first().t
    assert got == text.title()


def test_show_names_are_stripped_before_title_case(spark):
    got = spark.range(1).select(normalize_show_name(F.lit("  \tvelvet market  \t")).alias("t")).first().t
    assert got == "Velvet Market"


def test_landing_typing_and_rules(spark):
    rows = [
        (1, "f", " u1 ", "NA", "45.5", "2024-01-02 10:00:00", ""),
        (2, "f", "u2", "Show", "abc", "2024-01-02", "tv"),
        (3, "f", "u3", "Show", "-1", "2024-01-02T10:00:00", None),
        (4, "f", "u4", "Show", "1441", None, None),
        (5, "f", "u5", "Show", "12,5", "2024-01-02", None),
        (6, "f", "u6", "Show", "30", "2024-02-30 10:00:00", None),
        (7, "f", "u7", "Show", "nan", "yesterday", None),
        (8, "f", "null", "N/A", "<NA>", "NULL", "None"),
    ]
    df = spark.createDataFrame(
        rows, "line_no long, source_file string, user_id string, show_name string, "
              "watch_duration_minutes string, watch_date string, platform string")
    got = {r.line_no: r for r in type_landing_rows(df).collect()}
    assert got[1].user_id == " u1 " and got[1].show_name is None and got[1].watch_duration_minutes == 45.5
    assert got[1].platform is None and got[1].rule is None
    assert got[2].rule == "minutes_not_numeric" and got[5].rule == "minutes_not_numeric"
    assert got[3].rule == "minutes_out_of_range" and got[4].rule == "minutes_out_of_range"
    assert got[6].rule == "date_unparsable" and got[7].rule == "date_unparsable"
    assert got[8].rule is None and got[8].user_id is None and got[8].watch_date is None


def _python_valid(body: str) -> bool:
    import datetime as dt
    import re

    try:
        obj = json.loads(body)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    if not isinstance(obj.get("user_id"), str) or not isinstance(obj.get("show_name"), str):
        return False
    m = obj.get("watch_duration_minutes")
    if isinstance(m, bool) or m is None:
        return False
    if isinstance(m, str) and not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", m):
        return False
    if not isinstance(m, (int, float, str)):
        return False
    d = obj.get("watch_date")
    if not isinstance(d, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?", d):
        return False
    try:
        dt.datetime.fromisoformat(d[:26])
    except ValueError:
        return False
    return True


def test_url_parts(spark):
    # Made-up referrer URLs covering schemes, ports, case and parameters.
    cases = [
        ("https://WWW.Example.com:8443/a/b?utm_source=news&x=1", "WWW.Example.com:8443", "a/b", "news"),
        ("example.com", "example.com", "", None),
        ("http://example.com/?utm_source=", "example.com", "", None),
        ("android-app://com.app/path?q=1&utm_source=app", "com.app", "path", "app"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    got = df.select(url_host("u").alias("h"), url_path("u").alias("p"), url_parameter("u", "utm_source").alias("s"))
    assert [tuple(r) for r in got.collect()] == [c[1:] for c in cases]
