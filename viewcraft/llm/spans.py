"""Finding, describing and replacing spans of text with DataFrame functions.

A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive)
and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str, kind: int, only_if: Column) -> Column:
    """All leftmost non-overlapping matches of a Java pattern, in order.

    Texts for which ``only_if`` isn't true are skipped; it should be a cheap test
    that every text with a match passes.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(only_if, F.aggregate(pairs, start, add, lambda state: state["spans"])).otherwise(F.array().cast(SPAN))


def describe(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, kinds)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    """How many spans have a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """Put ``mark`` in the place of each span; ``spans`` are sorted by start.

    Overlapping spans are replaced together.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        out = F.when(span["start"] >= state["at"], fresh).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    return F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
