"""Generic data checks.

A check returns its violations: a row-level check marks the rows that break
it, an aggregate check compares a table statistic with bounds, and a schema
check looks at column names and types only.  :func:`run_checks` evaluates a
list of them with as few passes over the data as possible: every row-level
check and every statistic becomes one column of a single aggregation, each
uniqueness check adds one grouped aggregation, and schema checks read only
the DataFrame's schema.

Following the usual convention, a row predicate that evaluates to null
passes (it is not counted as a violation) unless the check says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of


@dataclass
class RowCheck:
    """Rows where ``violation`` is true break the check."""

    name: str
    violation: Column


@dataclass
class StatCheck:
    """The statistic ``stat`` over the table must lie in [low, high]
    (either bound may be None)."""

    name: str
    stat: Column
    low: float | None = None
    high: float | None = None
    strictly: bool = False


@dataclass
class UniqueCheck:
    """Key values of ``columns`` occurring more than once; keys that are null
    in every column are skipped when ``skip_all_null``."""

    name: str
    columns: Sequence[str]
    skip_all_null: bool = False


@dataclass
class SchemaCheck:
    """A check on the schema alone; ``test`` maps (names, types) to the
    number of violations."""

    name: str
    test: object = field(repr=False)


# ---------------------------------------------------------- row checks


def _violated(pred: Column, null_fails: bool = False) -> Column:
    """True where ``pred`` is false (and, with ``null_fails``, where it is null)."""
    return ~pred if not null_fails else ~F.coalesce(pred, F.lit(False))


def _guard(violation: Column, row_condition: Column | None) -> Column:
    return violation if row_condition is None else (row_condition & violation)


def range_check(name, c, low=None, high=None, strictly=False, row_condition=None) -> RowCheck:
    c = col_of(c)
    pred = F.lit(True)
    if low is not None:
        pred = pred & ((c > low) if strictly else (c >= low))
    if high is not None:
        pred = pred & ((c < high) if strictly else (c <= high))
    return RowCheck(name, _guard(_violated(pred), row_condition))


def expression_check(name, expr: Column | str, row_condition=None) -> RowCheck:
    pred = F.expr(expr) if isinstance(expr, str) else expr
    return RowCheck(name, _guard(_violated(pred), row_condition))


def not_null_check(name, c, row_condition=None) -> RowCheck:
    return RowCheck(name, _guard(col_of(c).isNull(), row_condition))


def null_check(name, c, row_condition=None) -> RowCheck:
    return RowCheck(name, _guard(col_of(c).isNotNull(), row_condition))


def not_blank_check(name, c, trim_whitespace=True, row_condition=None) -> RowCheck:
    c = col_of(c)
    text = F.trim(c) if trim_whitespace else c
    return RowCheck(name, _guard(text == "", row_condition))


def value_set_check(name, c, values, row_condition=None, negate=False) -> RowCheck:
    """Values must be in ``values`` (a null value fails), or with ``negate``
    must not be (a null value passes)."""
    c = col_of(c)
    if negate:
        return RowCheck(name, _guard(c.isin(list(values)), row_condition))
    return RowCheck(name, _guard(_violated(c.isin(list(values)), null_fails=True), row_condition))


def like_check(name, c, patterns, match_on="any", negate=False, row_condition=None) -> RowCheck:
    c = col_of(c)
    tests = [(~c.like(p)) if negate else c.like(p) for p in patterns]
    combined = tests[0]
    for t in tests[1:]:
        combined = (combined | t) if match_on == "any" else (combined & t)
    return RowCheck(name, _guard(_violated(combined), row_condition))


def regex_check(name, c, patterns, match_on="any", negate=False, flags="", row_condition=None) -> RowCheck:
    c = col_of(c)
    prefix = f"(?{flags})" if flags else ""
    tests = [(~c.rlike(prefix + p)) if negate else c.rlike(prefix + p) for p in patterns]
    combined = tests[0]
    for t in tests[1:]:
        combined = (combined | t) if match_on == "any" else (combined & t)
    return RowCheck(name, _guard(_violated(combined), row_condition))


def length_check(name, c, low=None, high=None, row_condition=None) -> RowCheck:
    return range_check(name, F.length(col_of(c)), low, high, row_condition=row_condition)


def pair_check(name, a, b, op=">", row_condition=None) -> RowCheck:
    a, b = col_of(a), col_of(b)
    pred = {">": a > b, ">=": a >= b, "=": a == b}[op]
    return RowCheck(name, _guard(_violated(pred), row_condition))


def distinct_within_row_check(name, columns, row_condition=None) -> RowCheck:
    """Values of ``columns`` within a row must all differ; a null is a breach."""
    arr = F.array(*[col_of(c) for c in columns])
    has_null = F.exists(arr, lambda x: x.isNull())
    dup = F.size(F.array_distinct(arr)) < F.lit(len(columns))
    return RowCheck(name, _guard(has_null | dup, row_condition))


# --------------------------------------------------- aggregate checks


def recency_check(name, c, as_of: Column, max_age_seconds: int, ignore_future=True) -> StatCheck:
    """The latest value of ``c`` (future values ignored) must be no older
    than ``max_age_seconds`` before ``as_of``; an empty column fails."""
    c = col_of(c)
    latest = F.max(F.when(c <= as_of, c)) if ignore_future else F.max(c)
    age = F.coalesce(F.timestamp_diff("SECOND", latest, as_of), F.lit(1 << 62))
    return StatCheck(name, age, None, float(max_age_seconds))


def row_count_check(name, low=None, high=None) -> StatCheck:
    return StatCheck(name, F.count(F.lit(1)), low, high)


def distinct_count_check(name, c, low=None, high=None) -> StatCheck:
    return StatCheck(name, F.count_distinct(col_of(c)), low, high)


def statistic_check(name, c, stat: str, low=None, high=None, quantile: float | None = None) -> StatCheck:
    c = col_of(c)
    fn = {
        "min": F.min, "max": F.max, "sum": F.sum, "mean": F.avg, "stdev": F.stddev_samp,
        "median": F.median,
    }.get(stat)
    value = F.percentile(c, quantile) if stat == "quantile" else fn(c)
    return StatCheck(name, value, low, high)


def null_share_check(name, c, at_least=0.0, at_most=1.0) -> StatCheck:
    """The share of non-null values must lie in [at_least, at_most]."""
    share = F.count(col_of(c)) / F.count(F.lit(1))
    return StatCheck(name, share, at_least, at_most)


# ------------------------------------------------------ schema checks


def column_exists_check(name, column) -> SchemaCheck:
    return SchemaCheck(name, lambda names, types: 0 if column in names else 1)


def column_type_check(name, column, allowed_types) -> SchemaCheck:
    allowed = {t.lower() for t in allowed_types}
    return SchemaCheck(name, lambda names, types: 0 if types.get(column, "").lower() in allowed else 1)


def column_count_check(name, low=None, high=None) -> SchemaCheck:
    def test(names, types):
        n = len(names)
        return int((low is not None and n < low) or (high is not None and n > high))

    return SchemaCheck(name, test)


def columns_match_check(name, expected, ordered=False, mode="equal") -> SchemaCheck:
    """``mode`` is 'equal', 'contain' (all expected present) or 'exclude'
    (none present); ``ordered`` compares the column order too."""

    def test(names, types):
        lowered = [n.lower() for n in names]
        exp = [e.lower() for e in expected]
        if mode == "contain":
            return sum(1 for e in exp if e not in lowered)
        if mode == "exclude":
            return sum(1 for e in exp if e in lowered)
        if ordered:
            return int(lowered != exp)
        return len(set(lowered) ^ set(exp))

    return SchemaCheck(name, test)


# ------------------------------------------------------------- runner


def violations(df: DataFrame, check: RowCheck) -> DataFrame:
    """The rows of ``df`` that break ``check``."""
    return df.where(check.violation)


def run_checks(df: DataFrame, checks: Sequence[object]) -> DataFrame:
    """Evaluate ``checks`` over ``df``: one row per check with ``check``,
    ``failures`` (violating rows, keys or 1 for a failed statistic) and
    ``passed``.  Row and statistic checks share one aggregation."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if isinstance(c, RowCheck)]
    stat_checks = [c for c in checks if isinstance(c, StatCheck)]
    if row_checks or stat_checks:
        aggs = [F.count_if(F.coalesce(c.violation, F.lit(False))).alias(f"_c{i}") for i, c in enumerate(row_checks)]
        aggs += [c.stat.cast("double").alias(f"_s{i}") for i, c in enumerate(stat_checks)]
        wide = df.agg(*aggs)
        entries = [
            F.struct(F.lit(c.name).alias("check"), F.col(f"_c{i}").cast("long").alias("failures"))
            for i, c in enumerate(row_checks)
        ]
        for i, c in enumerate(stat_checks):
            v = F.col(f"_s{i}")
            ok = F.lit(True)
            if c.low is not None:
                ok = ok & ((v > c.low) if c.strictly else (v >= c.low))
            if c.high is not None:
                ok = ok & ((v < c.high) if c.strictly else (v <= c.high))
            failed = ~F.coalesce(ok, F.lit(False))
            entries.append(F.struct(F.lit(c.name).alias("check"), failed.cast("long").alias("failures")))
        parts.append(wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*"))
    for c in checks:
        if isinstance(c, UniqueCheck):
            keyed = df
            if c.skip_all_null:
                any_set = F.lit(False)
                for k in c.columns:
                    any_set = any_set | F.col(k).isNotNull()
                keyed = df.where(any_set)
            dup_keys = keyed.groupBy(*c.columns).count().where(F.col("count") > 1)
            parts.append(dup_keys.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(c.name).alias("check"), "failures"))
    schema_checks = [c for c in checks if isinstance(c, SchemaCheck)]
    if schema_checks:
        names = list(df.columns)
        types = dict(df.dtypes)
        rows = [(c.name, int(c.test(names, types))) for c in schema_checks]
        parts.append(spark.createDataFrame(rows, "check string, failures bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {c.name: i for i, c in enumerate(checks)}
    ordered = out.withColumn("passed", F.col("failures") == 0)
    return ordered.select("check", "failures", "passed").withColumn(
        "_order", F.coalesce(*[F.when(F.col("check") == n, F.lit(i)) for n, i in order.items()])
    ).orderBy("_order").drop("_order")


# ------------------------------------------------- table-level checks


def at_least_one_check(name, c) -> StatCheck:
    """The column holds at least one non-null value."""
    return StatCheck(name, F.count(col_of(c)), 1, None)


def not_constant_check(name, c) -> StatCheck:
    """The column holds more than one distinct non-null value."""
    return StatCheck(name, F.count_distinct(col_of(c)), 2, None)


def distinct_set_violations(df: DataFrame, column: str, value_set, mode: str = "subset") -> DataFrame:
    """Distinct values compared with ``value_set``: with ``mode`` 'subset'
    the values not in the set (a null counts), with 'superset' the set
    members never seen, with 'equal' both.  Columns ``value`` and
    ``problem``."""
    spark = df.sparkSession
    values = df.select(F.col(column).cast("string").alias("value")).distinct()
    expected = spark.createDataFrame([(str(v),) for v in value_set], "value string")
    parts = []
    if mode in ("subset", "equal"):
        parts.append(
            values.join(F.broadcast(expected), values["value"].eqNullSafe(expected["value"]), "left_anti")
            .select("value", F.lit("unexpected").alias("problem"))
        )
    if mode in ("superset", "equal"):
        parts.append(expected.join(values, "value", "left_anti").select("value", F.lit("missing").alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def most_common_violations(df: DataFrame, column: str, value_set, top_n: int = 1) -> DataFrame:
    """The value ranked exactly ``top_n`` by frequency (ties by value) when it
    is not in ``value_set``; empty when it is."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.orderBy(F.col("_n").desc(), F.col(column).asc()).offset(int(top_n) - 1).limit(1)
    return ranked.where(~F.col(column).isin(list(value_set))).select(F.col(column).alias("value"), F.col("_n").alias("rows"))


def relationship_violations(
    child: DataFrame, column: str, parent: DataFrame, field: str,
    child_condition: Column | None = None, parent_condition: Column | None = None,
) -> DataFrame:
    """Non-null child keys with no parent row of equal key, after filtering both sides."""
    c = child if child_condition is None else child.where(child_condition)
    p = parent if parent_condition is None else parent.where(parent_condition)
    keys = p.select(F.col(field).alias("_key")).distinct()
    return c.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_key"), "left_anti")


def sum_total_violations(df: DataFrame, columns, total: float, group=()) -> DataFrame:
    """Groups (or the table) whose column sums do not add up to ``total``."""
    summed = sum((F.coalesce(F.sum(c), F.lit(0)) for c in columns), F.lit(0))
    agg = (df.groupBy(*group) if group else df).agg(summed.alias("sum_total"))
    return agg.where(F.col("sum_total") != F.lit(total))


def reconcile_violations(
    a: DataFrame, b: DataFrame, expression: Column, compare_expression: Column | None = None, group=(),
    tolerance: float = 0.0, tolerance_percent: float | None = None, factor: float = 1.0,
) -> DataFrame:
    """Groups where an aggregate of ``a`` differs from the same (or
    ``compare_expression``) aggregate of ``b`` times ``factor``; a group
    missing on one side counts as 0 there."""
    group = list(group)
    left = (a.groupBy(*group) if group else a).agg(expression.alias("a_value"))
    right = (b.groupBy(*group) if group else b).agg((compare_expression or expression).alias("b_value"))
    joined = left.join(right, group, "full") if group else left.crossJoin(right)
    av = F.coalesce(F.col("a_value"), F.lit(0))
    bv = F.coalesce(F.col("b_value"), F.lit(0)) * F.lit(factor)
    diff = F.abs(av - bv)
    limit = F.lit(tolerance) if tolerance_percent is None else F.abs(bv) * F.lit(tolerance_percent / 100.0)
    return joined.select(*group, av.alias("a_value"), bv.alias("b_value")).where(diff > limit)


def row_count_violations(a: DataFrame, b: DataFrame, group=(), fewer: bool = False) -> DataFrame:
    """Groups whose row counts differ (or, with ``fewer``, where ``a`` does
    not have fewer rows); a group present on one side only passes."""
    group = list(group)
    left = (a.groupBy(*group) if group else a).agg(F.count(F.lit(1)).alias("a_rows"))
    right = (b.groupBy(*group) if group else b).agg(F.count(F.lit(1)).alias("b_rows"))
    joined = left.join(right, group, "inner") if group else left.crossJoin(right)
    bad = F.col("a_rows") >= F.col("b_rows") if fewer else F.col("a_rows") != F.col("b_rows")
    return joined.where(bad)
