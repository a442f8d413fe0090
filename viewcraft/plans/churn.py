"""Which viewers are likely to stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.operators.windows import epoch_micros
from viewcraft.plans.models import stg_sessions
from viewcraft.session import as_text, stable, ts_lit, use_utc

#: The model learns from the weeks that began so many days before the reference time.
TRAINING_WEEKS = (7, 14, 21)
#: Sessions are counted over these last days.
SPANS = (7, 14, 28, 84)
_DAY = 86_400_000_000
FEATURES = ("idle", "tenure", *(f"sessions_{n}" for n in SPANS))


def _history(cutoff: Column, until: Column) -> Column:
    """A user's activity before ``cutoff``, and whether the week after it has none."""
    time = F.col("watch_date")
    before = lambda value: F.when(time < cutoff, value)
    counts = [F.count_if((time < cutoff) & (time >= F.timestamp_add("DAY", F.lit(-n), cutoff))).alias(f"sessions_{n}") for n in SPANS]
    days = lambda edge: F.least((epoch_micros(cutoff) - epoch_micros(edge)) / _DAY, F.lit(365.0))
    return F.struct(
        F.max(before(time)).alias("last"),
        days(F.max(before(time))).alias("idle"),
        days(F.min(before(time))).alias("tenure"),
        *counts,
        (F.count_if((time >= cutoff) & (time < until)) == 0).cast("int").alias("churned"),
    )


def churn_risk(sessions: DataFrame, as_of) -> DataFrame:
    """Probability that each user watches nothing in the seven days from ``as_of`` on.

    A logistic regression learns from the last weeks, by how much and how recently
    users had watched before them.  Only rows watched and loaded before ``as_of`` are
    used.  Where the weeks hold only one outcome, its share is given to everyone.
    """
    now = dt.datetime.fromisoformat(as_text(as_of))
    known = sessions.where((F.col("watch_date") < ts_lit(now)) & (F.col("created_at") < ts_lit(now)))
    weeks = [_history(ts_lit(now - dt.timedelta(days=k)), ts_lit(now - dt.timedelta(days=k - 7))) for k in (0, *TRAINING_WEEKS)]
    users = known.groupBy("user_id").agg(F.array(*weeks).alias("weeks"))
    rows = users.select("user_id", F.posexplode("weeks").alias("week", "h")).select("user_id", "week", "h.*").where("last is not null")
    rows = stable(rows.withColumns({c: F.log1p(c) for c in FEATURES}), "churn_history")
    past, current = rows.where("week > 0"), rows.where("week = 0")
    share, outcomes = past.agg(F.avg("churned"), F.count_distinct("churned")).first()
    if outcomes < 2:
        probability = F.lit(0.5 if share is None else float(share))
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(labelCol="churned", regParam=0.001).fit(assembler.transform(past))
        score = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        probability = 1 / (1 + F.exp(-score))
    return current.select("user_id", F.col("last").alias("last_watch_date"), probability.alias("churn_probability"))


def viewer_churn_risk(spark: SparkSession, data_dir: str, as_of="2024-03-25 00:00:00") -> DataFrame:
    """How likely each viewer is to stay away for a week."""
    use_utc(spark)
    return churn_risk(stg_sessions(spark, data_dir), as_of)
