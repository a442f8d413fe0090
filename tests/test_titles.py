"""Spellings of show names, demand forecasts and churn."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from viewcraft.plans import churn, titles

AS_OF = pd.Timestamp("2024-03-25")


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_get_the_nearest_title(spark):
    catalog = ["Up", "It", "Café Noir", "Cafe Noir", "The Long Road Home", "the long road home", "X"]
    names = ["up", "Upp", "I", "", " \t", "Café  noir ", "Cafe Noirr", "Caffe Noir", "Te Long Road Hoem", "he ong oad Home",
             "The Long Road Home", "THE LONG ROAD HOME", "Something else", "x" * 400, "Coffee Noir"]
    clean = lambda s: " ".join(s.lower().split())
    sessions = spark.createDataFrame([(i % 40, names[i % len(names)]) for i in range(60)] + [(1, None)], "event_id long, show_name string")
    shows = spark.createDataFrame([(c,) for c in catalog], "show_name string")
    for edits in (0, 2):
        got = {r.show_name: r for r in titles.resolve_names(sessions, shows, edits).collect()}
        assert set(got) == set(names)
        for name, r in got.items():
            near = [(_distance(clean(name), clean(c)), c) for c in catalog]
            best = [(0, name)] if name in catalog else [n for n in near if n[0] == min(near)[0] <= edits and clean(name)]
            expected = (len(best), best[0][0] if best else None, best[0][1] if len(best) == 1 else None)
            assert (r.candidates, r.edits, r.catalogue_title) == expected, name
    assert got["up"].sessions == len({i % 40 for i in range(60) if i % len(names) == 0})


def test_forecast_beats_last_week(spark, mid_dir):
    forecast = titles.show_demand_forecast(spark, mid_dir).toPandas()
    catalog = pd.read_parquet(f"{mid_dir}/show_catalog.parquet")
    assert len(forecast) == 7 * len(catalog) and (forecast.expected_sessions >= 0).all()
    raw = pd.read_parquet(f"{mid_dir}/watch_sessions.parquet").dropna(subset=["user_id", "show_name", "watch_date"])
    raw = raw.assign(title=raw.show_name.str.strip().str.lower(), day=raw.watch_date.dt.date)
    count = lambda rows: rows.groupby(["title", "day"]).event_id.nunique()
    keys = [forecast.show_name.str.lower(), forecast.forecast_date]
    truth = count(raw).reindex(keys, fill_value=0).to_numpy()
    known = count(raw[(raw.watch_date < AS_OF) & (raw.created_at < AS_OF)])
    week_before = known.reindex([keys[0], keys[1] - dt.timedelta(days=7)], fill_value=0).to_numpy()
    assert ((forecast.expected_sessions - truth) ** 2).sum() <= 0.8 * ((week_before - truth) ** 2).sum()


def test_forecast_without_sessions(spark, small_dir):
    sessions = titles.stg_sessions(spark, small_dir)
    shows = spark.createDataFrame([("A",)], "show_name string")
    assert [r.expected_sessions for r in titles.forecast_demand(sessions, shows, "1990-01-01").collect()] == [0.0] * 7


def _ranked_right(score: pd.Series, churned: pd.Series) -> float:
    """Share of pairs of a churning and a staying user in which the first scores higher."""
    ranks, n = score.rank(), churned.sum()
    return (ranks[churned].sum() - n * (n + 1) / 2) / (n * (~churned).sum())


def test_churn_risk_beats_recency(spark, large_dir):
    risk = churn.viewer_churn_risk(spark, large_dir).toPandas()
    raw = pd.read_parquet(f"{large_dir}/watch_sessions.parquet").dropna(subset=["user_id", "show_name", "watch_date"])
    known = raw[(raw.watch_date < AS_OF) & (raw.created_at < AS_OF)]
    assert set(risk.user_id) == set(known.user_id) and risk.churn_probability.between(0, 1).all()
    stayed = raw[(raw.watch_date >= AS_OF) & (raw.watch_date < AS_OF + pd.Timedelta(days=7))].user_id
    churned = ~risk.user_id.isin(stayed)
    recency = _ranked_right(-risk.last_watch_date.astype(np.int64), churned)
    assert _ranked_right(risk.churn_probability, churned) >= recency + 0.03
    assert abs(risk.churn_probability.mean() - churned.mean()) <= 0.05


def test_churn_risk_without_history(spark, small_dir):
    sessions = titles.stg_sessions(spark, small_dir)
    assert churn.churn_risk(sessions, "1990-01-01").count() == 0
