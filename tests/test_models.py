"""Holdout split, scaling, both models, scores and model choice."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.operators import forest
from stockplan.operators import models as md
from stockplan.operators import series as sr
from stockplan.operators.forest import fit_forest
from stockplan.plans.modelling import ModelRun

FEATURES = list(sr.FEATURE_COLUMNS)


def series_features(spark, qty_by_product, start=dt.date(2023, 1, 2)):
    """A feature table from daily quantities per product (consecutive days from ``start``)."""
    rows = [(pid, start + dt.timedelta(days=i), "P", "UN", int(q))
            for pid, qs in qty_by_product.items() for i, q in enumerate(qs)]
    df = spark.createDataFrame(rows, "product_id long, day date, product_name string, unit string, qty long")
    return sr.add_features(df)


def test_split_sizes(spark):
    feats = series_features(spark, {1: [1] * 8, 2: [3], 3: [1] * 35})
    rows = md.holdout_split(feats).groupBy("product_id", "split").count().collect()
    got = {(r["product_id"], r["split"]): r["count"] for r in rows}
    assert got == {(1, "train"): 6, (1, "test"): 2, (2, "test"): 1, (3, "train"): 28, (3, "test"): 7}


def test_scaling_stats(spark):
    df = spark.createDataFrame([(1, "train", float(v), 5.0) for v in (1, 2, 3)],
                               "product_id long, split string, a double, b double")
    s = md.scaling_stats(df, ("a", "b")).collect()[0]
    assert s["mean_a"] == pytest.approx(2.0) and s["scale_a"] == pytest.approx(0.8165, abs=1e-4)
    assert s["scale_b"] == 1.0 and s["n_train"] == 3


def test_r2_example(spark):
    split = spark.createDataFrame([(1, "train")] + [(1, "test")] * 3, "product_id long, split string")
    preds = spark.createDataFrame([(1, "linear", y, p) for y, p in ((1, 2.0), (2, 3.0), (3, 4.0))],
                                  "product_id long, model string, qty long, prediction double")
    scores = {r["model"]: r for r in md.holdout_scores(split, preds).collect()}
    assert scores["linear"]["r2"] == pytest.approx(-0.5)
    assert scores["linear"]["is_best"] is True
    assert scores["forest"]["r2"] is None and scores["forest"]["is_best"] is False


def _numpy_fit(pdf):
    x = pdf[FEATURES].to_numpy(float)
    y = pdf["qty"].to_numpy(float)
    mean = x.mean(axis=0)
    std = x.std(axis=0)
    std[std == 0] = 1.0
    z = (x - mean) / std
    coef, *_ = np.linalg.lstsq(z - z.mean(axis=0), y - y.mean(), rcond=None)
    return y.mean(), coef


@pytest.mark.parametrize("qty", [
    [int(v) for v in np.random.default_rng(1).poisson(4, 400)],
    [3, 0, 5, 1, 2, 0, 4, 6, 1],           # short: ma_7 equals ma_30, month and quarter constant
    [1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
])
def test_linear_fit_matches_lstsq(spark, qty):
    feats = series_features(spark, {1: qty}, start=dt.date(2023, 3, 25))
    split = md.holdout_split(feats)
    fit = md.linear_fit(split, md.scaling_stats(split)).collect()[0]
    train = split.where(F.col("split") == "train").toPandas().sort_values("day")
    intercept, coef = _numpy_fit(train)
    assert fit["intercept"] == pytest.approx(intercept)
    got = np.array([fit[f"coef_{c}"] for c in FEATURES])
    assert np.allclose(got, coef, rtol=1e-6, atol=1e-7), (got, coef)


def test_forest_laws():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6))
    y = rng.integers(0, 20, 300).astype(float)
    f1 = fit_forest(x, y, 100, 42)
    p = f1.predict(x)
    assert p.min() >= y.min() and p.max() <= y.max()
    assert np.array_equal(p, fit_forest(x, y, 100, 42).predict(x))
    assert np.all(fit_forest(x, np.full(300, 7.0)).predict(x) == 7.0)


def test_both_split_searches_agree():
    rng = np.random.default_rng(4)
    node, rank = rng.integers(0, 40, 500), rng.integers(0, 12, 500)
    node[node == 7] = 8                     # a node without rows
    w = rng.integers(1, 4, 500).astype(float)
    wy = w * rng.integers(0, 9, 500)
    w_sum, s_sum = (np.bincount(node, weights=v, minlength=40) for v in (w, wy))
    base = s_sum ** 2 / np.where(w_sum > 0, w_sum, 1)
    args = (node, rank, w, wy, 40, np.arange(12) / 3, w_sum, s_sum, base)
    for a, b in zip(forest._best_by_sorting(*args), forest._best_by_histogram(*args), strict=True):
        assert np.array_equal(a, b)


def plain_tree(x, y, w, at):
    """Prediction at ``at`` of a tree grown one node at a time."""
    s, n = (w * y).sum(), w.sum()
    cuts = [] if np.ptp(y) == 0 else [(f, a, b) for f in range(x.shape[1])
                                      for a, b in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:])]
    if not cuts:
        return s / n

    def gain(cut):
        low = x[:, cut[0]] <= cut[1]
        sl, wl = (w * y)[low].sum(), w[low].sum()
        return sl * sl / wl + (s - sl) ** 2 / (n - wl) - s * s / n

    f, a, b = max(cuts, key=gain)
    side = (x[:, f] <= a) == (at[f] <= a / 2 + b / 2)
    return plain_tree(x[side], y[side], w[side], at)


def test_forest_equals_plain_trees_and_searches_only_where_needed(monkeypatch):
    rng = np.random.default_rng(6)
    month = rng.integers(0, 12, 90)
    x = np.c_[rng.integers(0, 7, 90), month, month // 3, -month, np.ones(90), rng.integers(0, 60, 90) / 7]
    y = rng.integers(0, 9, 90).astype(float)
    searched = []
    for name in ("_best_by_sorting", "_best_by_histogram"):
        def search(node, *args, run=getattr(forest, name)):
            searched.append((np.bincount(node).min(), args[4].size))
            return run(node, *args)
        monkeypatch.setattr(forest, name, search)
    got = fit_forest(x, y, 5, 42).predict(x[:20])
    draws = np.random.default_rng(42).integers(0, 90, size=(5, 90))
    for at, found in zip(x, got):
        trees = []
        for drawn in draws:
            w = np.bincount(drawn, minlength=90).astype(float)
            trees.append(plain_tree(x[w > 0], y[w > 0], w[w > 0], at))
        assert found == pytest.approx(np.mean(trees), rel=1e-12)
    # Nodes of two rows need no search, nor do features that only rise or fall with an earlier one.
    assert min(rows for rows, _ in searched) > 2
    assert {size for _, size in searched} == {7, 12, np.unique(x[:, 5]).size}


def test_constant_series_forest_wins_tie(spark):
    run = ModelRun(series_features(spark, {1: [10] * 60}), start=dt.date(2025, 1, 1),
                   end=dt.date(2025, 1, 10))
    scores = {r["model"]: r for r in run.scores.collect()}
    assert scores["linear"]["r2"] == 1.0 and scores["forest"]["r2"] == 1.0
    assert scores["forest"]["is_best"] and not scores["linear"]["is_best"]
    fc = run.forecast.collect()
    assert len(fc) == 10 and {r["forecast_qty"] for r in fc} == {10} and {r["model"] for r in fc} == {"forest"}


def test_weekly_pattern_forest_wins(spark):
    start = dt.date(2023, 1, 2)
    qty = [50 if (start + dt.timedelta(days=i)).weekday() == 2 else 5 for i in range(730)]
    run = ModelRun(series_features(spark, {1: qty}), start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 14))
    scores = {r["model"]: r for r in run.scores.collect()}
    assert scores["forest"]["is_best"], scores
    assert scores["forest"]["r2"] > scores["linear"]["r2"]
    assert {r["model"] for r in run.forecast.collect()} == {"forest"}


def test_short_history_gets_no_forecast(spark):
    run = ModelRun(series_features(spark, {1: [1, 2, 3, 4, 5], 2: [2] * 30}),
                   start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 3))
    scores = {(r["product_id"], r["model"]): r for r in run.scores.collect()}
    assert scores[(1, "linear")]["r2"] is None and not scores[(1, "forest")]["is_best"]
    assert {r["product_id"] for r in run.forecast.collect()} == {2}


def test_linear_wins_on_extrapolation(spark):
    rows = []
    for i in range(60):
        rows.append((1, dt.date(2023, 1, 1) + dt.timedelta(days=i), "P", "UN", 2 * (i + 1), 0, 1, 1, 0,
                     float(i + 1), float(i + 1) / 2))
    feats = spark.createDataFrame(rows, "product_id long, day date, product_name string, unit string, "
                                        "qty long, weekday int, month int, quarter int, is_weekend int, "
                                        "ma_7 double, ma_30 double")
    run = ModelRun(feats, start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 2))
    scores = {r["model"]: r for r in run.scores.collect()}
    assert scores["linear"]["is_best"] and scores["linear"]["r2"] == pytest.approx(1.0)


def test_forest_is_repeatable_under_repartitioning(spark):
    qty = [int(v) for v in np.random.default_rng(5).poisson(3, 200)]
    feats = series_features(spark, {1: qty, 2: qty[::-1]})
    a = ModelRun(feats, start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 5)).forest
    b = ModelRun(feats.repartition(5).orderBy(F.rand(1)), start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 5),
                 forest_partitions=3).forest
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_scores_of_very_large_quantities(spark):
    split = spark.createDataFrame([(1, "train")] * 4 + [(1, "test")] * 2, "product_id long, split string")
    found = spark.createDataFrame([(1, m, q, float(q)) for m in md.MODELS for q in (4 * 10**9, 6 * 10**9)],
                                  "product_id long, model string, qty long, prediction double")
    assert {r.r2 for r in md.holdout_scores(split, found).collect()} == {1.0}
