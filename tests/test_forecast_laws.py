"""Laws of the forest-based outputs on stored data."""

from pyspark.sql import functions as F

from stockplan.plans import forecasting


def test_forecast_laws(spark, tiny):
    split = forecasting.holdout_split(spark, tiny)
    feats = forecasting.daily_features(spark, tiny)
    train = (split.where("split = 'train'").join(feats, ["product_id", "day"])
             .groupBy("product_id").agg(F.min("qty").alias("lo"), F.max("qty").alias("hi")))
    bounds = {r["product_id"]: (r["lo"], r["hi"]) for r in train.collect()}

    forest = forecasting.forest_holdout_predictions(spark, tiny).collect()
    n_test = {r["product_id"]: r["c"] for r in
              split.where("split = 'test'").groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    seen_test = {}
    for r in forest:
        lo, hi = bounds[r["product_id"]]
        assert lo - 1e-9 <= r["prediction"] <= hi + 1e-9
        if r["split"] == "test":
            seen_test[r["product_id"]] = seen_test.get(r["product_id"], 0) + 1
            assert r["qty"] is not None
        else:
            assert r["qty"] is None
    assert seen_test == {p: c for p, c in n_test.items() if p in bounds}

    forecast = forecasting.demand_forecast_2025(spark, tiny)
    rows = forecast.collect()
    per_product = {}
    for r in rows:
        per_product[r["product_id"]] = per_product.get(r["product_id"], 0) + 1
        assert r["forecast_qty"] >= 0 and r["model"] in ("linear", "forest")
    assert set(per_product.values()) == {365}
    linear = {(r["product_id"], r["day"]): r["forecast_qty"]
              for r in forecasting.linear_forecast_2025(spark, tiny).collect()}
    for r in rows:
        if r["model"] == "linear":
            assert r["forecast_qty"] == linear[(r["product_id"], r["day"])]
    scores = forecasting.model_holdout_scores(spark, tiny).collect()
    winners = {r["product_id"]: r["model"] for r in scores if r["is_best"]}
    assert winners == {r["product_id"]: r["model"] for r in rows}
    summary = {r["model"]: r for r in forecasting.model_win_summary(spark, tiny).collect()}
    assert summary["linear"]["n_wins"] + summary["forest"]["n_wins"] == len(per_product)
    assert summary["linear"]["n_unscored"] == summary["forest"]["n_unscored"]
