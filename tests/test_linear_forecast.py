"""The linear 2025 forecast equals a NumPy least-squares fit per product."""

import numpy as np

from stockplan.plans import forecasting
from stockplan.plans.sql import DAILY_FEATURES_SQL, FORECAST_HORIZON_2025_SQL, PRODUCT_CATALOG_SQL
from tests.helpers import duck

FEATURES = ["weekday", "month", "quarter", "is_weekend", "ma_7", "ma_30"]


def _expected(data_dir):
    feats = duck(data_dir, DAILY_FEATURES_SQL).sort_values(["product_id", "day"])
    horizon = duck(data_dir, FORECAST_HORIZON_2025_SQL)
    labels = duck(data_dir, PRODUCT_CATALOG_SQL).set_index("product_id")
    out = {}
    for pid, g in feats.groupby("product_id"):
        n = len(g)
        train = g.iloc[: n - (n + 4) // 5]
        if train.empty:
            continue
        x = train[FEATURES].to_numpy(float)
        mean, std = x.mean(axis=0), x.std(axis=0)
        std[std == 0] = 1.0
        z = (x - mean) / std
        y = train["qty"].to_numpy(float)
        coef, *_ = np.linalg.lstsq(z - z.mean(axis=0), y - y.mean(), rcond=None)
        h = horizon[horizon["product_id"] == pid]
        pred = y.mean() + ((h[FEATURES].to_numpy(float) - mean) / std) @ coef
        for day, p in zip(h["day"], pred):
            out[(pid, day.date())] = (p, labels.loc[pid, "product_name"], labels.loc[pid, "unit"])
    return out


def test_linear_forecast_matches_numpy(spark, tiny):
    expected = _expected(tiny)
    got = forecasting.linear_forecast_2025(spark, tiny).collect()
    assert len(got) == len(expected)
    for r in got:
        p, name, unit = expected[(r["product_id"], r["day"])]
        assert (r["product_name"], r["unit"]) == (name, unit)
        want = int(np.rint(max(p, 0.0)))
        near_half = abs(abs(p - np.floor(p)) - 0.5) < 1e-6
        assert r["forecast_qty"] == want or (near_half and abs(r["forecast_qty"] - want) == 1), (r, p)
