"""Monthly refits from stored sums equal full fits on the history before each month."""

import numpy as np
from pyspark.sql import functions as F
from stockplan.operators import refit
from stockplan.operators import series as sr
from stockplan.operators.series import FEATURE_COLUMNS


def test_constant_series(spark):
    days = spark.range(100).select(
        F.lit(1).cast("long").alias("product_id"), F.expr("date_add(date'2024-01-01', cast(id as int))").alias("day"),
        F.lit("x").alias("product_name"), F.lit("UN").alias("unit"),
        F.lit(3).cast("long").alias("qty"))
    features = sr.add_features(days).persist()
    fits = refit.monthly_refits(features, refit.monthly_moments(features)).persist()
    rows = refit.rolling_comparison(features, fits).collect()
    assert len(rows) == 3 and all(r["pct_error"] == 0 for r in rows)
    assert all(abs(r[f"coef_{c}"]) < 1e-9 for r in fits.collect() for c in FEATURE_COLUMNS)
