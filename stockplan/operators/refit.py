"""Least squares refitted month after month from stored sums, without rereading a product's history.

A linear fit needs only sums over its training days: their number, and the sums of the features, of their
products and of their products with ``qty``. Such *moments* can be added. They are kept per product and
month; a fit whose training days end within a month adds the moments of the months before to those of
that month's first days. So each refit reads one month of features, however long the history is.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.levels import pct_error, to_demand
from stockplan.operators.models import make_solver, n_test_rows
from stockplan.operators.series import FEATURE_COLUMNS

_FROZEN = ("ma_7", "ma_30")
_PAIRS = list(combinations_with_replacement(FEATURE_COLUMNS, 2))

# A feature whose variance is below this share of its mean square is constant but for rounding.
_CONSTANT = 1e-12


def _month(day: str = "day") -> Column:
    return F.trunc(day, "month")


def _moments() -> dict[str, Column]:
    """What one day adds to each sum."""
    x = {name: F.col(name).cast("double") for name in FEATURE_COLUMNS}
    qty = F.col("qty").cast("double")
    return ({"n": F.lit(1.0), "y": qty} | {f"x_{a}": x[a] for a in x} | {f"y_{a}": x[a] * qty for a in x}
            | {f"xx_{a}_{b}": x[a] * x[b] for a, b in _PAIRS})


def monthly_moments(features: DataFrame) -> DataFrame:
    """One row per product and month: the sums over its days, its ``actual_qty`` and its last day's averages."""
    return features.groupBy("product_id", _month().alias("month_start")).agg(
        F.min("day").alias("first_day"), F.sum("qty").cast("long").alias("actual_qty"),
        F.max_by(F.struct(*_FROZEN), "day").alias("last"), *[F.sum(c).alias(name) for name, c in _moments().items()])


def _training_spans(moments: DataFrame) -> DataFrame:
    """For each product and month with training days before it: how many, and the last one.

    A series has no gaps, so its n-th day follows from its first one.
    """
    by_month = Window.partitionBy("product_id").orderBy("month_start")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    spans = moments.select("product_id", "month_start", F.min("first_day").over(before).alias("first_day"),
                           F.sum("n").over(before).cast("long").alias("n_days"), F.lag("last").over(by_month).alias("frozen"))
    n_train = F.col("n_days") - n_test_rows(F.col("n_days"), 0.2)
    spans = spans.select("product_id", "month_start", "frozen", "first_day", n_train.alias("n_train")).where("n_train > 0")
    return spans.select("product_id", "month_start", "frozen", "n_train",
                        F.date_add("first_day", (F.col("n_train") - 1).cast("int")).alias("last_day"))


def _training_moments(features: DataFrame, moments: DataFrame, spans: DataFrame) -> DataFrame:
    """The sums over the training days of each span."""
    names = list(_moments())
    earlier = Window.partitionBy("product_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    whole = moments.select("product_id", F.col("month_start").alias("last_month"),
                           *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"whole_{c}") for c in names])
    days = features.select("product_id", _month().alias("last_month"), "day", *[c.alias(n) for n, c in _moments().items()])
    spans = spans.select("*", _month("last_day").alias("last_month"))
    key = ["product_id", "last_month"]
    part = (spans.select(*key, "month_start", "last_day").join(days, key).where("day <= last_day")
            .groupBy(*key, "month_start").agg(*[F.sum(c).alias(c) for c in names]))
    return (spans.join(part, [*key, "month_start"]).join(whole, key)
            .select("product_id", "month_start", "frozen", "n_train", *[(F.col(c) + F.col(f"whole_{c}")).alias(c) for c in names]))


def fit_from_moments(moments: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each row of sums, its ``intercept`` and per feature ``mean_``, ``scale_`` and ``coef_``."""
    n = F.col("n")
    mean = {a: F.col(f"x_{a}") / n for a in FEATURE_COLUMNS}
    cov = {(a, b): F.col(f"xx_{a}_{b}") / n - mean[a] * mean[b] for a, b in _PAIRS}
    varies = {a: cov[a, a] > F.lit(_CONSTANT) * F.col(f"xx_{a}_{a}") / n for a in FEATURE_COLUMNS}
    scale = {a: F.when(varies[a], F.sqrt(cov[a, a])).otherwise(1.0) for a in FEATURE_COLUMNS}
    made = moments.select(
        *keep, (F.col("y") / n).alias("intercept"), *[mean[a].alias(f"mean_{a}") for a in FEATURE_COLUMNS],
        *[scale[a].alias(f"scale_{a}") for a in FEATURE_COLUMNS],
        F.struct(*[F.when(varies[a] & varies[b], cov[a, b]).otherwise(0.0).alias(f"{a}_{b}") for a, b in _PAIRS]).alias("cov"),
        F.struct(*[F.when(varies[a], F.col(f"y_{a}") / n - mean[a] * F.col("y") / n).otherwise(0.0).alias(a)
                   for a in FEATURE_COLUMNS]).alias("cov_y"))
    coefs = make_solver(FEATURE_COLUMNS)("cov", "cov_y", F.struct(*[F.col(f"scale_{a}") for a in FEATURE_COLUMNS]))
    return made.withColumn("coefs", coefs).select(
        *keep, "intercept", *[F.col(f"{part}_{a}") for part in ("mean", "scale") for a in FEATURE_COLUMNS], "coefs.*")


def monthly_refits(features: DataFrame, moments: DataFrame) -> DataFrame:
    """The linear model of each product at the start of each month, with ``n_train`` and the ``frozen`` averages."""
    return fit_from_moments(_training_moments(features, moments, _training_spans(moments)),
                            ["product_id", "month_start", "n_train", "frozen"])


def rolling_comparison(features: DataFrame, refits: DataFrame) -> DataFrame:
    """Each month's forecast by the model fitted at its start, against what was then sold."""
    days = features.select("product_id", _month().alias("month_start"), "qty",
                           *[c for c in FEATURE_COLUMNS if c not in _FROZEN]).join(refits, ["product_id", "month_start"])
    prediction = F.col("intercept")
    for name in FEATURE_COLUMNS:
        x = F.col(f"frozen.{name}" if name in _FROZEN else name)
        prediction += F.col(f"coef_{name}") * (x - F.col(f"mean_{name}")) / F.col(f"scale_{name}")
    totals = days.groupBy("month_start", "product_id", "n_train").agg(
        F.sum(to_demand(prediction)).cast("long").alias("forecast_qty"), F.sum("qty").cast("long").alias("actual_qty"))
    return totals.select("*", pct_error(F.col("forecast_qty"), F.col("actual_qty")).alias("pct_error"))
