"""Per-product models: chronological holdout, scaling, least squares and a forest.

Each function is one Spark job over all products; there is no driver loop.

* ``holdout_split``: the last ``ceil(test_size * n)`` days of each product are test rows.
* ``scaling_stats``: training mean and population deviation (1 when 0) per feature.
* ``linear_fit``: least squares on standardised features. The sufficient
  statistics (the 6 x 6 covariance of the centred features, plus their
  covariance with ``qty``) are JVM aggregates; only one small row per product
  reaches Python, where a batched pseudo-inverse gives the minimum-norm
  solution when features are constant or collinear.
* ``forest_predictions``: a 100-tree regression forest per product, fitted
  inside ``applyInPandas`` after an explicit repartition by product so that
  the CPU-heavy fits spread over all cores.
* ``holdout_scores`` and ``best_models``: holdout R-squared and the winner
  (higher R-squared; the forest wins ties).
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockplan.operators.forest import fit_forest
from stockplan.operators.series import FEATURE_COLUMNS

LINEAR = "linear"
FOREST = "forest"
MODELS = (LINEAR, FOREST)

# Eigenvalues of the standardised covariance below this share of the largest
# are treated as zero (rank-deficient directions get no weight).
_RANK_TOLERANCE = 1e-10


def n_test_rows(n: Column, test_size: float) -> Column:
    """``ceil(test_size * n)`` in exact integer arithmetic (``test_size`` as a fraction)."""
    frac = Fraction(test_size).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def holdout_split(features: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Add ``row_index`` (1..n by day), ``n_rows`` and ``split`` ('train' / 'test')."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    by_day = Window.partitionBy("product_id").orderBy("day")
    whole = Window.partitionBy("product_id")
    n = F.count(F.lit(1)).over(whole)
    out = features.select("*", F.row_number().over(by_day).cast("long").alias("row_index"),
                          n.alias("n_rows"))
    split = F.when(F.col("row_index") > F.col("n_rows") - n_test_rows(F.col("n_rows"), test_size),
                   F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn("split", split)


def scaling_stats(split: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """One wide row per product with training rows: ``n_train``, ``train_mean_qty``
    (when there is a ``qty`` column), ``mean_<f>`` and ``scale_<f>``."""
    has_qty = "qty" in split.columns
    aggs = [F.count(F.lit(1)).alias("n_train")]
    aggs += [F.avg("qty").alias("train_mean_qty")] if has_qty else []
    for c in cols:
        aggs.append(F.avg(c).alias(f"mean_{c}"))
        aggs.append(F.stddev_pop(c).alias(f"std_{c}"))
    wide = split.where(F.col("split") == "train").groupBy("product_id").agg(*aggs)
    return wide.select(
        "product_id", "n_train", *(["train_mean_qty"] if has_qty else []),
        *[F.col(f"mean_{c}") for c in cols],
        *[F.when(F.col(f"std_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{c}"))
          .alias(f"scale_{c}") for c in cols])


def scaling_stats_long(stats: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """The scaling statistics as (product_id, feature, mean, scale, n_train)."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"),
                                 F.col(f"scale_{c}").alias("scale")) for c in cols])
    return (stats.select("product_id", "n_train", F.inline(entries))
            .select("product_id", "feature", "mean", "scale", "n_train"))


def standardize(split: DataFrame, stats: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Replace each feature by ``(x - mean) / scale`` with the product's training statistics.

    Products without training rows are dropped (they have no model).
    """
    joined = split.join(stats, "product_id")
    keep = [c for c in split.columns if c not in cols]
    return joined.select(*keep, *[((F.col(c) - F.col(f"mean_{c}")) / F.col(f"scale_{c}")).alias(c)
                                  for c in cols])


def _pairs(cols):
    return list(combinations_with_replacement(range(len(cols)), 2))


def linear_moments(split: DataFrame, stats: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Per product: training covariances of features and of features with ``qty``.

    Features are centred on their training means first (a two-pass form,
    numerically stable), so every moment is a plain mean of products, which
    aggregates map-side with small buffers. ``split`` and ``stats`` are both
    keyed by product, so the join needs no shuffle of its own in a model run.
    """
    train = split.where(F.col("split") == "train").join(stats, "product_id")
    centred = {c: F.col(c) - F.col(f"mean_{c}") for c in cols}
    qty = F.col("qty").cast("double") - F.col("train_mean_qty")
    aggs = []
    for i, j in _pairs(cols):
        aggs.append(F.avg(centred[cols[i]] * centred[cols[j]]).alias(f"cov_{i}_{j}"))
    for i, c in enumerate(cols):
        aggs.append(F.avg(centred[c] * qty).alias(f"covy_{i}"))
    moments = train.groupBy("product_id").agg(*aggs)
    return moments.join(stats, "product_id")


def _solve_schema(cols) -> T.StructType:
    return T.StructType([T.StructField(f"coef_{c}", T.DoubleType()) for c in cols])


def make_solver(cols):
    """A pandas UDF from covariances, covariances with ``qty`` and scales (structs) to coefficients."""
    k = len(cols)
    pairs = _pairs(cols)

    @F.pandas_udf(_solve_schema(cols))
    def solve(cov: pd.DataFrame, covy: pd.DataFrame, scale: pd.DataFrame) -> pd.DataFrame:
        b = len(cov)
        s = scale.to_numpy(dtype=np.float64)
        gram = np.empty((b, k, k))
        for idx, (i, j) in enumerate(pairs):
            v = cov.iloc[:, idx].to_numpy(dtype=np.float64) / (s[:, i] * s[:, j])
            gram[:, i, j] = v
            gram[:, j, i] = v
        rhs = covy.to_numpy(dtype=np.float64) / s
        evals, evecs = np.linalg.eigh(gram)
        top = np.max(np.abs(evals), axis=1, keepdims=True)
        keep = evals > _RANK_TOLERANCE * np.where(top > 0, top, 1.0)
        inv = np.where(keep, 1.0 / np.where(keep, evals, 1.0), 0.0)
        proj = np.einsum("bji,bj->bi", evecs, rhs) * inv
        coef = np.einsum("bij,bj->bi", evecs, proj)
        return pd.DataFrame(coef, columns=[f"coef_{c}" for c in cols])

    return solve


def linear_fit(split: DataFrame, stats: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Least-squares coefficients on standardised features, one row per product.

    Columns: ``product_id, intercept, coef_<feature>..., n_train``. The
    intercept is the mean training ``qty`` (standardised features have mean 0).
    """
    moments = linear_moments(split, stats, cols)
    pairs = _pairs(cols)
    solver = make_solver(cols)
    coefs = solver(
        F.struct(*[F.col(f"cov_{i}_{j}") for i, j in pairs]),
        F.struct(*[F.col(f"covy_{i}") for i in range(len(cols))]),
        F.struct(*[F.col(f"scale_{c}") for c in cols]))
    solved = moments.select("product_id", "train_mean_qty", "n_train", coefs.alias("c"))
    return solved.select("product_id", F.col("train_mean_qty").alias("intercept"),
                         *[F.col(f"c.coef_{c}").alias(f"coef_{c}") for c in cols],
                         "n_train")


def linear_predict(standardized: DataFrame, fit: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Add ``prediction`` = intercept + sum of coefficient times standardised feature."""
    joined = standardized.join(fit.drop("n_train"), "product_id")
    pred = F.col("intercept")
    for c in cols:
        pred = pred + F.col(f"coef_{c}") * F.col(c)
    keep = [c for c in standardized.columns]
    return joined.select(*keep, pred.alias("prediction"))


def _forest_output(product: T.DataType) -> T.StructType:
    """Columns of the forest predictions, for product codes of the given type."""
    return T.StructType([
        T.StructField("product_id", product),
        T.StructField("day", T.DateType()),
        T.StructField("split", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
    ])


def _forest_group(cols, output: T.StructType, n_trees: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "split"], kind="mergesort").reset_index(drop=True)
        train = pdf[pdf["split"] == "train"]
        rest = pdf[pdf["split"] != "train"]
        if train.empty or rest.empty:
            return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in output})
        forest = fit_forest(train[list(cols)].to_numpy(dtype=np.float64),
                            train["qty"].to_numpy(dtype=np.float64), n_trees, seed)
        x = rest[list(cols)].to_numpy(dtype=np.float64)
        # Future rows repeat few distinct feature vectors; predict each once.
        uniq, inverse = np.unique(x, axis=0, return_inverse=True)
        pred = forest.predict(uniq)[inverse.ravel()]
        return pd.DataFrame({
            "product_id": rest["product_id"].to_numpy(),
            "day": rest["day"].to_numpy(),
            "split": rest["split"].to_numpy(),
            "qty": rest["qty"].astype("Int64").to_numpy(),
            "prediction": pred,
        })
    return run


def forest_predictions(standardized: DataFrame, future: DataFrame, n_trees: int = 100,
                       seed: int = 42, partitions: int | None = None,
                       cols=FEATURE_COLUMNS) -> DataFrame:
    """Forest predictions for each product's test rows and ``future`` rows.

    ``standardized`` holds history rows (``split`` train/test, standardised
    features); ``future`` holds standardised horizon rows. Inputs already
    hash-partitioned by product (as in a model run) need no ``partitions``;
    otherwise pass one so the CPU-heavy fits spread over all cores. Output:
    ``product_id, day, split ('test' | 'future'), qty (NULL for future), prediction``.
    """
    history = standardized.select("product_id", "day", "split", F.col("qty").cast("long"), *cols)
    ahead = future.select("product_id", "day", F.lit("future").alias("split"),
                          F.lit(None).cast("long").alias("qty"), *cols)
    rows = history.unionByName(ahead)
    if partitions:
        # AQE sizes tasks by bytes, not CPU; a fixed count spreads the fits over all cores.
        rows = rows.repartition(partitions, "product_id")
    output = _forest_output(history.schema["product_id"].dataType)
    return (rows.groupBy("product_id")
            .applyInPandas(_forest_group(cols, output, n_trees, seed), schema=output))


def _r2(sse: Column, sst: Column) -> Column:
    return (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))


def holdout_scores(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """R-squared per product and model on test rows, and which model is best.

    ``predictions`` holds ``product_id, model, qty, prediction`` for test rows.
    Every product of ``split`` gets a row per model; r2 is NULL with fewer
    than two test rows or no training row.
    """
    counts = (split.groupBy("product_id")
              .agg(F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
                   F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train")))
    models = counts.select("*", F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"))
    y = F.col("qty").cast("decimal(19,0)")  # squares of large quantities exceed a long
    errors = (predictions.groupBy("product_id", "model")
              .agg(F.sum((F.col("qty") - F.col("prediction")) ** 2).alias("sse"),
                   F.count(F.lit(1)).alias("n"),
                   F.sum(y).alias("sum_y"),
                   F.sum(y * y).alias("sum_yy")))
    # Total sum of squares from exact integer sums: (n * sum(y^2) - sum(y)^2) / n.
    sst = ((F.col("n") * F.col("sum_yy") - F.col("sum_y") * F.col("sum_y")).cast("double")
           / F.col("n"))
    scored = models.join(errors, ["product_id", "model"], "left")
    r2 = F.when((F.col("n_test") >= 2) & (F.col("n_train") >= 1) & F.col("sse").isNotNull(),
                _r2(F.col("sse"), sst))
    # NaN sorts above every number in Spark, so a NaN score would win; it counts as unscored.
    r2 = F.when(~F.isnan(r2), r2)
    scored = scored.select("product_id", "model", r2.alias("r2"), "n_test")
    by_product = Window.partitionBy("product_id")
    # Higher r2 wins; on equal r2 the forest wins.
    rank_key = F.struct(F.col("r2"), F.when(F.col("model") == FOREST, 1).otherwise(0))
    best = F.max(F.when(F.col("r2").isNotNull(), rank_key)).over(by_product)
    return scored.select("product_id", "model", "r2", "n_test",
                         F.coalesce(F.col("r2").isNotNull() & (rank_key == best),
                                    F.lit(False)).alias("is_best"))


def best_models(scores: DataFrame) -> DataFrame:
    """(product_id, model) of each product's winning model."""
    return scores.where(F.col("is_best")).select("product_id", "model")
