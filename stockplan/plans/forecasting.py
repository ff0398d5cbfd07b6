"""Queries from cleaned sales to the daily forecast.

Each function takes ``(spark, data_dir)``. The lenient sales load with the
5% / 95% trim feeds every series; the horizons are calendar 2025 or, for
the stock report, each product's last day + 1 to the configured end date.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import evaluation as ev
from stockplan.operators import models as md
from stockplan.operators import series as sr
from stockplan.operators.planning import markup_plan
from stockplan.plans.inputs import actuals, cleaned_sales, materialize, settings, written
from stockplan.plans.modelling import YEAR_END, YEAR_START, ModelRun

# The stand-in forecast moves history forward 53 weeks.
STAND_IN_SHIFT_DAYS = 371


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.daily_features(cleaned_sales(spark, data_dir))


def _year_run(spark: SparkSession, data_dir: str) -> ModelRun:
    return ModelRun(materialize(_features(spark, data_dir)))


def _to_end_run(spark: SparkSession, data_dir: str) -> ModelRun:
    plan = settings(spark, data_dir)
    return ModelRun(materialize(_features(spark, data_dir)), plan=plan, horizon="after_history",
                    end=plan.forecast_end_date)


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cleaned quantity per sale day, product code, name and unit."""
    return sr.daily_demand(cleaned_sales(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: first and last selling day, label, sale days and total."""
    return sr.product_catalog(sr.product_days(cleaned_sales(spark, data_dir)))


def gap_filled_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per product, zero on days without sales."""
    return sr.gap_filled(sr.product_days(cleaned_sales(spark, data_dir)))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table: daily series, calendar fields, moving averages."""
    return written(_features(spark, data_dir), "daily_features")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological train/test split: the last fifth of each product's days is test."""
    return (md.holdout_split(_features(spark, data_dir))
            .select("product_id", "day", "row_index", "n_rows", "split"))


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and scale per product and feature."""
    split = md.holdout_split(_features(spark, data_dir))
    return md.scaling_stats_long(md.scaling_stats(split))


def linear_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares intercept and coefficients per product on standardised features."""
    # Both the scales and the moments read the features.
    split = md.holdout_split(materialize(_features(spark, data_dir)))
    return md.linear_fit(split, md.scaling_stats(split))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for each product's test days and 2025 days."""
    return _year_run(spark, data_dir).forest


def model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout R-squared of both models per product and the chosen one."""
    return _year_run(spark, data_dir).scores


def model_win_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, mean winning R-squared and unscored products per model."""
    scores = _year_run(spark, data_dir).scores
    models = spark.createDataFrame([(m,) for m in md.MODELS], "model string")
    per_model = (scores.groupBy("model")
                 .agg(F.count(F.when(F.col("is_best"), 1)).cast("long").alias("n_wins"),
                      F.avg(F.when(F.col("is_best"), F.col("r2"))).alias("mean_r2"),
                      F.count(F.when(F.col("r2").isNull(), 1)).cast("long").alias("n_unscored")))
    return (models.join(per_model, "model", "left")
            .select("model", F.coalesce("n_wins", F.lit(0).cast("long")).alias("n_wins"),
                    "mean_r2", F.coalesce("n_unscored", F.lit(0).cast("long")).alias("n_unscored")))


def forecast_horizon_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future feature rows for every product and every day of 2025."""
    return ModelRun(_features(spark, data_dir)).future


def forecast_horizon_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future feature rows from each product's last day + 1 to the configured end."""
    plan = settings(spark, data_dir)
    return ModelRun(_features(spark, data_dir), plan=plan, horizon="after_history",
                    end=plan.forecast_end_date).future


def linear_forecast_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 2025 forecast from each product's linear model alone."""
    return _year_run(spark, data_dir).linear_forecast


def forest_forecast_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 2025 forecast from each product's forest alone."""
    return _year_run(spark, data_dir).forest_forecast


def demand_forecast_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 2025 forecast with each product's better holdout model."""
    return written(_year_run(spark, data_dir).forecast, "demand_forecast_2025")


def demand_forecast_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast to the configured end date with each product's better model."""
    return written(_to_end_run(spark, data_dir).forecast, "demand_forecast_to_end")


def minimum_slice_monthly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 2025 markup stock plan from the linear forecast."""
    return markup_plan(linear_forecast_2025(spark, data_dir))


def unforecastable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without a forecast and why: too little history or no days left to forecast."""
    plan = settings(spark, data_dir)
    features = _features(spark, data_dir)
    state = ModelRun(features).state
    reason = (F.when(F.col("n_rows") == 1, F.lit("no_training_rows"))
              .when(F.col("n_rows") < 6, F.lit("too_few_test_rows"))
              .when(F.col("last_day") >= F.lit(plan.forecast_end_date), F.lit("ends_after_horizon")))
    return (state.select("product_id", F.col("n_rows").cast("long"), "first_day", "last_day",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def stand_in_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's cleaned daily series moved forward 53 weeks, cut to 2025."""
    series = sr.gap_filled(sr.product_days(cleaned_sales(spark, data_dir)), one_label=True)
    lo = YEAR_START - timedelta(days=STAND_IN_SHIFT_DAYS)
    hi = YEAR_END - timedelta(days=STAND_IN_SHIFT_DAYS)
    return (series.where(F.col("day").between(F.lit(lo), F.lit(hi)))
            .select("product_id", F.date_add("day", STAND_IN_SHIFT_DAYS).alias("day"),
                    "product_name", "unit", F.col("qty").alias("forecast_qty")))


def forecast_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the 2025 forecast against actuals, per model that made it.

    Shows whether products forecast by the forest or by the linear model
    track their actual monthly demand better.
    """
    run = _year_run(spark, data_dir)
    comparison = ev.compare(run.forecast, ev.monthly_actual_totals(actuals(spark, data_dir)))
    return ev.accuracy_by_model(comparison, md.best_models(run.scores))
