"""Forecast horizons, future features and the daily demand forecast.

Future rows take the calendar fields of the future day, while both moving
averages stay frozen at the product's last historical row; there is no
recursive update, so a product's horizon has at most 7 x 12 distinct
feature vectors.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions.dates import calendar_fields
from stockplan.functions.levels import to_demand
from stockplan.operators.models import FOREST, LINEAR

HORIZON_COLUMNS = ("product_id", "day", "weekday", "month", "quarter", "is_weekend",
                   "ma_7", "ma_30")


def last_state(features: DataFrame) -> DataFrame:
    """Per product: first and last day, first day's label and the last row's averages."""
    return (features.groupBy("product_id")
            .agg(F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min_by(F.struct("product_name", "unit"), "day").alias("label"),
                 F.max_by(F.struct("ma_7", "ma_30"), "day").alias("last_ma"))
            .select("product_id", "first_day", "last_day", "n_rows",
                    F.col("label.product_name").alias("product_name"),
                    F.col("label.unit").alias("unit"),
                    F.col("last_ma.ma_7").alias("ma_7"),
                    F.col("last_ma.ma_30").alias("ma_30")))


def _with_calendar(days: DataFrame) -> DataFrame:
    cal = calendar_fields("day")
    return days.select("product_id", "day",
                       *[cal[c].alias(c) for c in ("weekday", "month", "quarter", "is_weekend")],
                       "ma_7", "ma_30")


def fixed_horizon(state: DataFrame, start: date, end: date) -> DataFrame:
    """Every product gets every day from ``start`` to ``end`` inclusive."""
    if start > end:
        raise ValueError("horizon start is after its end")
    days = state.select("product_id", "ma_7", "ma_30",
                        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return _with_calendar(days)


def horizon_after_history(state: DataFrame, end: date) -> DataFrame:
    """Each product gets the days from its last day + 1 to ``end``; none if it ends later."""
    open_ = state.where(F.col("last_day") < F.lit(end))
    days = open_.select("product_id", "ma_7", "ma_30",
                        F.explode(F.sequence(F.date_add("last_day", 1), F.lit(end))).alias("day"))
    return _with_calendar(days)


def label_forecast(predictions: DataFrame, state: DataFrame) -> DataFrame:
    """Daily forecast rows: whole-unit ``forecast_qty`` and the catalog label.

    ``predictions`` holds ``product_id, day, prediction`` (plus optional ``model``).
    """
    extra = ["model"] if "model" in predictions.columns else []
    return (predictions.join(state.select("product_id", "product_name", "unit"), "product_id")
            .select("product_id", "day", "product_name", "unit",
                    to_demand(F.col("prediction")).alias("forecast_qty"), *extra))


def choose_predictions(linear: DataFrame, forest: DataFrame, winners: DataFrame) -> DataFrame:
    """Keep each product's predictions from its winning model (``model`` column added)."""
    both = (linear.select("product_id", "day", "prediction", F.lit(LINEAR).alias("model"))
            .unionByName(forest.select("product_id", "day", "prediction",
                                       F.lit(FOREST).alias("model"))))
    return both.join(winners, ["product_id", "model"], "left_semi")
