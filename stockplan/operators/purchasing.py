"""Purchase planning: counted stock carried through the forecast, month by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.operators.planning import markup_plan

_MONTH = "struct<month_start:date,forecast_qty:bigint,stock_min:bigint,stock_ideal:bigint,opening_qty:bigint,order_qty:bigint,closing_qty:bigint>"


def counted_stock(counts: DataFrame, before: date) -> DataFrame:
    """``counted_qty`` per product: the latest count at each place before the day ``before``, summed over places.

    Counts without a quantity are not counts, and repeated rows are one count.
    """
    counted = counts.where((F.col("counted_at") < F.lit(before).cast("timestamp_ntz")) & F.col("qty").isNotNull())
    latest = counted.groupBy(F.col("product_code").alias("product_id"), "place").agg(F.max_by("qty", "counted_at").alias("qty"))
    return latest.groupBy("product_id").agg(F.sum("qty").cast("long").alias("counted_qty"))


def purchase_plan(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """What to order in each month so that stock is never below the month's minimum at its start.

    Stock below ``stock_min`` is ordered up to ``stock_ideal``. A month opens with what the one before
    leaves, so each product's months (a handful) are walked in order, as one array.
    """
    months = markup_plan(forecast).groupBy("product_id", "product_name", "unit").agg(
        F.sort_array(F.collect_list(F.struct("period_start", "forecast_qty", "stock_min", "stock_ideal"))).alias("months"))
    opened = months.join(stock, "product_id", "left").fillna({"counted_qty": 0})

    def next_month(done, month):
        opening = F.when(F.size(done) == 0, F.col("counted_qty")).otherwise(F.try_element_at(done, F.lit(-1))["closing_qty"])
        order = F.when(opening < month["stock_min"], month["stock_ideal"] - opening).otherwise(0)
        return F.concat(done, F.array(F.struct(
            month["period_start"], month["forecast_qty"], month["stock_min"], month["stock_ideal"],
            opening, order, opening + order - month["forecast_qty"]).cast(_MONTH)))

    walked = F.aggregate("months", F.array().cast(f"array<{_MONTH}>"), next_month)
    return opened.select("product_id", "product_name", "unit", "counted_qty", F.inline(walked)).select(
        "month_start", "product_id", "product_name", "unit", "counted_qty", "forecast_qty", "stock_min", "stock_ideal",
        "opening_qty", "order_qty", "closing_qty")
