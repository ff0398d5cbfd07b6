"""Approximate aggregates for histories too large for exact ones.

Each uses a mergeable sketch that Spark combines map-side, so memory per
task is fixed whatever the data size: a quantile summary for the trim
bounds, a frequent-items sketch for the top products and HyperLogLog for
distinct products per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.sources.sales import dated_lines, parse_sale_lines

# Relative rank error 1 / accuracy of the quantile summary.
QUANTILE_ACCURACY = 100_000
# Items tracked by the frequent-items sketch.
TOP_ITEMS_TRACKED = 10_000
# Relative standard deviation of the distinct-count estimate.
DISTINCT_RSD = 0.01


def approx_trim_bounds(raw: DataFrame, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Trim bounds from approximate quantiles, with exact line counts for those bounds."""
    lines = dated_lines(parse_sale_lines(raw))
    row = lines.agg(F.percentile_approx("qty", [lower, upper], QUANTILE_ACCURACY).alias("b")).first()
    values = row["b"] if row and row["b"] else [None, None]
    lo, hi = (F.lit(v).cast("double") for v in values)
    inside = (F.col("qty") >= lo) & (F.col("qty") <= hi)
    counts = lines.agg(F.count(F.lit(1)).alias("lines_in"), F.count(F.when(inside, 1)).alias("kept"))
    return counts.select(lo.alias("lower_bound"), hi.alias("upper_bound"),
                         F.col("lines_in").cast("long"), F.col("kept").cast("long").alias("lines_kept"),
                         (F.col("lines_in") - F.col("kept")).cast("long").alias("lines_removed"))


def approx_top_codes(raw: DataFrame, k: int = 20) -> DataFrame:
    """About the k most frequent product codes by lines, from a frequent-items sketch."""
    coded = raw.where(F.col("product_code").isNotNull()).select(
        F.col("product_code").cast("long").alias("code"))
    sketch = coded.agg(F.expr(f"approx_top_k(code, {int(k)}, {TOP_ITEMS_TRACKED})").alias("top"))
    items = sketch.select(F.inline("top")).select(F.col("item").alias("product_code"),
                                                  F.col("count").cast("long").alias("est_lines"))
    return (items.orderBy(F.desc("est_lines"), F.asc("product_code")).limit(k)
            .select(F.row_number().over(Window.orderBy(F.desc("est_lines"), F.asc("product_code")))
                    .cast("int").alias("rank"), "product_code", "est_lines"))


def approx_products_by_month(raw: DataFrame) -> DataFrame:
    """Estimated distinct product codes per sale month (HyperLogLog++)."""
    lines = dated_lines(parse_sale_lines(raw)).where(F.col("product_id").isNotNull())
    return (lines.groupBy(F.trunc("day", "month").alias("month_start"))
            .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).cast("long").alias("est_products")))
