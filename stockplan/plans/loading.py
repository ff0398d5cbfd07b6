"""Queries over raw sale lines and actuals: loads, audits and sketches.

Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.operators import quality as qa
from stockplan.operators import sketches as sk
from stockplan.operators import trim_history as th
from stockplan.plans.inputs import DEFAULTS, actuals, cleaned_sales, raw_sales, settings, written
from stockplan.session import new_run_dir
from stockplan.sources.sales import load_sales


def sales_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sale lines: lenient whole units, day-first dates, global 5% / 95% trim."""
    return written(cleaned_sales(spark, data_dir), "sales_history_load")


def sales_history_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict sales load: junk quantity text fails the load; trim quantiles from settings."""
    plan = settings(spark, data_dir)
    lines = load_sales(raw_sales(spark, data_dir), plan.lower_quantile, plan.upper_quantile, strict=True)
    return written(lines, "sales_history_load_strict")


def quantity_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: quantity text, lenient whole units and whether it is a number."""
    return qa.quantity_rounding(raw_sales(spark, data_dir))


def quantity_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity text the strict load rejects, with the reason."""
    return qa.quantity_rejections(raw_sales(spark, data_dir))


def sale_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: the parsed sale day or why the line is dropped for its date."""
    return qa.date_parsing(raw_sales(spark, data_dir))


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global trim bounds and the lines they keep and remove."""
    return qa.trim_report(raw_sales(spark, data_dir), DEFAULTS.lower_quantile,
                          DEFAULTS.upper_quantile)


def trim_bounds_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trim bounds at the end of each month in which lines arrived; counts per file are kept as a table."""
    counts = th.add_quantity_counts(raw_sales(spark, data_dir), f"{new_run_dir(spark, 'trim_history')}/quantity_counts")
    return th.trim_history(counts, DEFAULTS.lower_quantile, DEFAULTS.upper_quantile)


def sales_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the sales load drops (missing or invalid date, outlier quantity), as a quarantine table."""
    rejects = qa.load_rejects(raw_sales(spark, data_dir), DEFAULTS.lower_quantile, DEFAULTS.upper_quantile)
    return written(rejects, "sales_line_rejects")


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes sold under several descriptions or units."""
    return qa.name_conflicts(raw_sales(spark, data_dir))


def repeated_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines delivered more than once."""
    return qa.repeated_lines(raw_sales(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays per sale month."""
    return qa.arrival_delays(raw_sales(spark, data_dir))


def trim_impact_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the lines and units the global trim removes."""
    return qa.trim_impact(raw_sales(spark, data_dir), DEFAULTS.lower_quantile,
                          DEFAULTS.upper_quantile)


def actuals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actual demand rows: month start, numeric code, name, whole units."""
    return written(actuals(spark, data_dir), "actuals_load")


def actuals_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-months whose actuals carry several descriptions."""
    return qa.actual_name_conflicts(actuals(spark, data_dir))


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim bounds from approximate quantiles, with exact counts for them."""
    return sk.approx_trim_bounds(raw_sales(spark, data_dir), DEFAULTS.lower_quantile,
                                 DEFAULTS.upper_quantile)


def approx_top_products_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty product codes with the most sale lines."""
    return sk.approx_top_codes(raw_sales(spark, data_dir), 20)


def approx_distinct_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products sold per month."""
    return sk.approx_products_by_month(raw_sales(spark, data_dir))


