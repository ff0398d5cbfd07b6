"""Daily demand series per product.

From cleaned sale lines to the model feature table:

* ``daily_demand``: sums per (day, product, name, unit);
* ``product_days``: sums per (product, day) over names and units, keeping the
  smallest (name, unit) pair of the day;
* ``product_catalog``: first and last day, label and totals per product;
* ``gap_filled``: every day from a product's first to its last selling day;
* ``daily_features``: calendar fields and trailing moving averages.

Only the first aggregation touches sale lines; it is a hash aggregation that
combines map-side, so a best-seller holding a large share of lines is reduced
before the shuffle.
Everything after it works on product-days, a series per product that is
bounded by the date span rather than the number of lines. Gaps are filled
without a calendar join: each selling day expands into itself and the empty
days up to the next selling day (``lead``), inside one shuffle by product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.dates import calendar_fields

DAILY_KEYS = ("day", "product_id", "product_name", "unit")
FEATURE_COLUMNS = ("weekday", "month", "quarter", "is_weekend", "ma_7", "ma_30")
MOVING_AVERAGE_WINDOWS = (7, 30)



def _by_day():
    """Rows of one product ordered by day."""
    return Window.partitionBy("product_id").orderBy("day")


def daily_demand(lines: DataFrame) -> DataFrame:
    """Total ``qty`` per distinct (day, product_id, product_name, unit); NULL keys dropped."""
    return (lines.dropna(subset=list(DAILY_KEYS))
            .groupBy(*DAILY_KEYS)
            .agg(F.sum("qty").cast("long").alias("qty")))


def product_days(lines: DataFrame) -> DataFrame:
    """Total ``qty`` per (product_id, day) over all names and units.

    ``label`` is the smallest (product_name, unit) pair of that day in
    code-point order. Lines with a NULL code, name or unit are dropped, as in
    ``daily_demand``, so both give the same totals.

    Lines are first summed on all four keys, a hash aggregation that combines
    map-side; only those daily rows are then repartitioned by product, so the
    label pick below and every later window by product reuse one partitioning.
    """
    return (daily_demand(lines)
            .repartition("product_id")
            .groupBy("product_id", "day")
            .agg(F.sum("qty").cast("long").alias("qty"),
                 F.min(F.struct("product_name", "unit")).alias("label")))


def product_catalog(days: DataFrame) -> DataFrame:
    """One row per product: first/last day, first day's label, sale days and total."""
    return (days.groupBy("product_id")
            .agg(F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"),
                 F.min(F.struct("day", "label")).alias("_first"),
                 F.count(F.lit(1)).alias("n_sale_days"),
                 F.sum("qty").cast("long").alias("total_qty"))
            .select("product_id", "first_day", "last_day",
                    F.col("_first.label.product_name").alias("product_name"),
                    F.col("_first.label.unit").alias("unit"),
                    "n_sale_days", "total_qty"))


def gap_filled(days: DataFrame, one_label: bool = False) -> DataFrame:
    """Every day from each product's first to last selling day; empty days have qty 0.

    On selling days the label is that day's smallest (name, unit) pair; on
    empty days, or on all with ``one_label``, it is the label of the product's first day.
    Output columns: ``product_id, day, product_name, unit, qty``.
    """
    whole = _by_day().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = days.select(
        "product_id", "day", "qty", "label",
        F.first("label").over(whole).alias("first_label"),
        F.lead("day").over(_by_day()).alias("next_day"))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    expanded = spans.select(
        "product_id", "qty", "label", "first_label", F.col("day").alias("sale_day"),
        F.explode(F.sequence(F.col("day"), until)).alias("day"))
    on_sale_day = F.col("day") == F.col("sale_day")
    label = F.col("first_label")
    if not one_label:
        label = F.when(on_sale_day, F.col("label")).otherwise(label)
    return expanded.select(
        "product_id", "day",
        label.product_name.alias("product_name"),
        label.unit.alias("unit"),
        F.when(on_sale_day, F.col("qty")).otherwise(F.lit(0).cast("long")).alias("qty"))


def moving_average(col: str, n: int) -> Column:
    """Mean of ``col`` over this row and the ``n - 1`` previous rows of the product."""
    return F.avg(col).over(_by_day().rowsBetween(1 - n, 0))


def add_features(series: DataFrame) -> DataFrame:
    """Calendar fields (Monday = 0) and 7- and 30-day trailing means including today."""
    cal = calendar_fields("day")
    return series.select(
        "*",
        *[cal[name].alias(name) for name in ("weekday", "month", "quarter", "is_weekend")],
        *[moving_average("qty", n).alias(f"ma_{n}") for n in MOVING_AVERAGE_WINDOWS])


def daily_features(lines: DataFrame) -> DataFrame:
    """The model feature table from cleaned sale lines."""
    return add_features(gap_filled(product_days(lines)))


def backfill(df: DataFrame, cols) -> DataFrame:
    """Replace NULLs in ``cols`` by the product's next non-NULL value (by day)."""
    ahead = _by_day().rowsBetween(0, Window.unboundedFollowing)
    return df.select(*[
        F.first(c, ignorenulls=True).over(ahead).alias(c) if c in cols else F.col(c)
        for c in df.columns])
