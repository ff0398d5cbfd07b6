"""How the outlier bounds moved as sale lines arrived, from stored counts per file.

The bounds depend only on how many lines have which quantity. These counts are small however many lines
there are, they are kept per source file and month of arrival, and counts of further files are simply added to them.
So the bounds after a new file need no second look at earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.sources.sales import dated_lines, parse_sale_lines

COUNTS_SCHEMA = "source_file string, month_start date, qty bigint, n bigint"


def quantity_counts(raw: DataFrame) -> DataFrame:
    """Number of dated lines per source file, month of arrival and whole-unit quantity."""
    lines = dated_lines(parse_sale_lines(raw))
    return (lines.groupBy("source_file", F.to_date(F.trunc("received_at", "month")).alias("month_start"), "qty")
            .agg(F.count("*").alias("n")))


def add_quantity_counts(raw: DataFrame, path: str) -> DataFrame:
    """Add the counts of the files in ``raw`` that the table ``path`` does not hold yet; returns the whole table.

    A file is delivered whole, so a file that is already counted is not read again.
    """
    spark = raw.sparkSession
    spark.createDataFrame([], COUNTS_SCHEMA).write.mode("ignore").parquet(path)
    known = spark.read.schema(COUNTS_SCHEMA).parquet(path).select("source_file").distinct()
    new = raw.join(known, "source_file", "left_anti")
    quantity_counts(new).write.mode("append").parquet(path)
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


def trim_history(counts: DataFrame, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Per month in which lines arrived: the bounds over all lines up to its end, and what they keep.

    Columns: ``month_start, new_lines, lower_bound, upper_bound, lines_in, lines_kept, lines_removed``.
    """
    monthly = counts.groupBy("month_start", "qty").agg(F.sum("n").alias("n"))
    months = monthly.groupBy("month_start").agg(F.sum("n").alias("new_lines"))
    # The months that come after a count are bounded by the calendar, not by the number of lines.
    last = months.agg(F.max("month_start")).first()[0]
    later = monthly.select("qty", "n", F.explode(F.sequence(
        "month_start", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month_start"))
    so_far = later.groupBy("month_start", "qty").agg(F.sum("n").alias("n"))
    bounds = so_far.groupBy("month_start").agg(
        F.percentile("qty", F.lit(lower), F.col("n")).alias("lower_bound"),
        F.percentile("qty", F.lit(upper), F.col("n")).alias("upper_bound"), F.sum("n").alias("lines_in"))
    kept = F.coalesce(F.sum(F.when(F.col("qty").between(F.col("lower_bound"), F.col("upper_bound")), F.col("n"))), F.lit(0))
    facts = ["month_start", "lower_bound", "upper_bound", "lines_in"]
    return (so_far.join(bounds, "month_start").groupBy(*facts).agg(kept.alias("lines_kept")).join(months, "month_start")
            .select("month_start", "new_lines", "lower_bound", "upper_bound", "lines_in", "lines_kept",
                    (F.col("lines_in") - F.col("lines_kept")).alias("lines_removed")))
