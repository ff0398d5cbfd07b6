"""Continuously maintained daily demand per product from arriving sale lines.

A line counts when its date is valid, its code, name and unit are present and it arrived before
its sale day plus ``allowed_days + 1`` days; later lines are only counted. Whether a line is late
follows from the line itself, so the order of arrival does not matter and no state is kept: each
micro-batch appends its sums per (day, product, name, unit), tagged with its batch id, and the
totals are the sums over all batches. A batch repeated after a failure writes the same rows
under the same id again, and readers count each only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockplan.operators.series import DAILY_KEYS
from stockplan.sources.sales import dated_lines, parse_sale_lines

ALLOWED_LATE_DAYS = 35
SUMS_SCHEMA = ("day date, product_id bigint, product_name string, unit string, qty bigint, "
               "on_time_lines bigint, late_lines bigint, batch_id bigint")


def arrived_on_time(allowed_days: int = ALLOWED_LATE_DAYS) -> Column:
    """Whether a line arrived before its sale day plus ``allowed_days + 1`` days."""
    return F.col("received_at") < F.to_timestamp(F.date_add(F.col("day"), allowed_days + 1))


def batch_sums(batch: DataFrame, allowed_days: int = ALLOWED_LATE_DAYS) -> DataFrame:
    """Units of lines on time, and numbers of lines on time and late, per day and product label."""
    lines = dated_lines(parse_sale_lines(batch)).dropna(subset=list(DAILY_KEYS))
    on_time = arrived_on_time(allowed_days)
    return lines.groupBy(*DAILY_KEYS).agg(
        F.sum(F.when(on_time, F.col("qty"))).cast("long").alias("qty"),
        F.count_if(on_time).alias("on_time_lines"), F.count_if(~on_time).alias("late_lines"))


def start_daily_demand(stream: DataFrame, sums: str, checkpoint: str,
                       allowed_days: int = ALLOWED_LATE_DAYS, available_now: bool = True) -> StreamingQuery:
    """Start adding the sums of each micro-batch of raw sale lines to the table ``sums``."""
    stream.sparkSession.createDataFrame([], SUMS_SCHEMA).write.mode("ignore").parquet(sums)

    def add(batch: DataFrame, batch_id: int) -> None:
        (batch_sums(batch, allowed_days).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(sums))

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _once_per_batch(spark: SparkSession, sums: str) -> DataFrame:
    return (spark.read.schema(SUMS_SCHEMA).parquet(sums).groupBy(*DAILY_KEYS, "batch_id")
            .agg(*[F.max(c).alias(c) for c in ("qty", "on_time_lines", "late_lines")]))


def current_totals(spark: SparkSession, sums: str) -> DataFrame:
    """Total units of the lines on time per (day, product, name, unit)."""
    return (_once_per_batch(spark, sums).where("on_time_lines > 0")
            .groupBy(*DAILY_KEYS).agg(F.sum("qty").cast("long").alias("qty")))


def late_line_count(spark: SparkSession, sums: str) -> DataFrame:
    """One row with the number of lines dropped for lateness."""
    return _once_per_batch(spark, sums).agg(
        F.coalesce(F.sum("late_lines"), F.lit(0)).cast("long").alias("late_lines"))
