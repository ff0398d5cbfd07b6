"""Streaming queries over the stored tables, each run until nothing new is left.

Each function streams a table of ``data_dir`` in micro-batches of bounded size and returns what
has been ingested. Checkpoint and tables go to a folder named after the query inside the one that
the setting ``stockplan.streaming.dir`` names, where the next call resumes; without the setting
each call starts anew in a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.session import new_run_dir
from stockplan.sources.tables import EXPORT_LINES, SALE_HISTORY, read_table, table_path
from stockplan.streaming import daily, sales, uploads
from stockplan.streaming.sales import read_parquet_stream

STREAMING_DIR_CONF = "stockplan.streaming.dir"
BATCH_BYTES = 16 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a stored table, at most ``max_bytes`` of its files in a micro-batch."""
    path = table_path(data_dir, name)
    # A pattern may match one file as well as a folder of files; a plain path must be a folder.
    return read_parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", read_table(spark, data_dir, name).schema,
                               max_bytes_per_trigger=max_bytes)


def stream_dir(spark: SparkSession, name: str) -> str:
    """The folder of a streaming query: the configured one, or a fresh one."""
    configured = spark.conf.get(STREAMING_DIR_CONF, None)
    return f"{configured.rstrip('/')}/{name}" if configured else new_run_dir(spark, name)


def run_sales_ingest(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Stream ``sale_history`` into ``folder/table`` (checkpoint in ``folder/checkpoint``)."""
    sales.start_sales_ingest(table_stream(spark, data_dir, SALE_HISTORY),
                             f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return sales.ingested_sales(spark, f"{folder}/table")


def run_daily_demand(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stream ``sale_history`` into daily totals; return (totals, late-line count)."""
    daily.start_daily_demand(table_stream(spark, data_dir, SALE_HISTORY),
                             f"{folder}/sums", f"{folder}/checkpoint").awaitTermination()
    return daily.current_totals(spark, f"{folder}/sums"), daily.late_line_count(spark, f"{folder}/sums")


def run_upload_ingest(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Stream ``export_lines`` into parsed lines, header report and quarantine."""
    uploads.start_upload_ingest(table_stream(spark, data_dir, EXPORT_LINES),
                                f"{folder}/tables", f"{folder}/checkpoint").awaitTermination()
    return uploads.publish(spark, f"{folder}/tables").lines


def sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sale lines ingested incrementally, each (file, line) once."""
    return run_sales_ingest(spark, data_dir, stream_dir(spark, "sales_stream_ingest"))


def streaming_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand maintained from arriving lines, accepting lines up to 35 days late."""
    return run_daily_demand(spark, data_dir, stream_dir(spark, "streaming_daily_demand"))[0]


def export_upload_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files parsed as their lines land, restartable."""
    return run_upload_ingest(spark, data_dir, stream_dir(spark, "export_upload_stream_ingest"))
