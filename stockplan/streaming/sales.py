"""Streaming ingestion of sale lines.

Lines are cleaned one by one as in the sales load (lenient whole units, day-first dates, invalid
dates dropped) without the outlier trim, whose bounds need the whole history. A line may be
delivered again at any time, and a first delivery may come after any number of newer lines. So
each micro-batch adds only the lines that the table does not hold yet. The table is partitioned
by source file, and only the files of the batch are looked up in it. As known lines are never
added again, a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockplan.sources.sales import dated_lines, parse_sale_lines

INGESTED_SCHEMA = ("source_file string, line_no bigint, day date, product_id bigint, product_name string, "
                   "unit string, qty bigint, received_at timestamp_ntz")
INGESTED_COLUMNS = ("source_file", "line_no", "day", "product_id", "product_name", "unit", "qty",
                    "received_at")


def read_parquet_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, at most so many files or bytes a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def ingested_sales(spark: SparkSession, table: str) -> DataFrame:
    """The ingested lines, one row per source file and line number."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table).select(*INGESTED_COLUMNS)


def add_new_lines(batch: DataFrame, table: str) -> None:
    """Append the cleaned lines of ``batch`` that ``table`` does not hold yet."""
    key = ["source_file", "line_no"]
    lines = dated_lines(parse_sale_lines(batch)).select(*INGESTED_COLUMNS)
    known = (ingested_sales(batch.sparkSession, table).select(*key)
             .join(batch.select("source_file").distinct(), "source_file", "left_semi"))
    (lines.dropDuplicates(key).join(known, key, "left_anti").hint("rebalance", "source_file")
     .write.mode("append").partitionBy("source_file").parquet(table))


def start_sales_ingest(stream: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start adding the lines of a raw sale-line stream to the Parquet table ``table``."""
    empty = stream.sparkSession.createDataFrame([], INGESTED_SCHEMA)
    empty.write.mode("ignore").partitionBy("source_file").parquet(table)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: add_new_lines(batch, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
