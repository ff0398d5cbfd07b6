"""Streaming ingestion of uploaded export files.

Nothing marks a file's last line, and a late line can change how the others are read: it may be
the header, or the first to show that decimal commas need repair. So a micro-batch only stores the raw
lines that are new. These lie in folders by a hash of the file's name, and a batch looks up only the
folders of its own files. The number of folders is fixed, so that many small files make no more
pieces to write and open than a few large ones. ``publish`` then parses the files that gained lines since
the last time, with the rules of the batch export load, and adds them to the tables as a new version.
What is stored grows with the lines and with how often they are published, not with the number of
batches, and a batch repeated after a failure adds nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockplan.session import new_run_dir
from stockplan.sources import exports as ex
from stockplan.sources.sinks import write_and_reload
from stockplan.sources.versioned_tables import VersionedTable

_RAW = "file_name string, line_no bigint, line string, part int"
# Folders of raw lines, however many files are uploaded.
PARTS = 64


class UploadTables(NamedTuple):
    """Parsed lines, quarantined lines and the header report of all files."""

    lines: DataFrame
    rejects: DataFrame
    headers: DataFrame


def _part() -> Column:
    """The folder in which a file's lines are stored."""
    return F.pmod(F.xxhash64("file_name"), F.lit(PARTS)).cast("int").alias("part")


def _raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/raw"
    spark.createDataFrame([], _RAW).write.mode("ignore").partitionBy("part").parquet(path)
    return spark.read.schema(_RAW).parquet(path)


def _of_files(raw: DataFrame, names: DataFrame) -> DataFrame:
    """The raw lines of the named files; folders that hold none of them are not opened.

    Spark skips folders by the other side of a join if it knows that side to be small and filtered. So
    the names are stored first, and compared with the empty text, which all of them pass.
    """
    spark = raw.sparkSession
    stored = write_and_reload(spark, names.select("file_name", _part()).distinct(), new_run_dir(spark, "upload_names"))
    return raw.join(stored.where("file_name >= ''"), ["part", "file_name"], "left_semi").drop("part")


def add_new_lines(batch: DataFrame, folder: str) -> None:
    """Store the lines of ``batch`` that are not stored yet."""
    key = ["file_name", "line_no"]
    known = _of_files(_raw_lines(batch.sparkSession, folder), batch).select(*key)
    (batch.select(*key, "line").dropDuplicates(key).join(known, key, "left_anti")
     .select("*", _part()).hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(f"{folder}/raw"))


def start_upload_ingest(stream: DataFrame, folder: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start storing the lines of a stream of landed export lines in ``folder``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: add_new_lines(batch, folder)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def publish(spark: SparkSession, folder: str) -> UploadTables:
    """Parse the files that gained lines since the last time and return the tables of all files."""
    raw = _raw_lines(spark, folder)
    # Lines are only ever added, so their number tells whether a file changed.
    counts = raw.groupBy("file_name").agg(F.count("*").cast("string").alias("digest"))
    found = {}
    for name, parse in zip(UploadTables._fields, (ex.load_exports, ex.line_rejects, ex.header_report)):
        table = VersionedTable(spark, f"{folder}/{name}", parse(raw).schema, key="file_name")
        gained = write_and_reload(spark, table.changed(counts), new_run_dir(spark, "upload_names"))
        if not gained.isEmpty():
            table.add_version(parse(_of_files(raw, gained)), gained)
        found[name] = table.current().drop("version")
    return UploadTables(**found)


def rejected_files(tables: UploadTables) -> DataFrame:
    """Header report rows of files missing required names."""
    return tables.headers.where(F.col("status") != "ok")
