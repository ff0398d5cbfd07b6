"""Joining the physical lines of CSV files whose quoted fields contain line ends.

A line starts inside a quoted field if an odd number of double quotes comes before it in its file. A file
is counted in blocks of lines: a task finds the quotes and record starts within its blocks, and only
one row per block is put in order over the file. So a file of any size is read by many tasks, with the
same result however it is divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 10_000


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def unclosed_files(lines: DataFrame) -> DataFrame:
    """``file_name`` of files that end inside a quoted field."""
    return (lines.groupBy("file_name").agg(F.sum(_quotes(F.col("line"))).alias("quotes"))
            .where("quotes % 2 = 1").select("file_name"))


def _record_starts(lines: DataFrame, block_lines: int) -> DataFrame:
    """The lines of whole files, each with ``start``, the number of its record's first line."""
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, -1)
    marked = lines.select("file_name", "line_no", "line", F.expr(f"(line_no - 1) div {block_lines}").alias("block"),
                          _quotes(F.col("line")).alias("quotes"))
    # Whether a line starts inside a field if its block does not; the other way round if the block does.
    marked = marked.withColumn("inside", F.coalesce(F.sum("quotes").over(so_far), F.lit(0)) % 2)
    blocks = marked.groupBy("file_name", "block").agg(
        F.sum("quotes").alias("quotes"), *[F.max(F.when(F.col("inside") == k, F.col("line_no"))).alias(f"last_{k}") for k in (0, 1)])
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    blocks = blocks.select("*", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"),
                           (F.sum("quotes").over(whole) % 2).alias("unclosed"))
    last = F.when(F.col("open") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    blocks = blocks.select("file_name", "block", "open", "unclosed", F.max(last).over(earlier).alias("carried"))
    starts = F.max(F.when(F.col("inside") == F.col("open"), F.col("line_no"))).over(in_block)
    return (marked.join(blocks.where("unclosed = 0"), ["file_name", "block"])
            .select("file_name", "line_no", "line", F.coalesce(starts, "carried").alias("start")))


def join_open_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """CSV records as ``file_name, line_no, line`` from physical lines with the same columns.

    ``line_no`` is that of a record's first line; line ends inside fields become line feeds. Files that
    end inside a quoted field are left out (see ``unclosed_files``). Only files in which some field
    stays open at a line's end are put together anew.
    """
    lines = lines.select("file_name", "line_no", "line")
    open_files = lines.where(_quotes(F.col("line")) % 2 == 1).select("file_name").distinct()
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    records = (_record_starts(lines.join(open_files, "file_name", "left_semi"), block_lines)
               .groupBy("file_name", F.col("start").alias("line_no"))
               .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line")))
    return lines.join(open_files, "file_name", "left_anti").unionByName(records)
