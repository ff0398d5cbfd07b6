"""Writing result tables, one dataset per table.

Writes never replace existing data: each run writes into a folder of its
own (see ``stockplan.session.new_run_dir``), and a folder that already holds
data makes the write fail instead of being overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` (error if it exists) and return the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a scan of the written table.

    Used to cut the lineage of expensive results (a trained forecast) so that
    every later report reads the stored rows instead of recomputing them.
    """
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
