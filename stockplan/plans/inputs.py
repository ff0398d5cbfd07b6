"""Shared inputs of the queries: raw tables, settings and cleaned lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stockplan.session import checkpoint_dir, new_run_dir
from stockplan.sources.actuals import load_actuals
from stockplan.sources.sales import load_sales
from stockplan.sources.settings import PlanSettings, load_settings
from stockplan.sources.sinks import write_and_reload
from stockplan.sources.tables import (EXPORT_LINES, MONTHLY_DEMAND, SALE_HISTORY,
                                      read_table)

# Trim quantiles and horizon of the forecast-and-compare job.
DEFAULTS = PlanSettings()


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALE_HISTORY)


def raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def raw_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MONTHLY_DEMAND)


def settings(spark: SparkSession, data_dir: str) -> PlanSettings:
    """The trim quantiles, end date and monthly lead time that are set; the rest are fixed rules."""
    found = load_settings(spark, data_dir)
    return replace(DEFAULTS, lower_quantile=found.lower_quantile, upper_quantile=found.upper_quantile,
                   forecast_end_date=found.forecast_end_date, lead_time_days=found.lead_time_days)


def cleaned_sales(spark: SparkSession, data_dir: str, strict: bool = False,
                  plan: PlanSettings | None = None) -> DataFrame:
    """Sale lines after the lenient (or strict) load and the global trim."""
    plan = plan or DEFAULTS
    return load_sales(raw_sales(spark, data_dir), plan.lower_quantile, plan.upper_quantile,
                      strict=strict)


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_actuals(raw_actuals(spark, data_dir))


def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` of a fresh run folder and return the stored table."""
    return write_and_reload(df.sparkSession, df, f"{new_run_dir(df.sparkSession, name)}/{name}", partition_by)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a shared checkpoint folder configured the rows are checkpointed
    there (they survive the loss of executors). The rows are cached while the
    checkpoint is written, since writing it would otherwise compute them a
    second time, and the cache is released once the checkpoint exists.
    Without a checkpoint folder the rows stay persisted to memory and disk,
    and lost blocks are recomputed from the lineage.
    """
    spark = df.sparkSession
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    shared = checkpoint_dir(spark)
    if not shared:
        kept.count()
        return kept
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
