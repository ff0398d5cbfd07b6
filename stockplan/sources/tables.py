"""Reading the stored input tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALE_HISTORY = "sale_history"
EXPORT_LINES = "export_lines"
MONTHLY_DEMAND = "monthly_demand"
PLAN_SETTINGS = "plan_settings"
CODED_SALES = "coded_sales"
MULTILINE_EXPORTS = "multiline_exports"
WEEKLY_DEMAND = "weekly_demand"
STOCK_COUNTS = "stock_counts"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (a Parquet dataset) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
