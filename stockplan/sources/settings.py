"""Planning parameters stored as one (setting, value) row per parameter."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockplan.sources.tables import PLAN_SETTINGS, read_table


@dataclass(frozen=True)
class PlanSettings:
    """Typed planning parameters.

    Defaults are those of the forecast-and-compare job: 5%/95% trim
    quantiles, calendar-2025 horizon, a 20% chronological holdout and a
    100-tree forest seeded with 42.
    """

    lower_quantile: float = 0.05
    upper_quantile: float = 0.95
    forecast_end_date: date = date(2025, 12, 31)
    lead_time_days: float = 15.0
    weekly_lead_time_days: float = 7.0
    service_level: float = 0.95
    test_size: float = 0.2
    forest_trees: int = 100
    forest_seed: int = 42

    def __post_init__(self):
        if not 0.0 <= self.lower_quantile <= self.upper_quantile <= 1.0:
            raise ValueError("trim quantiles must satisfy 0 <= lower <= upper <= 1")
        if self.lead_time_days < 0 or self.weekly_lead_time_days < 0:
            raise ValueError("lead times must be non-negative")


_KEYS = {
    "outlier_quantiles.lower": ("lower_quantile", float),
    "outlier_quantiles.upper": ("upper_quantile", float),
    "forecast_end_date": ("forecast_end_date", date.fromisoformat),
    "lead_time_days": ("lead_time_days", float),
    "weekly_lead_time_days": ("weekly_lead_time_days", float),
    "service_level": ("service_level", float),
    "test_size": ("test_size", float),
    "forest_trees": ("forest_trees", int),
    "forest_seed": ("forest_seed", int),
}


def settings_from_rows(settings: DataFrame) -> PlanSettings:
    """Parse a (setting, value) table; unknown names are ignored.

    The table holds one row per parameter, so bringing it to the driver is
    a configuration read, not a data transfer.
    """
    values = {}
    for row in settings.select("setting", "value").collect():
        key = (row["setting"] or "").strip()
        if key in _KEYS:
            field, parse = _KEYS[key]
            values[field] = parse(row["value"].strip())
    return PlanSettings(**values)


def load_settings(spark: SparkSession, data_dir: str) -> PlanSettings:
    """Planning parameters from the ``plan_settings`` table of ``data_dir``."""
    return settings_from_rows(read_table(spark, data_dir, PLAN_SETTINGS))
