"""The model run: split, scaling, both models, holdout scores and the forecast.

``ModelRun`` wires the operators once so that every query built on it
shares the same plan pieces. The forest predictions (the only CPU-heavy
step), the linear coefficients and the scores are materialised once (one
or two rows per product for the latter two) and reused by every consumer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.operators import forecast as fc
from stockplan.operators import models as md
from stockplan.plans.inputs import materialize
from stockplan.sources.settings import PlanSettings

YEAR_START = date(2025, 1, 1)
YEAR_END = date(2025, 12, 31)


@dataclass
class ModelRun:
    """All model-stage tables for one feature table and one horizon.

    ``horizon`` is ``"year"`` (every product, ``start`` to ``end``) or
    ``"after_history"`` (each product from its last day + 1 to ``end``).
    """

    features: DataFrame
    plan: PlanSettings = field(default_factory=PlanSettings)
    horizon: str = "year"
    start: date = YEAR_START
    end: date = YEAR_END
    forest_partitions: int | None = None

    @cached_property
    def partitions(self) -> int:
        """Partitions of the per-product stage: the shuffle setting, at least 4 per core."""
        spark = self.features.sparkSession
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return self.forest_partitions or max(configured, 4 * spark.sparkContext.defaultParallelism)

    @cached_property
    def keyed(self) -> DataFrame:
        """Features hash-partitioned by product once; every later step reuses this layout."""
        return self.features.repartition(self.partitions, "product_id")

    @cached_property
    def split(self) -> DataFrame:
        return md.holdout_split(self.keyed, self.plan.test_size)

    @cached_property
    def stats(self) -> DataFrame:
        return md.scaling_stats(self.split)

    @cached_property
    def state(self) -> DataFrame:
        return fc.last_state(self.keyed)

    @cached_property
    def future(self) -> DataFrame:
        if self.horizon == "year":
            return fc.fixed_horizon(self.state, self.start, self.end)
        if self.horizon == "after_history":
            return fc.horizon_after_history(self.state, self.end)
        raise ValueError(f"unknown horizon {self.horizon!r}")

    @cached_property
    def standardized(self) -> DataFrame:
        return md.standardize(self.split, self.stats)

    @cached_property
    def standardized_future(self) -> DataFrame:
        return md.standardize(self.future, self.stats)

    @cached_property
    def linear(self) -> DataFrame:
        return materialize(md.linear_fit(self.split, self.stats))

    @cached_property
    def linear_test(self) -> DataFrame:
        test = self.standardized.where(F.col("split") == "test")
        return md.linear_predict(test, self.linear)

    @cached_property
    def linear_future(self) -> DataFrame:
        return md.linear_predict(self.standardized_future, self.linear)

    @cached_property
    def forest(self) -> DataFrame:
        preds = md.forest_predictions(self.standardized, self.standardized_future,
                                      self.plan.forest_trees, self.plan.forest_seed)
        return materialize(preds)

    @cached_property
    def scores(self) -> DataFrame:
        test = (self.linear_test.select("product_id", F.lit(md.LINEAR).alias("model"), "qty",
                                        "prediction")
                .unionByName(self.forest.where(F.col("split") == "test")
                             .select("product_id", F.lit(md.FOREST).alias("model"), "qty",
                                     "prediction")))
        return materialize(md.holdout_scores(self.split, test))

    @cached_property
    def forecast(self) -> DataFrame:
        chosen = fc.choose_predictions(self.linear_future,
                                       self.forest.where(F.col("split") == "future"),
                                       md.best_models(self.scores))
        return fc.label_forecast(chosen, self.state)

    @cached_property
    def linear_forecast(self) -> DataFrame:
        return fc.label_forecast(self.linear_future.select("product_id", "day", "prediction"),
                                 self.state)

    @cached_property
    def forest_forecast(self) -> DataFrame:
        future = self.forest.where(F.col("split") == "future").select("product_id", "day",
                                                                      "prediction")
        return fc.label_forecast(future, self.state)
