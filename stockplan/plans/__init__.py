"""Queries and jobs over a data folder.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame; ``data_dir`` holds the ``sale_history``, ``export_lines``,
``monthly_demand`` and ``plan_settings`` tables. Whole jobs that also write
result tables live in ``stockplan.plans.jobs``.
"""
