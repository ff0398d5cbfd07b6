"""Session helpers: building a session and locating shared folders.

Long lineages are cut with ``DataFrame.checkpoint()`` or by writing a table
into the shared folder that the cluster names in ``spark.checkpoint.dir``.
The helpers here only read that setting.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "stockplan.output.dir"


def build_session(app_name: str = "stockplan", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    ANSI mode stays on (Spark's default) so that invalid casts and months
    fail loudly; the session time zone is pinned to UTC so that date
    arithmetic on ``timestamp_ntz`` columns never shifts a day.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the cluster, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    ``stockplan.output.dir`` wins; otherwise a ``stockplan-tables`` folder
    inside the shared checkpoint folder, or else inside the session's
    warehouse folder, is used.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
              or spark.conf.get("spark.sql.warehouse.dir"))
    return shared.rstrip("/") + "/stockplan-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
