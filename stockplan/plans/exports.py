"""Queries over uploaded export files (``export_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.plans.inputs import raw_exports, written
from stockplan.session import new_run_dir
from stockplan.sources import exports as ex
from stockplan.sources.records import join_open_lines
from stockplan.sources.sinks import write_and_reload, write_table
from stockplan.sources.tables import MULTILINE_EXPORTS, read_table


def _with_rejected_files(spark: SparkSession, name: str, result: DataFrame, rejected: DataFrame) -> DataFrame:
    """Write ``result`` and, beside it, the table ``rejected_files``; return the stored result."""
    folder = new_run_dir(spark, name)
    write_table(rejected, f"{folder}/rejected_files")
    return write_and_reload(spark, result, f"{folder}/{name}")


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: required names present, duplicated names and repair need."""
    lines = raw_exports(spark, data_dir)
    return _with_rejected_files(spark, "export_header_check", ex.header_report(lines), ex.rejected_files(lines))


def export_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale lines parsed from the export files; files lacking required names are reported."""
    lines = raw_exports(spark, data_dir)
    return _with_rejected_files(spark, "export_files_load", ex.load_exports(lines), ex.rejected_files(lines))


def multiline_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale lines of files whose quoted descriptions run over several lines.

    Files lacking required names, or ending inside a quoted field, give no rows and are reported.
    """
    lines = read_table(spark, data_dir, MULTILINE_EXPORTS)
    return _with_rejected_files(spark, "multiline_files_load", ex.load_exports(join_open_lines(lines)), ex.rejected_files(lines))


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the load skips, pads or drops, with the reason, as a quarantine table."""
    return written(ex.line_rejects(raw_exports(spark, data_dir)), "export_line_rejects")
