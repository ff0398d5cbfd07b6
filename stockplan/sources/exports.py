"""Parsing uploaded CSV export files stored one physical line per row.

Input: ``file_name, line_no, line`` with line 1 the header. Files whose quoted
fields contain line ends are first put together by ``stockplan.sources.records``.
Per file:

* the header names are trimmed of spaces and surrounding double quotes; a
  file lacking any required name (date, code, description, unit, quantity)
  is rejected as a whole;
* a trailing carriage return is dropped and blank lines are skipped;
* a file *needs repair* when some data line has more fields than its header
  (commas outside double quotes counted); in such files every comma outside
  quotes with a digit on both sides is a decimal comma and becomes ``.``;
* fields are split at commas outside quotes, unquoted and bound by header
  name (the first of repeated names); missing trailing fields are NULL and
  lines still longer than the header are skipped.

Per-file facts (header, widest line) come from one aggregation by file,
which combines map-side, and are joined back to the lines; Spark sizes that
join at run time, and a very large file is split by adaptive skew handling
rather than held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.functions.dates import parse_day_first
from stockplan.functions.quantity import lenient_qty
from stockplan.sources.records import join_open_lines, unclosed_files

# Header names of an export file: date, code, description, unit, quantity.
REQUIRED_EXPORT_FIELDS = ("DT_VENDA", "CD_PRODUTO", "DS_PRODUTO", "UND_MED", "QTD_SAIDA")

# A comma followed by an even number of double quotes up to the end of the
# line lies outside quotes.
_OUTSIDE_QUOTES = r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
_SPLIT_FIELDS = "," + _OUTSIDE_QUOTES
_DECIMAL_COMMA = r"(?<=[0-9]),(?=[0-9])" + _OUTSIDE_QUOTES


def strip_cr(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Number of fields, counting only commas outside double quotes."""
    unquoted = F.when(F.instr(line, '"') == 0, line).otherwise(F.regexp_replace(line, r'"[^"]*"', ""))
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def header_names(header: Column) -> Column:
    """Header split at commas, each name trimmed of spaces and surrounding quotes."""
    return F.transform(F.split(header, ","),
                       lambda n: F.trim(F.regexp_replace(F.trim(n), r'^"|"$', "")))


def split_fields(line: Column) -> Column:
    """Fields split at commas outside quotes, each with surrounding quotes removed
    and doubled quotes made single.

    Lines without any double quote take a plain split at every comma.
    """
    quoted = F.transform(F.split(line, _SPLIT_FIELDS, -1),
                         lambda f: F.replace(F.regexp_replace(f, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"')))
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def file_headers(lines: DataFrame, required_names: tuple[str, ...] = REQUIRED_EXPORT_FIELDS) -> DataFrame:
    """One row per file: names, required names missing, duplicated names, repair need."""
    clean = strip_cr(F.col("line"))
    is_data = F.col("line_no") > 1
    per_file = (lines.groupBy("file_name")
                .agg(F.max(F.when(F.col("line_no") == 1, clean)).alias("header"),
                     F.max(F.when(is_data & (clean != ""), field_count(clean))).alias("widest"),
                     F.count(F.when(is_data, 1)).cast("long").alias("n_data_lines")))
    names = header_names(F.col("header"))
    required = F.array(*[F.lit(n) for n in required_names])
    with_names = per_file.select("file_name", "n_data_lines", "widest",
                                 F.coalesce(names, F.array().cast("array<string>")).alias("names"))
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("names"), r))
    duplicated = F.array_distinct(F.filter(
        F.col("names"), lambda n: F.size(F.filter(F.col("names"), lambda m: m == n)) > 1))
    return with_names.select(
        "file_name", "names", missing.alias("missing"), duplicated.alias("duplicated"),
        F.coalesce(F.col("widest") > F.size("names"), F.lit(False)).alias("needs_repair"),
        "n_data_lines")


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: ``status`` (``ok`` / ``missing_columns``), missing and duplicated names."""
    heads = file_headers(lines)
    status = F.when(F.size("missing") == 0, F.lit("ok")).otherwise(F.lit("missing_columns"))
    return heads.select("file_name", status.alias("status"), "missing", "duplicated",
                        "needs_repair", "n_data_lines")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files that give no rows, with the names required, found and missing, and the ``reason``.

    ``lines`` are physical lines. A file is rejected for ``missing_columns``, or for an
    ``unclosed_quote`` if it ends inside a quoted field; then its names are not read.
    """
    required = F.array(*[F.lit(n) for n in REQUIRED_EXPORT_FIELDS])
    lacking = file_headers(join_open_lines(lines)).where(F.size("missing") > 0).select(
        "file_name", required.alias("required"), F.col("names").alias("found"), "missing",
        F.lit("missing_columns").alias("reason"))
    unclosed = unclosed_files(lines).select("file_name", required.alias("required"), F.lit("unclosed_quote").alias("reason"))
    return lacking.unionByName(unclosed, allowMissingColumns=True)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines of accepted files with their fields and a ``defect``.

    ``defect`` is ``blank``, ``short``, ``long`` or NULL; fields are bound by
    header name into ``dt, code, name, unit, qty_text``.
    """
    heads = file_headers(lines).where(F.size("missing") == 0)
    data = lines.where(F.col("line_no") > 1)
    joined = data.join(heads.select("file_name", "names", "needs_repair"), "file_name")
    clean = strip_cr(F.col("line"))
    repaired = F.when(F.col("needs_repair"), F.regexp_replace(clean, _DECIMAL_COMMA, ".")) \
        .otherwise(clean)
    staged = joined.select("file_name", "line_no", "line", "names",
                           clean.alias("clean"), split_fields(repaired).alias("fields"))
    width = F.size("names")
    n = F.size("fields")
    defect = (F.when(F.col("clean") == "", F.lit("blank"))
              .when(n < width, F.lit("short"))
              .when(n > width, F.lit("long")))

    def field(name: str) -> Column:
        return F.try_element_at(F.col("fields"), F.array_position(F.col("names"), F.lit(name)).cast("int"))

    return staged.select(
        "file_name", "line_no", "line", defect.alias("defect"),
        field("DT_VENDA").alias("dt"), field("CD_PRODUTO").alias("code"),
        field("DS_PRODUTO").alias("name"), field("UND_MED").alias("unit"),
        field("QTD_SAIDA").alias("qty_text"))


def load_exports(lines: DataFrame) -> DataFrame:
    """Typed sale lines from export files: ``file_name, line_no, day, product_id, ...``.

    Blank and too-long lines are skipped; short lines keep NULL for missing
    fields; lines without a valid day-first date are dropped. Quantities use
    the lenient rule; there is no outlier trim.
    """
    fields = classified_lines(lines).where(F.col("defect").isNull() | (F.col("defect") == "short"))
    typed = fields.select(
        "file_name", "line_no", parse_day_first(F.col("dt")).alias("day"),
        F.trim(F.col("code")).try_cast("long").alias("product_id"),
        F.col("name").alias("product_name"), "unit",
        lenient_qty(F.col("qty_text")).alias("qty"))
    return typed.where(F.col("day").isNotNull())


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines of accepted files that the load skips, pads or drops, with the reason."""
    fields = classified_lines(lines)
    bad_date = parse_day_first(F.col("dt")).isNull()
    reason = F.coalesce(F.col("defect"), F.when(bad_date, F.lit("bad_date")))
    return (fields.select("file_name", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()))
