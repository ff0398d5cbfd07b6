"""Reading sales, actuals and upload exports from CSV files.

Files are read as lines by many tasks, however large a file is. Each file is bound by its own
header, and decimal commas are repaired in the files that need it, by the rules of
``stockplan.sources.exports``. Quoted fields may contain line ends, which become line feeds.

* ``read_export_files``: the raw lines as ``file_name, line_no, line``;
* ``read_sales_csv``: sale lines in the shape that ``load_sales`` takes;
* ``read_actuals_csv``: monthly actuals with year-month, code, name and quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockplan.functions.quantity import lenient_qty
from stockplan.sources.exports import REQUIRED_EXPORT_FIELDS, classified_lines, file_headers, split_fields, strip_cr
from stockplan.sources.records import join_open_lines, unclosed_files
from stockplan.sources.sales import MissingColumnsError

# Header names of the monthly actuals file and the fields they carry.
ACTUALS_HEADER = {"ANOMES_VENDA": "year_month", "CD_PRODUTO": "product_code",
                  "DS_PRODUTO": "product_name", "QTD_SAIDA": "qty"}


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` (whole path), ``received_at`` (modification time), ``line_no`` and ``line``.

    A task numbers the lines of its part of a file; only the numbers of lines per part are added
    up over the file.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    parts = (lines.groupBy("file_name", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("file_name", "part", shift.alias("shift")))
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", "received_at", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Upload files as ``file_name, line_no, line`` (line 1 is the header)."""
    return _file_lines(spark, path).drop("received_at")


def read_sales_csv(spark: SparkSession, path: str, text_codes: bool = False) -> DataFrame:
    """Sales CSV files as raw sale lines: fields as text, codes as longs, or as they are with ``text_codes``.

    Files that lack a required name or end inside a quoted field are left out;
    ``exports.rejected_files`` lists them. If no file has all names, ``MissingColumnsError`` names
    those required and those found in one of them.
    """
    lines = _file_lines(spark, path)
    records = join_open_lines(lines)
    heads = file_headers(records)
    if heads.where(F.size("missing") == 0).isEmpty():
        one = heads.orderBy("file_name").first()
        raise MissingColumnsError(REQUIRED_EXPORT_FIELDS, one["names"] if one else [])
    arrivals = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    fields = classified_lines(records).where("defect is null or defect = 'short'")
    code = F.col("code") if text_codes else F.trim(F.col("code")).try_cast("long")
    return (fields.join(arrivals, "file_name")
            .select(F.col("file_name").alias("source_file"), "line_no", F.col("dt").alias("sale_date"),
                    code.alias("product_code"),
                    F.col("name").alias("product_name"), "unit", F.col("qty_text").alias("qty"), "received_at"))


def read_actuals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly actuals CSV as ``year_month, product_code, product_name, qty`` (text codes, whole units)."""
    physical = read_export_files(spark, path)
    broken = unclosed_files(physical).first()
    if broken:
        raise ValueError(f"{broken['file_name']} ends inside a quoted field")
    lines = join_open_lines(physical)
    heads = file_headers(lines, tuple(ACTUALS_HEADER))
    bad = heads.where(F.size("missing") > 0).orderBy("file_name").first()
    if bad:
        raise MissingColumnsError(ACTUALS_HEADER, bad["names"])
    clean = strip_cr(F.col("line"))
    rows = (lines.where((F.col("line_no") > 1) & (clean != "")).join(heads.select("file_name", "names"), "file_name")
            .select("names", split_fields(clean).alias("fields")))
    found = {field: F.try_element_at("fields", F.array_position("names", F.lit(name)).cast("int"))
             for name, field in ACTUALS_HEADER.items()}
    found["product_name"] = F.nullif(found["product_name"], F.lit(""))
    return rows.select(*[(lenient_qty(c) if field == "qty" else c).alias(field) for field, c in found.items()])
