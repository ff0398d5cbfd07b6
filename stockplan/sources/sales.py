"""Loading sale lines: typed fields, day-first dates, whole units and the outlier trim.

Input is the raw sale-line table (``source_file, line_no, sale_date,
product_code, product_name, unit, qty, received_at``) with dates and
quantities still as text. The load

1. checks that the date, code, name, unit and quantity fields exist;
2. turns quantity text into whole units (lenient or strict rule);
3. drops lines whose date is missing or not a real day-first date;
4. removes lines outside the global quantity quantiles (default 5% / 95%),
   pooled over all products and linearly interpolated.

The bounds come from one exact ``percentile`` aggregate, which keeps a count
per distinct value; quantities are whole numbers, so that map stays small
however many lines there are. The aggregate runs once and its two numbers
become literals of the filter, so no pair of tables is crossed and every
later branch of a plan over the cleaned lines is identical (Spark reuses
its shuffles instead of repeating the load).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockplan.functions.dates import parse_day_first
from stockplan.functions.quantity import lenient_qty, strict_qty, strict_rejected

# Fields a sale-line table must carry, in the order they are reported.
REQUIRED_SALE_FIELDS = ("sale_date", "product_code", "product_name", "unit", "qty")

LOADED_COLUMNS = ("source_file", "line_no", "day", "product_id", "product_name", "unit", "qty")


class MissingColumnsError(ValueError):
    """Raised when an input lacks required fields; names required and found fields."""

    def __init__(self, required, found):
        missing = [name for name in required if name not in found]
        super().__init__(
            f"missing required fields {missing}; required {list(required)}, found {list(found)}")
        self.required = list(required)
        self.found = list(found)
        self.missing = missing


class NonNumericQuantityError(ValueError):
    """Raised by the strict load when a quantity text is neither blank nor a number."""


def require_columns(df: DataFrame, required=REQUIRED_SALE_FIELDS) -> DataFrame:
    """Return ``df`` unchanged if it has every required column, else raise."""
    found = [name.strip() for name in df.columns]
    if any(name not in found for name in required):
        raise MissingColumnsError(required, found)
    return df


def numbered_codes(raw: DataFrame) -> DataFrame:
    """Sale lines with text codes as they are if any code is not a whole number, else with codes as longs.

    Reads only the codes, and stops at the first that is no number.
    """
    code = F.trim("product_code").try_cast("long")
    if raw.where(code.isNull() & (F.trim("product_code") != "")).isEmpty():
        return raw.withColumn("product_code", code)
    return raw


def parse_sale_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Type every raw line: ``day`` (NULL when invalid), ``product_id`` and whole-unit ``qty``.

    Product codes keep their kind: text stays as it is, so that case, leading zeros and spaces tell
    products apart, and numbers become longs. The raw texts stay alongside as ``raw_date`` and
    ``raw_qty``. No row is dropped.
    """
    require_columns(raw)
    qty_rule = strict_qty if strict else lenient_qty
    code = F.col("product_code")
    if not isinstance(raw.schema["product_code"].dataType, StringType):
        code = code.cast("long")
    return raw.select(
        "source_file", "line_no",
        F.col("sale_date").alias("raw_date"),
        F.col("qty").alias("raw_qty"),
        parse_day_first("sale_date").alias("day"),
        code.alias("product_id"),
        "product_name", "unit",
        qty_rule(F.col("qty")).alias("qty"),
        *[c for c in ("received_at",) if c in raw.columns],
    )


def dated_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose sale date is a real day."""
    return parsed.where(F.col("day").isNotNull())


def parsed_once(lines: DataFrame, fields=("day", "qty")) -> DataFrame:
    """The same lines, of whose parsed ``fields`` later filters read the values.

    Spark moves a filter below the parsing and then parses for the filter and for the result; it
    does not move one below ``inline``.
    """
    others = [name for name in lines.columns if name not in fields]
    return lines.select(*others, F.inline(F.array(F.struct(*fields)))).select(*lines.columns)


def first_rejected_quantity(raw: DataFrame) -> str | None:
    """The first quantity text, in file and line order, that the strict rule rejects, or None.

    A distributed top-1 over the rejected lines; only three columns are read.
    """
    hit = (raw.where(strict_rejected(F.col("qty")))
           .select("source_file", "line_no", "qty")
           .orderBy("source_file", "line_no").limit(1).collect())
    return hit[0]["qty"] if hit else None


def assert_strict_quantities(raw: DataFrame) -> None:
    """Fail the load, naming the value, if any quantity text is junk."""
    bad = first_rejected_quantity(raw)
    if bad is not None:
        raise NonNumericQuantityError(
            f"non-numeric quantity text {bad!r}: the strict load accepts only blank, 'nan' "
            "or finite decimal numbers with '.' as decimal point")


def quantile_bounds(lines: DataFrame, lower: float = 0.05, upper: float = 0.95,
                    qty: str = "qty") -> DataFrame:
    """One row with the exact, linearly interpolated ``lower_bound`` and ``upper_bound``.

    Lines are first counted per quantity, which combines map-side.
    """
    counts = lines.groupBy(F.col(qty).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    both = counts.agg(F.percentile("value", F.array(F.lit(lower), F.lit(upper)), F.col("n")).alias("bounds"))
    return both.select(F.col("bounds")[0].alias("lower_bound"), F.col("bounds")[1].alias("upper_bound"))


def bound_values(lines: DataFrame, lower: float = 0.05,
                 upper: float = 0.95) -> tuple[float | None, float | None]:
    """The two trim bounds as numbers (None when there are no lines); one aggregate job."""
    row = quantile_bounds(lines, lower, upper).first()
    return (row["lower_bound"], row["upper_bound"]) if row else (None, None)


def within_bounds(qty: Column, bounds: tuple[float | None, float | None]) -> Column:
    """Predicate ``lower_bound <= qty <= upper_bound`` (NULL when there are no bounds)."""
    lo, hi = (F.lit(b).cast("double") for b in bounds)
    return (qty >= lo) & (qty <= hi)


def trim_outliers(lines: DataFrame, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Keep lines whose ``qty`` lies within the global quantile bounds (rows removed, not capped)."""
    return lines.where(within_bounds(F.col("qty"), bound_values(lines, lower, upper)))


def load_sales(raw: DataFrame, lower: float = 0.05, upper: float = 0.95,
               strict: bool = False) -> DataFrame:
    """Cleaned sale lines: typed, dated, trimmed; repeated lines stay repeated.

    With ``strict=True`` a junk quantity text fails the load before anything
    else runs, and the error shows the offending value.
    """
    require_columns(raw)
    if strict:
        assert_strict_quantities(raw)
    lines = parse_sale_lines(raw, strict=strict).select(*LOADED_COLUMNS)
    if strict:
        lines = dated_lines(lines)  # quantities of other lines must not fail the load here
    return trim_outliers(dated_lines(parsed_once(lines)), lower, upper)
