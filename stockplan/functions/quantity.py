"""Quantity text to whole units.

Sale lines carry the quantity as text. A *number* here is a finite decimal
with ``.`` as the decimal point and an optional exponent, after trimming
spaces. Two rules turn text into whole units, rounding half to even
(``rint``) on the binary double, one line at a time, so 0.4 kg counts as 0:

* lenient: anything that is not such a number gives 0;
* strict: null, empty and ``nan`` give 0, anything else that is not a number
  is an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional '.' fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits, one comma between digits, optional leading minus: '0,25', '-1,5'.
DECIMAL_COMMA_PATTERN = r"^-?[0-9]+,[0-9]+$"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _as_double(col: Column | str) -> Column:
    """The trimmed text as a double when it has the shape of a number, else NULL.

    The shape check excludes ``inf`` and ``nan`` texts; an exponent too large
    for a double still gives infinity, which callers treat as not finite.
    """
    text = F.trim(_text(col))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_number(col: Column | str) -> Column:
    """True when the text is a finite decimal number, false otherwise (NULL too)."""
    return F.coalesce(F.abs(_as_double(col)) < F.lit(float("inf")), F.lit(False))


def round_half_even(value: Column) -> Column:
    """Round a double half to even and cast to long; infinite or out of range gives NULL."""
    return F.rint(value).try_cast("long")


def lenient_qty(col: Column | str, default: int = 0) -> Column:
    """Whole units by the lenient rule: junk, null, ``inf`` and ``nan`` give ``default``."""
    return F.coalesce(round_half_even(_as_double(col)), F.lit(default).cast("long"))


def is_blank_qty(col: Column | str) -> Column:
    """Text that the strict rule reads as 0: null, empty after trim, or ``nan``."""
    text = F.trim(_text(col))
    return text.isNull() | (text == F.lit("")) | (F.lower(text) == F.lit("nan"))


def strict_rejected(col: Column | str) -> Column:
    """True when the strict rule rejects the text (it is neither blank nor a number)."""
    return ~is_blank_qty(col) & ~is_number(col)


def strict_qty(col: Column | str) -> Column:
    """Whole units by the strict rule; a rejected text or a number beyond a long raises an error."""
    text = _text(col)
    units = round_half_even(_as_double(text))
    return (F.when(is_blank_qty(text), F.lit(0).cast("long"))
            .when(units.isNotNull(), units)
            .otherwise(F.raise_error(F.concat(
                F.lit("non-numeric quantity text: '"), text, F.lit("'"))).cast("long")))


def rejection_reason(col: Column | str) -> Column:
    """Why the strict rule rejects the text: ``decimal_comma`` or ``not_a_number``."""
    text = _text(col)
    return (F.when(~strict_rejected(text), F.lit(None).cast("string"))
            .when(text.rlike(DECIMAL_COMMA_PATTERN), F.lit("decimal_comma"))
            .otherwise(F.lit("not_a_number")))
