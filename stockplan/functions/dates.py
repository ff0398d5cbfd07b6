"""Day-first sale dates and year-month texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D/M/YYYY with one- or two-digit day and month, optionally followed by a
# space and a time of day (HH:MM, HH:MM:SS, optional fraction), which is ignored.
DAY_FIRST_PATTERN = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
                     r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$")


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day_first(col: Column | str) -> Column:
    """The calendar day of a day-first date text, NULL when missing or not a real day.

    The shape is checked with one regular expression; the date part (before
    the first space) is then cast in year-month-day order, which is faster than
    parsing by a pattern and rejects 31/02 too.
    """
    text = F.trim(_text(col))
    date = F.substring_index(text, " ", 1)
    month = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    ordered = F.concat_ws("-", F.substring_index(date, "/", -1), month, F.substring_index(date, "/", 1))
    return F.when(text.rlike(DAY_FIRST_PATTERN), ordered.try_cast("date"))


def date_status(col: Column | str) -> Column:
    """``ok`` for a real day, ``missing`` for null or empty text, else ``invalid``."""
    text = _text(col)
    return (F.when(text.isNull() | (F.trim(text) == F.lit("")), F.lit("missing"))
            .when(parse_day_first(text).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("invalid")))


def valid_year_month(col: Column | str) -> Column:
    """True when characters 1-4 are a year and 5-6 a month 01-12."""
    text = F.trim(_text(col))
    return F.coalesce(F.substring(text, 1, 4).rlike(r"^[0-9]{4}$")
                      & F.substring(text, 5, 2).rlike(r"^(0[1-9]|1[0-2])$"), F.lit(False))


def year_month_start(col: Column | str) -> Column:
    """First day of the month in characters 1-4 (year) and 5-6 (month).

    Later characters are ignored. A month outside 01-12 (or non-digits) fails
    the query with an error naming the value.
    """
    text = F.trim(_text(col))
    year = F.substring(text, 1, 4)
    month = F.substring(text, 5, 2)
    return F.when(valid_year_month(text),
                  F.make_date(year.cast("int"), month.cast("int"), F.lit(1))).otherwise(
        F.raise_error(F.concat(F.lit("invalid year-month: '"), F.coalesce(text, F.lit("NULL")),
                               F.lit("'"))).cast("date"))


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Weekday (Monday 0 .. Sunday 6), month, quarter and a Saturday/Sunday flag."""
    d = _text(day)
    weekday = F.weekday(d)
    return {
        "weekday": weekday.cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "is_weekend": weekday.isin(5, 6).cast("int"),
    }
