"""Column builders: quantity rules, dates, stock levels and errors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockplan.functions.dates import date_status, parse_day_first, year_month_start
from stockplan.functions.levels import (markup_levels, pct_error, safety_levels,
                                        scalar_safety_levels, to_demand)
from stockplan.functions.quantity import (is_number, lenient_qty, rejection_reason, strict_qty,
                                          strict_rejected)


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_lenient_rounding(spark):
    cases = {"0.4": 0, "0.5": 0, "1.5": 2, "2.5": 2, "3.5": 4, "-2.5": -2, None: 0, "nan": 0,
             "abc": 0, "1,5": 0, "inf": 0, "1e2": 100, " 7 ": 7, "": 0, "-": 0, "1.5.2": 0,
             "2.0": 2, ".5": 0, "1e400": 0, "N/D": 0}
    rows = _texts(spark, list(cases)).select("t", lenient_qty("t").alias("q"), is_number("t").alias("n")).collect()
    got = {r["t"]: r["q"] for r in rows}
    assert got == cases
    numbers = {r["t"]: r["n"] for r in rows}
    assert numbers["1e2"] and numbers["-2.5"] and not numbers["inf"] and not numbers[None]


def test_strict_rejections_and_reasons(spark):
    df = _texts(spark, ["0,25", "inf", "N/D", "-", "1.5.2", "null ", "nan", "NaN", "", None, "2.5", "-1,5"])
    rows = {r["t"]: (r["bad"], r["why"]) for r in df.select(
        "t", strict_rejected("t").alias("bad"), rejection_reason("t").alias("why")).collect()}
    assert rows["0,25"] == (True, "decimal_comma")
    assert rows["-1,5"] == (True, "decimal_comma")
    for t in ("inf", "N/D", "-", "1.5.2", "null "):
        assert rows[t] == (True, "not_a_number")
    for t in ("nan", "NaN", "", None, "2.5"):
        assert rows[t] == (False, None)


def test_strict_qty_raises_on_junk(spark):
    ok = _texts(spark, ["2.5", None, "nan", "3.5"]).select(strict_qty("t").alias("q")).collect()
    assert [r["q"] for r in ok] == [2, 0, 0, 4]
    with pytest.raises(Exception, match="abc"):
        _texts(spark, ["1", "abc"]).select(strict_qty("t")).collect()


def test_day_first_dates(spark):
    cases = {"03/02/2024": dt.date(2024, 2, 3), "3/2/2024": dt.date(2024, 2, 3),
             "31/02/2023": None, "15/13/2022": None, "??/??/????": None, "0": None, "": None,
             None: None, "01/01/2021 15:00:00": dt.date(2021, 1, 1), "003/2/2024": None}
    rows = _texts(spark, list(cases)).select("t", parse_day_first("t").alias("d"),
                                             date_status("t").alias("s")).collect()
    assert {r["t"]: r["d"] for r in rows} == cases
    status = {r["t"]: r["s"] for r in rows}
    assert status["03/02/2024"] == "ok" and status[""] == "missing" and status[None] == "missing"
    assert status["31/02/2023"] == "invalid"


def test_year_month(spark):
    got = _texts(spark, ["202503", "20250315"]).select(year_month_start("t").alias("m")).collect()
    assert [r["m"] for r in got] == [dt.date(2025, 3, 1)] * 2
    with pytest.raises(Exception, match="202513"):
        _texts(spark, ["202513"]).select(year_month_start("t")).collect()


def test_markup_levels(spark):
    df = spark.createDataFrame([(t,) for t in (0, 10, 50, 100, 310)], "t long")
    lo, mid, hi = markup_levels(F.col("t"))
    got = [tuple(r) for r in df.select("t", lo, mid, hi).orderBy("t").collect()]
    assert got == [(0, 0, 0, 0), (10, 10, 12, 12), (50, 52, 57, 62), (100, 105, 115, 125),
                   (310, 326, 356, 388)]


def test_safety_levels(spark):
    df = spark.createDataFrame([(20.0, 10.0), (10.0, None), (100.0, 30.0)], "m double, s double")
    lo, mid, hi = safety_levels(F.col("m"), F.col("s"), 7)
    got = [tuple(r) for r in df.select(lo, mid, hi).collect()]
    assert got == [(48, 68, 78), (2, 12, 17), (154, 254, 304)]
    with pytest.raises(ValueError):
        safety_levels(F.col("m"), F.col("s"), -1)


def test_to_demand(spark):
    df = spark.createDataFrame([(-3.2,), (float("nan"),), (2.5,), (3.5,), (None,)], "p double")
    assert [r[0] for r in df.select(to_demand(F.col("p"))).collect()] == [0, 0, 2, 4, 0]


def test_pct_error(spark):
    df = spark.createDataFrame([(110, 100), (90, 100), (0, 0), (10, 0), (100, 300), (4107, 4000)],
                               "f long, a long")
    got = [r[0] for r in df.select(pct_error(F.col("f"), F.col("a"))).collect()]
    assert got == [10.0, -10.0, 0.0, 100.0, -66.67, 2.68]


def test_scalar_safety_levels(spark):
    df = spark.createDataFrame([(100.0,)], "d double")
    lo, mid, hi = scalar_safety_levels(F.col("d"), 7)
    assert tuple(df.select(lo, mid, hi).collect()[0]) == (154, 254, 304)


def test_strict_quantity_beyond_a_long_fails(spark):
    df = spark.createDataFrame([("1e30",)], "qty string")
    assert df.select(lenient_qty("qty")).first()[0] == 0
    with pytest.raises(Exception, match="1e30"):
        df.select(strict_qty("qty")).collect()
