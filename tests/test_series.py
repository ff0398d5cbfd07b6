"""Sales load, daily series, gap filling and features on small built rows."""

import datetime as dt

import pytest

from stockplan.functions.dates import DAY_FIRST_PATTERN
from stockplan.functions.quantity import NUMBER_PATTERN
from stockplan.operators import series as sr
from stockplan.sources.sales import MissingColumnsError, load_sales, quantile_bounds, require_columns

SCHEMA = ("source_file string, line_no long, sale_date string, product_code long, "
          "product_name string, unit string, qty string, received_at timestamp_ntz")


def raw(spark, rows):
    """Sale lines from (sale_date, code, name, unit, qty) tuples, in one made-up file."""
    stamp = dt.datetime(2024, 1, 1, 12, 0)
    return spark.createDataFrame(
        [("f.csv", i + 2, d, c, n, u, q, stamp) for i, (d, c, n, u, q) in enumerate(rows)], SCHEMA)


def test_quantile_bounds_interpolate(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 21)], "qty long")
    b = quantile_bounds(df).collect()[0]
    assert b["lower_bound"] == pytest.approx(1.95) and b["upper_bound"] == pytest.approx(19.05)


def test_trim_keeps_inner_values_and_repeats(spark):
    rows = [("01/01/2024", 1, "A", "UN", str(q)) for q in range(1, 21)] + [("01/01/2024", 1, "A", "UN", "10")]
    out = load_sales(raw(spark, rows))
    assert sorted(r["qty"] for r in out.collect()) == sorted(list(range(2, 20)) + [10])


def test_load_parses_each_text_once(spark):
    out = load_sales(raw(spark, [("29/02/2024", 1, "A", "UN", "1"), ("29/02/2023", 1, "A", "UN", "1")]))
    assert [r["day"] for r in out.collect()] == [dt.date(2024, 2, 29)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(NUMBER_PATTERN) == plan.count(DAY_FIRST_PATTERN) == 1


def test_required_columns(spark):
    df = raw(spark, [("01/01/2024", 1, "A", "UN", "1")]).drop("unit")
    with pytest.raises(MissingColumnsError, match="unit"):
        require_columns(df)


def test_features_example(spark):
    # 4 and 6 on 01-05, 5 on 01-08 and 6 on 01-12 (one product).
    rows = [("05/01/2024", 7, "RICE", "KG", "4"), ("05/01/2024", 7, "RICE", "KG", "6"),
            ("08/01/2024", 7, "RICE", "KG", "5"), ("12/01/2024", 7, "RICE", "KG", "6")]
    lines = raw(spark, rows).selectExpr(
        "source_file", "line_no", "to_date(sale_date, 'dd/MM/yyyy') as day", "product_code as product_id",
        "product_name", "unit", "cast(qty as long) as qty")
    feats = sr.daily_features(lines).orderBy("day").collect()
    assert [r["qty"] for r in feats] == [10, 0, 0, 5, 0, 0, 0, 6]
    assert [r["weekday"] for r in feats] == [4, 5, 6, 0, 1, 2, 3, 4]
    assert [r["is_weekend"] for r in feats] == [0, 1, 1, 0, 0, 0, 0, 0]
    assert [round(r["ma_7"], 4) for r in feats] == [10, 5, 3.3333, 3.75, 3, 2.5, 2.1429, 1.5714]
    assert round(feats[-1]["ma_30"], 4) == 2.625


def test_gap_fill_labels_and_totals(spark):
    rows = [("01/01/2024", 1, "B", "UN", "1"), ("01/01/2024", 1, "A", "UN", "2"),
            ("03/01/2024", 1, "C", "KG", "3"), ("03/01/2024", 1, "C", "KG", "4")]
    lines = raw(spark, rows).selectExpr("to_date(sale_date, 'dd/MM/yyyy') as day",
                                        "product_code as product_id", "product_name", "unit",
                                        "cast(qty as long) as qty")
    filled = sr.gap_filled(sr.product_days(lines)).orderBy("day").collect()
    assert [(r["day"].day, r["product_name"], r["qty"]) for r in filled] == [(1, "A", 3), (2, "A", 0), (3, "C", 7)]
    cat = sr.product_catalog(sr.product_days(lines)).collect()[0]
    assert (cat["product_name"], cat["n_sale_days"], cat["total_qty"]) == ("A", 2, 10)


def test_backfill(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, d), v) for d, v in
                                enumerate([None, 2.0, None, 4.0, None], start=1)],
                               "product_id long, day date, v double")
    out = [r["v"] for r in sr.backfill(df, ["v"]).orderBy("day").collect()]
    assert out == [2.0, 2.0, 4.0, 4.0, None]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"{d:02d}/0{m}/2024", c, f"P{c}", "UN", str((d * c) % 7 + 1))
            for d in range(1, 28) for m in (1, 2) for c in (1, 2, 3)]
    df = raw(spark, rows)
    a = sorted(tuple(r) for r in sr.daily_features(load_sales(df)).collect())
    b = sorted(tuple(r) for r in sr.daily_features(load_sales(df.repartition(7).orderBy("qty"))).collect())
    assert a == b
