"""Purchase plan, weekly comparison and policy coverage against plain Python and SQL."""

import datetime as dt
import random
from stockplan.operators.purchasing import counted_stock, purchase_plan
from stockplan.plans.sql import COUNTED_STOCK_SQL
from tests.helpers import assert_same_rows, duck

FORECAST = "product_id bigint, day date, product_name string, unit string, forecast_qty bigint"


def daily(product_id, start, n, qty):
    return [(product_id, start + dt.timedelta(d), "x", "UN", qty(d)) for d in range(n)]


def test_counted_stock_equals_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        found = counted_stock(spark.read.parquet(f"{data_dir}/stock_counts.parquet"), dt.date(2025, 1, 1))
        assert_same_rows(found.toPandas(), duck(data_dir, COUNTED_STOCK_SQL))


def test_purchase_plan_equals_a_plain_walk(spark):
    rng = random.Random(2)
    year = dt.date(2025, 1, 1)
    rows = [r for p in range(30) for r in daily(p, year, 365, lambda d: rng.randrange(4) * (p % 5))]
    rows += [(100, year, "x", "UN", 40), (100, dt.date(2025, 2, 1), "x", "UN", 80)]
    counted = {p: rng.randrange(400) for p in range(20)} | {100: 100}
    plan = purchase_plan(spark.createDataFrame(rows, FORECAST),
                         spark.createDataFrame(list(counted.items()), "product_id bigint, counted_qty bigint"))
    found = {}
    for r in plan.orderBy("month_start").collect():
        found.setdefault(r["product_id"], []).append(r)
    assert len(found) == 31
    for product, months in found.items():
        stock = counted.get(product, 0)
        for r in months:
            total = sum(q for p, day, _, _, q in rows if p == product and day.replace(day=1) == r["month_start"])
            low, ideal = round(total * 1.05), round(total * 1.15)
            order = ideal - stock if stock < low else 0
            assert (r["counted_qty"], r["forecast_qty"], r["opening_qty"], r["order_qty"]) == (counted.get(product, 0), total, stock, order)
            stock += order - total
            assert r["closing_qty"] == stock >= 0
    assert [(r["order_qty"], r["closing_qty"]) for r in found[100]] == [(0, 60), (32, 12)]
