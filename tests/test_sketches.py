"""Approximate queries against exact counts, within their stated tolerances."""

from stockplan.plans import loading
from stockplan.plans.sql import LENIENT_QTY_EXPR as _LENIENT_QTY
from stockplan.plans.sql import SALE_DAY_EXPR as _DAY
from tests.helpers import duck


def test_approx_outlier_bounds(spark, sf001):
    got = loading.approx_outlier_bounds(spark, sf001).collect()[0]
    qty = duck(sf001, f"SELECT {_LENIENT_QTY} AS q FROM sale_history WHERE ({_DAY}) IS NOT NULL")["q"]
    n = len(qty)
    assert got["lines_in"] == n
    for p, v in ((0.05, got["lower_bound"]), (0.95, got["upper_bound"])):
        assert v in set(qty)
        assert (qty < v).sum() <= (p + 0.001) * n and (qty <= v).sum() >= (p - 0.001) * n
    inside = ((qty >= got["lower_bound"]) & (qty <= got["upper_bound"])).sum()
    assert got["lines_kept"] == inside and got["lines_removed"] == n - inside


def test_approx_top_products(spark, sf001):
    got = loading.approx_top_products_by_lines(spark, sf001).orderBy("rank").collect()
    exact = duck(sf001, "SELECT product_code, count(*) AS c FROM sale_history "
                        "WHERE product_code IS NOT NULL GROUP BY 1 ORDER BY c DESC, product_code")
    n = exact["c"].sum()
    counts = dict(zip(exact["product_code"], exact["c"]))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 20
    for r in got:
        assert abs(r["est_lines"] - counts[r["product_code"]]) <= 0.001 * n
    twentieth = exact["c"].iloc[min(19, len(exact) - 1)]
    listed = {r["product_code"] for r in got}
    for code, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert code in listed


def test_approx_distinct_products(spark, sf001):
    got = {r["month_start"]: r["est_products"]
           for r in loading.approx_distinct_products_by_month(spark, sf001).collect()}
    exact = duck(sf001, f"SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS m, count(DISTINCT product_code) AS c "
                        f"FROM sale_history WHERE ({_DAY}) IS NOT NULL AND product_code IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for m, c in zip(exact["m"], exact["c"]):
        assert abs(got[m.date() if hasattr(m, "date") else m] - c) <= 0.05 * c
