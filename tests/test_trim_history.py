"""Bounds per month of arrival against NumPy quantiles, and counts added file by file."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.operators.trim_history import add_quantity_counts, trim_history
from stockplan.plans import loading
from stockplan.sources.sales import dated_lines, parse_sale_lines
from tests.helpers import assert_same_rows

SALES = ("source_file string, line_no bigint, sale_date string, product_code bigint, product_name string, unit string, "
         "qty string, received_at timestamp_ntz")


@pytest.mark.parametrize("folder", ("tiny", "odd"))
def test_equals_numpy_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = dated_lines(parse_sale_lines(spark.read.parquet(f"{data_dir}/sale_history.parquet"))).select(
        F.trunc("received_at", "month").alias("month"), "qty").toPandas()
    found = loading.trim_bounds_history(spark, data_dir).orderBy("month_start").collect()
    assert [r["month_start"] for r in found] == sorted(lines["month"].unique())
    for row in found:
        qty = lines.loc[lines["month"] <= row["month_start"], "qty"].to_numpy()
        low, high = np.quantile(qty, [0.05, 0.95])
        kept = int(((qty >= row["lower_bound"]) & (qty <= row["upper_bound"])).sum())
        assert np.allclose([row["lower_bound"], row["upper_bound"]], [low, high], rtol=0, atol=1e-9)
        assert (row["lines_in"], row["lines_kept"], row["lines_removed"]) == (len(qty), kept, len(qty) - kept)
        assert row["new_lines"] == (lines["month"] == row["month_start"]).sum()
    last = spark.createDataFrame(found[-1:]).drop("month_start", "new_lines")
    assert_same_rows(last.toPandas(), loading.outlier_bounds(spark, data_dir).toPandas())


def test_new_file_adds_only_its_own_counts(spark, tiny, scratch_dir):
    sales = spark.read.parquet(f"{tiny}/sale_history.parquet")
    last = sales.agg(F.max("source_file")).first()[0]
    path = f"{scratch_dir}/counts"
    first = add_quantity_counts(sales.where(F.col("source_file") < last), path)
    before = set(first.inputFiles())
    counts = add_quantity_counts(sales, path)
    added = spark.read.parquet(*(set(counts.inputFiles()) - before))
    assert {r["source_file"] for r in added.select("source_file").distinct().collect()} == {last}
    assert_same_rows(trim_history(counts).toPandas(), loading.trim_bounds_history(spark, tiny).toPandas())
    again = add_quantity_counts(sales, path)
    assert again.count() == counts.count()


def test_months_without_arrivals(spark, scratch_dir):
    rows = [("a", n, "1/1/2024", 1, "x", "UN", str(n), month) for n, month in
            [(n, "2024-01-05 00:00:00") for n in range(1, 11)] + [(n, "2024-03-31 23:59:59") for n in range(11, 21)]]
    sales = spark.createDataFrame(rows, SALES.replace("timestamp_ntz", "string")).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    found = trim_history(add_quantity_counts(sales, f"{scratch_dir}/c")).orderBy("month_start").collect()
    assert [(str(r[0]), r[1]) for r in found] == [("2024-01-01", 10), ("2024-03-01", 10)]
    assert np.allclose([r[2:4] for r in found], [(1.45, 9.55), (1.95, 19.05)])
    assert trim_history(add_quantity_counts(sales.limit(0), f"{scratch_dir}/d")).isEmpty()
