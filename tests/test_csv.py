"""CSV readers: binding by each file's header, decimal commas, line numbers, actuals.

All files are made up for the tests.
"""

import datetime as dt

import pytest

from stockplan.sources import exports as ex
from stockplan.sources.csv import read_actuals_csv, read_export_files, read_sales_csv
from stockplan.sources.sales import MissingColumnsError, load_sales


def _write(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_each_sales_file_is_bound_by_its_own_header(spark, scratch_dir):
    _write(scratch_dir, "s.csv", " DT_VENDA ,CD_PRODUTO, DS_PRODUTO ,UND_MED,QTD_SAIDA,QTD_SAIDA\n"
                                 '05/01/2024,1,"RICE, WHITE",KG,2.5,9\n06/01/2024,2,"OIL ""X""",UN,3,\n')
    _write(scratch_dir, "t.csv", 'CD_PRODUTO,DT_VENDA,DS_PRODUTO,UND_MED,QTD_SAIDA\r\n"3","07/01/2024","SALT","KG",7,5\r\n')
    _write(scratch_dir, "u.csv", "CD_PRODUTO,DT_VENDA\n3,07/01/2024\n")
    rows = sorted(map(tuple, load_sales(read_sales_csv(spark, scratch_dir), 0.0, 1.0).select(
        "day", "line_no", "product_id", "product_name", "qty").collect()))
    assert rows == [(dt.date(2024, 1, 5), 2, 1, "RICE, WHITE", 2), (dt.date(2024, 1, 6), 3, 2, 'OIL "X"', 3),
                    (dt.date(2024, 1, 7), 2, 3, "SALT", 8)]
    bad = ex.rejected_files(read_export_files(spark, scratch_dir)).collect()
    assert [(r.file_name[-5:], r.found, r.missing) for r in bad] == [
        ("u.csv", ["CD_PRODUTO", "DT_VENDA"], ["DS_PRODUTO", "UND_MED", "QTD_SAIDA"])]


def test_sales_csv_without_units(spark, scratch_dir):
    _write(scratch_dir, "s.csv", "DT_VENDA,CD_PRODUTO,DS_PRODUTO,QTD_SAIDA\n05/01/2024,1,RICE,1\n")
    with pytest.raises(MissingColumnsError, match="UND_MED"):
        read_sales_csv(spark, scratch_dir)


def test_export_files_as_lines(spark, scratch_dir):
    _write(scratch_dir, "u.csv", '"DT_VENDA","CD_PRODUTO","DS_PRODUTO","UND_MED","QTD_SAIDA"\r\n'
                                 '"05/01/2024","1","RICE","KG",1,5\r\n"06/01/2024","2","OIL","UN",3\r\n')
    lines = read_export_files(spark, scratch_dir)
    assert lines.count() == 3
    got = sorted((r["product_id"], r["qty"]) for r in ex.load_exports(lines).collect())
    assert got == [(1, 2), (2, 3)]


def test_lines_of_a_large_file_are_numbered_over_all_tasks(spark, scratch_dir):
    _write(scratch_dir, "big.csv", "".join(f"line {i} {'x' * (i % 90)}\n" for i in range(1, 20_001)))
    _write(scratch_dir, "small.csv", "line 1\n\nline 3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = read_export_files(spark, scratch_dir).collect()
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20_003
    assert all(r.line == "" or r.line.split()[1] == str(r.line_no) for r in rows)


def test_fields_with_line_ends_in_a_file_of_many_tasks(spark, scratch_dir):
    header = "DT_VENDA,CD_PRODUTO,DS_PRODUTO,UND_MED,QTD_SAIDA\n"
    names = [f'ITEM {i}\n\n1/1/2024,{i},"X",UN,9{"y" * (i % 50)}' if i % 3 else f"ITEM {i}" for i in range(3000)]
    _write(scratch_dir, "s.csv", header + "".join(f'05/01/2024,a{i:04d},"{n.replace(chr(34), chr(34) * 2)}",UN,{i}\n'
                                                  for i, n in enumerate(names)))
    _write(scratch_dir, "t.csv", header + '05/01/2024,b,"OPEN,UN,1\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30k")
    try:
        rows = read_sales_csv(spark, scratch_dir, text_codes=True).collect()
        bad = ex.rejected_files(read_export_files(spark, scratch_dir)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.product_code: (r.product_name, r.qty) for r in rows} == {f"a{i:04d}": (n, str(i)) for i, n in enumerate(names)}
    assert len(rows) == 3000
    assert [(r.file_name[-5:], r.reason) for r in bad] == [("t.csv", "unclosed_quote")]
    with pytest.raises(ValueError, match="t.csv ends inside"):
        read_actuals_csv(spark, f"{scratch_dir}/t.csv")
