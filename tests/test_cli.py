"""The command-line runner lists every query and writes a query's table."""

import json

from stockplan.__main__ import available_queries, main


def test_lists_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_queries()) >= 58
    assert any(line.startswith("monthly_safety_plan:") for line in out)


def test_unknown_query(tiny, scratch_dir):
    assert main(["query", "no_such_query", "--data", tiny, "--out", f"{scratch_dir}/x"]) == 2


def test_refresh_keeps_a_stored_forecast(tiny, scratch_dir, capsys):
    for first in (True, False):
        assert main(["refresh-forecast", "--data", tiny, "--table", f"{scratch_dir}/forecast"]) == 0
        refitted = json.loads(capsys.readouterr().out.splitlines()[-1])["refitted_products"]
        assert (refitted > 0) == first


def test_job_over_csv_files_with_text_codes(spark, scratch_dir, capsys):
    # Invented sales of two products whose codes differ only in a letter's case.
    days = [f"{d:02d}/{m:02d}/2024" for m in (10, 11, 12) for d in range(1, 29)]
    lines = [f'{day},{code},"ITEM\n{code}",UN,{1 + i % 3}' for i, day in enumerate(days) for code in ("a1", "A1")]
    header = {"sales": "DT_VENDA,CD_PRODUTO,DS_PRODUTO,UND_MED,QTD_SAIDA", "actuals": "ANOMES_VENDA,CD_PRODUTO,DS_PRODUTO,QTD_SAIDA"}
    for name, rows in (("sales", lines), ("actuals", ["202501,a1,ITEM,60", "202502,A1,ITEM,50"])):
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join([header[name], *rows]) + "\n")
    assert main(["forecast-compare-csv", "--sales", f"{scratch_dir}/sales.csv", "--actuals", f"{scratch_dir}/actuals.csv",
                 "--out", f"{scratch_dir}/out"]) == 0
    tables = json.loads(capsys.readouterr().out.splitlines()[-1])["tables"]
    rows = spark.read.parquet(tables["comparison"]).collect()
    assert {(str(r["month_start"]), r["product_id"], r["product_name"]) for r in rows} == {
        ("2025-01-01", "a1", "ITEM\na1"), ("2025-02-01", "A1", "ITEM\nA1")}
