"""Export-file parsing against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import io
import re

from stockplan.sources import exports as ex

REQUIRED = ["DT_VENDA", "CD_PRODUTO", "DS_PRODUTO", "UND_MED", "QTD_SAIDA"]


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _fields_outside_quotes(line):
    return len(list(csv.reader(io.StringIO(line)))[0]) if line else 0


def python_load(files):
    """The export rules written directly, one file at a time."""
    out = []
    for name, text in files.items():
        header = [h.strip().strip('"').strip() for h in text[0].rstrip("\r").split(",")]
        if any(r not in header for r in REQUIRED):
            continue
        data = [(i + 2, l.rstrip("\r")) for i, l in enumerate(text[1:])]
        repair = any(_fields_outside_quotes(l) > len(header) for _, l in data if l)
        for no, line in data:
            if not line:
                continue
            if repair:
                parts = re.split(r'("[^"]*")', line)
                line = "".join(p if p.startswith('"') else re.sub(r"(?<=\d),(?=\d)", ".", p) for p in parts)
            fields = list(csv.reader(io.StringIO(line)))[0]
            if len(fields) > len(header):
                continue
            fields += [None] * (len(header) - len(fields))
            rec = {h: fields[header.index(h)] for h in REQUIRED}
            m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", (rec["DT_VENDA"] or "").strip())
            try:
                day = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))) if m else None
            except ValueError:
                day = None
            if day is None:
                continue
            try:
                q = float(rec["QTD_SAIDA"].strip())
                qty = round(q) if q == q and abs(q) != float("inf") else 0
            except (AttributeError, ValueError):
                qty = 0
            out.append((name, no, day, int(rec["CD_PRODUTO"]), rec["DS_PRODUTO"], rec["UND_MED"], qty))
    return sorted(out)


# Made-up upload files covering quoting, decimal commas, reordered and repeated headers.
FILES = {
    "plain.csv": ["DT_VENDA,CD_PRODUTO,DS_PRODUTO,UND_MED,QTD_SAIDA", "05/01/2024,1,RICE,KG,1.5",
                  '06/01/2024,2,"RICE, WHITE",UN,2', "", "7/1/2024,3,BEANS", "31/02/2024,4,X,UN,1"],
    "comma.csv": ['"DT_VENDA","CD_PRODUTO","DS_PRODUTO","UND_MED","QTD_SAIDA"\r',
                  '"05/01/2024","1","RICE 1,5KG","KG",1,5\r', '"06/01/2024","2","OIL","UN",3\r',
                  '"07/01/2024","3","SALT","KG",0,25\r', '\r'],
    "order.csv": [" QTD_SAIDA , UND_MED ,DT_VENDA,CD_PRODUTO,DS_PRODUTO,QTD_SAIDA", "2.5,UN,01/02/2023,9,SOAP,",
                  "3.5,UN,02/02/2023,9,SOAP,1", "1,UN,03/02/2023,9,SOAP,1,EXTRA"],
    "nounit.csv": ["DT_VENDA,CD_PRODUTO,DS_PRODUTO,QTD_SAIDA", "05/01/2024,1,RICE,1"],
}


def test_load_matches_python(spark):
    got = sorted(tuple(r) for r in ex.load_exports(lines_df(spark, FILES)).collect())
    assert got == python_load(FILES)


def test_header_report(spark):
    rep = {r["file_name"]: r for r in ex.header_report(lines_df(spark, FILES)).collect()}
    assert rep["nounit.csv"]["status"] == "missing_columns" and rep["nounit.csv"]["missing"] == ["UND_MED"]
    assert rep["order.csv"]["duplicated"] == ["QTD_SAIDA"]
    assert rep["comma.csv"]["needs_repair"] and not rep["plain.csv"]["needs_repair"]
    assert rep["plain.csv"]["n_data_lines"] == 5


def test_rejects(spark):
    rej = {(r["file_name"], r["line_no"]): r["reason"] for r in ex.line_rejects(lines_df(spark, FILES)).collect()}
    # The 7-field line makes order.csv need repair, which joins "2023,9" into one field:
    # its lines become short, and the last one keeps 6 fields with an unreadable date.
    assert rej == {("plain.csv", 4): "blank", ("plain.csv", 5): "short", ("plain.csv", 6): "bad_date",
                   ("comma.csv", 5): "blank", ("order.csv", 2): "short", ("order.csv", 3): "short",
                   ("order.csv", 4): "bad_date"}


def test_stored_exports_match_python(spark, tiny):
    df = spark.read.parquet(f"{tiny}/export_lines.parquet")
    pdf = df.toPandas().sort_values(["file_name", "line_no"])
    files = {n: list(g["line"]) for n, g in pdf.groupby("file_name")}
    got = sorted(tuple(r) for r in ex.load_exports(df).collect())
    assert got == python_load(files)
