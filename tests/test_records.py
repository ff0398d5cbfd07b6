"""CSV records over several physical lines, against Python's csv module."""

import csv
import io

import pytest

from stockplan.plans import exports
from stockplan.sources.records import join_open_lines, unclosed_files

LINES = "file_name string, line_no bigint, line string"


def csv_records(lines: list[str]) -> list[tuple[int, list[str]]]:
    """Line number and fields of each record, as the csv module reads a whole file."""
    reader, start, found = csv.reader(io.StringIO("\n".join(lines) + "\n", newline="")), 1, []
    for fields in reader:
        found.append((start, fields))
        start = reader.line_num + 1
    return found


def physical_lines(spark, data_dir):
    files = {}
    for row in spark.read.parquet(f"{data_dir}/multiline_exports.parquet").orderBy("file_name", "line_no").collect():
        files.setdefault(row["file_name"], []).append(row["line"])
    return files


@pytest.mark.parametrize("block_lines", (1, 7, 10_000))
def test_records_equal_csv_module(spark, tiny, block_lines):
    files = physical_lines(spark, tiny)
    stored = spark.read.parquet(f"{tiny}/multiline_exports.parquet").repartition(5)
    unclosed = {row["file_name"] for row in unclosed_files(stored).collect()}
    assert unclosed == {name for name, lines in files.items() if sum(line.count('"') for line in lines) % 2}
    found = {(row["file_name"], row["line_no"]): row["line"] for row in join_open_lines(stored, block_lines).collect()}
    expected = {(name, start) for name, lines in files.items() if name not in unclosed for start, _ in csv_records(lines)}
    assert set(found) == expected
    for name, lines in files.items():
        if name not in unclosed:
            for start, fields in csv_records(lines):
                assert next(csv.reader(io.StringIO(found[name, start] + "\n", newline="")), []) == fields


def test_load_reads_whole_descriptions(spark, sf001):
    files = physical_lines(spark, sf001)
    unclosed = {name for name, lines in files.items() if sum(line.count('"') for line in lines) % 2}
    expected = {(name, start): fields[2] for name, lines in files.items() if name not in unclosed
                for start, fields in csv_records(lines)[1:] if fields}
    loaded = exports.multiline_files_load(spark, sf001)
    assert {(r["file_name"], r["line_no"]): r["product_name"] for r in loaded.collect()} == expected
    assert any("\n" in name and '"' in name for name in expected.values())
    folder = loaded.inputFiles()[0].rsplit("/", 2)[0]
    rejected = spark.read.parquet(f"{folder}/rejected_files").collect()
    assert {row["file_name"] for row in rejected} == unclosed and unclosed
    assert {row["reason"] for row in rejected} == {"unclosed_quote"}


def test_one_record_over_two_lines(spark):
    lines = ["DT_VENDA,CD_PRODUTO,DS_PRODUTO,UND_MED,QTD_SAIDA", '5/1/2024,7,"RICE', 'LOTE ""A""",UN,2', "6/1/2024,8,X,UN,3"]
    stored = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines, 1)], LINES)
    found = exports.ex.load_exports(join_open_lines(stored)).orderBy("line_no").collect()
    assert [(r["line_no"], r["product_name"], r["qty"]) for r in found] == [(2, 'RICE\nLOTE "A"', 2), (4, "X", 3)]
    assert join_open_lines(stored.limit(0)).isEmpty()
