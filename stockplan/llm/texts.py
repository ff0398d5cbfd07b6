"""Running a function over the texts of a DataFrame in small Arrow pieces.

A piece holds about ``PIECE_BYTES`` of text (a longer text is a piece of its own), so the
memory of a task follows its longest text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.session import new_run_dir
from stockplan.sources.sinks import write_and_reload

PIECE_BYTES = 1 << 20

ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64(),
               "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``PIECE_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null counts as empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def strings(column: pa.Array) -> list[str]:
    """The texts as strings; a null counts as empty."""
    return pc.fill_null(column, "").to_pylist()


def map_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], dict]], fields: dict[str, str],
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, and ``fields`` (name -> SQL type) computed from its text.

    ``start`` runs once in each task and returns the function that turns a column of texts
    into one list or array per field. Other columns of ``docs`` are not read, so their
    names cannot clash with ``fields``.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys((*keep, text))])
    types = {f.name: f.dataType.simpleString() for f in source.schema}
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"`{c}` {t}" for c, t in fields.items()])

    def run(batches):
        compute = start()
        for piece in pieces(batches, text):
            made = compute(piece.column(text))
            yield pa.RecordBatch.from_arrays(
                [piece.column(c) for c in keep]
                + [pa.array(made[c], ARROW_TYPES[t]) for c, t in fields.items()],
                names=[*keep, *fields])

    return source.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, start: Callable[[], Callable[[pa.Array], list]],
              text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the function calls true."""

    def run(batches):
        wanted = start()
        for piece in pieces(batches, text):
            yield piece.filter(pa.array(wanted(piece.column(text)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def replace_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], list]],
                  text: str = "text") -> DataFrame:
    """The rows of ``docs`` with their text replaced; a null text stays null."""

    def run(batches):
        change = start()
        for piece in pieces(batches, text):
            column = piece.column(text)
            new = pa.array(change(column), column.type, mask=column.is_null().to_numpy(zero_copy_only=False))
            yield piece.set_column(piece.schema.get_field_index(text), text, new)

    return docs.mapInArrow(run, docs.schema)


def pack_texts(docs: DataFrame) -> DataFrame:
    """The rows with ``packed`` (compressed text) and ``n_bytes`` instead of ``text``.

    Texts that are shuffled whole take about half the disk and network this way.
    """

    def pack(batches):
        for piece in pieces(batches):
            texts = utf8(piece.column("text"))
            others = [c for c in piece.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in others), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())],
                names=[*others, "n_bytes", "packed"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(pack, f"{fields}, n_bytes bigint, packed binary")


def unpack_text(packed: bytes, n_bytes: int) -> bytes:
    """The text that ``pack_texts`` compressed, as UTF-8."""
    return pa.decompress(packed, n_bytes, "zstd", asbytes=True) if n_bytes else b""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder on shared storage and return a scan of it.

    Cuts the lineage: what follows reads finished files, whichever executors are lost.
    """
    spark = SparkSession.active()
    return write_and_reload(spark, df, new_run_dir(spark, name))
