"""Order-independent document fingerprints: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector of +1 and -1, and a document's fingerprint is the
sum of its paragraphs' vectors modulo 2**16. The order of paragraphs does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector, without the rest of
the text. As the lanes are random signs, the squared length of a sum tells how many
paragraphs it has, and that of a difference how many it takes to turn one text into the
other. A paragraph ends with a line, or within a long line with a sentence.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.texts import map_texts, pieces, strings

LANES = 256
_SIGNS = (2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1) - 1).astype(np.int64)
_BYTES = LANES // 8
_PLACES = np.arange(_BYTES) * 256


def paragraphs(text: str) -> list[bytes]:
    """Non-blank lines, cut after sentences, without surrounding blanks."""
    cut = text.encode().replace(b". ", b".\n").split(b"\n")
    return [p for p in map(bytes.strip, cut) if p]


def vector_of(parts: list[bytes]) -> np.ndarray:
    """The sum of the paragraphs' vectors, each lane modulo 2**16."""
    if not parts:
        return np.zeros(LANES, np.uint16)
    one = xxhash.xxh3_128_digest
    hashed = np.frombuffer(b"".join([one(p, s) for p in parts for s in (1, 2)]), np.uint8)
    counts = np.bincount((hashed.reshape(-1, _BYTES) + _PLACES).ravel(), minlength=256 * _BYTES)
    return (counts.reshape(_BYTES, 256) @ _SIGNS).ravel().astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of paragraphs two fingerprints have in common, 0 to 1; 1 if they are equal."""
    if (a == b).all():
        return 1.0
    x, y = a.view(np.int16).astype(float), b.view(np.int16).astype(float)
    return float(np.clip(2 * (x @ y) / (x @ x + y @ y), 0, 1))


def edited(text: str, other: str) -> str:
    """The text with its second half replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def to_text(vector: np.ndarray) -> str:
    """The fingerprint as Base64 text of its little-endian 16-bit lanes."""
    return base64.b64encode(vector.astype("<u2").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The vector of a written fingerprint, to add or subtract paragraphs or compare it."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u2")


def in_ring(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` by descending ``doc_id`` within ``part``, each part ending with its successor.

    The last row of a part is marked ``borrowed``: it is the first row of the next part, or, in
    the last part, the very first row. These rows are found from ids alone (one id per part
    reaches the driver), so each text is shuffled once. Rows without id come last.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = 4 * tasks
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("place"))
    bounds = docs.where("doc_id is not null").stat.approxQuantile(
        "doc_id", [i / count for i in range(1, count)], 0.25 / count)
    edges = F.lit(sorted({int(b) for b in bounds})).cast("array<bigint>")
    docs = docs.withColumn("part", F.size(F.filter(edges, lambda e: e >= F.col("place"))))
    tops = sorted(docs.groupBy("part").agg(F.max("place").alias("top")).collect())
    lent = spark.createDataFrame([(top, tops[i - 1].part) for i, (_, top) in enumerate(tops)],
                                 "place bigint, lender int")
    rows = docs.join(F.broadcast(lent), "place", "left")
    own = F.struct(F.col("part"), F.lit(False).alias("borrowed"))
    copy = F.struct(F.col("lender").alias("part"), F.lit(True).alias("borrowed"))
    rows = rows.withColumn("to", F.explode(F.when(F.col("lender").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    return (rows.select("doc_id", "text", "place", "to.part", "to.borrowed").repartition(tasks, "part")
            .sortWithinPartitions("part", "borrowed", F.desc("place"), "text"))


def _follow(batches):
    last = None
    for piece in pieces(batches):
        out = []
        for doc_id, text, part, borrowed in zip(*(piece.column(c).to_pylist() for c in
                                                  ("doc_id", "text", "part", "borrowed"))):
            text = text or ""
            own = vector_of(paragraphs(text))
            if last and last[2] == part and not last[3]:
                changed = edited(last[1], text)
                vector = vector_of(paragraphs(changed))
                out.append((last[0], len(last[1]), hashlib.sha256(changed.encode()).hexdigest(),
                            to_text(last[4]), to_text(vector), likeness(last[4], vector), likeness(last[4], own)))
            last = doc_id, text, part, borrowed, own
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TYPES)], names=_NAMES)


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every document; a null text counts as empty."""
    return map_texts(docs, lambda: lambda texts: {"fingerprint": [to_text(vector_of(paragraphs(t)))
                                                                  for t in strings(texts)]},
                     {"fingerprint": "string"})


def follow_edits(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint moves when half of its text is replaced.

    The second half (rounded down) of a text gives way to the start of the next document's by
    descending ``doc_id``, where the first follows the last. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint`` and the likeness of the fingerprint to that
    of the edited text (``near_edited``) and of the next document (``near_next``). Null texts
    count as empty; rows that repeat an id follow each other by text; one row follows itself.
    """
    return in_ring(docs).drop("place").mapInArrow(
        _follow, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
