"""Labelled texts for training: a bounded sample of the rows set aside for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.texts import utf8


def remainder(folds: int, doc_id: str = "doc_id") -> Column:
    """Which of ``folds`` equal parts a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, training: Column,
                   rows: int) -> tuple[list[bytes], list[int]]:
    """At most ``rows`` whole texts and their labels (0 or 1), chosen evenly by a hash of the id.

    Only labelled rows for which ``training`` holds are used. The chosen ids are at most
    ``rows``, so they can be broadcast, and the texts fit the memory of Spark's driver.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & training).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    if not found.num_rows:
        return [], []
    return utf8(found.column("text").combine_chunks()), found.column("label").to_pylist()
