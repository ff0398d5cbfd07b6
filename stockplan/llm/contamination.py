"""Benchmark items that occur inside documents: MinHash containment search by item size.

A short item inside a long document has a tiny Jaccard similarity to it, so the sketches are
asymmetric. An item is contained if at least four fifths of its five-word runs are; then any
choice of more runs than may be missing hits the document. An item's sketch is just that many
of its smallest hashes. Items are partitioned by size; a partition's largest sketch value
bounds the part of a document's hashes that must be looked up for it. No contained item is
missed, and every hit is verified by exact containment of the runs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.licenses import words_of
from stockplan.llm.texts import keep_rows, pieces, utf8

RUN_WORDS = 5
CONTAINED = 0.8
BLOCK_ITEMS = 20_000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def run_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each run of five words, in order."""
    if len(words) < RUN_WORDS:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total = each[:len(each) - RUN_WORDS + 1].copy()
    for i in range(1, RUN_WORDS):
        total = total * _MIX[0] + each[i:len(each) - RUN_WORDS + 1 + i]
    total ^= total >> np.uint64(31)
    total *= _MIX[1]
    return total ^ (total >> np.uint64(29))


def runs(words: list[bytes]) -> set[bytes]:
    """The distinct runs of five words."""
    return set(map(b" ".join, zip(*(words[i:] for i in range(RUN_WORDS)))))


class ItemIndex:
    """Sketches of a block of items, by size; finds the items that a text contains."""

    def __init__(self, items: list[tuple], contained: float = CONTAINED):
        self.contained, self.items, sketches = contained, [], {}
        for item_id, text in items:
            words = words_of((text or "").encode())
            if len(words) < RUN_WORDS:
                continue
            own = runs(words)
            hashes = np.unique(run_hashes(words))
            spare = len(own) - ceil(contained * len(own) - 1e-9)
            sketch = sketches.setdefault(len(own).bit_length(), [])
            sketch += [(h, len(self.items)) for h in hashes[:spare + 1].tolist()]
            self.items.append((item_id, own))
        self.partitions = []
        for sketch in sketches.values():
            sketch.sort()
            self.partitions.append((np.array([h for h, _ in sketch], np.uint64), np.array([i for _, i in sketch])))

    def find(self, text: bytes) -> list[tuple]:
        """``(item_id, containment)`` of the items that the text contains, in the block's order."""
        words = words_of(text)
        hashes, hit = run_hashes(words), set()
        if not len(hashes):
            return []
        for keys, owners in self.partitions:
            sketch = hashes[hashes <= keys[-1]]
            left = np.searchsorted(keys, sketch)
            sketch = np.unique(sketch[keys[left] == sketch])
            for low, high in zip(np.searchsorted(keys, sketch), np.searchsorted(keys, sketch, "right")):
                hit.update(owners[low:high].tolist())
        if not hit:
            return []
        present = runs(words)
        shares = [(self.items[i][0], len(self.items[i][1] & present) / len(self.items[i][1])) for i in sorted(hit)]
        return [(item_id, share) for item_id, share in shares if share >= self.contained]


def item_blocks(benchmark: DataFrame, most: int = BLOCK_ITEMS) -> Iterator[list[tuple]]:
    """The benchmark in blocks of about ``most`` items, so that a task holds one block at a time."""
    count = ceil(benchmark.count() / most)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for i in range(count):
        rows = benchmark.select("item_id", "text").where(block == i).collect()
        yield [(r.item_id, r.text) for r in sorted(rows, key=lambda r: (str(r.item_id), r.text or ""))]


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``doc_id, item_id, containment``: each document with each benchmark item it contains.

    Case and punctuation do not matter. Items of fewer than five words are not searched for, as
    they occur by chance; null texts contain nothing. Repeated rows give repeated results. The
    documents are read once per block of items.
    """
    source = docs.select("doc_id", "text")
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark, block_items):
        def search(batches, block=block):
            index = ItemIndex(block)
            for piece in pieces(batches):
                hits = [(i, *hit) for i, text in enumerate(utf8(piece.column("text"))) for hit in index.find(text)]
                if hits:
                    rows, items, shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("doc_id").take(pa.array(rows)), pa.array(items), pa.array(shares, pa.float64())],
                        names=["doc_id", "item_id", "containment"])
        found = found.union(source.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents, with all columns, that contain no benchmark item."""
    for block in item_blocks(benchmark, block_items):
        def start(block=block):
            index = ItemIndex(block)
            return lambda texts: [not index.find(t) for t in utf8(texts)]
        docs = keep_rows(docs, start)
    return docs
