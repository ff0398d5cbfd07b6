"""Removing long strings that occur more than once anywhere in a corpus.

Equal strings must meet without comparing all with all, so each text is cut into fragments by
content: neighbouring windows of the repeat length whose smallest gram hash is the same form a
fragment, keyed by that hash. Equal windows have equal keys, wherever they stand. Then

* a key that occurs once holds no repeat and is forgotten,
* fragments that occur twice as a whole are repeats as a whole, and
* only fragments that share a key but differ, at the edges of repeated passages, are searched,
  with an enhanced suffix array (see ``stockplan.llm.suffixes``). Should a key have more of these
  than fit a task, their windows are counted by hash instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.suffixes import repeated_parts
from stockplan.llm.texts import pack_texts, pieces, stored, unpack_text, utf8

LEAST = 200
GRAM = 50
BLOCK_BYTES = 1 << 20
MOST_IN_TASK = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(2024).integers(0, 2**64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of some bytes, from sums of their powers modulo 2**64."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(n + (1 << 20), base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers[0][:n - 1])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def all(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` bytes."""
        count = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:count]) * _powers[1][:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from running minima of blocks."""
    count = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def fragments(texts: list[bytes], least: int = LEAST, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Each fragment's text, start in it, length, key, content hash, and whether it may repeat itself."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends, count = np.cumsum(sizes), len(data) - least + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64, bool))
    hashes, width = Hashes(data), least - gram + 1
    grams = hashes.all(gram)
    low = sliding_minimum(grams, width)
    inside = np.repeat(ends, sizes)[:count] - np.arange(count) >= least
    same = np.concatenate([[False], (low[1:] == low[:-1]) & inside[1:] & inside[:-1]])
    starts = np.flatnonzero(inside & ~same)
    stops = np.flatnonzero(inside & ~np.append(same[1:], False)) + least
    # Grams that are the smallest of some window; two equal ones side by side may mean a loop.
    top = np.iinfo(np.uint64).max
    highest = ~sliding_minimum(~np.pad(low, width - 1), width)
    places = np.flatnonzero((grams == highest) & (grams != top))
    loops = np.concatenate([[0], np.cumsum(grams[places][1:] == grams[places][:-1])]) if len(places) else np.zeros(1, int)
    first = np.minimum(np.searchsorted(places, starts), len(loops) - 1)
    final = np.maximum(first, np.searchsorted(places, stops - gram, "right") - 1)
    owner = np.searchsorted(ends, starts, "right")
    return (owner, starts - (ends - sizes)[owner], stops - starts, low[starts].view(np.int64),
            hashes.of(starts, stops).view(np.int64), loops[final] > loops[first])


def _with_reference(docs: DataFrame) -> DataFrame:
    # Rows that repeat both id and text share a reference and so get the same answer.
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("ref"))


def _fragment_table(docs: DataFrame, least: int) -> DataFrame:
    def cut(batches):
        for piece in pieces(batches):
            owner, *columns = fragments(utf8(piece.column("text")), least, least // 4)
            if len(owner):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("ref").take(pa.array(owner)), *map(pa.array, columns)],
                    names=["ref", "start", "size", "key", "content", "loop"])

    return docs.select("ref", "text").mapInArrow(
        cut, "ref bigint, start bigint, size bigint, key bigint, content bigint, loop boolean")


def _fragment_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, content, part`` (bytes) of the fragments in ``wanted``, fetched from their documents."""
    lists = wanted.groupBy("ref").agg(F.collect_list(F.struct("key", "content", "start", "size")).alias("cuts"))

    def fetch(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                text = unpack_text(one["packed"], one["n_bytes"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c["key"] for c in one["cuts"]], pa.int64()),
                     pa.array([c["content"] for c in one["cuts"]], pa.int64()),
                     pa.array([text[c["start"]:c["start"] + c["size"]] for c in one["cuts"]], pa.binary())],
                    names=["key", "content", "part"])

    return (pack_texts(docs.select("ref", "text")).join(lists, "ref").select("packed", "n_bytes", "cuts")
            .mapInArrow(fetch, "key bigint, content bigint, part binary").dropDuplicates(["key", "content"]))


_PART_SCHEMA = "key bigint, content bigint, low bigint, high bigint"


def _search_blocks(parts: DataFrame, least: int) -> DataFrame:
    """Repeats among fragments that share a key, block by block of whole keys."""

    def search(batches):
        block, size, last = [], 0, None

        def answer():
            rows = [(key, content, *part) for (key, content, _), found in
                    zip(block, repeated_parts([t for *_, t in block], least)) for part in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["key", "content", "low", "high"])

        for batch in batches:
            for key, content, text in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "part"))):
                if size > BLOCK_BYTES and key != last:
                    yield from answer()
                    block, size = [], 0
                block.append((key, content, text))
                size, last = size + len(text), key
        yield from answer()

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(search, _PART_SCHEMA)


def _count_windows(parts: DataFrame, least: int) -> DataFrame:
    """The same repeats from counting each window's hash, for keys with very many fragments."""

    def windows(batches):
        for batch in batches:
            for key, content, text in zip(*(batch.column(c).to_pylist() for c in ("key", "content", "part"))):
                found = Hashes(np.frombuffer(text, np.uint8)).all(least).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), key)), pa.array(np.full(len(found), content)),
                     pa.array(np.arange(len(found))), pa.array(found)], names=["key", "content", "low", "window"])

    rows = parts.mapInArrow(windows, "key bigint, content bigint, low bigint, window bigint")
    twice = rows.groupBy("window").count().where("count > 1").select("window")
    return rows.join(twice, "window", "left_semi").select("key", "content", "low", (F.col("low") + least).alias("high"))


def repeated_spans(docs: DataFrame, least: int = LEAST, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """``ref, low, high``: byte spans of the texts covered by strings that occur more than once."""
    table = _fragment_table(docs, least)
    keys = stored(table.groupBy("key").agg(
        F.count("*").alias("n"), F.max("loop").alias("loop"),
        (F.min("content") != F.max("content")).alias("differ")).where("n > 1 or loop"), "repeated-keys")
    shared = stored(table.join(keys.select("key", (F.col("loop") | F.col("differ")).alias("search")), "key")
                    .select("ref", "start", "size", "key", "content", "search"), "shared-fragments")
    whole = shared.where("not search").select("ref", F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high"))

    searched = shared.where("search")
    samples = searched.groupBy("key", "content").agg(
        F.min(F.struct("ref", "start", "size")).alias("one"), F.count("*").alias("n"))
    parts = stored(_fragment_texts(docs, samples.select("key", "content", "one.*")), "fragment-texts")
    large = stored(parts.groupBy("key").agg(F.sum(F.length("part")).alias("bytes"))
                   .where(F.col("bytes") > most_in_task).select("key"), "large-keys")
    if large.isEmpty():
        found = _search_blocks(parts, least)
    else:
        found = _search_blocks(parts.join(large, "key", "left_anti"), least).union(
            _count_windows(parts.join(large, "key", "left_semi"), least))
    copies = samples.where("n > 1").select("key", "content", F.lit(0).cast("long").alias("low"), F.col("one.size").alias("high"))
    inner = searched.select("ref", "start", "key", "content").join(found.union(copies), ["key", "content"]).select(
        "ref", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return whole.union(inner)


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and how many separate runs of bytes were removed."""
    kept, at, runs = [], 0, 0
    for low, high in sorted(spans):
        if low > at or not runs:
            kept.append(text[at:low])
            runs += 1
        at = max(at, high)
    return b"".join([*kept, text[at:]]), runs


FIELDS = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
          "kept_sha256": pa.string()}


def remove_repeats(docs: DataFrame, least: int = LEAST, most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """What is left of each text without the bytes covered by strings that also start elsewhere.

    Strings of ``least`` bytes count, in the same document or another, overlapping or not, and
    are judged on the texts as given. Returns ``doc_id, n_bytes, n_removed, n_spans`` (separate
    removed runs) and ``kept_sha256``. Null texts count as empty; texts shorter than ``least``
    stay whole. Of repeated rows each is a repeat of the other.
    """
    docs = _with_reference(docs)
    spans = repeated_spans(docs, least, most_in_task).groupBy("ref").agg(
        F.collect_set(F.struct("low", "high")).alias("spans"))

    def cut(batches):
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                text = unpack_text(one["packed"], one["n_bytes"])
                kept, runs = cut_spans(text, [(s["low"], s["high"]) for s in one["spans"] or ()])
                rows.append((one["doc_id"], len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FIELDS.values())],
                                             names=list(FIELDS)) if rows else pa.RecordBatch.from_pylist([], pa.schema(FIELDS))

    return pack_texts(docs).join(spans, "ref", "left").select("doc_id", "n_bytes", "packed", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
