"""Phrases of two and three words that belong together, for each language.

Tasks count the three-word windows of their texts and build a count transducer from them
(``stockplan.llm.count_transducer``). The transducers are cut at common borders into ranges of windows;
one task then adds up the transducers of a range. Composing phrases with the counts of their parts is a
join of what is left, the phrases frequent enough to matter.

A range is small in bytes however common a word is, as borders may lie between any two windows. Where a
phrase's windows reach over a border, the counts of both sides are added.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from stockplan.llm.count_transducer import END, CountTransducer, Windows, sorted_ids, union
from stockplan.llm.texts import pieces, stored, utf8

UNKNOWN_LANGUAGE = "und"

# Signs that end a piece of text become one of them; A-Z become a-z.
_PIECE_END = b"."
_LETTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * 9 + b"abcdefghijklmnopqrstuvwxyz")
_WORDS = re.compile(rb"[^ \t.]+|\.")

# Text that is split into words at once.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Sizes:
    """Bytes of words that a task counts at once, and bytes of text that a range stands for."""

    shard: int = 32 << 20
    range: int = 16 << 20


# About how many starts of texts the borders are chosen from. Borders only balance the work; they change no count.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 1000

# Lots in which the phrases of a language are ranked at once.
RANKING_LOTS = 64


def _tokens(text: bytes, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The words of a text and the ends of its pieces, the last included, in slices cut at blanks or ends."""
    start = 0
    text = text.translate(_LETTERS) + _PIECE_END
    while start < len(text):
        stop = min(start + slice_bytes, len(text))
        while stop < len(text) and text[stop] not in b" \t.":
            stop += 1
        yield pa.array([END if t == _PIECE_END else t for t in _WORDS.findall(text, start, stop)], pa.binary())
        start = stop


def _windows(tokens: list[pa.Array]) -> Windows:
    """Counts of the windows that start before the last two tokens."""
    words, ids = sorted_ids(pa.chunked_array([pa.array([END], pa.binary()), *tokens]))
    first, second, third = ids[1:-2], ids[2:-1], ids[3:]
    third = np.where(second == 0, 0, third)
    starts = first > 0
    columns = tuple(column[starts] for column in (first, second, third))
    return Windows.summed(words, columns, np.ones(len(columns[0]), np.int64)) if starts.any() else None


class _Shard:
    """Tokens of one language that wait to be counted."""

    def __init__(self):
        self.tokens, self.n_bytes = [], 0

    def add(self, tokens: pa.Array) -> None:
        self.tokens.append(tokens)
        self.n_bytes += tokens.nbytes

    def count(self, last: bool = False) -> Windows | None:
        """Count what waits; the last two tokens wait on for those that follow them."""
        if last:
            self.add(pa.array([END, END], pa.binary()))
        tokens = pa.chunked_array(self.tokens)
        found = _windows(self.tokens) if len(tokens) > 2 else None
        self.tokens, self.n_bytes = [tokens.slice(max(0, len(tokens) - 2)).combine_chunks()], 0
        return found


def _cut(windows: Windows, lang: str, borders: list[tuple]) -> Iterator[tuple[int, bytes]]:
    """The transducers of each range of windows between two borders, with the number of the range."""
    key = lang.encode()
    low = bisect_right(borders, (key,))
    inside = [b[1:] for b in borders[low:] if b[0] == key]
    words = windows.words.to_pylist() if inside else []
    places = [0, *(windows.position(b, words) for b in inside), len(windows.counts)]
    for n, (start, stop) in enumerate(zip(places, places[1:])):
        if start < stop:
            yield low + n, CountTransducer.build(windows.part(start, stop)).to_bytes()


def _shard_transducers(docs: DataFrame, borders: list[tuple], shard_bytes: int) -> DataFrame:
    """``lang, range, counts``: what each task counted, cut into ranges."""

    def run(batches):
        waiting: dict[str, _Shard] = {}

        def count(lang, last=False):
            windows = waiting[lang].count(last)
            rows = list(_cut(windows, lang, borders)) if windows else []
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows), pa.string()), pa.array([r for r, _ in rows], pa.int32()),
                 pa.array([c for _, c in rows], pa.binary())], names=["lang", "range", "counts"])

        for piece in pieces(batches):
            for lang, text in zip(piece.column("lang").to_pylist(), utf8(piece.column("text"))):
                for tokens in _tokens(text):
                    waiting.setdefault(lang, _Shard()).add(tokens)
                    if sum(shard.n_bytes for shard in waiting.values()) > shard_bytes:
                        yield count(max(waiting, key=lambda name: waiting[name].n_bytes))
        for lang in list(waiting):
            yield count(lang, last=True)

    return docs.mapInArrow(run, "lang string, range int, counts binary")


def _borders(docs: DataFrame, range_bytes: int) -> list[tuple]:
    """Borders (language and window) of about equal ranges, as many as the size of all texts asks for."""
    size, share = Observation(), SAMPLE_TEXTS / max(1, docs.count())
    sample = (docs.observe(size, F.sum(F.octet_length("text")).alias("n_bytes")).where(F.rand(1) < share)
              .select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect())
    windows = []
    for lang, text in sample:
        tokens = [t for part in _tokens((text or "").encode()) for t in part.to_pylist()] + [END, END]
        windows += [(lang.encode(), a, b, c if b else END) for a, b, c in zip(tokens, tokens[1:], tokens[2:]) if a]
    windows.sort()
    ranges = 1 + (size.get["n_bytes"] or 0) // range_bytes if sample else 1
    return sorted({windows[len(windows) * n // ranges] for n in range(1, ranges)}) if windows else []


def phrase_counts(docs: DataFrame, least: int = 10, sizes: Sizes = Sizes()) -> DataFrame:
    """``lang, phrase, n_words, n``: phrases of one to three words that occur ``least`` times or more.

    The phrase of no words, which is always there, has the number of all words of its language.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")

    def add_up(group: pa.Table) -> pa.Table:
        windows = union([CountTransducer.from_bytes(counts) for counts in group.column("counts").to_pylist()])
        phrases, n_words, sums = windows.phrase_counts(least)
        return pa.table({"lang": pa.array([group.column("lang")[0].as_py()] * (len(phrases) + 1), pa.string()),
                         "phrase": pa.array(["", *phrases], pa.string()),
                         "n_words": pa.array(np.r_[0, n_words], pa.int32()),
                         "n": pa.array(np.r_[windows.counts.sum(), sums], pa.int64())})

    parts = _shard_transducers(docs, _borders(docs, sizes.range), sizes.shard).groupBy("lang", "range").applyInArrow(
        add_up, "lang string, phrase string, n_words int, n bigint")
    return (parts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("n_words") == 0)))


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each way to cut a phrase in two: ``k`` words (``part_l``) and the rest (``part_r``)."""
    k = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    return (phrases.select("lang", "phrase", F.col("n").alias("a"), "n_words", k)
            .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("part_l"),
                    F.expr("substring_index(phrase, ' ', k - n_words)").alias("part_r")))


def _exact(col: str):
    # Fifteen digits, so that products of two counts and a million stay exact; a larger count is an error.
    return F.col(col).cast("decimal(15,0)")


def find_collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, best: int = 2000,
                      sizes: Sizes = Sizes()) -> DataFrame:
    """The ``best`` phrases of two and three words of each language, the most exclusive ones first.

    Texts (``lang, text``) are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; words stand between
    blanks and tabs. A phrase that occurs ``a`` times, at least ``least``, is cut in two parts that occur
    ``l`` and ``r`` times, where ``a * a / (l * r)`` is smallest; ``score`` is that share in millionths, rounded
    down. A phrase inside a longer one with ``covered_percent`` or more of its count is left out. Ties go to the
    more frequent phrase, then to byte order. ``n`` is the number of words of the language.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time, texts of any
    length are read whole, an empty table has no phrases, and other columns are not read.
    """
    counts = stored(phrase_counts(docs, least, sizes), "phrase-counts")
    phrases = counts.where("n_words > 1")
    part_l, part_r = (counts.select("lang", F.col("phrase").alias(f"part_{side}"), F.col("n").alias(side))
                      for side in ("l", "r"))
    found = _cuts(phrases).join(part_l, ["lang", "part_l"]).join(part_r, ["lang", "part_r"])
    million = F.lit(1_000_000).cast("decimal(7,0)")
    found = found.select("*", (_exact("a") * _exact("a") * million).alias("over"), (_exact("l") * _exact("r")).alias("under"))
    scored = (found.select("lang", "phrase", "a", F.struct(F.expr("over div under").alias("score"), "k", "l", "r").alias("cut"))
              .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")))

    longer = phrases.where("n_words = 3").select("lang", "n", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    covers = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))

    # A language may hold most phrases, so each of its lots is cut down to its own best ones first.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    lots = kept.withColumn("lot", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_LOTS)))
    for groups in (["lang", "lot"], ["lang"]):
        lots = lots.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= best)
    totals = counts.where("n_words = 0").select("lang", "n")
    return lots.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                           "n", "cut.score")
