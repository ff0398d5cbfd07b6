"""Log-probabilities of whole texts from corpus counts and a recurrent language model.

Every distinct word of the training texts is counted, and the table of counts stays distributed.
To score texts, they are dealt into blocks of bounded size; each block asks for the counts of its
own distinct words only, which come back to it by a join. The recurrent model (``stockplan.llm.gru``)
knows the most frequent words by themselves; the others belong to classes by how often they occur,
within which a word's probability is its share of the class's count. It learns from every training
text: each block trains a copy of the model, and the copies are averaged after each pass.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.gru import RecurrentModel
from stockplan.llm.texts import pack_texts, pieces, stored, unpack_text, utf8

SMOOTHING = 0.1
BLOCK_BYTES = 16 << 20
WORDS_IN_MEMORY = 300_000
# Frequent words with weights of their own: classes of neighbouring frequency and places in each.
CLASSES, PLACES = 32, 48
PASSES = 2
# Numbers of a trained model that are averaged together.
SLICE = 8192
# The end of a text is a token too; no word is empty.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    return [*text.lower().split(), END]


def word_keys(words: list[bytes]) -> np.ndarray:
    """64-bit keys that stand for words in tables."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """``word, n``: how often each distinct token occurs in the training texts."""

    def count(batches):
        seen = Counter()

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array(word_keys(list(seen))), pa.array(list(seen.values()), pa.int64())],
                                               names=["word", "n"])
            seen.clear()
            return batch

        for piece in pieces(batches):
            for text in utf8(piece.column("text")):
                seen.update(tokens(text))
            if len(seen) > WORDS_IN_MEMORY:
                yield flush()
        yield flush()

    return (docs.where(training).select("text").mapInArrow(count, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Vocabulary:
    """Where each counted word stands in the model: input, class, place and known share."""

    def __init__(self, frequent: list[tuple[int, int]], sizes: dict[int, tuple[int, int]], total: int, distinct: int):
        self.total, self.distinct = total, distinct
        keys = np.array([w for w, _ in frequent], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Natural logarithm of a class's smoothed count, by the number of binary digits of a word's count.
        self.class_log = np.zeros(max([1, *sizes]) + 1)
        for size, (words, n) in sizes.items():
            if words:  # else all are frequent words
                self.class_log[size] = np.log(n + SMOOTHING * words)
        # Unseen words share the chance of their class as if there were as many as seen ones.
        self.class_log[0] = np.log(SMOOTHING * (distinct + 1))
        counts = np.zeros(CLASSES * PLACES)
        counts[:len(frequent)] = [n for _, n in frequent]
        shaped = counts.reshape(CLASSES, PLACES) + SMOOTHING
        rest = np.array([sizes.get(i, (0, 0))[1] + 1.0 for i in range(len(self.class_log))])
        rest[0] = rest[1]  # new words are about as common as words that occur once
        shares = np.concatenate([shaped.sum(axis=1), rest])
        self.class_share = shares / shares.sum()
        self.place_share = shaped / shaped.sum(axis=1, keepdims=True)

    @property
    def inputs(self) -> int:
        return 1 + CLASSES * PLACES + len(self.class_log)

    def locate(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input and natural log of the known share in the class, for each word."""
        size = np.searchsorted(2 ** np.arange(63), counts, "right")  # binary digits of the count
        known = np.log(counts + SMOOTHING) - self.class_log[size]
        token = 1 + CLASSES * PLACES + size
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
            own = self.keys[at] == words
            known[own], token[own] = 0, 1 + self.order[at[own]]
        return token.astype(np.int16), known


def in_classes(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input, class and place of each token of a text stored as 16-bit inputs."""
    token = np.frombuffer(packed, np.int16)
    rank, frequent = token - 1, token <= CLASSES * PLACES
    return token, np.where(frequent, rank // PLACES, rank - CLASSES * PLACES + CLASSES), np.where(frequent, rank % PLACES, 0)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """A vocabulary from the counts; at most ``CLASSES * PLACES`` words reach Spark's driver."""
    frequent = counts.orderBy(F.desc("n"), "word").limit(CLASSES * PLACES).collect()
    size = F.length(F.bin("n"))
    sizes = {r.size: [r.words, r.n] for r in counts.groupBy(size.alias("size"))
             .agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()}
    total, distinct = sum(n for _, n in sizes.values()), sum(w for w, _ in sizes.values())
    for _, n in frequent:
        sizes[n.bit_length()][0] -= 1
        sizes[n.bit_length()][1] -= n
    return Vocabulary([tuple(r) for r in frequent], {k: tuple(v) for k, v in sizes.items()}, total, distinct)


class _Numbers(dict):
    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def _in_blocks(docs: DataFrame, counts: DataFrame, blocks: int, answer, schema: str) -> DataFrame:
    """``answer(rows, texts as token numbers, word keys, word counts)`` for each block of documents."""
    dealt = pack_texts(docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")))

    def distinct(rows: pa.Table) -> pa.Table:
        words = set()
        for text, size in zip(rows.column("packed").to_pylist(), rows.column("n_bytes").to_pylist()):
            words.update(tokens(unpack_text(text, size)))
        return pa.table({"block": pa.array([rows.column("block")[0].as_py()] * len(words), pa.int32()),
                         "word": word_keys(list(words))})

    asked = dealt.groupBy("block").applyInArrow(distinct, "block int, word bigint")
    known = asked.join(counts, "word").select("block", "word", "n")

    def joined(rows: pa.Table, found: pa.Table) -> pa.Table:
        numbers = _Numbers()
        texts = [np.fromiter(map(numbers.__getitem__, tokens(unpack_text(text, size))), np.int64)
                 for text, size in zip(rows.column("packed").to_pylist(), rows.column("n_bytes").to_pylist())]
        words, counted = word_keys(list(numbers)), np.zeros(len(numbers), np.int64)
        keys = found.column("word").to_numpy()
        if len(keys):
            order = np.argsort(keys)
            at = np.minimum(np.searchsorted(keys[order], words), len(keys) - 1)
            same = keys[order[at]] == words
            counted[same] = found.column("n").to_numpy()[order[at[same]]]
        return answer(rows, texts, words, counted)

    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(joined, schema)


def _average(learned: DataFrame) -> np.ndarray:
    """The mean of the blocks' trained models, weighted by their tokens, in the order of the blocks."""

    def add(batches):
        slices, totals, weights = [], [], []
        for batch in batches:
            for part, n, numbers in zip(*(batch.column(c).to_pylist() for c in ("slice", "n", "numbers"))):
                if not slices or slices[-1] != part:
                    slices.append(part)
                    totals.append(0.0)
                    weights.append(0)
                totals[-1] = totals[-1] + n * np.frombuffer(numbers, np.float32).astype(np.float64)
                weights[-1] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(slices, pa.int32()), pa.array([(t / n).tobytes() for t, n in zip(totals, weights)], pa.binary())],
            names=["slice", "numbers"])

    means = (learned.repartition("slice").sortWithinPartitions("slice", "block")
             .mapInArrow(add, "slice int, numbers binary").collect())
    return np.concatenate([np.frombuffer(r.numbers) for r in sorted(means, key=lambda r: r.slice)] or [np.zeros(0)])


def fit_model(taught: DataFrame, vocabulary: Vocabulary, blocks: int, passes: int = PASSES) -> RecurrentModel:
    """A model trained on all texts of ``taught`` (``block, doc_id, taught``: 16-bit inputs).

    In each pass every block goes on from the same model and learns from all of its texts. Only the
    models' numbers, which do not grow with the texts, leave the blocks.
    """
    model = RecurrentModel(vocabulary.inputs, vocabulary.class_share, vocabulary.place_share)
    dealt = taught.repartition(blocks, "block")
    for _ in range(passes):
        start = model.learned()

        def learn(rows: pa.Table) -> pa.Table:
            own = RecurrentModel(vocabulary.inputs, vocabulary.class_share, vocabulary.place_share)
            own.resume(start)
            texts = rows.sort_by([("doc_id", "ascending"), ("taught", "ascending")]).column("taught")
            sequence = in_classes(b"".join(texts.to_pylist()))
            own.train(*sequence)
            numbers = own.learned()
            slices = range(0, len(numbers), SLICE)
            return pa.table({"block": pa.array([rows.column("block")[0].as_py()] * len(slices), pa.int32()),
                             "slice": pa.array(range(len(slices)), pa.int32()),
                             "n": pa.array([len(sequence[0])] * len(slices), pa.int64()),
                             "numbers": pa.array([numbers[at:at + SLICE].tobytes() for at in slices], pa.binary())})

        mean = _average(dealt.groupBy("block").applyInArrow(learn, "block int, slice int, n bigint, numbers binary"))
        if len(mean):
            model.resume(mean)
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Base-10 log-probabilities of every document's whole text.

    ``n_tokens`` counts words and the end, ``n_known`` those that occur in the training texts,
    ``train_tokens`` all tokens of these; ``base_score`` is the smoothed frequency model and
    ``score`` the recurrent one. Null and empty texts consist of their end. Texts for which
    ``held_out`` is true are neither counted nor trained on; all others are both.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(count_words(docs, ~F.col("held_out")), "word-counts")
    vocabulary = build_vocabulary(counts)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_BYTES))

    def located(rows, texts, words, counted):
        token, known = vocabulary.locate(words, counted)
        # Without the occurrence itself, so that words seen once teach the chance of new words.
        taught, _ = vocabulary.locate(words, np.maximum(counted - 1, 0))
        base = np.log10((counted + SMOOTHING) / (vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
        held = rows.column("held_out").to_pylist()
        return pa.table({
            "block": rows.column("block"), "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"),
            "n_tokens": pa.array([len(t) for t in texts], pa.int64()),
            "n_known": pa.array([int((counted[t] > 0).sum()) for t in texts], pa.int64()),
            "base_score": pa.array([float(base[t].sum()) for t in texts], pa.float64()),
            "known": pa.array([float(known[t].sum()) for t in texts], pa.float64()),
            "tokens": pa.array([token[t].tobytes() for t in texts], pa.binary()),
            "taught": pa.array([None if out else taught[t].tobytes() for t, out in zip(texts, held)], pa.binary())})

    read = stored(_in_blocks(docs, counts, blocks, located,
                             "block int, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                             "base_score double, known double, tokens binary, taught binary"), "located-texts")
    model = fit_model(read.where("not held_out").select("block", "doc_id", "taught"), vocabulary, blocks)

    def scored(batches):
        for batch in batches:
            logs = model.score([in_classes(t) for t in batch.column("tokens").to_pylist()])
            score = (logs + batch.column("known").to_numpy()) / np.log(10)
            kept = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(score, pa.float64())], names=[*kept, "score"])

    return (read.drop("block", "taught")
            .mapInArrow(scored, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
                    "base_score", "score"))
