"""Toxicity from subword embeddings averaged into a linear softmax.

A passage of two words is the bag of its words' byte n-grams, word ends included. Each n-gram
has a vector; the mean of a passage's vectors goes through a linear softmax, and vectors and
softmax are trained together. A text is as toxic as its worst passage, so a single insult counts
in a long text as in a short one; longer passages would dilute it. A misspelt word that was never seen still shares most of its
n-grams with the right one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.labels import training_texts
from stockplan.llm.texts import map_texts, strings

PASSAGE_WORDS = 2
SIZES = (4, 5, 6)
BUCKETS = 1 << 17
WIDTH = 8
# ASCII characters that are neither letters nor digits part words.
_WORDS_ONLY = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each passage begins (and the last ends), and each text's first passage."""
    parts = [b" %b " % t.lower().encode().translate(_WORDS_ONLY) for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([0, *map(len, parts)])
    blank = data == 32
    words = np.flatnonzero(blank[:-1] & ~blank[1:])  # the blank before each word
    first = np.searchsorted(words, ends)
    rank = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    edges = np.union1d(ends, words[rank % PASSAGE_WORDS == 0])
    return data, edges, np.searchsorted(edges, ends[:-1])


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size the places of n-grams without a blank inside, and their buckets."""
    blank = data == 32
    key, usable = np.zeros(len(data), np.uint32), np.ones(len(data), bool)
    for n in range(1, max(SIZES) + 1):
        count = max(0, len(data) - n + 1)
        key = key[:count] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(1)
        usable = usable[:count]
        if n > 2:
            usable = usable & ~blank[n - 2:n - 2 + count]
        if n in SIZES:
            places = np.flatnonzero(usable)
            yield places, (key[places] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def bag_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets by passage, and where each passage with n-grams begins (and the last ends)."""
    data, edges, _ = passages([text])
    places, grams = (np.concatenate(x) for x in zip(*subwords(data)))
    order = np.argsort(places, kind="stable")
    return grams[order], np.unique(np.searchsorted(places[order], edges))


class ToxicityModel:
    """A vector per n-gram bucket and a two-class linear softmax over their mean."""

    def __init__(self, vectors: np.ndarray, softmax: np.ndarray, bias: np.ndarray, prior: float):
        # With two classes the softmax of a mean is a logistic function of mean projections.
        self.weights = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])
        self.prior = prior

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text; without words, the share of label 1."""
        data, edges, first = passages(texts)
        total, count = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
        for places, grams in subwords(data):
            total[places + 1] += self.weights[grams]
            count[places + 1] += 1
        total, count = np.diff(np.cumsum(total)[edges]), np.diff(np.cumsum(count)[edges])
        means = np.where(count > 0, total / np.maximum(1, count), -np.inf)
        worst = np.maximum.reduceat(means, first)
        scores = 1 / (1 + np.exp(-np.clip(np.where(np.isinf(worst), 0, worst) + self.bias, -500, 500)))
        return np.where(np.isinf(worst), self.prior, scores)


def train(texts: list[bytes], labels: list[int], passes: int = 3, rate: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by gradient steps on each text's worst passage.

    Each vector has a step size of its own, which shrinks with the steps it has taken.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    bias = np.array([1.0, -1.0])
    moved = np.full(BUCKETS, 1e-6, np.float32)
    bags = [bag_of(t.decode()) for t in texts]
    for _ in range(passes):
        for i in rng.permutation(len(bags)):
            grams, starts = bags[i]
            if not len(grams):
                continue
            means = np.add.reduceat(vectors[grams], starts[:-1]) / np.diff(starts)[:, None]
            odds = means @ softmax + bias
            worst = int(np.argmax(odds[:, 1] - odds[:, 0]))
            error = np.exp(odds[worst] - odds[worst].max())
            error = error / error.sum()
            error[labels[i]] -= 1
            back = (softmax @ error).astype(np.float32)
            softmax -= (rate * 0.1 * np.outer(means[worst], error)).astype(np.float32)
            bias -= rate * 0.1 * error
            inside, times = np.unique(grams[starts[worst]:starts[worst + 1]], return_counts=True)
            shares = (times / times.sum()).astype(np.float32)
            moved[inside] += (shares * np.linalg.norm(back)) ** 2
            vectors[inside] -= (rate * shares / np.sqrt(moved[inside]))[:, None] * back
    return ToxicityModel(vectors, softmax, bias, float(np.mean(labels)) if len(labels) else 0.5)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 5000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The model learns from at most ``rows`` labelled documents for which ``held_out`` is false;
    ``predicted`` is 1 from a score of one half. Null and empty texts get the share of toxic
    documents among these (one half if there are none) as their score.
    """
    model = train(*training_texts(docs, labels, "toxic", ~held_out, rows))
    scored = map_texts(docs, lambda: lambda texts: {"score": model.scores(strings(texts))}, {"score": "double"})
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
