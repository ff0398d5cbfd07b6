"""Text quality from a byte-level convolutional network.

Learned filters slide over overlapping chunks of bytes that cover the whole text. For each filter
the strongest answer of all chunks counts, and a small layer combines these maxima into one
probability. Broken markup, shouting and symbol noise show in a few bytes, in any language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.labels import training_texts
from stockplan.llm.texts import keep_rows, map_texts, utf8

CHUNK, STEP = 12, 6
FILTERS, HIDDEN = 24, 12


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of bytes, and each text's first one; zeros fill up a text's last chunk."""
    counts = np.array([max(1, -(-(len(t) - CHUNK + STEP) // STEP)) for t in texts])
    data = np.frombuffer(b"".join(t.ljust(n * STEP + CHUNK - STEP, b"\0") for t, n in zip(texts, counts.tolist())), np.uint8)
    first = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) * STEP + np.repeat(np.arange(len(texts)) * (CHUNK - STEP), counts)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts], first


class QualityModel:
    """Filters (place in the chunk, byte, filter), their hidden layer and the output layer."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (CHUNK, 256, FILTERS)).astype(np.float32)
        self.hidden = rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32)
        self.hidden_bias = np.zeros(HIDDEN, np.float32)
        self.output = rng.normal(0, 0.3, HIDDEN).astype(np.float32)
        self.output_bias = np.float32(0)

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's answer to each chunk."""
        total = self.filters[0][rows[:, 0]]
        for place in range(1, CHUNK):
            total += self.filters[place][rows[:, place]]
        return total

    def combine(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and probabilities for rows of pooled answers."""
        hidden = np.tanh(np.tanh(maxima / 4) @ self.hidden + self.hidden_bias)
        return hidden, 1 / (1 + np.exp(-(hidden @ self.output + self.output_bias)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        if not texts:
            return np.zeros(0)
        rows, first = chunks(texts)
        return self.combine(np.maximum.reduceat(self.answers(rows), first, axis=0))[1].astype(float)


def train(texts: list[bytes], labels: list[int], passes: int = 8, rate: float = 0.02, seed: int = 11) -> QualityModel:
    """Fit all layers by gradient steps on one text at a time, each weight with its own step size.

    Without any text the model scores every text 0.5, which still counts as good.
    """
    model, rng = QualityModel(seed), np.random.default_rng(seed)
    if not texts:
        model.output[:] = 0
    names = ("filters", "hidden", "hidden_bias", "output", "output_bias")
    moved = {n: np.full_like(getattr(model, n), 1e-3) for n in names}
    places, each = np.arange(CHUNK)[:, None], np.arange(FILTERS)[None, :]

    def change(name, gradient, where=()):
        old, weights = moved[name], getattr(model, name)
        if name == "output_bias":
            moved[name] = old + gradient**2
            model.output_bias = weights - rate * gradient / np.sqrt(moved[name])
            return
        old[where] += gradient**2
        weights[where] -= rate * gradient / np.sqrt(old[where])

    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            rows, _ = chunks([texts[i]])
            answers = model.answers(rows)
            best = answers.argmax(axis=0)
            maxima = answers[best, each[0]]
            hidden, probability = model.combine(maxima[None])
            hidden, pooled = hidden[0], np.tanh(maxima / 4)
            error = np.float32(probability[0] - labels[i])
            inner = error * model.output * (1 - hidden**2)
            outer = (model.hidden @ inner) * (1 - pooled**2) / 4
            change("output", error * hidden, ...)
            change("output_bias", error)
            change("hidden", np.outer(pooled, inner), ...)
            change("hidden_bias", inner, ...)
            change("filters", np.broadcast_to(outer, (CHUNK, FILTERS)), (places, rows[best].T, each))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 5000) -> QualityModel:
    """A model trained on at most ``rows`` labelled documents for which ``held_out`` is false."""
    return train(*training_texts(docs, labels, "quality", ~held_out, rows))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 5000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the probability of good quality and ``predicted`` is 1 from one half. A null or
    empty text is scored as a chunk of zeros, and repeated rows are scored alike. Without labels
    every score is one half. Memory follows the longest text, at about 34 bytes a byte.
    """
    model = fit_quality(docs, labels, held_out, rows)
    scored = map_texts(docs, lambda: lambda texts: {"score": model.scores(utf8(texts))}, {"score": "double"})
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 5000) -> DataFrame:
    """The documents, with all columns, that ``score_quality`` predicts to be good."""
    model = fit_quality(docs, labels, held_out, rows)
    return keep_rows(docs, lambda: lambda texts: model.scores(utf8(texts)) >= 0.5)
