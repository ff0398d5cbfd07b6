"""Toxicity and quality models on held-out texts that the tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockplan.llm import quality, toxicity

WORDS = "the river runs past old houses and green fields while people walk home in evening light".split()
INSULTS = ["wretched", "dimwitted", "nitwit"]


def _sentence(rng, extra=()):
    words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 80))]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words) + "."


def _tables(spark, make, n=600):
    rng = random.Random(4)
    rows = [(i, make(rng, i % 3 == 0), "x", 0.5) for i in range(n)] + [(n, None, None, None), (n + 1, "", "x", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(n)] + [(n, None)], "doc_id long, toxic int")
    return docs, labels.withColumn("quality", F.col("toxic"))


def _noise(rng, good):
    return _sentence(rng) if good else "".join(rng.choice("<>#&%$/=;{}") for _ in range(rng.randrange(30, 200)))


@pytest.mark.parametrize("score,make", [
    (toxicity.score_toxicity, lambda rng, bad: _sentence(rng, [rng.choice(INSULTS)] * 2 if bad else [])),
    (quality.score_quality, _noise),
])
def test_held_out_texts_are_told_apart(spark, score, make):
    docs, labels = _tables(spark, make)
    held_out = F.col("doc_id") % 5 == 0
    rows = score(docs, labels, held_out).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in held) > 0.95 * len(held)
    assert score(docs.limit(0), labels, held_out).count() == 0
    assert score(docs, labels.limit(0), held_out).count() == 602


def test_misspelt_insults_share_subwords(spark):
    rng = random.Random(2)
    texts = [_sentence(rng, ["dimwitted"] if i % 2 else []).encode() for i in range(400)]
    model = toxicity.train(texts, [i % 2 for i in range(400)])
    assert model.scores(["people walk home dimwiitted fields"])[0] > model.scores(["people walk home river fields"])[0]


def test_quality_scores_equal_a_plain_loop_over_chunks():
    rng = np.random.default_rng(3)
    texts = [rng.bytes(n) for n in (0, 1, 6, 7, 12, 13, 18, 19, 400)]
    model = quality.train(texts, [0, 1] * 4 + [1], passes=1)
    for text, score in zip(texts, model.scores(texts)):
        best = [-math.inf] * quality.FILTERS
        for start in [s for s in range(0, len(text), quality.STEP) if s + quality.STEP < len(text)] or [0]:
            chunk = text[start:start + quality.CHUNK].ljust(quality.CHUNK, b"\0")
            for f in range(quality.FILTERS):
                best[f] = max(best[f], sum(float(model.filters[place][byte][f]) for place, byte in enumerate(chunk)))
        hidden = [math.tanh(sum(math.tanh(b / 4) * float(w) for b, w in zip(best, model.hidden[:, h])) + float(model.hidden_bias[h]))
                  for h in range(quality.HIDDEN)]
        logit = sum(v * float(w) for v, w in zip(hidden, model.output)) + float(model.output_bias)
        assert math.isclose(score, 1 / (1 + math.exp(-logit)), abs_tol=1e-5)


def test_without_labels_every_document_is_kept(spark):
    docs, labels = _tables(spark, _noise, 20)
    assert quality.keep_good(docs, labels.limit(0), F.lit(False)).count() == 22
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0), F.lit(False)).collect()} == {0.5}
