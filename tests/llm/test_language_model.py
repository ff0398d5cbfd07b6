"""The recurrent model's gradients and sums, and corpus counts against plain Python."""

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from stockplan.llm import gru, language_model as lm
from stockplan.llm.labels import remainder


def small_model(seed=1):
    rng = np.random.default_rng(seed)
    model = gru.RecurrentModel(9, np.full(5, 0.2), np.full((3, 4), 0.25), seed)
    model.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in model.weights.items()}
    return model, rng


def test_gradients_equal_finite_differences():
    model, rng = small_model()
    batch = rng.integers(0, 9, (6, 3)), rng.integers(0, 5, (6, 3)), rng.integers(0, 4, (6, 3)), rng.normal(0, 1, (3, gru.STATE))
    _, grads, _ = model.gradients(*batch)
    for name, weight in model.weights.items():
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            weight[at] += 1e-5
            up = model.gradients(*batch)[0]
            weight[at] -= 2e-5
            down = model.gradients(*batch)[0]
            weight[at] += 1e-5
            assert abs((up - down) / 2e-5 - grads[name][at]) < 1e-6, name


def test_state_is_carried_through_long_texts_and_probabilities_sum_to_one():
    model, rng = small_model(2)
    texts = [tuple(rng.integers(0, m, n) for m in (9, 5, 4)) for n in (1, 100, 3, 33, 64)]
    scores = model.score(texts, batch=3)
    for text, score in zip(texts, scores):
        state, last, total = np.zeros((1, gru.STATE)), np.array([0]), 0.0
        for token, cls, place in zip(*text):
            state, _ = model.step(last, state)
            total += model.log_probabilities(state, np.array([cls]), np.array([place]))[0]
            last = np.array([token])
        assert math.isclose(total, score, rel_tol=1e-4)
    every = [(np.array([0]), np.array([c]), np.array([p])) for c in range(5) for p in range(4 if c < 3 else 1)]
    assert math.isclose(np.exp(model.score(every)).sum(), 1, rel_tol=1e-6)


def test_scores_of_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "never seen words", "The the  THE"] + [
        " ".join(w for _ in range(rng.randrange(60)) for w in (rng.choice(words[:20]), "then", rng.choice(words))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    out = remainder(10) == 0
    held = {r.doc_id for r in docs.where(out).collect()}
    rows = {r.doc_id: r for r in lm.score_texts(docs, out).collect()}
    split = [[*(t or "").lower().split(), None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(split) if i not in held for w in t)
    total, whole = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    assert len(rows) == len(texts)
    for i, text in enumerate(split):
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (i in held, len(text), total)
        assert rows[i].n_known == sum(counts[w] > 0 for w in text)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 0.1) / whole) for w in text), rel_tol=1e-9)
        assert rows[i].score < 0
    apart = [i for i in held if i > 3]
    assert sum(rows[i].score for i in apart) > sum(rows[i].base_score for i in apart)
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_every_training_text_teaches_word_order(spark, monkeypatch):
    # Made-up texts: a pair of words always stands in one order, but only in the last of many documents.
    monkeypatch.setattr(lm, "BLOCK_BYTES", 60_000)
    rng = random.Random(2)
    plain = " ".join(rng.choice(("up", "down")) for _ in range(100))
    rows = [(i, plain if i < 1500 else "left right " * 50) for i in range(3000)]
    rows += [(-1, "left right " * 50), (-2, "right right left left " * 25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") < 0).where("held_out").collect()}
    assert math.isclose(found[-1].base_score, found[-2].base_score)
    assert found[-1].score > found[-2].score + 20


def test_training_uses_each_token_once(monkeypatch):
    model, rng = small_model(3)
    seen, gradients = [], model.gradients

    def watched(inputs, classes, places, state):
        seen.extend(classes.ravel() * 4 + places.ravel())
        return gradients(inputs, classes, places, state)

    monkeypatch.setattr(model, "gradients", watched)
    for n in (0, 5, 32, 32 * 33 + 7):
        seen.clear()
        tokens = [rng.integers(0, m, n) for m in (9, 5, 4)]
        model.train(*tokens)
        assert sorted(seen) == sorted(tokens[1] * 4 + tokens[2])


def test_words_of_any_frequency_have_a_class():
    most = 2**62
    vocabulary = lm.Vocabulary([], {1: (5, 5), 63: (1, most)}, most + 5, 6)
    token, known = vocabulary.locate(np.array([7, 8, 9]), np.array([most, 1, 0]))
    assert len(set(token)) == 3 and token.max() < vocabulary.inputs == 1 + lm.CLASSES * lm.PLACES + 64
    assert math.isclose(known[0], 0, abs_tol=1e-9) and math.isclose(math.exp(known[1]), 1.1 / 5.5)
