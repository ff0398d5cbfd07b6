"""Leak search against exact containment of every item in every text made up for the test."""

import random

from stockplan.llm import contamination as c
from stockplan.llm.licenses import words_of


def made_up(rng):
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 5, 6, 12, 60])))) for i in range(60)] + [(90, None), (91, "")]
    texts = [None, "", "w1 w2"]
    for _ in range(150):
        text = rng.choices(words, k=rng.randrange(400))
        if rng.random() < 0.6:
            item = items[rng.randrange(60)][1].split()
            for _ in range(rng.randrange(3)):
                item[rng.randrange(len(item))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = item
        texts.append(", ".join(text).upper())
    return items, texts


def test_leaks_equal_exact_containment(spark):
    items, texts = made_up(random.Random(4))
    expected = set()
    for i, text in enumerate(texts):
        present = c.runs(words_of((text or "").encode()))
        for item_id, item in items:
            own = c.runs(words_of((item or "").encode()))
            if own and len(own & present) >= 0.8 * len(own):
                expected.add((i, item_id))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (20_000, 9):
        rows = c.find_leaks(docs, benchmark, block).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == expected and len(rows) == len(expected) > 20
    kept = c.without_leaks(docs, benchmark, 9)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {i for i, _ in expected}
    assert c.find_leaks(docs, benchmark.limit(0)).count() == 0 == c.find_leaks(docs.limit(0), benchmark).count()
