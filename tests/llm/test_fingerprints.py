"""Paragraph hashes: order, insertion and deletion, and the edited ring against plain Python."""

import hashlib
import random

import numpy as np
import pytest

from stockplan.llm import fingerprints as fp

LINES = [f"Paragraph number {i} of the test" for i in range(40)]


def test_order_does_not_matter_and_paragraphs_can_be_added_and_removed():
    mixed = random.Random(1).sample(LINES, len(LINES))
    whole = fp.vector_of(fp.paragraphs("\n".join(LINES)))
    assert (whole == fp.vector_of(fp.paragraphs("\n\n".join(mixed)))).all()
    part = fp.vector_of(fp.paragraphs("\n".join(LINES[:-1])))
    one = fp.vector_of([LINES[-1].encode()])
    assert (part + one == whole).all() and (whole - one == part).all() and (part != whole).any()
    assert (fp.from_text(fp.to_text(whole)) == whole).all()


def test_likeness_follows_shared_paragraphs():
    a = fp.vector_of([x.encode() for x in LINES])
    half = fp.vector_of([x.encode() for x in LINES[:20]] + [x.encode() * 2 for x in LINES[20:]])
    other = fp.vector_of([x.encode() * 3 for x in LINES])
    assert fp.likeness(a, a) == 1 and 0.3 < fp.likeness(a, half) < 0.7 and fp.likeness(a, other) < 0.3
    assert fp.likeness(a, np.zeros_like(a)) == 0


@pytest.mark.parametrize("n", [0, 1, 2, 57])
def test_edited_texts_equal_plain_python(spark, n):
    rng = random.Random(n)
    texts = [rng.choice([None, "", "é", "ab\ncd", "long " * 9000, "".join(rng.choices("añ 😀.\n", k=99))]) for _ in range(n)]
    ids = rng.sample(range(-50, 1000), n)
    docs = spark.createDataFrame([(i, t, i) for i, t in zip(ids, texts)], "doc_id long, text string, part long")
    rows = {r.doc_id: r for r in fp.follow_edits(docs).collect()}
    ring = sorted(zip(ids, texts), reverse=True, key=lambda x: x[0])
    assert len(rows) == n
    for k, (i, text) in enumerate(ring):
        text, following = text or "", ring[(k + 1) % n][1] or ""
        half = len(text) // 2
        new = text[:len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert rows[i].fingerprint == fp.to_text(fp.vector_of(fp.paragraphs(text)))
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
