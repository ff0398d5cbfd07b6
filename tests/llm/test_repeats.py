"""Removed repeats against counting every string, and maximal repeats against their definition."""

import collections
import hashlib
import random

import numpy as np
import pytest

from stockplan.llm import repeats, suffixes


def by_hand(texts, least):
    texts = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if seen[text[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def made_up(rng, least):
    letters = "abcdefgh é"
    passages = ["".join(rng.choices(letters, k=rng.randrange(least // 2, 3 * least))) for _ in range(8)]
    texts = [None, "", "x" * (least - 1), "x" * (3 * least), "abc" * least, "ab" * (least * 2)]
    for _ in range(120):
        text = "".join(rng.choices(letters, k=rng.randrange(3 * least)))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(passages)[rng.randrange(least // 2):] + text[at:]
        texts.append(text)
    return texts + texts[20:24]


@pytest.mark.parametrize("least,most_in_task", [(200, 8 << 20), (40, 8 << 20), (40, 500)])
def test_removed_bytes_equal_counting_all_strings(spark, least, most_in_task):
    texts = made_up(random.Random(least), least)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    rows = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, least, most_in_task).collect()}
    for i, expected in enumerate(by_hand(texts, least)):
        assert rows[i] == expected, i


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "y" + "abcdefg" * 40), (1, "y" + "abcdefg" * 40), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs).collect()) == [0, 281, 281]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_equal_their_definition():
    rng = random.Random(1)
    for _ in range(30):
        text = "".join(rng.choices("ab", k=120)).encode()
        data = np.frombuffer(text, np.uint8)
        before = np.concatenate([[-1], data[:-1].astype(int)])
        found = {(n, tuple(sorted(p.tolist()))) for n, p in
                 suffixes.maximal_repeats(data, np.arange(len(data), 0, -1), before, 8)}
        expected = set()
        for n in range(8, 120):
            places = collections.defaultdict(list)
            for i in range(len(text) - n + 1):
                places[text[i:i + n]].append(i)
            for at in places.values():
                lefts = {text[i - 1] if i else -1 for i in at}
                rights = {text[i + n] if i + n < len(text) else -1 for i in at}
                if len(at) > 1 and len(lefts) > 1 and len(rights) > 1:
                    expected.add((n, tuple(at)))
        assert found == expected
