"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockplan.llm import collocations, queries
from stockplan.llm.collocations import Sizes, find_collocations, phrase_counts
from stockplan.llm.count_transducer import CountTransducer, Windows, sorted_ids, union

DOCS = "lang string, text string"


def plain_counts(rows):
    """Occurrences of all phrases of one to three words, by language."""
    found = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return found


def plain_collocations(rows, best):
    result = []
    for lang, counts in plain_counts(rows).items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and p in (q[:-1], q[1:])]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        result += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1)]
    return result


def invented_texts(n, seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "new", "york", "a\x00b", "\x1c", "zz z", "in"]
    signs = [" "] * 12 + [". ", ", ", "\n", "\t", "  ", "\r\n", "\x0b", ";"]
    return [(rng.choice(("en", "fr", None, "und")),
             "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randrange(60)))) for _ in range(n)]


@pytest.mark.parametrize("sizes", (Sizes(), Sizes(shard=3000, range=700)))
def test_equals_plain_counting(spark, sizes):
    rows = invented_texts(400, 1) + [("en", None), ("en", ""), ("de", "few words here"), ("en", "new york " * 3000)]
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", n int").repartition(3)
    found = [tuple(row) for row in find_collocations(docs, best=25, sizes=sizes).collect()]
    assert sorted(found) == sorted(plain_collocations(rows, 25))


def test_stored_documents_equal_plain_counting(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("lang", "text").collect()]
    found = [tuple(row) for row in queries.phrase_collocations(spark, tiny).collect()]
    assert found and sorted(found) == sorted(plain_collocations(rows, 2000))


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], DOCS)).isEmpty()
    assert find_collocations(spark.createDataFrame([("en", None), (None, "one two")], DOCS)).isEmpty()
    counts = {(r["lang"], r["phrase"]): r["n"] for r in phrase_counts(spark.createDataFrame([(None, "one two")], DOCS)).collect()}
    assert counts == {("und", ""): 2}


def made_windows(seed, n):
    rng = np.random.default_rng(seed)
    words, places = sorted_ids(pa.chunked_array([pa.array([b""] + [b"w%d" % i for i in rng.integers(0, 30, 40)])]))
    ids = [rng.integers(1, len(words), n), rng.integers(0, len(words), n), rng.integers(0, len(words), n)]
    ids[2][ids[1] == 0] = 0
    return Windows.summed(words, tuple(c.astype(np.int32) for c in ids), rng.integers(1, 3, n))


def as_counter(windows):
    words = windows.words.to_pylist()
    return Counter({tuple(words[i] for i in row): int(n) for *row, n in zip(*windows.ids, windows.counts)})


def test_transducers_keep_and_add_counts():
    parts = [made_windows(seed, 3000) for seed in range(4)]
    transducers = [CountTransducer.from_bytes(CountTransducer.build(p).to_bytes()) for p in parts]
    assert [as_counter(t.windows()) for t in transducers] == [as_counter(p) for p in parts]
    assert as_counter(union(transducers)) == sum((as_counter(p) for p in parts), Counter())


def test_equal_states_are_stored_once():
    words, _ = sorted_ids(pa.chunked_array([pa.array([b"", *(b"%03d" % i for i in range(200))])]))
    first = np.repeat(np.arange(1, 201, dtype=np.int32), 2)
    second = np.tile(np.array([1, 2], np.int32), 200)
    built = CountTransducer.build(Windows.summed(words, (first, second, second), np.full(400, 7)))
    assert [len(labels) for _, labels, _ in built.levels] == [200, 2, 2]


def test_tokens_do_not_depend_on_slices():
    text = ("Ab c,d  e\tf." * 40 + "long" * 30).encode()
    whole = [t for part in collocations._tokens(text) for t in part.to_pylist()]
    assert [t for part in collocations._tokens(text, 7) for t in part.to_pylist()] == whole
