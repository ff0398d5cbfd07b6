"""Personal data patterns against plain regular expressions, and the field's dynamic programming."""

import hashlib
import itertools
import random
import re

import numpy as np

from stockplan.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up addresses and numbers.
SAMPLES = ["mail me: a.b+c@mail.example.com_x@y.org, a@b@c.de", "10.0.0.1.2.3.4.5 999.1.1.1 0001.2.3.4",
           "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (682) 555-5413 (+44 20 7946 0958)", "token = \"ab12cd34ef56ab12cd34\"",
           "", None, "é1@2.3 1 2 3 4", "1" * 5000 + ".1.1.1", "@@@ a@ @b.c x@y..z"]


def plain_spans(text):
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if name == "ip" and any(len(p.lstrip("0")) > 3 or int(p) > 255 for p in m[0].split(".")):
                continue
            if name == "card" and not (13 <= len(digits) <= 19 and pii.passes_luhn(digits)):
                continue
            if name == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield kind, *m.span()


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    texts = SAMPLES + ["".join(rng.choices("0123456789@@..-+ ()aZ_%\n", k=60)) for _ in range(20_000)]
    for text in texts:
        assert pii.pattern_spans(text or "") == list(plain_spans(text)), text


def test_decoding_equals_trying_all_segmentations():
    field = pii.SpanField()
    field.weights = np.random.default_rng(1).normal(0, 1, field.weights.shape)
    text = "a1 22 b@c 4.4 x5"
    run = next(pii.islands(text))
    segments = {(i, j): field.weights[:, held].sum(axis=1).max() for i, j, held in field._segments(text, run)}
    best = 0
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 5), k) for k in range(5)):
        edges = [0, *cuts, 5]
        best = max(best, sum(max(0 if j - i == 1 else -99, segments[i, j]) for i, j in itertools.pairwise(edges)))
    spans = field.decode(text, run)
    starts, ends = {s: i for i, (s, _) in enumerate(run)}, {e: i + 1 for i, (_, e) in enumerate(run)}
    assert np.isclose(sum(segments[starts[s], ends[e]] for _, s, e in spans), best)


def test_rows_and_masks(spark):
    filler = [f"call +1 (682) 555-{1000 + i} or u{i}@m.example.com from 10.0.{i}.1, year 19{i:02}, key: token = \"{i:040x}\"" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(SAMPLES + filler)], "doc_id long, text string, spans long")
    rows = {r.doc_id: r for r in pii.scan_personal_data(docs).collect()}
    for i, text in enumerate(SAMPLES + filler):
        spans = list(plain_spans(text))
        assert rows[i].n_email == sum(k == 0 for k, *_ in spans)
        line = ",".join(f"{pii.KINDS[k]}:{s}:{e}" for k, s, e in spans)
        assert rows[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert set(filter(None, line.split(","))) <= set(rows[i].spans.split(","))
    assert "secret" in rows[30].spans
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[6] is None and "555" not in masked[20] and "year 1910" in masked[20]
    assert pii.scan_personal_data(docs.limit(0)).count() == 0
