"""Licence scan against a plain word-by-word search, and the expression parser."""

import re

import pytest

from stockplan.llm import licenses

# Made up for the test.
TEXTS = [
    None, "", "MIT", "The MIT License, the mit-license; MIT\nLICENSE mit  license",
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.", "GNU Lesser General Public License", "émit license mit licenses",
    "x // SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) */",
    "SPDX-License-Identifier: MIT AND", "word " * 50_000 + "apache license",
    "mit license apache license mit license",
]


def places_by_hand(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for i in range(len(words)) for phrase, label in licenses.NAMES.items()
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_scan_equals_search_word_by_word(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        n, found = places_by_hand(text)
        starts = [s for s, _ in found] or [None]
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word) == (
            n, len(found), starts[0], starts[-1])
        assert rows[i].base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
        assert 0 <= rows[i].score <= 1
    assert rows[7].labels == "cc-by-nc" and rows[10].labels == "gpl,mit" and rows[10].permissive
    assert rows[11].permissive is None
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("expression,order,permissive", [
    ("MIT", ["MIT"], True),
    ("MIT OR GPL-3.0 AND Apache-2.0", ["MIT", "GPL-3.0", "Apache-2.0", "AND", "OR"], True),
    ("(MIT or GPL-3.0) and GPL-2.0+", ["MIT", "GPL-3.0", "OR", "GPL-2.0+", "AND"], False),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR BSD-3-Clause", None, True),
])
def test_expressions(expression, order, permissive):
    if order:
        assert licenses.postfix(expression) == order
    assert licenses.evaluate(expression)[1] is permissive


@pytest.mark.parametrize("expression", ["", "AND MIT", "(MIT", "MIT OR", "()", "MIT OR OR BSD"])
def test_incomplete_expressions_are_refused(expression):
    with pytest.raises(ValueError):
        licenses.postfix(expression)
