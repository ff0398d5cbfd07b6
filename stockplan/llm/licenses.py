"""Licence notices in texts: phrases and identifier tags found by Aho-Corasick search.

Texts are reduced to their words, so that line breaks, punctuation and case do not hide a
phrase, and one pass of the automaton finds all phrases and tags at once. The expression
after an identifier tag (``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``) is parsed with
the shunting-yard method and evaluated: may the text be reused under permissive terms?
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from stockplan.llm.texts import map_texts, utf8

# Phrase: label of the licence it names.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Phrase: label and how surely the phrase places the text under the licence.
NOTICES = {
    "licensed under the mit license": ("mit", 0.95),
    "released under the mit license": ("mit", 0.95),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "licensed under the apache license": ("apache", 0.95),
    "licensed under the gnu general public license": ("gpl", 0.95),
    "lesser general public license": ("lgpl", 0.9),
    "affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.8),
    "bsd license": ("bsd", 0.7),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "licensed under cc by": ("cc-by", 0.9),
    "licensed under cc by sa": ("cc-by-sa", 0.95),
    "licensed under cc by nc": ("cc-by-nc", 0.95),
    "licensed under cc by nd": ("cc-by-nd", 0.95),
    "licensed under cc by nc sa": ("cc-by-nc-sa", 0.95),
    "licensed under cc by nc nd": ("cc-by-nc-nd", 0.95),
    "creative commons attribution": ("cc-by", 0.7),
    "all rights reserved": ("proprietary", 0.8),
}
NAME_CERTAINTY = 0.6
TAG_CERTAINTY = 1.0

PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "zlib", "unlicense", "cc0", "cc-by"})

TAG = "spdx license identifier"
_TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_VERSION = re.compile(r"-(?:v?\d.*|only|or-later)$|\+$")
_BINDING = {"OR": 1, "AND": 2, "WITH": 3}
# Lower case for A-Z; a blank for every other ASCII character that is no letter or digit.
_WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and not 123 <= b <= 127 else 32
                    for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORDS_ONLY).split()


def licence_family(identifier: str) -> str:
    """``Apache-2.0`` -> ``apache``, ``GPL-3.0-or-later`` -> ``gpl``."""
    return _VERSION.sub("", identifier.lower()) or identifier.lower()


def postfix(expression: str) -> list[str]:
    """The expression's identifiers and operators in postfix order (shunting-yard).

    WITH binds closest, then AND, then OR. Raises ValueError where an operand, operator or
    parenthesis is missing. Text after a complete expression (a comment's end) is ignored.
    """
    output, waiting, operand = [], [], False
    for token in _TOKEN.findall(expression):
        binding = _BINDING.get(token.upper())
        if token == "(":
            if operand:
                break
            waiting.append(token)
        elif token == ")":
            if not operand:
                raise ValueError("operand missing before )")
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif binding:
            if not operand:
                raise ValueError(f"operand missing before {token}")
            while waiting and _BINDING.get(waiting[-1], 0) >= binding:
                output.append(waiting.pop())
            waiting.append(token.upper())
            operand = False
        elif operand:
            break
        else:
            output.append(token)
            operand = True
    if not operand or "(" in waiting:
        raise ValueError("incomplete expression")
    return output + waiting[::-1]


def evaluate(expression: str, allowed: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool]:
    """The licence families named, and whether the expression can be met by ``allowed`` ones.

    OR needs one side and AND both; an exception (WITH) leaves its licence's answer as it is.
    """
    families, answers = set(), []
    for token in postfix(expression):
        if token in _BINDING:
            right, left = answers.pop(), answers.pop()
            if token == "WITH":
                families.discard(right[0])
                answers.append(left)
            else:
                met = left[1] or right[1] if token == "OR" else left[1] and right[1]
                answers.append(("", met))
        else:
            family = licence_family(token)
            families.add(family)
            answers.append((family, family in allowed))
    return families, answers.pop()[1]


def build_automaton() -> ahocorasick.Automaton:
    """Recognises every phrase and the identifier tag between word boundaries."""
    automaton = ahocorasick.Automaton()
    for phrase in {*NAMES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """Values of the columns that ``scan_licenses`` adds, in their order."""
    words = words_of(text)
    # Latin-1 keeps one character per byte; the phrases are ASCII.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, doubt, permissive = [], set(), set(), 1.0, None
    at = n = 0
    tagged = False
    for end, phrase in automaton.iter(line):
        if phrase in NAMES:
            start = end - len(phrase) - 1
            # Names start in the order in which they end, as none contains another.
            n, at = n + line.count(" ", at, start), start
            places.append(n)
            base.add(NAMES[phrase])
            doubt *= 1 - NAME_CERTAINTY
        if phrase in NOTICES:
            label, certainty = NOTICES[phrase]
            labels.add(label)
            doubt *= 1 - certainty
        tagged |= phrase == TAG
    for tag in _TAG_LINE.finditer(text) if tagged else ():
        try:
            families, met = evaluate(tag[1].decode("utf-8", "replace"))
        except ValueError:
            continue
        labels |= families
        doubt *= 1 - TAG_CERTAINTY
        permissive = met if permissive is None else permissive and met
    if any(label.startswith("cc-by-") for label in labels):
        labels.discard("cc-by")
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None,
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1 - doubt, permissive)


FIELDS = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
          "base_labels": "string", "labels": "string", "score": "double", "permissive": "boolean"}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences its text names.

    ``n_words``: words in the text; ``n_base``, ``first_word``, ``last_word``: how many places
    name a licence of ``NAMES``, and the first and last of their start words (null if none);
    ``base_labels``: those licences; ``labels``: these and the licences of notices and tags;
    ``score``: how surely the text is under a licence, 0 to 1; ``permissive``: whether all
    its tags can be met by permissive licences, null without a well-formed tag. Null texts
    count as empty. Each row is judged alone, so repeated rows give repeated results.
    """

    def start():
        automaton = build_automaton()
        return lambda texts: dict(zip(FIELDS, zip(*(scan_text(t, automaton) for t in utf8(texts)))))

    return map_texts(docs, start, FIELDS)
