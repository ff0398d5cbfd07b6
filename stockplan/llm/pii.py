"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers of exact form. The
semi-Markov field judges whole spans: every run of up to six neighbouring words that contain
digits or ``@`` is a candidate for every kind, scored by features of the whole span, and dynamic
programming picks the boundaries and kinds that fit best together. It is trained on what the
patterns (and ``token = "..."`` assignments) find in a sample of the documents, and so also finds
numbers and secrets whose form departs a little from the patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.texts import map_texts, replace_texts, strings

KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")
LONGEST = 6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number cannot start inside a run of digits that failed from its start.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?:token|secret|password|api_key)\s?[=:]\s?["']?([A-Za-z0-9_-]{16,})""", re.I)
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_OUTSIDE = " \t\r\n.,;:!?|\"'#$%&*<>[]{}=/\\"

Span = tuple[int, int, int]  # kind's place in ALL_KINDS, start, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Spans of exact form, by kind and start; within a kind they do not overlap."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or ``@``, as (start, end) without outer punctuation."""
    run, last, mark = [], -2, _MARK.search(text)
    while mark:
        start = mark.start()
        while start > last and start > 0 and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, mark.end())
        end = space.start() if space else len(text)
        if run and start > last + 1:
            yield run
            run = []
        word = text[start:end]
        inner = start + len(word) - len(word.lstrip(_OUTSIDE))
        run.append((inner, start + len(word.rstrip(_OUTSIDE))))
        last, mark = end, _MARK.search(text, end)
    if run:
        yield run


def _steps(value: int, *limits: int) -> int:
    return sum(value >= limit for limit in limits)


def features(text: str, start: int, end: int, words: int) -> list[int]:
    """The features of one whole span that hold, as places below ``FEATURES``."""
    span = text[start:min(end, start + 400)]
    digits = _digits(span)
    letters = sum(map(str.isalpha, span))
    parts = span.split(".")
    left = text[max(0, start - 3):start]
    groups = (
        (3, _steps(span.count("@"), 1, 2)),
        (3, 0 if "@" not in span else 1 + ("." in span[span.index("@"):])),
        (5, _steps(span.count("."), 1, 2, 3, 4)),
        (8, _steps(len(digits), 1, 4, 7, 9, 13, 16, 20)),
        (6, words - 1),
        (4, _steps(letters, 1, 5, 13)),
        (2, int(span[0] == "+")),
        (3, _steps(sum(span.count(c) for c in "()"), 1, 3)),
        (3, _steps(span.count("-"), 1, 3)),
        (2, int(13 <= len(digits) <= 19 and not letters and passes_luhn(digits))),
        (2, int(len(parts) == 4 and all(p.isascii() and p.isdigit() and _small(p) for p in parts))),
        (3, _steps(len(span), 16, 32) if span.isascii() and span.isalnum() else 0),
        (3, 1 if "=" in left or ":" in left else 2 if '"' in left else 0),
        (2, int(any(c in _OUTSIDE and c not in " ." for c in span))),
        (1, 0),
    )
    held, base = [], 0
    for size, value in groups:
        held.append(base + value)
        base += size
    return held


FEATURES = 50


class SpanField:
    """The semi-Markov field: a weight for each kind and feature; words outside spans score zero."""

    def __init__(self):
        self.weights = np.zeros((len(ALL_KINDS), FEATURES))

    def _segments(self, text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, list[int]]]:
        return [(i, j, features(text, run[i][0], run[j - 1][1], j - i))
                for j in range(1, len(run) + 1) for i in range(max(0, j - LONGEST), j) if run[i][0] < run[j - 1][1]]

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The best-scoring spans of a run that do not overlap."""
        best, back = [0.0] * (len(run) + 1), [None] * (len(run) + 1)
        at = 0
        for i, j, held in self._segments(text, run):
            while at < j:
                at += 1
                best[at] = best[at - 1]
            scores = self.weights[:, held].sum(axis=1)
            kind = int(scores.argmax())
            if best[i] + scores[kind] > best[j]:
                best[j], back[j] = best[i] + scores[kind], (i, kind)
        spans, j = [], len(run)
        while j > 0:
            if back[j] is None:
                j -= 1
            else:
                i, kind = back[j]
                spans.append((kind, run[i][0], run[j - 1][1]))
                j = i
        return spans[::-1]

    def learn(self, text: str, run: list[tuple[int, int]], truth: set[Span], rate: float) -> None:
        """One step towards a higher probability of the true spans of a run."""
        segments, n = self._segments(text, run), len(run)
        scores = [self.weights[:, held].sum(axis=1) for *_, held in segments]
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for (i, j, _), score in zip(segments, scores):
            whole = np.logaddexp.reduce(score)
            ending[j].append((i, whole))
            starting[i].append((j, whole))
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in ending[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in starting[i])])
        for (i, j, held), score in zip(segments, scores):
            expected = np.exp(ahead[i] + score + behind[j] - ahead[n])
            for kind in range(len(ALL_KINDS)):
                expected[kind] -= (kind, run[i][0], run[j - 1][1]) in truth
            self.weights[:, held] -= rate * expected[:, None]


def train(texts: list[str], passes: int = 8, rate: float = 0.1) -> SpanField:
    """Fit the field to the pattern's spans in the texts."""
    field, cases = SpanField(), []
    for text in texts:
        truth = {*pattern_spans(text), *((4, *m.span(1)) for m in _SECRET.finditer(text))}
        cases += [(text, run, truth) for run in islands(text) if len(run) <= 50]
    order = np.random.default_rng(3)
    for step in range(passes):
        for i in order.permutation(len(cases)):
            field.learn(*cases[i], rate / (1 + step))
    return field


def fit_field(docs: DataFrame, rows: int = 1500) -> SpanField:
    """A field trained on at most ``rows`` documents with digits or ``@``, chosen by a hash of the id."""
    chosen = (docs.where(F.col("text").rlike("[0-9@]")).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").toArrow()
    return train(strings(found.sort_by("doc_id").column("text").combine_chunks()) if found.num_rows else [])


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern's spans, and all spans: these and the field's that overlap none of them."""
    if not _MARK.search(text):
        return [], []
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    more, at = [], 0
    for run in islands(text):
        for kind, start, end in field.decode(text, run):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                more.append((kind, start, end))
    return base, sorted(base + more)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{ALL_KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


FIELDS = {**{f"n_{kind}": "bigint" for kind in KINDS}, "base_sha256": "string", "spans": "string"}


def scan_personal_data(docs: DataFrame, rows: int = 1500) -> DataFrame:
    """``doc_id``, spans of exact form per kind and their digest, and all spans found.

    Spans are written ``kind:start:end`` in characters, by kind and start, joined by commas.
    Null and empty texts have none. ``rows`` bounds the documents that the field is trained on.
    """
    field = fit_field(docs, rows)

    def compute(texts):
        out = []
        for text in strings(texts):
            base, spans = find_spans(text, field)
            kinds = [kind for kind, *_ in base]
            out.append((*(kinds.count(k) for k in range(len(KINDS))),
                        hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
        return dict(zip(FIELDS, zip(*out)))

    return map_texts(docs, lambda: compute, FIELDS)


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping ones by the first."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [text[at:start], f"[{ALL_KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, rows: int = 1500) -> DataFrame:
    """The documents, with all columns, with personal data in their texts masked."""
    field = fit_field(docs, rows)
    return replace_texts(docs, lambda: lambda texts: [mask_text(t, find_spans(t, field)[1]) for t in strings(texts)])
