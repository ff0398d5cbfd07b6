"""Byte-pair encoding and decoding with a published vocabulary.

A word's symbols form a doubly linked list and the possible merges a priority queue by rank.
Merging two symbols leaves entries for them in the queue; these are recognised as stale and
skipped, so a word of n symbols takes n log n steps, however long it is. Decoding concatenates
the tokens' vocabulary strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import struct
import unicodedata
from functools import lru_cache
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame

from stockplan.llm.texts import map_texts, strings

# Words remembered in each of two generations per task, and the longest word remembered.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64
_ID_BITS, _ID, _POSITION = 20, (1 << 20) - 1, (1 << 32) - 1
# Separators that str.split() cuts at but the vocabularies' patterns do not count as white space.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ids = model["vocab"]
        self.ending = model.get("end_of_word_suffix") or ""
        self.merges = {self.ids[a] << _ID_BITS | self.ids[b]: rank << _ID_BITS | self.ids[a + b]
                       for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        steps = definition["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.words = regex.compile(pattern)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.characters = byte_characters()
        self.inner = [self.ids.get(c) for c in self.characters]
        self.last = [self.ids.get(c + self.ending) for c in self.characters]
        strings = dict(sorted([(i, s) for s, i in self.ids.items()] + [(i, s) for s, i in self.special.items()]))
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]
        self.pieces, self.spans = _Remembered(self._encode_word), _Remembered(self._encode_span)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a word's symbols, lowest rank first and then leftmost.

        A queue entry is one integer, from the top: rank, id of the merged symbol, position.
        """
        n, find = len(symbols), self.merges.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [found << 32 | i for i, (a, b) in enumerate(pairwise(symbols))
                 if (found := find(a << _ID_BITS | b)) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, merge = entry & _POSITION, entry >> 32
            j = after[i]
            if j >= n or find(symbols[i] << _ID_BITS | symbols[j]) != merge:
                continue  # stale: one of the two has been merged meanwhile
            symbols[i], symbols[j] = merge & _ID, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := find(symbols[i] << _ID_BITS | symbols[k])) is not None:
                    heapq.heappush(queue, found << 32 | i)
            h = before[i]
            if h >= 0 and (found := find(symbols[h] << _ID_BITS | symbols[i])) is not None:
                heapq.heappush(queue, found << 32 | h)
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: str) -> bytes:
        symbols = list(map(self.inner.__getitem__, word.encode()))
        symbols[-1] = self.last[word.encode()[-1]]
        ids = self.merge([s for s in symbols if s is not None])
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_span(self, span: str) -> bytes:
        span = unicodedata.normalize("NFC", span)
        # One character at a time where the lower case of a capital sigma would depend on its place.
        span = "".join(map(str.lower, span)) if "Σ" in span else span.lower()
        return b"".join(map(self.pieces.__getitem__, self.words.findall(span)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.cut and "<" in text and self.cut.search(text):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.encode(part)
                            for part in self.cut.split(text) if part)
        if any(c in text for c in _NOT_SPACE):
            return self._encode_span(text)
        return b"".join(map(self.spans.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The tokens' vocabulary strings with a blank between them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode_text(self, ids: bytes) -> str:
        """Readable text: bytes restored, a blank after each word."""
        codes = {c: b for b, c in enumerate(self.characters)}
        joined = "".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        words = joined.split(self.ending) if self.ending else [joined]
        return " ".join(bytes(codes[c] for c in w).decode("utf-8", "replace") for w in words if w)


class _Remembered(dict):
    """Results by word. When a generation is full it becomes the old one; used words move on."""

    def __init__(self, make):
        super().__init__()
        self.make, self.old = make, {}

    def __missing__(self, word):
        made = self.old.get(word)
        if made is None:
            made = self.make(word)
            if len(word) > LONGEST_REMEMBERED:
                return made
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        self[word] = made
        return made


def load_definition(path: str) -> str:
    """The contents of a tokenizer file at a local path of Spark's driver; tasks get them from there."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return Encoder(json.loads(definition))


FIELDS = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids`` (little-endian unsigned 32-bit integers); a null text has no tokens."""

    def start():
        encode = encoder_of(definition).encode
        return lambda texts: {"ids": list(map(encode, strings(texts)))}

    return map_texts(docs, start, {"ids": "binary"})


def round_trip(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """``doc_id``, number of tokens, and digests of the ids and of the text decoded from them.

    ``with_ids`` adds the ids themselves, as ``encode_documents`` gives them.

    Null and empty texts have no tokens. Rows are encoded one by one, so repeats stay repeated.
    """

    def start():
        encoder = encoder_of(definition)

        def compute(texts):
            ids = list(map(encoder.encode, strings(texts)))
            return {"ids": ids, "n_tokens": [len(i) // 4 for i in ids],
                    "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids]}

        return compute

    return map_texts(docs, start, FIELDS | ({"ids": "binary"} if with_ids else {}))
