"""Encoding and decoding against the tokenizers library, which reads the same vocabulary file."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockplan.llm import bpe

# Made up for the test.
TEXTS = ["", " \n\t", "Hello, world!", "it's WE'LL 123 4½", "Straße ÉCOLE é ẛ̣", "ΟΔΟΣ ΣΑΣ İstanbul",
         "<|endoftext|> a<|startoftext|>b <|endo", "a\x1cb\x1d!!\x1e\x1f? \x85\xa0 x​y", "日本語のテキスト 😀👍🏽", "a" * 3000,
         "theory of the \x00\x01 thing", "!?" * 500 + "...", "word " * 20_000]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return os.path.join(folder, "word_bpe_49k.json")


def random_texts():
    rng = random.Random(3)
    letters = "aabcdeehilnorstu'  \n.,!AÉéßñçöΣσ0179½_-|<>日́\x1f\xa0"
    return ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]


def test_ids_and_decoded_text_equal_the_library(path):
    library, own = Tokenizer.from_file(path), bpe.encoder_of(bpe.load_definition(path))
    for text in TEXTS + random_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        encoded = own.encode(text)
        assert np.frombuffer(encoded, "<u4").tolist() == ids, text[:80]
        assert own.decode(encoded) == library.decode(ids, skip_special_tokens=False), text[:80]


def test_readable_text_keeps_the_words(path):
    own = bpe.encoder_of(bpe.load_definition(path))
    assert own.decode_text(own.encode("Über  das\nWetter")) == "über das wetter"


def test_round_trip_over_rows(spark, path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *TEXTS])], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in bpe.round_trip(docs, bpe.load_definition(path)).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(["", *TEXTS]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.round_trip(docs.limit(0), bpe.load_definition(path)).count() == 0
