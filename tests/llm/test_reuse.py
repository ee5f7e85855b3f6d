"""Reused chunks give the ids of the tokenizers library for whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from frisk.llm import reuse
from frisk.llm.reuse import ReusingEncoder, chunks, default_vocabulary, encode_documents, rolling_cuts

PARTS = ["a", "The ", " ", "  ", "\n", "\t", "\xa0", " ", "\x85", "\x1c", "'s", "'LL ", "é", "é", " ́", "²", "12",
         "Σ ", "İ", "...", "<|endoftext|>", "<|STARTOFTEXT|> ", "日本", "🙂", "가", "ﬁ", "word", "Words ", "\x00"]


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_ids_and_texts_equal_the_tokenizers_library(monkeypatch, bits):
    monkeypatch.setattr(reuse, "CHUNK_BITS", bits)
    monkeypatch.setattr(reuse, "HELD_BYTES", 20_000)
    rng, plain, own = random.Random(bits), Tokenizer.from_file(default_vocabulary()), ReusingEncoder(default_vocabulary())
    for _ in range(2500):
        text = "".join(rng.choices(PARTS, k=rng.randrange(60)))
        ids = plain.encode(text, add_special_tokens=False).ids
        found = own.encode(text.encode())
        assert np.frombuffer(found, "<u4").tolist() == ids
        assert own.decode(found) == plain.decode(ids, skip_special_tokens=False)


def test_shared_passages_give_the_same_chunks(monkeypatch):
    monkeypatch.setattr(reuse, "PART_BYTES", 5000)
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(n)).encode()
    shared = text(3000)
    a, b = (list(chunks(text(500) + b" " + shared + b" " + text(500))) for _ in range(2))
    assert sum(map(len, set(a) & set(b))) > 0.9 * len(shared)
    whole = text(4000)
    assert b"".join(chunks(whole)) == whole and 30 < len(list(rolling_cuts(whole))) < 150
    assert list(chunks(b"x" * 100_000)) == [b"x" * 100_000]


def test_odd_rows(spark):
    long_text = "é" * 200_000 + " " * 200_000 + "end of it " * 20_000
    docs = spark.createDataFrame([(1, None, "x"), (None, "a b", "y"), (2, "", None), (3, long_text, "z"), (3, long_text, "z")],
                                 "doc_id long, text string, ids string")
    got = sorted((r.doc_id or 0, len(r.ids) // 4, len(r.decoded)) for r in encode_documents(docs).collect())
    ids = Tokenizer.from_file(default_vocabulary()).encode(long_text, add_special_tokens=False).ids
    assert [g[:2] for g in got] == [(0, 2), (1, 0), (2, 0), (3, len(ids)), (3, len(ids))]
    assert encode_documents(docs.limit(0)).count() == 0
