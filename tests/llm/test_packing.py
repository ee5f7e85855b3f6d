"""Token pieces give back every text, and packed sequences keep every capacity."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from frisk.llm.packing import Capacity, best_fit, demand, pack_documents
from frisk.llm.tokens import default_vocabulary, encoder


def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library():
    rng, slow, fast = random.Random(1), reference_tokenizer(), encoder(default_vocabulary())
    parts = ["a", "B", " ", "  ", "\n", "\t", "\xa0", "'s", "é", "²", "_", ".", "<|endoftext|>", "\x1c", "日本", "🙂", " the"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(9)))
        assert fast.encode(text).tolist() == [*slow.encode(text, add_special_tokens=False).ids, 0]


def test_long_white_space():
    text = "a" + " " * 2_000_000 + "\n" * 150_000 + "<|endoftext|> b"
    assert encoder(default_vocabulary()).encode(text).tolist() == [
        *reference_tokenizer().encode(text, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=3), Capacity(100, attention=4000)])
def test_best_fit_keeps_every_capacity(rule, capacity):
    lengths = np.random.default_rng(3).integers(1, 60, 3000)
    at = best_fit(lengths, capacity, rule)
    loads = np.zeros((at.max() + 1, 3))
    np.add.at(loads, at, demand(lengths))
    assert (loads <= capacity.vector()).all() and (loads[:, 1] > 0).all()
    least = (demand(lengths).sum(axis=0) / capacity.vector()).max()
    assert len(loads) <= (1.01 if capacity == Capacity(100) else 1.15) * least


def test_documents_come_back_from_their_places(spark):
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["one", "two", "é", "three,"], k=rng.randrange(300))) for i in range(300)}
    texts |= {300: "long text " * 4000, 301: None, 302: ""}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, block int")
    rows = pack_documents(docs, Capacity(512)).collect()
    tokenizer, pieces, places = reference_tokenizer(), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.length == 512 or n == 0) == (n, at, True)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for spans in places.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
        assert sum(spans[-1]) <= 512
    assert len(places) <= 1.03 * sum(r.length for r in rows) / 512 + 1


def test_sequences_follow_the_written_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("frisk.llm.packing.BLOCK_PIECES", 50)
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(1 + id / 10))").alias("text"))
    docs.repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/sorted")
    rows = corpus_pipeline.packing(spark, spark.read.parquet(f"{tmp_path}/sorted"), "").collect()
    blocks = defaultdict(list)
    for r in rows:
        blocks[r.sequence_id // 100].append(r.doc_id)
    in_order = [i for _, ids in sorted(blocks.items()) for i in sorted(ids)]
    assert len(blocks) == 24 and in_order == list(range(1200))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.length) for r in pack_documents(docs).collect()) == [(0, 2), (1, 3), (1, 3)]
    assert pack_documents(docs.limit(0)).count() == 0
