"""Held-out accuracy of the toxicity chain and of importance resampling; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from frisk.llm.grams import gram_blocks
from frisk.llm.resampling import resample
from frisk.llm.toxicity import drop_toxic, fit_chain, score_documents

WORDS = [a + b for a in ("ka", "lo", "mi", "te", "su", "ro") for b in ("ner", "dal", "vis", "tom", "pek", "lin")]


def made_up(rng: random.Random, toxic: bool, junk: bool) -> str:
    words = rng.choices(WORDS, k=rng.randrange(20, 120))
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "Snarfle", "vexling"]))
    return " ".join(w + "%%%" if junk else w for w in words)


def corpus(spark, n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic, junk = rng.random() < 0.2, rng.random() < 0.2
        rows.append((i, made_up(rng, toxic, junk), int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_grams_of_texts_and_their_owners(monkeypatch):
    monkeypatch.setattr("frisk.llm.grams.BLOCK_BYTES", 7)
    texts = ["Abcdef ghi", None, "", "é", "xy" * 20]
    got = {(int(c).to_bytes(4, "big"), o) for codes, owners in gram_blocks(texts, 4) for c, o in zip(codes, owners)}
    padded = [b" " + (t or "").lower().encode() + b" " for t in texts]
    assert got == {(p[k:k + 4], i) for i, p in enumerate(padded) for k in range(len(p) - 3)}


def test_chain_finds_unseen_toxic_texts(spark):
    docs = corpus(spark, 1500, 1)
    labels = docs.where("doc_id < 800").select("doc_id", (1 - docs.quality).alias("junk"), "toxic")
    chain = fit_chain(docs, labels, ["junk", "toxic"])
    scored = score_documents(docs.where("doc_id >= 800"), chain, ["junk", "toxic"]).join(docs, "doc_id").toPandas()
    assert ((scored["p_toxic"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.98
    assert ((scored["p_junk"] >= 0.5) == (scored["quality"] == 0)).mean() > 0.98


def test_toxic_rows_are_dropped_and_odd_rows_stay(spark):
    docs = corpus(spark, 400, 2)
    odd = spark.createDataFrame([(None, None, 1, 0), (900, "", 1, 0), (901, "ka " * 300_000, 1, 0), (901, "ka", 1, 0)],
                                docs.schema)
    both = docs.unionByName(odd)
    left = drop_toxic(both, docs.select("doc_id", "quality", "toxic"))
    assert left.columns == both.columns
    toxic = {r.doc_id for r in docs.where("toxic = 1").collect()}
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    assert not toxic & set(ids) and len(ids) == 404 - len(toxic)
    assert drop_toxic(both, docs.select("doc_id", "quality", "toxic").limit(0)).count() == 404
    assert drop_toxic(both.limit(0), docs.select("doc_id", "quality", "toxic")).count() == 0


def test_resampling_prefers_target_like_text(spark):
    docs = corpus(spark, 1000, 3)
    got = resample(docs, docs.where("quality = 1 and doc_id < 500"), 0.7).join(docs, "doc_id").toPandas()
    assert got["kept"].sum() == 700 and got["rank"].is_unique
    assert got.loc[got["doc_id"] >= 500].query("kept")["quality"].mean() > 0.98
    again = resample(docs, docs.where("quality = 1 and doc_id < 500"), 0.7).where("kept").toPandas()
    assert set(again["doc_id"]) == set(got.loc[got["kept"], "doc_id"])
    noise = got["noisy"] - got["log_ratio"]
    assert abs(noise.mean() - 0.5772) < 0.15 and np.isfinite(noise).all()
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert resample(odd, odd.where("false"), 1.0).where("kept").count() == 3
    assert resample(odd.limit(0), odd, 0.5).count() == 0
