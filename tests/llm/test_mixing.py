"""Source mixtures: little deviation from the weights at any point, and every row exactly once."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from frisk.llm.mixing import BLOCK_DOCS, mix_sources, mixed_documents, schedule


@pytest.mark.parametrize("shares", [[1], [5, 3, 2], [1] * 9 + [91], [50] + [1] * 50, [7, 11, 13, 500]])
def test_every_prefix_is_within_one_block(spark, shares):
    total, seen = sum(shares), Counter()
    docs = spark.range(2 * total * BLOCK_DOCS).withColumnRenamed("id", "doc_id").withColumn("source", F.get(
        F.lit([str(i) for i, s in enumerate(shares) for _ in range(s)]), (F.col("doc_id") % total).cast("int")))
    rows = mix_sources(docs, F.get(F.lit(shares), F.col("source").cast("int"))).select("source", "block", "slot")
    slots = rows.distinct().orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(2 * total))
    for t, (source, block, _) in enumerate(slots, 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[str(i)] - t * s / total) < 1 for i, s in enumerate(shares))


@pytest.mark.parametrize("sources", [2, 13, 300, 2000])
def test_schedule_keeps_every_source_within_one_block(sources):
    rng = np.random.default_rng(sources)
    for spread in (0.1, 3):
        weights = np.exp(rng.normal(size=sources) * spread)
        shares = weights / weights.sum()
        blocks = np.ceil(shares * 30_000 + 2).astype(int)
        slots = schedule(weights.tolist(), blocks.tolist())
        assert sorted(s for lane in slots for s in lane) == list(range(blocks.sum()))
        for share, lane in zip(shares, slots):  # a source is furthest off right before and right after its own slots
            lane, k = np.array(lane), np.arange(len(lane))
            lane, k = lane[lane < 30_000], k[lane < 30_000]
            assert (np.abs(k - share * lane) < 1 + 1e-9).all() and (np.abs(k + 1 - share * (lane + 1)) < 1 + 1e-9).all()


def test_small_sources_share_blocks(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") >= 1000, (F.col("id") / 2).cast(
        "int").cast("string")).alias("source"), F.lit(7).alias("slot"))
    rows = mix_sources(docs).orderBy("position").collect()
    assert rows[0].asDict().keys() == {"doc_id", "source", "slot", "block", "_slot", "position"}
    assert len({r.position for r in rows}) == 5000 and {r.slot for r in rows} == {7}
    assert len({r["_slot"] for r in rows}) == 63 + 250
    assert all(r.position // BLOCK_DOCS == r["_slot"] for r in rows)


def test_mixture_follows_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(
        F.col("id") % 3 == 1, "small").alias("source"), F.lit("x").alias("lane"))
    rows = mix_sources(docs, F.when(F.col("source") == "big", 3).otherwise(1)).orderBy("position").collect()
    assert len({r.doc_id for r in rows}) == len({r.position for r in rows}) == 6000
    blocks = list(dict.fromkeys((r.source, r.block) for r in rows))
    seen = Counter()
    for t, (source, _) in enumerate(blocks[:200], 1):
        seen[source] += 1
        assert all(abs(seen[s] - t * w) < 1 for s, w in {"big": 0.6, "small": 0.2, None: 0.2}.items())
    assert max(Counter((r.source, r.block) for r in rows).values()) == BLOCK_DOCS


def test_many_sources_and_rows_without_source_are_mixed_in(spark):
    docs = spark.range(700 * 48).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") >= 100 * 48, (F.col("id") % 600).cast("string")).alias("source"))
    sources = [r.source for r in mixed_documents(docs).collect()]
    weights = {s: n ** 0.5 for s, n in Counter(sources).items()}
    total, seen = sum(weights.values()), Counter(sources[:len(sources) // 4])
    assert len(weights) == 601
    assert all(abs(seen[s] - len(sources) / 4 * w / total) < 2 * BLOCK_DOCS for s, w in weights.items())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "t", "x"), (1, "a", "t", "x"), (None, None, None, "y"), (2, "b", "", None)],
                                 "doc_id long, source string, text string, _place_of string")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixed_documents(docs.limit(0)).count() == 0
