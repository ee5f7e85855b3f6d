"""Choosing training text by importance resampling.

Two generative models of hashed character n-grams are estimated: one of target text (documents labelled as good) and
one of all raw text.  The log ratio of a document's probabilities says how much more likely it is under the target.
Adding Gumbel noise and keeping the largest sums draws documents without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.llm.grams import gram_blocks
from frisk.operators.ranking import global_row_number
from frisk.session import stored
from frisk.sources.tables import read_table

GRAM_BYTES = 4
BUCKETS = 1 << 16
SEED = 7


def buckets(codes: np.ndarray) -> np.ndarray:
    """Hash n-gram codes to 0 .. BUCKETS - 1."""
    return ((codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability per bucket, with one added to every count.

    Raw counts cover all ``docs``; target counts all those whose ``doc_id`` is in ``target``.  Each task sends one row
    per bucket, so the driver gets a table of fixed size.

    The chosen ids are written as one bit each, 64 to a row.  That table's size is known when the join is planned: Spark
    broadcasts it while it is small, and only beyond that are the texts shuffled.
    """
    block, bit = F.shiftright(F.col("doc_id").cast("long"), 6), F.col("doc_id").cast("long").bitwiseAND(63).cast("int")
    chosen = stored(target.where("doc_id is not null").groupBy(block.alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")), "target")
    in_block = F.call_function("shiftright", F.coalesce("bits", F.lit(0)), bit).bitwiseAND(1)
    marked = docs.select("doc_id", "text").withColumn("block", block).join(chosen, "block", "left").select(
        "text", F.coalesce(in_block, F.lit(0)).alias("good"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            mark = batch["good"].to_numpy(bool)
            for codes, owners in gram_blocks(batch["text"], GRAM_BYTES):
                at = buckets(codes)
                raw += np.bincount(at, minlength=BUCKETS)
                good += np.bincount(at[mark[owners]], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "good": good})[raw > 0]

    sums = marked.mapInPandas(count, "bucket int, raw long, good long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[sums["bucket"]] += sums["raw"]
    good[sums["bucket"]] += sums["good"]
    return np.log(good / good.sum()) - np.log(raw / raw.sum())


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """(doc_id, log_ratio, noisy, rank, kept) per row of ``docs``: the ``share`` with the largest noisy ratio is kept.

    The noise depends on ``doc_id`` and ``seed`` only, so a run can be repeated; ties go by ``doc_id``.  A null text
    counts as empty.  Without target documents all texts look alike and the noise decides.
    """
    ratios = log_ratios(docs, target)

    @F.pandas_udf("double")
    def log_ratio(texts: pd.Series) -> pd.Series:
        sums = np.zeros(len(texts))
        for codes, owners in gram_blocks(texts, GRAM_BYTES):
            sums += np.bincount(owners, ratios[buckets(codes)], minlength=len(texts))
        return pd.Series(sums)

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2 ** 52)) + 0.5) / 2 ** 52
    scored = stored(docs.select("doc_id", log_ratio("text").alias("log_ratio")).withColumn(
        "noisy", F.col("log_ratio") - F.log(-F.log(uniform))), "scored")
    ranked = global_row_number(scored, [F.col("noisy").desc(), F.col("doc_id")])
    return ranked.withColumn("kept", F.col("rank") <= round(share * scored.count()))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their ratio of good to raw text; as large a share is kept as is labelled good."""
    labels = read_table(spark, data_dir, "labels")
    good = labels.where("quality = 1")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(read_table(spark, data_dir, "documents"), good, 1.0 if share is None else share)
