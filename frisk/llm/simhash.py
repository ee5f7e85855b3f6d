"""Near copies by SimHash: fingerprints of word shingles, linked within a few bits by meeting in the middle.

Every distinct fingerprint emits its *variants*: itself with up to half of the allowed bits flipped.  Two
fingerprints within the allowed distance share at least one variant, so an equi-join on variants finds every link
without comparing pairs.  For an odd distance ``2h + 1`` the middle is not a whole number of bits: then one of the
two also has to emit variants with ``h + 1`` flipped bits.  Such a pair differs in parity, so only fingerprints with
an even number of ones emit these, and since ``h + 1`` of the ``2h + 1`` bits always lie in the same half of the
fingerprint, only flips within one half are needed.

All fingerprints within ``h`` bits of a variant are linked with each other, and those ``h + 1`` bits away are linked
with each of them.  So each fingerprint is linked with one *hub* per variant, the smallest fingerprint within ``h``
bits: rows stay proportional to the input however large a group of near copies is, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.llm.columns import free_name
from frisk.operators.components import connected_components
from frisk.session import stored
from frisk.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_BYTES = 1 << 20
SPACE = b" \t\n\r\x0b\x0c"


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text (lower-cased A-Z, split at ASCII white space) in lists of bounded size."""
    start = 0
    while start < len(text):
        end = min(len(text), start + BLOCK_BYTES)
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield text[start:end].lower().split()
        start = end


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes; 0 without words."""
    ones, total, carry = np.zeros(64, np.int64), 0, []

    def add(shingles: Iterator[tuple[bytes, ...]]) -> None:
        nonlocal ones, total
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)

    for block in word_blocks(text):
        words = carry + block
        if len(words) >= size:
            add(zip(*(words[i:] for i in range(size))))
        carry = words[-(size - 1):] if size > 1 else []
    if not total and carry:
        add(iter([tuple(carry)]))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; a null text has the fingerprint of an empty one."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or b"", size) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def flips(bits: int, positions: range = range(64)) -> list[int]:
    """All 64-bit masks (signed) with exactly ``bits`` ones at the given positions."""
    masks = [sum(1 << p for p in chosen) for chosen in combinations(positions, bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp``: enough of them to join all that are within ``max_bits``.

    Each returned pair is within ``max_bits``; every pair within ``max_bits`` is connected by returned links.
    """
    half = max_bits // 2
    near = [m for k in range(half + 1) for m in flips(k)]
    far = flips(half + 1, range(32)) + flips(half + 1, range(32, 64)) if max_bits % 2 else []
    # The few columns of ``prints`` would be read by few tasks, too few for the many variants they emit.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variant = F.col("fp").bitwiseXOR(F.col("mask")).alias("variant")
    hubs = prints.select("fp", F.explode(F.lit(near)).alias("mask")).groupBy(variant).agg(F.min("fp").alias("hub"))
    masks = F.when(F.bit_count("fp") % 2 == 0, F.lit(near + far)).otherwise(F.lit(near))
    # The number of the flip takes less room in the shuffle than the fingerprint, which follows from it.
    emitted = prints.select("fp", F.posexplode(masks).alias("flip", "mask")).select(variant, "flip")
    met = emitted.join(hubs.hint("shuffle_hash"), "variant").select(
        F.col("variant").bitwiseXOR(F.get(F.lit(near + far), F.col("flip"))).alias("a"), F.col("hub").alias("b"))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def group_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, text_hash, component_id, first) per row of ``docs``: near copies share a ``component_id``.

    It is the smallest ``doc_id`` that they can reach, and ``first`` marks the rows with this id and, where texts
    repeat it, one fingerprint.  Equal fingerprints are grouped before the search, so exact copies cost one row.  Null
    and empty texts have fingerprint 0 and form a group like any other.  A null ``doc_id`` is never a component's name
    unless all its rows have none.  Repeated rows are returned as often as they come.  Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), size).alias("fp"),
                                F.xxhash64("text").alias("text_hash")), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(link_fingerprints(classes.select("fp"), max_bits), "a", "b")
    named = classes.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    leaders = named.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "fp")).alias("leader"))
    ids = named.join(leaders, "component").select(
        "fp", F.col("leader.first_id").alias("component_id"), (F.col("fp") == F.col("leader.fp")).alias("leads"))
    return prints.join(ids, "fp").select("doc_id", "fp", "text_hash", "component_id", (
        F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: fingerprint (16 hex digits) and component of each."""
    grouped = group_near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each near-copy group, one with its smallest ``doc_id``.

    Different texts under one ``doc_id`` are different documents: each is kept or dropped with its own group.  Rows
    without ``doc_id`` stay only where their whole group has none.
    """
    text_hash = free_name(docs, "text_hash")
    first = group_near_copies(docs, size, max_bits).where("first").groupBy("doc_id", "fp").agg(
        F.min("text_hash").alias(text_hash)).drop("fp")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    key = ["doc_id", text_hash]
    kept = hashed.join(first, key, "left_semi").dropDuplicates(key)
    nameless = hashed.where("doc_id is null").join(
        first.where("doc_id is null").select(text_hash), text_hash, "left_semi").dropDuplicates([text_hash])
    return kept.unionByName(nameless).select(docs.columns)
