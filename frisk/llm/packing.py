"""Packing documents into training sequences by vector best-fit.

A sequence has several capacities at once: tokens, documents, and attention cost (the sum of squared lengths, for
models that attend within documents).  Pieces are placed from the longest to the shortest.  Each goes into the open
sequence that holds it under every capacity and whose residual capacities fit best: those with the smallest norm, or
the largest dot product with the piece, both weighted by how scarce each resource is.  A new sequence is opened only
when none can hold the piece.

Pieces are packed in blocks of bounded size, so the work spreads over any number of tasks.  Blocks follow the order of
the documents if one is given, so a mixture made before stays one, and else the order in which they are read.  A block
wastes at most a few half-filled sequences among thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.llm.tokens import default_vocabulary, encoder
from frisk.operators.ranking import global_row_number
from frisk.session import stored
from frisk.sources.tables import read_table

BLOCK_PIECES = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; ``documents`` and ``attention`` of None never bind."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def demand(lengths: np.ndarray) -> np.ndarray:
    """Tokens, documents and attention cost of pieces of these lengths."""
    lengths = np.asarray(lengths, float)
    return np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=-1)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm") -> np.ndarray:
    """Sequence number (from 0) of each piece; a piece alone must fit, and ``rule`` is ``norm`` or ``dot``."""
    limits = capacity.vector()
    needs = demand(lengths) / limits
    if len(needs) and needs.max() > 1:
        raise ValueError("a piece is larger than a whole sequence")
    weights = needs.mean(axis=0) if len(needs) else np.ones(3)
    room, used, chosen = np.ones((len(needs), 3)), 0, np.zeros(len(needs), np.int64)
    smallest = needs.min(axis=0) if len(needs) else None
    open_ids = np.zeros(0, np.int64)
    for i in np.argsort(-needs[:, 0], kind="stable"):
        need = needs[i]
        left = room[open_ids]
        fits = np.flatnonzero((left >= need - 1e-12).all(axis=1))
        if len(fits):
            after = left[fits]
            score = -(weights * (after - need) ** 2).sum(axis=1) if rule == "norm" else -(after * need * weights).sum(axis=1)
            at = open_ids[fits[np.argmax(score)]]
        else:
            at, used = used, used + 1
            open_ids = np.append(open_ids, at)
        chosen[i] = at
        room[at] -= need
        if (room[at] < smallest - 1e-12).any():
            open_ids = open_ids[open_ids != at]
    return chosen


def token_pieces(docs: DataFrame, capacity: int, vocabulary: str, order: str | None = None) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of every document, and its whole number ``order`` if named.

    A document's ids end with the end-of-text id.  Documents longer than ``capacity`` are cut into pieces of exactly
    that length, except for the first, which takes the rest.  A null text counts as empty.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", place long" if order else "")
    place = F.col(order) if order else F.lit(0)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for doc_id, text, at in zip(batch["doc_id"], batch["text"], batch["place"]):
                ids = encode(text or "")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), at)[:len(names)])
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text", place.cast("long").alias("place")).mapInPandas(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: Capacity, rule: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequence ids rise from block to block, with gaps.

    Blocks follow the column ``place``, which is dropped, or without it the order in which ``pieces`` are read.  Within
    a sequence, offsets leave no gap.  Any number of equal pieces spreads over all blocks.
    """
    total = pieces.count()
    blocks = max(1, total // BLOCK_PIECES)
    if "place" in pieces.columns:
        ranked = global_row_number(pieces, [F.col("place"), F.col("piece")], "block").drop("place")
        dealt = ranked.withColumn("block", F.floor((F.col("block") - 1) * blocks / max(1, total)))
        pieces = pieces.drop("place")
    else:
        dealt = pieces.coalesce(blocks).withColumn(
            "block", F.floor(F.monotonically_increasing_id() / (2 * BLOCK_PIECES)))
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="block").sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        group["sequence_id"] = key[0] * 2 * BLOCK_PIECES + best_fit(group["length"].to_numpy(), capacity, rule)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group

    return dealt.groupBy("block").applyInPandas(pack, schema)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every document in sequences of at most 2048 tokens, as few as best-fit can make."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary=vocabulary)


def pack_documents(docs: DataFrame, capacity: Capacity = Capacity(), vocabulary: str | None = None,
                   order: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces, by the whole numbers in column ``order`` if it is named.

    ``vocabulary`` defaults to the one in ``TOKENIZER_DIR``.
    """
    pieces = stored(token_pieces(docs, capacity.tokens, vocabulary or default_vocabulary(), order), "pieces")
    return pack_pieces(pieces, capacity)
