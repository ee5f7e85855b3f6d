"""Encoding texts with a word-level BPE vocabulary, reusing what other documents already had encoded.

Texts are cut where a rolling hash of the last bytes takes a certain value.  Cuts depend on nothing but the text around
them, so a passage that many documents share is cut into the same chunks in each, and a chunk is encoded once.  A cut
may tear a word, and the ids on both sides are then wrong.  The repair encodes the torn word anew, from the white space
before the cut to that behind it; there both encodings agree, as no token of such a vocabulary reaches over white space.

What was encoded is remembered by each task, up to a fixed size, so texts stay where they are and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.sources.tables import read_table

WINDOW = 16
CHUNK_BITS = 8  # a cut every 2 ** 8 bytes on average
PART_BYTES = 1 << 20
HELD_BYTES = 64 << 20
FACTOR = 0x9E3779B1
MIXED = (np.arange(1, 257, dtype=np.uint64) * 0xBF58476D1CE4E5B9 >> 20).astype(np.uint32)


def rolling_cuts(data: bytes) -> Iterator[int]:
    """Places behind each window of ``WINDOW`` bytes whose hash begins with ``CHUNK_BITS`` zeros."""
    for start in range(0, len(data), PART_BYTES):
        begin = max(0, start - WINDOW + 1)
        sums, size, factor = MIXED[np.frombuffer(data[begin:start + PART_BYTES], np.uint8)], 1, FACTOR
        while size < WINDOW:  # the hash of a window follows from those of its halves
            sums[size:] = sums[size:] + sums[:-size] * np.uint32(factor)
            size, factor = 2 * size, factor * factor & 0xFFFFFFFF
        for at in np.flatnonzero(sums >> (32 - CHUNK_BITS) == 0).tolist():
            if begin + at >= start:
                yield begin + at + 1


def chunks(data: bytes) -> Iterator[bytes]:
    """A text in pieces that end at white space: what whole words lie between two cuts, and each word at a cut."""
    start = 0
    for cut in rolling_cuts(data):
        if cut <= start:
            continue
        before, behind = data.rfind(b" ", start, cut), data.find(b" ", cut)
        if behind < 0:
            break
        if before > start:
            yield data[start:before]
        yield data[max(before, start):behind]
        start = behind
    yield data[start:]


class Held(dict):
    """Encoded pieces by their bytes; forgets all of them when they fill ``HELD_BYTES``."""

    size = 0

    def keep(self, piece: bytes, ids: bytes) -> bytes:
        self.size += len(piece) + len(ids) + 150
        if self.size > HELD_BYTES:
            self.clear()
            self.size = 0
        self[piece] = ids
        return ids


class ReusingEncoder:
    """Encodes and decodes with one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
        from tokenizers import Tokenizer

        self.bpe = Tokenizer.from_file(path)
        self.bpe.no_truncation()
        self.bpe.no_padding()
        self.tokens = [self.bpe.id_to_token(i) or "" for i in range(self.bpe.get_vocab_size())]
        self.chunks, self.words = Held(), Held()

    def encode(self, data: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian 32-bit integers."""
        known = self.chunks.get
        return b"".join([known(c) or self.chunks.keep(c, self._encode_words(c)) for c in chunks(data)])

    def _encode_words(self, chunk: bytes) -> bytes:
        known, out = self.words.get, []
        for word in chunk.split():
            ids = known(word)
            if ids is None:
                found = self.bpe.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
                ids = self.words.keep(word, np.array(found, "<u4").tobytes())
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids: the tokens with a space between, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def reusing_encoder(path: str) -> ReusingEncoder:
    """One encoder per Python worker and file."""
    return ReusingEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) per row of ``docs``: ids as little-endian 32-bit integers, and the text they decode to.

    A null text counts as empty.  Repeated rows are returned as often as they come; other columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = reusing_encoder(path)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                ids = [bpe.encode(data or b"") for data in part["data"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "ids": ids,
                                    "decoded": [bpe.decode(i) for i in ids]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    return rows.mapInPandas(encode, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
