"""Spelling variants of words, found through a bit-sliced position index.

The index holds, for each letter at each position, the set of words that have it there, as one long integer with a bit
per word.  A search reads the wanted word letter by letter and updates four such sets at once: words that agree so far,
and words that differ by one replaced, one missing or one additional letter; for the last two the positions are shifted
by one.  Each step treats all words of the index together.

A vocabulary is too large for one index, but two words with a single difference agree in their first or in their last
half.  So words are dealt by both halves into groups of bounded size, and each group gets an index of its own.  A half
that very many words share is cut into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.session import stored
from frisk.sources.tables import read_table

MIN_LENGTH = 5
MIN_COUNT = 3
TYPO_EVERY = 97
GROUP_WORDS = 8000
BLOCK_WORDS = 16_000
HELD_WORDS = 200_000
RUN = re.compile("[A-Za-zÀ-ÿ]+")
PART_CHARS = 1 << 20


def letter_runs(data: bytes) -> Iterator[list[str]]:
    """Runs of letters in a text, with A-Z in lower case, in lists of bounded size."""
    text, start = data.lower().decode("utf-8", "replace"), 0
    while start < len(text):
        end = start + PART_CHARS
        if last := RUN.match(text, end - 1):
            end = last.end()  # not inside a run
        yield RUN.findall(text, start, end)
        start = end


def with_typo(word: str, seed: int) -> str:
    """``word``, or for one ``seed`` in ``TYPO_EVERY`` without one of its letters."""
    code = zlib.crc32(word.encode(), seed)
    at = code % len(word)
    return word if code % TYPO_EVERY else word[:at] + word[at + 1:]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) for words of at least ``MIN_LENGTH`` letters that occur ``MIN_COUNT`` times or more.

    Words are runs of Latin letters, with A-Z in lower case.  To measure how well variants are found, one in
    ``TYPO_EVERY`` pairs of document and word loses a letter, chosen by a CRC of ``<doc_id>:<word>``.  Null texts have
    no words; a null ``doc_id`` counts as an empty one.  Repeated rows count each time.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for name, data in zip(batch["name"], batch["data"]):
                seed = zlib.crc32(f"{name}:".encode())
                for runs in letter_runs(data or b""):
                    for word, n in Counter(runs).items():
                        total[with_typo(word, seed)] += n
                if len(total) > HELD_WORDS:
                    yield pd.DataFrame(list(total.items()), columns=["word", "n"])
                    total.clear()
        yield pd.DataFrame(list(total.items()), columns=["word", "n"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"),
                       F.col("text").cast("binary").alias("data"))
    words = rows.mapInPandas(count, "word string, n long").where(F.char_length("word") >= MIN_LENGTH)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class SlicedIndex:
    """Sets of words by letter and position, each an integer with one bit per word."""

    def __init__(self, words: list[str]) -> None:
        places, lengths = defaultdict(list), defaultdict(list)
        for row, word in enumerate(words):
            lengths[len(word)].append(row)
            for place in enumerate(word):
                places[place].append(row)
        self.all = (1 << len(words)) - 1
        self.at = {place: self._bits(rows, len(words)) for place, rows in places.items()}
        self.of_length = {length: self._bits(rows, len(words)) for length, rows in lengths.items()}

    @staticmethod
    def _bits(rows: list[int], size: int) -> int:
        if len(rows) == 1:
            return 1 << rows[0]
        marks = np.zeros(size, bool)
        marks[rows] = True
        return int.from_bytes(np.packbits(marks, bitorder="little").tobytes(), "little")

    def near(self, word: str) -> Iterator[int]:
        """Rows of the words that differ from ``word`` by exactly one letter replaced, missing or added."""
        at, same, replaced, shorter, longer = self.at.get, self.all, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | same & ~here
            shorter = shorter & at((i - 1, letter), 0) | same
            longer = (longer | same) & at((i + 1, letter), 0)
            same &= here
        size = len(word)
        found = (replaced & self.of_length.get(size, 0) | shorter & self.of_length.get(size - 1, 0)
                 | (longer | same) & self.of_length.get(size + 1, 0))
        while found:
            lowest = found & -found
            yield lowest.bit_length() - 1
            found ^= lowest


def _search(probes: pd.DataFrame, members: pd.DataFrame, short: int, first: bool) -> Iterator[tuple[str, int, str, int]]:
    """(word, near words, the most frequent of them, its n) for pairs whose shorter word has ``short`` letters.

    Pairs count where they agree in the first half; those that do not, where they agree in the last.
    """
    words, counts, half = members["word"].tolist(), members["n"].tolist(), short // 2
    index = SlicedIndex(words)
    for word in probes["word"]:
        met = [row for row in index.near(word) if min(len(word), len(words[row])) == short
               and (word[:half] == words[row][:half]) == first and (first or word[-half:] == words[row][-half:])]
        if met:
            best = min(met, key=lambda row: (-counts[row], words[row]))
            yield word, len(met), words[best], counts[best]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) for the words of ``vocabulary`` (word, n) that have a near word.

    ``best`` is the near word with the largest ``n``; of equals, the first in code-point order.
    """
    length = F.char_length("word")
    halves = vocabulary.select("word", "n", F.explode(F.array(length - 1, length)).alias("short")).where(
        F.col("short") >= MIN_LENGTH).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
    size = F.floor(F.col("short") / 2).cast("int")
    half = F.when(F.col("first"), F.left("word", size)).otherwise(F.right("word", size))
    lengths = halves.groupBy("short").agg(F.ceil(F.count("*") / (2 * GROUP_WORDS)).alias("groups"))
    keyed = halves.withColumn("half", F.xxhash64(half)).join(lengths, "short").withColumn(
        "part", F.pmod("half", "groups")).drop("half", "groups")
    group = ["short", "first", "part"]
    blocks = keyed.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks"))
    own = keyed.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        short, first, _, low, high = key
        a, b = rows[rows["own"] == low], rows[rows["own"] == high]
        found = list(_search(a, b, short, first))
        if low != high:
            found += _search(b, a, short, first)
        return pd.DataFrame(found, columns=["word", "n_near", "best", "best_n"])

    found = met.select(*group, "low", "high", "own", "word", "n").groupBy(*group, "low", "high").applyInPandas(
        search, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best", "best_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", "b.best", "b.best_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form, form_n): the last word reached by going from form to form.

    A form occurs at least twice as often as its word, so a chain has at most as many words as the largest count has
    bits, and each join doubles the part of it that is done.
    """
    top = forms.agg(F.max("form_n")).first()[0] or 0
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(top.bit_length().bit_length()):
        ahead = roots.select(F.col("word").alias("via"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("ahead", "root").alias("root")), "roots")
    return roots


def group_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of ``docs``.

    ``form`` is the most frequent near word if it occurs at least twice as often, else null; ``root`` ends the chain of
    forms.  See :func:`count_words` for what counts as a word; an empty table gives an empty result.
    """
    vocabulary = stored(count_words(docs), "words")
    met = vocabulary.join(near_words(vocabulary), "word", "left")
    usual = F.col("best_n") >= 2 * F.col("n")
    met = stored(met.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")), "forms")
    roots = follow_forms(met.where("form is not null"))
    return met.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which get a typing error first."""
    return group_variants(read_table(spark, data_dir, "documents").select("doc_id", "text"))
