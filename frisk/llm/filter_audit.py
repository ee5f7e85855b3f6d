"""How quality filters interact: what each removes in every order in which they can be applied.

A text is read once, byte by byte, by a finite-state transducer.  Its state says whether the last byte belonged to a
word; a table gives, for each state and byte, what to count: a word that begins or ends, a capital, a code point or a
symbol.  The table is applied to all bytes of a text at once, as the state follows from the byte before.  The spans of
words go into a hash table, which compares the bytes themselves where hashes agree, so distinct words are exact.

Which filters a document fails does not depend on their order.  So documents are counted by source and by the set of
filters they fail, and all orders follow from these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.session import stored
from frisk.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"
# A: short, B: repetitive, C: many capitals, D: symbols, E: the text of an earlier document.
FILTERS = "ABCDE"

BEGINS, ENDS, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8, 16


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """(state after each byte, what to count by state * 256 + byte); state 1 is inside a word."""
    inside = np.ones(256, np.uint16)
    inside[list(SPACES)] = 0
    counts = np.zeros((2, 256), np.uint8)
    counts[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= POINT  # all but UTF-8 continuation bytes
    counts[:, range(ord("A"), ord("Z") + 1)] |= CAPITAL
    counts[:, list(SYMBOLS)] |= SYMBOL
    counts[0, inside == 1] |= BEGINS
    counts[1, inside == 0] |= ENDS
    return inside, counts.ravel()


INSIDE, COUNTS = _transducer()


def text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text."""
    codes = np.frombuffer(data + b" ", np.uint8)  # the space ends the last word
    state = np.zeros(len(codes), np.uint16)
    state[1:] = INSIDE[codes[:-1]]
    seen = COUNTS[state * 256 + codes]
    begins, ends = np.flatnonzero(seen & BEGINS).tolist(), np.flatnonzero(seen & ENDS).tolist()
    words = {data[a:b] for a, b in zip(begins, ends)}
    count = lambda kind: int(np.count_nonzero(seen & kind))
    return len(begins), len(words), count(CAPITAL), count(POINT) - 1, count(SYMBOL)


def measure_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, words, distinct, capitals, points, symbols) per row; ``part`` is the source, or empty."""
    names = ["words", "distinct", "capitals", "points", "symbols"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([text_counts(data) for data in batch["data"]], np.int64).reshape(-1, len(names))
            yield batch.drop(columns="data").assign(**dict(zip(names, counts.T)))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), text.cast("binary").alias("data"))
    return rows.mapInPandas(measure, "doc_id long, part string, digest binary, " + ", ".join(f"{n} long" for n in names))


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): rows of ``docs`` by source and by the set of filters that they fail.

    ``failed`` has one bit per filter, A first.  Copies of a text are counted per source before they are compared, so
    one text may make up any share of the table.  A null ``doc_id`` is neither smaller than others nor fails E.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    fails = [F.col("words") < MIN_WORDS, 100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("words"),
             100 * F.col("capitals") > MAX_CAPITAL_PERCENT * F.col("points"), F.col("symbols") > 0]
    failed = sum(f.cast("int") * (1 << i) for i, f in enumerate(fails))
    kind = ["digest", "part", "failed", "good", "toxic"]
    marked = measure_texts(docs).select("doc_id", "part", "digest", failed.alias("failed")).join(known, "doc_id", "left")
    marked = marked.fillna(False, ["good", "toxic"])
    named = F.col("doc_id").isNotNull()
    texts = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(named, F.col("n"))), F.lit(0)).alias("named"),
        F.min(F.when(named, F.struct("doc_id", "n"))).alias("first"))
    texts = stored(texts, "texts")  # both sides of the join below start here, so texts are read once
    lowest = texts.groupBy(F.col("digest").alias("of")).agg(F.min("first.doc_id").alias("lowest"))
    texts = texts.join(lowest, F.col("digest") == F.col("of"))
    repeats = F.col("named") - F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split = texts.withColumn("repeats", repeats).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed"), (F.col("n") - F.col("repeats")).alias("n")),
        F.struct((F.col("failed") + (1 << len(fails))).alias("failed"), F.col("repeats").alias("n")))))
    share = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    return split.groupBy("part", "failed").agg(share("good"), share("toxic"), F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step, with what the step keeps and removes.

    ``redundant`` rows fail the step's filter but are gone already; ``unique_fails`` fail no other filter.  ``shapley``
    is what the filter removes, summed over all orders.  An empty table gives an empty result.
    """
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [("".join(order), i + 1, bits[name], sum(bits[x] for x in order[:i]))
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    # A filter and the set of those before it decide the counts of a step: 80 pairs for 5 filters.
    weigh = lambda before: factorial(before.bit_count()) * factorial(len(FILTERS) - 1 - before.bit_count())
    pairs = sorted({(own, before, weigh(before)) for _, _, own, before in steps})
    literal = F.array(*[F.struct(F.lit(a).alias("own"), F.lit(b).alias("before"), F.lit(w).alias("orders")) for a, b, w in pairs])
    met = failed_sets(docs, labels).select("*", F.inline(literal))
    own, before = (F.col("failed").bitwiseAND(F.col(c)) != 0 for c in ("own", "before"))
    total = lambda rows, name, of="n": F.sum(F.when(rows, F.col(of)).otherwise(0)).alias(name)
    counts = met.groupBy("part", "own", "before", "orders").agg(
        total(~own & ~before, "kept"), total(own & ~before, "removed"), total(own & before, "redundant"),
        total(F.col("failed") == F.col("own"), "unique_fails"),
        total(own & ~before, "good_lost", "good"), total(own & ~before, "toxic_lost", "toxic"))
    shapley = counts.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    table = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return counts.join(shapley, ["part", "own"]).join(F.broadcast(table), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each source, in all 120 orders."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
