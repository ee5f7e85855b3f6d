"""Toxicity by a classifier chain: linear models predict one category after the other.

Each model sees which telling character n-grams a text holds, and the probabilities of all earlier categories.  In
training those come from models that never saw the document (out-of-fold predictions), so later models learn to
trust them as much as they will deserve on new texts.

The chain is fitted on a bounded sample of labelled documents: Spark picks the n-grams that tell most about each
category, and only their presence in the sample reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.llm.grams import gram_blocks
from frisk.session import stored
from frisk.sources.tables import read_table

GRAM_BYTES = 5
SAMPLE_DOCS = 20_000
GRAMS_PER_CATEGORY = 400
FOLDS = 4
MIN_DOCS = 3


def fit_linear(x: np.ndarray, y: np.ndarray, used: np.ndarray, penalty: float = 1e-4, rounds: int = 250) -> np.ndarray:
    """Logistic regressions by accelerated gradient descent, a column of weights for each; the last is the intercept.

    ``used`` has a column per model that marks the rows it learns from with 1.  All models are fitted at once, so each
    round reads ``x`` only twice.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rows = np.maximum(used.sum(axis=0), 1)
    step = 4 / np.maximum(1, (x ** 2).sum(axis=1) @ used / rows + 4 * penalty)
    w = ahead = np.zeros((x.shape[1], used.shape[1]), np.float32)
    shrink = np.full((x.shape[1], 1), penalty, np.float32)
    shrink[-1] = 0
    for t in range(1, rounds + 1):
        slope = x.T @ ((sigmoid(x @ ahead) - y[:, None]) * used) / rows + shrink * ahead
        w, before = ahead - step * slope, w
        ahead = (w + (t - 1) / (t + 2) * (w - before)).astype(np.float32)
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])


@dataclass(frozen=True)
class Chain:
    """Sorted n-gram codes, and the weights of each category in order."""

    grams: np.ndarray
    weights: list[np.ndarray]

    def presence(self, texts: pd.Series) -> np.ndarray:
        """1 where a text holds an n-gram of the chain."""
        x = np.zeros((len(texts), len(self.grams)), np.float32)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.grams & 0xFFFF] = True
        for codes, owners in gram_blocks(texts, GRAM_BYTES):
            found = np.flatnonzero(maybe[codes & 0xFFFF])
            codes, owners = codes[found], owners[found]
            at = np.minimum(np.searchsorted(self.grams, codes), max(len(self.grams) - 1, 0))
            hit = self.grams[at] == codes if len(self.grams) else np.zeros(0, bool)
            x[owners[hit], at[hit]] = 1
        return x

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """A row per text and a column per category."""
        found = [np.zeros((0, len(self.weights)))]
        for start in range(0, len(texts), 500):
            x = self.presence(texts.iloc[start:start + 500])
            for weights in self.weights:
                x = np.hstack([x, predict(weights, x)[:, None].astype(np.float32)])
            found.append(x[:, len(self.grams):])
        return np.vstack(found)


def telling_grams(sample: DataFrame, categories: list[str]) -> np.ndarray:
    """The n-grams whose presence deviates most from independence of each category (chi-square)."""
    sums = ["n", *categories]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                pairs = [np.unique(codes * 512 + owners) for codes, owners in gram_blocks(part["text"], GRAM_BYTES)]
                pairs = np.unique(np.concatenate(pairs))
                grams, at = np.unique(pairs >> 9, return_inverse=True)
                marks = {c: np.bincount(at, part[c].to_numpy()[pairs & 511]).astype(int) for c in categories}
                yield pd.DataFrame({"gram": grams, "n": np.bincount(at), **marks})

    counts = sample.select("text", *categories).mapInPandas(count, "gram long, " + ", ".join(f"{c} long" for c in sums))
    counts = counts.groupBy("gram").agg(*[F.sum(c).alias(c) for c in sums]).where(F.col("n") >= MIN_DOCS)
    counts = stored(counts, "grams")
    total = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    chosen: set[int] = set()
    for c in categories:
        if not total[c] or total[c] == total["n"]:
            continue
        expected = F.col("n") * (total[c] / total["n"])
        chi = (F.col(c) - expected) ** 2 / (expected * (1 - F.col("n") / (total["n"] + 1)))
        top = counts.orderBy(chi.desc(), "gram").limit(GRAMS_PER_CATEGORY)
        chosen |= {r["gram"] for r in top.select("gram").collect()}
    return np.array(sorted(chosen), np.int64)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fit the chain on at most ``SAMPLE_DOCS`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in the order of the chain.  Without labelled documents,
    or where all have the same label, a category is predicted by its share (0 without any).  Of rows that repeat a
    ``doc_id``, one is used.
    """
    known = labels.where(" and ".join(f"{c} is not null" for c in ["doc_id", *categories])).select(
        "doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "labelled")
    chain = Chain(telling_grams(sample, categories), [])

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.packbits(chain.presence(batch["text"]).astype(bool), axis=1)
            yield batch.drop(columns="text").assign(bits=[b.tobytes() for b in bits])

    schema = "doc_id long, " + ", ".join(f"{c} int" for c in categories) + ", bits binary"
    rows = sample.select(F.col("doc_id").cast("long"), "text", *categories).mapInPandas(
        lambda b: ((p[["doc_id", *categories, "bits"]] for p in present(b))), schema).toPandas()
    if rows.empty:
        return Chain(chain.grams, [np.append(np.zeros(len(chain.grams) + i), -30.0) for i in range(len(categories))])
    rows = rows.sort_values("doc_id")
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1)[:, :len(chain.grams)].astype(np.float32)
    fold = np.arange(len(x)) % FOLDS
    used = np.ones((len(x), FOLDS + 1), np.float32)
    used[np.arange(len(x)), fold] = 0  # the last model learns from all folds
    for c in categories:
        weights = fit_linear(x, rows[c].to_numpy(np.float32), used)
        chain.weights.append(weights[:, -1])
        unseen = predict(weights, x)[np.arange(len(x)), fold]
        x = np.hstack([x, unseen[:, None].astype(np.float32)])
    return chain


def score_documents(docs: DataFrame, chain: Chain, categories: list[str]) -> DataFrame:
    """(doc_id, p_<category>...) per row of ``docs``; a null text counts as empty."""
    names = [f"p_{c}" for c in categories]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = chain.probabilities(batch["text"]).astype(float)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), **dict(zip(names, p.T))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, " + ", ".join(f"{n} double" for n in names))


CATEGORIES = ["low_quality", "toxic"]


def known_categories(labels: DataFrame) -> DataFrame:
    """The chain's categories from the ``labels`` table: junk first, since it explains many odd character runs."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category probabilities of every document, and whether it counts as toxic (0.5 or more)."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_chain(docs, known_categories(read_table(spark, data_dir, "labels")), CATEGORIES)
    return score_documents(docs, chain, CATEGORIES).withColumn("toxic", F.col("p_toxic") >= 0.5)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text the chain finds toxic; everything else stays as it is."""
    chain = fit_chain(docs, known_categories(labels), CATEGORIES)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series(chain.probabilities(texts)[:, -1] < 0.5)

    return docs.where(clean("text"))
