"""From raw documents to packed training sequences: the stages of the text pipeline, in order.

Each stage takes what the one before kept and is written to a table of its own, so a failed run can go on from the
last complete stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frisk.llm.columns import free_name
from frisk.llm.mixing import mixed_documents
from frisk.llm.packing import pack_documents
from frisk.llm.pii import redact_documents
from frisk.llm.simhash import MAX_BITS, SHINGLE_WORDS, keep_first_copies
from frisk.llm.toxicity import drop_toxic
from frisk.session import stored, with_written_order
from frisk.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-copy group."""
    return keep_first_copies(docs, SHINGLE_WORDS, MAX_BITS)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the source mixture."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences, in the order of the mixture."""
    place = free_name(docs, "place")
    return pack_documents(with_written_order(docs, place), order=place)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` of ``sf_dir``; returns the places in the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
