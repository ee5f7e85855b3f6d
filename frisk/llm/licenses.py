"""License notices in texts, found by diagonal voting.

Texts and notice templates are cut into word pairs.  A join on the pairs' hashes gives matches (position in the text,
position in the template), and matches of one notice share the *diagonal*, the difference of the two.  A diagonal
that collects all pairs of a template is an exact occurrence.  An inserted or missing word moves the rest of a notice
to a neighbouring diagonal, so close diagonals are merged.  The span that they make up is then verified: it must hold
most of the template's pairs, each of them at its own place, however often some of them repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a license by themselves: every exact occurrence is a place.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Opening words of common notices and grants.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "gnu general public license version": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under a creative commons attribution": "cc-by",
}
MIN_SHARE = 0.85
MAX_SHIFT = 2


def templates(spark: SparkSession) -> DataFrame:
    """Word pairs of all templates: (gram, word, next, template, at, pairs, label, exact)."""
    phrases = [*NAMES, *NOTICES]
    rows = spark.range(1).select(F.posexplode(F.arrays_zip(
        F.lit(phrases).alias("phrase"), F.lit([*NAMES.values(), *NOTICES.values()]).alias("label"))).alias("template", "t"))
    words = rows.select("template", "t.label", (F.col("template") < len(NAMES)).alias("exact"),
                        F.split("t.phrase", " ").alias("words")).withColumn("pairs", F.size("words") - 1)
    return words.select("*", F.posexplode(_pairs(F.col("words"))).alias("at", "p")).where("p.next is not null").select(
        F.xxhash64("p.word", "p.next").alias("gram"), F.col("p.word").alias("t_word"), F.col("p.next").alias("t_next"),
        "template", "at", "pairs", "label", "exact")


def _pairs(words: Column) -> Column:
    """Each word with the one behind it; the last has none."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def license_places(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its license places and labels; see :func:`license_scan` for the columns.

    Words are runs of letters, digits and non-ASCII characters, lower-cased.  Null texts count as empty.  Repeated
    rows are scanned one by one.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    grams = rows.select("doc_id", "row", F.size("words").cast("long").alias("n_words"),
                        F.posexplode_outer(_pairs(F.col("words"))).alias("pos", "p"))
    grams = grams.select("doc_id", "row", "n_words", "pos", F.col("p.word").alias("word"), F.col("p.next").alias("next"),
                         F.xxhash64("p.word", "p.next").alias("gram"))
    # The last word of a text has no pair and always stays, so every row keeps its place in the result.
    hits = grams.join(F.broadcast(templates(docs.sparkSession)), "gram", "left").where(
        "next is null or (word = t_word and next = t_next)")
    diagonals = hits.groupBy("doc_id", "row", "n_words", "template", "label", "exact", "pairs",
                             (F.col("pos") - F.col("at")).alias("start")).agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("met"))
    diagonals = diagonals.withColumn("place", F.when(F.expr("exact and bit_count(met) = pairs"), F.col("start")))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(0, MAX_SHIFT)
    spans = diagonals.withColumn("share", F.bit_count(F.bit_or("met").over(near)) / F.col("pairs"))
    found = F.when(F.col("exact"), F.col("place").isNotNull()).otherwise(F.col("share") >= MIN_SHARE)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count("place").alias("n_base"), F.min("place").cast("long").alias("first_word"),
        F.max("place").cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("place").isNotNull(), F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the exact license names; ``labels``
    with those of notices that match by at least 85 %; ``score``, the best share matched (0 without any).
    """
    return license_places(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
