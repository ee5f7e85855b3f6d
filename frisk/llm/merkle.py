"""Document fingerprints: a hash tree of clauses, paragraphs and sections.

A leaf is a clause (text up to a punctuation mark).  The clauses' hashes make up the hash of their paragraph (a line),
paragraphs that of their section (up to a blank line), and sections the root.  White space counts: it belongs to the
clause behind it, and blank lines to the first clause of their section.  All hashes have 128 bits, so equal roots mean
equal texts.  An edit changes only the hashes on its path, so comparing two trees from the root down leads to it.

A fingerprint is written ``root:branches:leaves``, the root as 32 hex digits.  Branches and leaves only locate edits and
are written shortened.  ``branches`` has, for each section, 16 digits of its own hash and of those of its paragraphs,
joined by ``,``.  ``leaves`` has 8 digits per clause, joined by ``-`` inside a paragraph, and paragraphs by ``,``.
Sections are joined by ``;`` in both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.llm.columns import free_name
from frisk.sources.tables import read_table

SECTION, PARAGRAPH, LEAF = "\\n((?:[ \\t]*\\n)+)", "\\n", "(?<=[.,;:!?])(?=[ \\t])"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def merkle_fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    blank = F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(SECTION), F.lit(1)))  # before each section
    digest = lambda data: F.left(F.sha2(data, 256), F.lit(32))
    parent = lambda hashes: digest(F.array_join(hashes, ""))
    short = lambda hashes, digits: F.transform(hashes, lambda h: F.left(h, F.lit(digits)))

    def paragraph(written: Column, before: Column) -> Column:
        clauses = F.transform(F.split(written, LEAF), lambda leaf, i: digest(
            F.when(i == 0, F.concat(before, leaf)).otherwise(leaf)))
        return _bound(clauses, lambda h: F.struct(parent(h).alias("hash"), F.array_join(short(h, 8), "-").alias("leaves")))

    def section(written: Column, before: Column) -> Column:
        lines = F.transform(F.split(written, PARAGRAPH), lambda p, i: paragraph(p, F.when(i == 0, before).otherwise("")))
        return _bound(lines, lambda p: F.struct(
            parent(p["hash"]).alias("hash"), F.array_join(short(p["hash"], 16), ",").alias("paragraphs"),
            F.array_join(p["leaves"], ",").alias("leaves")))

    branch = lambda s: F.concat_ws(",", F.left(s["hash"], F.lit(16)), s["paragraphs"])
    return _bound(F.zip_with(F.split(text, SECTION), blank, section), lambda s: F.concat_ws(
        ":", parent(s["hash"]), F.array_join(F.transform(s, branch), ";"), F.array_join(s["leaves"], ";")))


def merkle_root(fingerprint: Column) -> Column:
    """Root of a fingerprint."""
    return F.substring_index(fingerprint, ":", 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common (Dice), 0 to 1; equal fingerprints give 1."""
    x, y = (F.split(F.substring_index(f, ":", -1), "[-,;]") for f in (a, b))
    common = F.size(F.array_intersect(x, y))
    return F.when(a == b, 1.0).otherwise(2 * common / (common + F.size(F.array_union(x, y))))


def edited_branches(a: Column, b: Column) -> Column:
    """Where two fingerprints differ: (section, paragraph), from 0, for each paragraph whose hashes are not equal.

    The trees are compared from the root down and place by place; branches with equal hashes are not entered.
    """
    parts = [F.split(F.split_part(f, F.lit(":"), F.lit(2)), ";") for f in (a, b)]
    places = lambda x, y: F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)
    differs = lambda x, y, i: ~F.get(x, i).eqNullSafe(F.get(y, i))

    def in_section(i: Column) -> Column:
        x, y = (F.split(F.coalesce(F.get(p, i), F.lit("")), ",") for p in parts)
        x, y = (F.slice(p, 2, F.greatest(F.size(p), F.lit(1))) for p in (x, y))
        return F.transform(F.filter(places(x, y), lambda j: differs(x, y, j)),
                           lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    # A section counts as different where its own hash, the first of its branch, is.
    tops = [F.transform(p, lambda s: F.substring_index(s, ",", 1)) for p in parts]
    found = F.flatten(F.transform(F.filter(places(*parts), lambda i: differs(*tops, i)), in_section))
    return F.when(merkle_root(a) == merkle_root(b), F.slice(found, 1, 0)).otherwise(found)


def with_next(docs: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` of the row that follows in descending ``order``; after the last row comes the first.

    Rows are dealt into ranges of ``order`` with about equal row counts and ordered inside each range.  The first
    row of a range also stands, as a guest, at the end of the range before it.  There are a few ranges per shuffle
    partition, so what is collected (their edges and first ids) is bounded by that setting.  Rows without ``order``
    come last; rows that repeat it follow each other in any order.
    """
    spark = docs.sparkSession
    n_ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, part, guest = (free_name(docs, n) for n in ("key", "part", "guest"))
    keyed = docs.withColumn(key, F.coalesce(F.col(order).cast("double"), F.lit(float("-inf"))))
    edges = keyed.where(F.col(order).isNotNull()).agg(
        F.percentile_approx(key, [i / n_ranges for i in range(1, n_ranges)], 100 * n_ranges)).first()[0]
    splits = [float("-inf"), *sorted(set(edges or [0.0])), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol=key, outputCol=part).transform(keyed)
    firsts = ranged.groupBy(part).agg(F.max(order).alias("first")).orderBy(F.col(part).desc()).collect()
    before = {firsts[i]["first"]: firsts[i - 1][part] for i in range(len(firsts))}
    if not before:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    hosts = spark.range(1).select(F.inline(F.arrays_zip(
        F.lit(list(range(len(before)))).alias("i"),
        F.array(*[F.lit(k).cast("long") for k in before]).alias("guest_id"), F.lit(list(before.values())).alias("host"))))
    guests = ranged.join(F.broadcast(hosts), F.col(order).eqNullSafe(F.col("guest_id"))).withColumn(part, F.col("host"))
    both = ranged.withColumn(guest, F.lit(0)).unionByName(guests.select(ranged.columns).withColumn(guest, F.lit(1)))
    window = Window.partitionBy(part).orderBy(guest, F.col(order).desc_nulls_last())
    out = both.select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return out.where(F.col(guest) == 0).drop(key, part, guest)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited copy, with the likeness to it and to the next document.

    The edited copy ends in the beginning of the next document (by descending ``doc_id``) instead of its own second
    half.  Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("*", F.char_length("text").cast("long").alias("n_chars"),
                         merkle_fingerprint(F.col("text")).alias("fingerprint"))
    pairs = with_next(texts, ["text", "fingerprint"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pairs = pairs.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half),
                                                F.left("next_text", half)))
    pairs = pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         merkle_fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, tried on an edited copy of each."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
