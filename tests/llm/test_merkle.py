"""Merkle fingerprints: equality, located edits, and the next row in a global order."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from frisk.llm.merkle import edited_branches, fingerprint_documents, likeness, merkle_fingerprint, merkle_root, with_next


def test_edits_are_located(spark):
    text = "Title.\nFirst line, with clauses.\n\nSecond part.\nLast line."
    rows = [(text, text), (text, text.replace("clauses", "words")), (text, text + "\nMore."), ("", None), ("a", "b")]
    df = spark.createDataFrame(rows, "x string, y string").select(
        merkle_fingerprint(F.col("x")).alias("x"), merkle_fingerprint(F.col("y")).alias("y"))
    got = df.select(edited_branches(df.x, df.y).alias("at"), likeness(df.x, df.y).alias("near"),
                    (merkle_root(df.x) == merkle_root(df.y)).alias("same")).collect()
    assert [[tuple(p) for p in r["at"]] for r in got] == [[], [(0, 1)], [(1, 2)], [], [(0, 0)]]
    assert [r["same"] for r in got] == [True, False, False, True, False]
    assert [round(r["near"], 3) for r in got] == [1.0, 0.8, round(10 / 11, 3), 1.0, 0.0]


def plain_tree(text):
    """Hashes of the root, of the sections and of their paragraphs, by a loop over the text."""
    digest = lambda data: hashlib.sha256(data.encode()).hexdigest()[:32]
    parts = re.split(r"\n((?:[ \t]*\n)+)", text)
    sections, tops = [], []
    for written, blank in zip(parts[::2], ["", *parts[1::2]]):
        lines = []
        for i, line in enumerate(written.split("\n")):
            clauses = re.split(r"(?<=[.,;:!?])(?=[ \t])", line)
            clauses[0] = (blank if i == 0 else "") + clauses[0]
            lines.append(digest("".join(map(digest, clauses))))
        tops.append(digest("".join(lines)))
        sections.append(lines)
    return digest("".join(tops)), [[top, *lines] for top, lines in zip(tops, sections)]


def test_trees_equal_a_plain_tree(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "Bc", ". ", ", ", "\n", "\n\n", "\n \t\n", " ", "é"], k=rng.randrange(40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", merkle_fingerprint(F.col("text")).alias("f"))
    for i, written in df.collect():
        root, sections = plain_tree(texts[i])
        assert written.split(":")[:2] == [root, ";".join(",".join(h[:16] for h in s) for s in sections)]


def test_an_edit_changes_only_its_path(spark):
    text = "One, two.\nThree.\n\nFour; five.\nSix.\n\nSeven."
    df = spark.createDataFrame([(text,), (text.replace("five", "5"),)], "text string").select(merkle_fingerprint(F.col("text")))
    a, b = ([s.split(",") for s in r[0].split(":")[1].split(";")] for r in df.collect())
    assert [[x == y for x, y in zip(s, t)] for s, t in zip(a, b)] == [[True] * 3, [False, False, True], [True] * 2]


def test_white_space_counts(spark):
    rows = [("One. Two", "One.  Two"), ("One. Two", "One.\tTwo"), ("a\n\nb", "a\n\n\n\nb"), ("a\n \nb", "a\n\n b")]
    df = spark.createDataFrame(rows, "x string, y string").select(
        merkle_fingerprint(F.col("x")).alias("x"), merkle_fingerprint(F.col("y")).alias("y"))
    got = df.select((merkle_root(df.x) == merkle_root(df.y)).alias("same"), edited_branches(df.x, df.y).alias("at")).collect()
    assert [(r["same"], [tuple(p) for p in r["at"]]) for r in got] == [(False, [(0, 0)])] * 2 + [(False, [(1, 0)])] * 2


def test_single_clauses_do_not_collide(spark):
    texts = spark.range(300_000).select(merkle_fingerprint(F.concat(F.lit("clause "), "id")).alias("f"))
    roots, leaves = texts.select(F.countDistinct(merkle_root(F.col("f"))), F.countDistinct(
        F.substring_index("f", ":", -1))).first()
    assert leaves < roots == 300_000


def test_next_row_and_edited_copy(spark):
    texts = {i * 7: f"Text {i}, é.\n" * (i % 5) + "end " * (i % 3) for i in range(300)}
    texts[14] = None
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("part", F.lit("x"))
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(got) == 300
    for i, r in got.items():
        own, other = texts[i] or "", texts[after[i]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_next == 1) == (own == other) and 0 <= r.near_edited <= 1
        assert (r.fingerprint == r.edited_fingerprint) == (own == edited)


def test_odd_rows(spark):
    schema = "doc_id long, text string, guest string"
    one = spark.createDataFrame([(4, "a. b", "x")], schema)
    assert fingerprint_documents(one).first().near_next == 1
    assert fingerprint_documents(one.limit(0)).count() == 0
    odd = spark.createDataFrame([(4, "a", "x"), (4, "a", "x"), (None, "b", None), (9, "c" * 200_000, "x")], schema)
    assert sorted((r.doc_id or 0, r.next_doc_id or 0) for r in with_next(odd, ["doc_id"]).collect()) == [
        (0, 9), (4, 0), (4, 4), (9, 4)]
