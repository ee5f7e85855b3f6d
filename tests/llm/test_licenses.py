"""License places against a plain scan of the words."""

from __future__ import annotations

import random
import re

from frisk.llm.licenses import NAMES, license_places

WORDS = ["MIT", "License", "license", "apache", "general", "public", "the", "under", "x9", "é", "-", ".", "\n"]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in NAMES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))


def test_exact_names_equal_a_plain_scan(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(WORDS, k=rng.randrange(40))) for i in range(400)}
    texts |= {400: None, 401: "", 402: "mit license " * 30_000, 403: "...", 404: "word"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, gram string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
           for r in license_places(docs).collect()}
    assert got == {i: plain(t) for i, t in texts.items()}


def test_repeated_words_are_no_notice(spark):
    texts = ["4.0 " * 9, "2.0 " * 9, "public license " * 9, "gnu general version license public " * 5,
             "4.0 " * 9 + "under the license, cc by, licensed under cc by sa 4.0", "by " * 70_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.labels, r.score) for r in license_places(docs).collect()}
    assert got == {i: ("cc-by-sa", 1.0) if i == 4 else ("", 0.0) for i in range(len(texts))}


def test_notices_with_small_changes(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [grant, grant.replace("any person", "any other person"), grant[:30], "Licensed under CC BY-NC 4.0.",
             "a license to any person", "the GNU General Public License, version 3", "x"]
    docs = spark.createDataFrame([(i % 6, t) for i, t in enumerate(texts)] + [(5, texts[5])], "doc_id int, text string")
    got = sorted((r.doc_id, r.labels, r.score) for r in license_places(docs).collect())
    assert [g[:2] for g in got] == [(0, ""), (0, "mit"), (1, "mit"), (2, ""), (3, "cc-by-nc"), (4, ""), (5, "gpl"), (5, "gpl")]
    assert got[1][2] == got[4][2] == 1 and 0.8 <= got[2][2] < 1 and got[0][2] == 0
    assert license_places(docs.limit(0)).count() == 0
