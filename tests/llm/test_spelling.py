"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from frisk.llm import spelling
from frisk.llm.spelling import SlicedIndex, group_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if differ_by_one(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    out = set()
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, len(near[w]), words.get(forms.get(w))))
    return out


def test_index_finds_every_word_one_letter_away():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abÀ", k=rng.randrange(1, 8))) for _ in range(900)})
    index = SlicedIndex(words)
    for word in rng.sample(words, 200) + ["", "zz"]:
        assert [words[i] for i in index.near(word)] == [w for w in words if differ_by_one(word, w)]


@pytest.mark.parametrize("group, block", [(8000, 16_000), (20, 15)])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, group, block):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(5)
    stems = ["common" + "".join(rng.choices("abcé", k=rng.randrange(1, 5))) for _ in range(60)] + ["Été×ab", "ÀÉÎÕÜ", "short"]
    weights = [2 ** rng.randrange(9) for _ in stems]
    docs = [(i, " ".join(rng.choices(stems, weights, k=rng.randrange(60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (None, "common common common"), (3, docs[3][1]), (402, "x" * 30_000 + " 12 " + "x" * 30_000)]
    docs += [(403, "x" * 30_000), (404, ("y" * 300 + "-") * 9000)]
    got = group_variants(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = [tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(docs)
    assert any(root != form and form for _, form, root, *_ in rows)


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "doc_id long, text string, word string")).count() == 0
