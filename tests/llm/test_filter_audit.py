"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from frisk.llm.filter_audit import FILTERS, audit_filters, text_counts


def failed(docs):
    """Filters that each row fails, by plain rules."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and doc_id is not None and i is not None and i < doc_id for i, t, _ in docs)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), earlier]
        out.append({f for f, t in zip(FILTERS, tests) if t})
    return out


def plain(docs, labels):
    rows, removed_by = {}, Counter()
    fails = failed(docs)
    for order in map("".join, permutations(FILTERS)):
        for part in {s or "" for _, _, s in docs}:
            left = [i for i, d in enumerate(docs) if (d[2] or "") == part]
            gone = []
            for step, f in enumerate(order, 1):
                now = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                lost = lambda kind: sum(labels.get(docs[i][0], (0, 0))[kind] == 1 for i in now)
                unique = sum(fails[i] == {f} for i in gone + now + left)
                rows[part, order, step] = [len(left), len(now), sum(f in fails[i] for i in gone), unique, lost(0), lost(1)]
                removed_by[part, f] += len(now)
                gone += now
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_counts_equal_applying_every_order(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(400)] + ["Big", "C#", "a|b"]
    texts = [" ".join(rng.choices(vocabulary[:rng.choice([60, 400, 403])], k=rng.choice([0, 150, 200, 260]))) for _ in range(60)]
    texts += [None, "", " \t\n", "A" * 50_000, "x " * 300]
    docs = [(i, rng.choice(texts), rng.choice(["s", "t", "", None])) for i in range(300)]
    docs += [docs[7], docs[7], (None, docs[7][1], "s"), (None, "only here", "u")]
    labels = {i: (rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 300, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, *labels[0])], "doc_id long, quality int, toxic int")
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, part int")
    rows = audit_filters(frame, table).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in rows}
    assert len(rows) == len(got) and got == plain(docs, labels)
    assert audit_filters(frame.limit(0), table).count() == 0


def test_transducer_counts_like_plain_rules():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "B", " ", "\n", "\x0b", "\x1c", "é", "🙂", "#", "\xa0", "b "], k=rng.randrange(30)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert text_counts(text.encode()) == (
            len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)))
