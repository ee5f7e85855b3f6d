"""Near-copy groups against a comparison of all pairs, and the fingerprint against its definition."""

from __future__ import annotations

import random
import re

import xxhash

from frisk.operators.components import connected_components
from frisk.llm.simhash import flips, group_near_copies, keep_first_copies, link_fingerprints, simhash

SCHEMA = "doc_id long, text string, fp string"


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if found[a] > found[b] and linked(a, b):
                    found[a], changed = found[b], True
    return found


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_follows_its_definition(monkeypatch):
    texts = ["", " \n", "One", "Two words", "É A b c\x0bd", "the cat sat on the mat " * 40, "a b c d e f g h i j"]
    expected = [plain_simhash(t) for t in texts]
    assert [simhash(t.encode()) for t in texts] == expected
    monkeypatch.setattr("frisk.llm.simhash.BLOCK_BYTES", 5)
    assert [simhash(t.encode()) for t in texts] == expected


def test_links_join_exactly_what_is_within_the_distance(spark):
    rng = random.Random(5)
    prints = {0}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4])):
                at ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for bits in (1, 2, 3):
        df = spark.createDataFrame([(p,) for p in signed], "fp long")
        links = link_fingerprints(df, bits)
        assert all((r.a ^ r.b).bit_count() <= bits if r.a ^ r.b >= 0 else ((r.a ^ r.b) % 2**64).bit_count() <= bits
                   for r in links.collect())
        got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
        want = smallest_reachable(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= bits)
        assert {n: got.get(n, n) for n in signed} == want
    assert len(flips(2)) == 2016


def test_components_of_a_sorted_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain, "x long, y long"), "x", "y").collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_groups_and_kept_rows_with_odd_input(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, "x"), (3, long + " end", None), (3, long + " end", None), (9, None, "x"), (8, "", "x"),
            (None, "only here", "x"), (None, "only here", "x"), (None, long, "x"), (1, "quite another text here", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in group_near_copies(docs).collect())
    assert got == [(0, 0), (0, 0), (0, 3), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "only here"), (1, "quite another text here"), (3, long + " end"), (8, "")]
    assert group_near_copies(docs.limit(0)).count() == keep_first_copies(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_kept_by_their_own_groups(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, long, "x"), (5, long + " end", "x"), (5, "a text of its own", "x"), (5, "and one more of them", "x"),
            (None, "no id here", "x"), (None, "NO ID here", "x")]
    kept = keep_first_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "no id here"), (1, long), (5, "a text of its own"), (5, "and one more of them")]
