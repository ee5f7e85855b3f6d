"""Account rings against a plain union of shared values; all people and cards are invented."""

from __future__ import annotations

import random

from frisk.plans.accounts import group_accounts

CUSTOMERS = "id string, email string, fiscal_code string, dunning_days double"
CHARGES = "customer string, card_fingerprint string"


def plain(customers, charges):
    parent = {c[0]: c[0] for c in customers}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    held = [(("email", e.strip(" ").lower()), i) for i, e, _, _ in customers if e and e.strip(" ")]
    held += [(("code", f), i) for i, _, f, _ in customers if f and f.strip(" ")]
    held += [(("card", v), i) for i, v in charges if i in parent and v and v.strip(" ")]
    first = {}
    for value, i in held:
        a, b = sorted((top(i), top(first.setdefault(value, i))))
        parent[b] = a
    groups = {}
    for i, *_, days in customers:
        groups.setdefault(top(i), []).append((days or 0) > 15)
    return {(i, top(i), len(groups[top(i)]), sum(groups[top(i)])) for i, *_ in customers}


def found(spark, customers, charges):
    rows = group_accounts(spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(charges, CHARGES)).collect()
    assert len(rows) == len(customers)
    return {tuple(r) for r in rows}


def test_rings_equal_a_plain_union(spark):
    rng = random.Random(2)
    customers = [(f"c{i:03}", rng.choice([None, "", " ", f"U{i}@x.test", f" u{rng.randrange(400)}@X.test "]),
                  rng.choice([None, " ", f"F{rng.randrange(400)}"]), rng.choice([None, 3.0, 15.0, 16.0])) for i in range(400)]
    charges = [(f"c{rng.randrange(450):03}", rng.choice([None, "", f"card{rng.randrange(300)}"])) for _ in range(300)]
    assert found(spark, customers, charges + charges[:50]) == plain(customers, charges)


def test_a_long_chain_and_a_card_that_most_customers_share(spark):
    chain = [(f"a{i:04}", f"e{i // 2}@x.test", f"f{(i + 1) // 2}", 20.0 if i % 2 else None) for i in range(900)]
    random.Random(1).shuffle(chain)
    shared = [(f"b{i:04}", None, None, None) for i in range(2000)]
    rows = found(spark, chain + shared, [(i, "one card") for i, *_ in shared] + [("unknown", "one card"), (None, "one card")])
    assert {r[1:] for r in rows if r[0] < "b"} == {("a0000", 900, 450)}
    assert {r[1:] for r in rows if r[0] >= "b"} == {("b0000", 2000, 0)}


def test_without_customers(spark):
    assert found(spark, [], [("x", "card")]) == set()
