"""Core operators on small hand-built rows (with ties, nulls and repeated rows) and against brute force."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from frisk.operators import asof
from frisk.operators.asof import asof_join, asof_join_many, latest_per_key
from frisk.operators.lookback import Lookback, positional_lookback
from frisk.operators.running import hour_bucket, running_totals
from frisk.plans import features as fe
from frisk.session import stored

UTC = timezone.utc
T0 = datetime(2024, 1, 1, 12, 0, tzinfo=UTC)


def test_running_totals_match_plain_window_with_hot_key_and_copies(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 11}"
        ts = T0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((f"id{i:04d}", key, ts, rng.randrange(2)))
    rows += rows[:40]  # repeated deliveries: identical copies
    df = spark.createDataFrame(rows, "id string, key string, ts timestamp, x int")
    out = running_totals(df, ["key"], ["ts", "id"], {"n": F.lit(1).cast("long"), "s": F.col("x").cast("long")},
                         bucket=hour_bucket("ts"), drop_copies_of="id")
    got = {r["id"]: (r["n"], r["s"]) for r in out.collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        mine = sorted({(r[2], r[0], r[3]) for r in rows if r[1] == key})
        n = s = 0
        for ts, i, x in mine:
            n += 1
            s += x
            expected[i] = (n, s)
    assert got == expected


def test_velocity_edge_set(spark):
    """Ties at t0, the lower edge t0 + 7 days (inclusive), one microsecond later, and a far row."""
    t0 = T0
    rows = [
        ("a", t0, "expired", "A", None),
        ("b", t0, "complete", None, 10.0),
        ("c", t0 + timedelta(days=7), "complete", "A", None),
        ("d", t0 + timedelta(days=7, microseconds=1), "complete", "", None),
        ("e", t0 + timedelta(days=40), "complete", "B", 5.0),
    ]
    df = spark.createDataFrame(rows, "id string, created timestamp, status string, category string, "
                                     "subscription_value double")
    base = df.withColumn("email", F.lit("x@y")).withColumn("category", F.coalesce("category", F.lit("")))
    out = {r["checkout_id"]: r for r in fe.lookback_checkout_velocity(base).collect()}
    assert [out[k]["n_checkouts_7d"] for k in "abcde"] == [0, 1, 2, 1, 0]
    assert [out[k]["n_expired_7d"] for k in "abcde"] == [0, 1, 1, 0, 0]
    assert out["a"]["max_value_30d"] == 0.0
    assert out["b"]["max_value_30d"] is None
    assert out["c"]["max_value_30d"] == 10.0
    assert out["b"]["n_distinct_categories_30d"] == 1
    assert out["c"]["n_distinct_categories_30d"] == 2


def test_lookback_matches_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        key = "hot" if i % 2 else f"k{i % 5}"
        ts = T0 + timedelta(hours=rng.randrange(0, 24 * 120))
        rows.append((f"{i:04d}", key, ts, rng.randrange(3)))
    df = spark.createDataFrame(rows, "id string, key string, ts timestamp, v int")
    specs = [Lookback("n7", 7, "count"), Lookback("s30", 30, "sum", F.col("v")),
             Lookback("m30", 30, "max", F.col("v")), Lookback("d30", 30, "distinct", F.col("v")),
             Lookback("m7", 7, "max", F.col("v"))]
    got = {r["id"]: (r["n7"], r["s30"], r["m30"], r["d30"], r["m7"]) for r in
           positional_lookback(df, ["key"], "ts", ["id"], specs).collect()}
    for i, key, ts, _v in rows:
        prior = [r for r in rows if r[1] == key and (r[2], r[0]) < (ts, i)]
        p7 = [r for r in prior if r[2] >= ts - timedelta(days=7)]
        p30 = [r for r in prior if r[2] >= ts - timedelta(days=30)]
        exp = (len(p7), sum(r[3] for r in p30), max((r[3] for r in p30), default=None), len({r[3] for r in p30}),
               max((r[3] for r in p7), default=None))
        assert got[i] == exp, i


def test_asof_edge_set(spark):
    feats = spark.createDataFrame([("k", datetime(2024, 1, 1, 10, tzinfo=UTC), 1),
                                   ("k", datetime(2024, 1, 1, 11, tzinfo=UTC), 2)], "k string, ts timestamp, v int")
    probes = [("p1", "k", 9, 59), ("p2", "k", 10, 0), ("p3", "k", 10, 59), ("p4", "k", 11, 0), ("p5", "k", 12, 0),
              ("p6", "unknown", 12, 0), ("p7", None, 12, 0)]
    spine = spark.createDataFrame([(i, k, datetime(2024, 1, 1, h, m, tzinfo=UTC)) for i, k, h, m in probes],
                                  "id string, k string, at timestamp")
    out = {r["id"]: r["v"] for r in asof_join(spine, feats, "k", "at", "k", "ts", [], ["v"]).collect()}
    assert out == {"p1": None, "p2": 1, "p3": 1, "p4": 2, "p5": 2, "p6": None, "p7": None}


def test_asof_matches_brute_force_over_many_days(spark):
    rng = random.Random(11)
    feats = [("hot" if i % 2 else f"k{i % 4}", T0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 20)), f"f{i:04d}", i)
             for i in range(300)]
    feats += [(feats[0][0], feats[0][1], "f9999", 9999)]  # a tie at one instant: the larger id wins
    spine = [(f"s{i}", "hot" if i % 3 else "k1", T0 + timedelta(minutes=rng.randrange(-600, 60 * 24 * 22)))
             for i in range(120)]
    f = spark.createDataFrame(feats, "k string, ts timestamp, fid string, v int")
    s = spark.createDataFrame(spine, "id string, k string, at timestamp")
    single = {r["id"]: r["v"] for r in asof_join(s, f, "k", "at", "k", "ts", ["fid"], ["v"]).collect()}
    many = {r["id"]: r["f__v"] for r in asof_join_many(s, "k", "at", [("f", f, "k", "ts", "fid", ["v"])]).collect()}
    for i, k, at in spine:
        cands = [x for x in feats if x[0] == k and x[1] <= at]
        exp = max(cands, key=lambda x: (x[1], x[2]))[3] if cands else None
        assert single[i] == exp, i
        assert many[i] == exp, i


def test_asof_moves_the_views_into_buckets_once(spark):
    f = spark.createDataFrame([("k", T0, "a", 1), ("k", T0 + timedelta(days=3), "b", 2)], "k string, ts timestamp, fid string, v int")
    s = spark.createDataFrame([("s1", "k", T0 + timedelta(days=1)), ("s2", "k", T0 + timedelta(days=5))], "id string, k string, at timestamp")
    out = asof_join_many(s, "k", "at", [("f", f, "k", "ts", "fid", ["v"])])
    assert {r["id"]: r["f__v"] for r in out.collect()} == {"s1": 1, "s2": 2}
    assert "ReusedExchange" in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("latest", [False, True])
def test_asof_cuts_only_frequent_keys_into_buckets(spark, monkeypatch, latest):
    found, search = [], asof.frequent_keys
    monkeypatch.setattr(asof, "frequent_keys", lambda rows, key: found.extend(search(rows, key, 0.2)) or found)
    rng = random.Random(11)
    some_key = lambda: "hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}"
    at = lambda: T0 + timedelta(days=rng.randrange(20), hours=rng.randrange(3))
    feats, spine = [(some_key(), at(), i) for i in range(300)], [(f"s{i}", some_key(), at()) for i in range(200)]
    f = spark.createDataFrame(feats, "k string, ts timestamp, v int")
    s = spark.createDataFrame(spine, "id string, k string, at timestamp")
    out = asof_join_many(s, "k", "at", [("f", f, "k", "ts", "v", ["v"])], latest=latest)
    got = {r["id"]: r["f__v"] for r in out.collect()}
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    moves = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(_k#\d+, _b#", line)]
    assert sum("ReusedExchange" not in line for line in moves) == 1  # the views are shuffled once
    assert "hot" in found and len(found) <= 5
    last = lambda rows: max(rows, key=lambda x: x[1:])[2] if rows else None
    for i, k, t in spine:
        mine = [x for x in feats if x[0] == k]
        before = last([x for x in mine if x[1] <= t])
        assert got[i] == (last(mine) if latest and before is None else before), i


def test_ttl_hides_old_rows(spark):
    f = spark.createDataFrame([("k", T0, 1)], "k string, ts timestamp, v int")
    s = spark.createDataFrame([("near", "k", T0 + timedelta(days=30)), ("far", "k", T0 + timedelta(days=30, seconds=1))],
                              "id string, k string, at timestamp")
    out = {r["id"]: r["v"] for r in asof_join(s, f, "k", "at", "k", "ts", [], ["v"], ttl_seconds=30 * 86400).collect()}
    assert out == {"near": 1, "far": None}


def test_latest_per_key(spark):
    df = spark.createDataFrame([("a", T0, "1", 1), ("a", T0, "2", 2), ("a", T0 - timedelta(days=1), "9", 3),
                                ("b", T0, "1", 4)], "k string, ts timestamp, id string, v int")
    out = {r["k"]: r["v"] for r in latest_per_key(df, "k", "ts", ["id"], ["v"]).collect()}
    assert out == {"a": 2, "b": 4}


def test_snapshot_versions_replace_for_readers(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="frisk-snap-")
    first = spark.createDataFrame([("a@x.test", 1)], "email string, n long")
    second = spark.createDataFrame([("a@x.test", 2)], "email string, n long")
    fe.write_snapshot_version(first, out)
    fe.write_snapshot_version(second, out)
    assert [r["n"] for r in fe.read_current_snapshot(spark, out).collect()] == [2]


def test_range_partitioned_operators_across_partitions(spark):
    import numpy as np

    from frisk.operators.ranking import cumulative_sums, exact_quantiles, global_row_number

    rng = random.Random(5)
    rows = [(f"g{i % 3}", rng.randrange(0, 400) / 4.0, rng.randrange(0, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, w int").repartition(7)

    ranked = global_row_number(df.select("g", "v", "w").dropDuplicates(["g", "v"]),
                               [F.col("g"), F.col("v").desc()]).collect()
    ordered = sorted({(g, v) for g, v, _ in rows}, key=lambda x: (x[0], -x[1]))
    assert sorted((r["rank"], r["g"], r["v"]) for r in ranked) == [(i + 1, g, v) for i, (g, v) in enumerate(ordered)]

    per = df.groupBy("g", "v").agg(F.sum("w").alias("s"))
    cum = {(r["g"], r["v"]): r["c"] for r in
           cumulative_sums(per, ["g"], [F.col("v")], {"c": F.col("s")}, inclusive=False).collect()}
    totals = {}
    for g, v, w in rows:
        totals[(g, v)] = totals.get((g, v), 0) + w
    for (g, v), _s in totals.items():
        assert cum[(g, v)] == sum(s for (g2, v2), s in totals.items() if g2 == g and v2 < v)

    q = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", (0.0, 0.25, 0.5, 0.99, 1.0)).collect()}
    for g in ("g0", "g1", "g2"):
        values = np.array([v for g2, v, _ in rows if g2 == g])
        for p in (0.0, 0.25, 0.5, 0.99, 1.0):
            assert q[(g, p)] == pytest.approx(float(np.percentile(values, p * 100)))


def exact_auc_and_ap(score, label):
    """ROC AUC and average precision of distinct scores, from one sort."""
    label = label[np.argsort(score)]
    n_pos, n_neg = label.sum(), (1 - label).sum()
    auc = (label * np.cumsum(1 - label)).sum() / (n_pos * n_neg)
    down = label[::-1]
    return auc, (down * np.cumsum(down) / np.arange(1, len(down) + 1)).sum() / n_pos
