"""Feature selection statistics, the classifier's quality, and decisions on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from frisk.plans import model as mo


def test_vif_matches_regression_definition():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    x = np.column_stack([x, x[:, 0] + 0.01 * rng.normal(size=200)])  # nearly collinear fourth column
    g = x.T @ x
    steps = mo.vif_steps(g, ["a", "b", "c", "d"], threshold=10.0)
    dropped = [s for s in steps if not s[1]]
    assert len(dropped) == 1 and dropped[0][0] in ("a", "d") and dropped[0][3] == 1
    kept = {s[0]: s[2] for s in steps if s[1]}
    for name, vif in kept.items():
        i = "abcd".index(name)
        others = [j for j in range(4) if j != i and "abcd"[j] in kept]
        beta, *_ = np.linalg.lstsq(x[:, others], x[:, i], rcond=None)
        resid = x[:, i] - x[:, others] @ beta
        r2 = 1 - (resid @ resid) / (x[:, i] @ x[:, i])
        assert vif == pytest.approx(1 / (1 - r2), rel=1e-6)


def test_vif_singular_is_infinite():
    g = np.array([[1.0, 1.0], [1.0, 1.0]])
    steps = mo.vif_steps(g, ["a", "b"])
    assert steps[0] == ("a", False, math.inf, 1)
    assert steps[1][1] is True


def test_mutual_information_of_label_copy_is_ln2(spark):
    rows = [(i % 2, float(i % 2), float(i % 7)) for i in range(1000)]
    df = spark.createDataFrame(rows, "label int, same double, noise double")
    mi = {r["feature"]: r["mutual_information"] for r in mo.mutual_information(df, ["same", "noise"]).collect()}
    assert mi["same"] == pytest.approx(math.log(2), rel=1e-6)
    assert mi["noise"] < 0.01


def test_variance_filter_reads_nulls_as_zero(spark):
    df = spark.createDataFrame([(None, 1.0), (0.0, 1.0), (None, 1.0)], "a double, b double")
    out = {r["feature"]: (r["variance"], r["kept"]) for r in mo.feature_variances(df, ["a", "b"]).collect()}
    assert out == {"a": (0.0, False), "b": (0.0, False)}


def test_patience_ends_boosting_at_the_best_round():
    losses = [0.7, 0.6, 0.65, 0.5, *[0.55] * 49]
    assert mo.best_round(losses) == (4, False)
    assert mo.best_round([*losses, 0.55, 0.1]) == (4, True)
    assert mo.best_round([*losses, 0.4, *[0.45] * 50]) == (54, True)
    assert mo.best_round([1.0, 0.9, 0.8], patience=1) == (3, False)


def test_served_rows_hold_every_feature_and_fall_back_to_the_latest(spark):
    data = sf_dir("0.001")
    rows = mo.model_inputs(spark, data)
    mo.require_columns(rows, [*mo.SHADOW_FEATURES, *mo.BASELINE_FEATURES])
    tables = mo.load_tables(spark, data)
    known = tables["checkouts"].join(tables["customers"].select(F.col("id").alias("customer")), "customer").select("id").distinct()
    assert rows.count() == rows.select("checkout_id").distinct().count() == known.count()
    charged = tables["charges"].groupBy("email").agg(F.min("created").alias("first"), F.count_distinct("id").alias("total"))
    early = rows.join(charged, "email").where("event_timestamp < first").select(
        "charge__n_charges", "total", "charge_features__missing").collect()
    assert early and all(r.charge__n_charges == r.total and r.charge_features__missing == 0 for r in early)
    silent = rows.join(charged, "email", "left_anti").select("charge__n_charges", "charge_features__missing").distinct().collect()
    assert [tuple(r) for r in silent] == [(None, 1)]


def test_views_are_looked_up_without_the_other_columns(spark, monkeypatch):
    moved, join = [], mo.asof_join_many
    monkeypatch.setattr(mo, "asof_join_many", lambda rows, *rest, **more: moved.append(rows.columns) or join(rows, *rest, **more))
    mo.build_training_set(spark, sf_dir("0.001"))
    assert moved == [["_row", key, "event_timestamp"] for key in ("email", "customer_id", "store_id")]


def test_training_rows_flag_the_views_that_lack_a_row(spark):
    data = sf_dir("0.001")
    tables, rows = mo.load_tables(spark, data), mo.stored(mo.build_training_set(spark, data), "rows")
    flags = mo.tr.missing_view_flags(rows, *[tables[t] for t in ("charges", "payment_intents", "customers", "addresses")])
    assert rows.select("checkout_id", *mo.tr.INDICATORS).exceptAll(flags).isEmpty() and rows.count() == flags.count()
    assert {"charge__n_charges", "customer__is_address_mismatch"} < set(rows.columns) and "address__known" not in rows.columns


def test_training_rows_are_written_once(spark, monkeypatch):
    names, write = [], mo.stored
    monkeypatch.setattr(mo, "stored", lambda rows, name: names.append(name) or write(rows, name))
    rows = mo.build_training_set(spark, sf_dir("0.001"))
    assert names == ["asked"]  # only what is looked up; the caller writes the result
    rare = rows.limit(10).withColumns({c: F.lit(int(c.startswith("pi"))) for c in mo.tr.INDICATORS})
    assert [c for c in mo.telling_flags(rare).columns if c in mo.tr.INDICATORS] == ["pi_features__missing"]


@pytest.fixture(scope="module")
def trained(spark):
    return mo.train_fraud_model(spark, sf_dir("0.01")).collect()


def test_production_model_beats_chance_on_test(trained):
    row = next(r for r in trained if r["profile"] == "production" and r["split"] == "test")
    assert row["n_rows"] > 0 and row["roc_auc"] > 0.6


def test_decisions_cover_known_checkouts_and_skip_scoring_blocked(spark, trained):
    d = mo.decide_checkouts(spark, sf_dir("0.01"))
    rows = d.collect()
    assert len({r["checkout_id"] for r in rows}) == len(rows)
    for r in rows:
        if r["rule"] is not None:
            assert r["decision"] == "BLOCK" and r["score"] is None and r["scored_by"] is None
        else:
            assert 0.0 <= r["score"] <= 1.0
            assert r["decision"] == ("BLOCK" if r["score"] > r["threshold"] else "APPROVE")


def test_canary_share_and_stability(spark, trained):
    s = mo.shadow_canary_scores(spark, sf_dir("0.01"))
    share = s.agg(F.avg(F.col("canary").cast("double"))).first()[0]
    assert abs(share - 0.30) <= 0.01
    again = mo.shadow_canary_scores(spark, sf_dir("0.01")).select("checkout_id", "canary")
    assert s.select("checkout_id", "canary").exceptAll(again).count() == 0


def test_approx_cards_exact_when_small_and_within_five_percent(spark):
    from frisk.plans import audits as au

    d = sf_dir("0.01")
    approx = au.approx_distinct_cards(spark, d)
    ch = spark.read.parquet(f"{d}/charges.parquet").where("email is not null and card_fingerprint is not null")
    exact = ch.groupBy("email").agg(F.count_distinct("card_fingerprint").alias("exact"))
    j = approx.join(exact, "email", "full_outer")
    bad = j.where("approx_cards is null or exact is null or (exact <= 10 and approx_cards != exact) "
                  "or abs(approx_cards - exact) > 0.05 * exact")
    assert bad.count() == 0


def test_splits_written_per_run_and_latest_run_found(spark):
    import tempfile

    from frisk.plans import training as tr

    out = tempfile.mkdtemp(prefix="frisk-runs-")
    spine = tr.training_spine(spark, sf_dir("0.001"))
    tr.write_splits(spine, out, "20240101T000000")
    tr.write_splits(spine, out, "20240102T000000")
    latest = tr.latest_run_dir(spark, out)
    assert latest.endswith("run_id=20240102T000000")
    written = spark.read.parquet(latest).groupBy("split").count().collect()
    expected = {r["split"]: r["n_rows"] for r in tr.summarise_splits(spine).collect() if r["n_rows"] > 0}
    assert {r["split"]: r["count"] for r in written} == expected


def test_build_reports_dropped_rows(spark):
    from frisk.plans.store import build_all_features

    report = {r["table"]: r for r in build_all_features(spark, sf_dir("0.001")).collect()}
    charges = spark.read.parquet(f"{sf_dir('0.001')}/charges.parquet").dropDuplicates(["id"])
    assert report["base_charges"]["dropped_rows"] == charges.where("email is null").count()
    assert report["base_charges"]["n_rows"] == charges.where("email is not null").count()
    assert set(report) >= {"charge_stats", "geo_time_features", "base_addresses"}
