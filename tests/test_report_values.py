"""Reports and lookups on small tables made up for the tests, with expected rows written by hand."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from frisk.plans import audits, features, invariants, training
from frisk.sources.tables import read_table

DAY = lambda d: datetime(2024, 5, d)


def test_nulls_per_group(spark):
    rows = spark.createDataFrame([("payment", 1, None), ("payment", None, None), ("setup", 3, "x"), (None, None, "y")],
                                 "mode string, a int, b string")
    got = {(r.mode, r.column_name): (r.n_rows, r.n_null, r.null_pct) for r in audits.nulls_per_group(rows, "mode").collect()}
    assert got == {
        ("payment", "mode"): (2, 0, 0.0), ("payment", "a"): (2, 1, 50.0), ("payment", "b"): (2, 2, 100.0),
        ("setup", "mode"): (1, 0, 0.0), ("setup", "a"): (1, 0, 0.0), ("setup", "b"): (1, 0, 0.0),
        (None, "mode"): (1, 1, 100.0), (None, "a"): (1, 1, 100.0), (None, "b"): (1, 0, 0.0),
    }


def test_table_profile(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, None), (None, 1), (1, 1), (1, 1)], "a int, b int")
    got = {r.column_name: tuple(r)[2:] for r in audits.profile_table("pairs", rows).collect()}
    assert got == {"a": ("int", 6, 2, 3, 1, pytest.approx(100 / 6)), "b": ("int", 6, 2, 3, 3, 50.0)}
    assert [tuple(r)[3:] for r in audits.profile_table("none", rows.limit(0)).collect()] == [(0, 2, 0, 0, None)] * 2


def test_history_report_leaves_out_first_timers_and_unknown_customers(spark):
    history = spark.createDataFrame(
        [("k1", "good", 2, 2, 0, 1.0), ("k2", "late", 4, 1, 3, 0.25), ("k3", "late", 0, 0, 0, None),
         ("k4", "stranger", 9, 9, 0, 1.0), ("k5", "blank", 6, 3, 3, 0.5)],
        "checkout_id string, customer string, prior_intents long, prior_succeeded long, prior_failed long, prior_success_rate double")
    customers = spark.createDataFrame([("good", 15), ("late", 16), ("blank", None)], "id string, dunning_days int")
    got = {(r.measure, r.label): (r.n_rows, r["mean"], r.correlation) for r in audits.history_report(history, customers).collect()}
    values = {"prior_intents": (2, 4, 6), "prior_succeeded": (2, 1, 3), "prior_failed": (0, 3, 3), "prior_success_rate": (1.0, 0.25, 0.5)}
    assert len(got) == 8
    for measure, (good, late, blank) in values.items():
        r = pytest.approx(np.corrcoef([good, late, blank], [0, 1, 0])[0, 1], abs=1e-9)
        assert got[measure, 0] == (2, (good + blank) / 2, r) and got[measure, 1] == (1, late, r)


def test_parity_reports_stale_missing_and_surplus_emails(spark):
    schema = "charge_id string, email string, created timestamp, n_charges long, n_failures long, failure_rate double"
    stats = spark.createDataFrame([(f"c{i}", e, DAY(d), n, 0, 0.0) for i, (e, d, n) in enumerate(
        [("same@x", 1, 1), ("same@x", 2, 2), ("stale@x", 1, 1), ("stale@x", 2, 2), ("missing@x", 3, 1)])], schema)
    latest = features.latest_charge_stats(stats, None, None)
    assert features.parity_mismatches(stats, latest).count() == 0
    served = latest.where("email != 'missing@x'").withColumn("n_charges", F.when(F.col("email") == "stale@x", 1).otherwise(F.col("n_charges")))
    surplus = latest.limit(1).withColumn("email", F.lit("surplus@x")).withColumn("n_charges", F.lit(7).cast("long"))
    got = {tuple(r) for r in features.parity_mismatches(stats, served.unionByName(surplus)).collect()}
    assert got == {("stale@x", 2, 1), ("missing@x", 1, None), ("surplus@x", None, 7)}


@pytest.fixture(scope="module")
def homes(spark):
    customers = spark.createDataFrame(
        [("u1", "a@x", "home", "depot"), ("u2", "b@x", "depot", None), ("u3", None, None, "home"), ("u0", "c@x", None, "shop"), ("u9", "d@x", None, "shop")],
        "id string, email string, residential_address_id string, shipping_address_id string")
    addresses = spark.createDataFrame([(i, None, "Roma", "RM", "IT", "00100") for i in ("home", "depot", "shop", "empty", None)],
                                      "id string, locality string, city string, state string, country string, postal_code string")
    return customers, addresses


def test_addresses_belong_to_residents_first(homes):
    customers, addresses = homes
    rows, *_ = features.clean_base_addresses(addresses, customers)
    got = {r.id: (r.customer_id, r.locality, r.city) for r in rows.collect()}
    assert got == {"home": ("u1", "", "Roma"), "depot": ("u2", "", "Roma"), "shop": ("u0", "", "Roma")}


def test_missing_views_and_kept_indicators(spark, homes):
    customers, addresses = homes
    spine = spark.createDataFrame([("k1", "a@x", "u1", DAY(5)), ("k2", "a@x", "u1", DAY(1)), ("k3", "b@x", "u2", DAY(5)), ("k4", "d@x", "u9", DAY(5))],
                                  "checkout_id string, email string, customer_id string, event_timestamp timestamp")
    charges = spark.createDataFrame([("a@x", DAY(5)), ("A@x", DAY(1)), ("b@x", DAY(2)), (None, DAY(1)), ("d@x", DAY(1))], "email string, created timestamp")
    intents = spark.createDataFrame([("u1", DAY(2)), ("u2", DAY(6)), ("u3", DAY(1))], "customer string, created timestamp")
    flags = training.missing_view_flags(spine, charges, intents, customers, addresses)
    assert {r.checkout_id: tuple(r)[1:] for r in flags.collect()} == {"k1": (0, 0, 0), "k2": (1, 1, 0), "k3": (0, 1, 0), "k4": (0, 1, 1)}
    kept = lambda share: {r.indicator for r in training.kept_indicators(flags, share).collect()}
    assert kept(0.25) == set(training.INDICATORS) and kept(0.26) == {"pi_features__missing"}
    assert training.kept_indicators(flags, 0.26).where("value = 1").count() == 3


def test_quality_checks_count_what_is_spoilt(spark):
    tables = {t: read_table(spark, sf_dir("0.001"), t) for t in audits.SOURCE_TABLES}
    charge = tables["charges"].limit(1).withColumns(
        {"id": F.lit("made-up"), "outcome_risk_score": F.lit(101.0), "customer": F.lit(None).cast("string"), "payment_intent": F.lit(None).cast("string")})
    checkout = tables["checkouts"].limit(1).withColumns(
        {"id": F.lit("made-up"), "customer": F.lit("nobody"), "payment_intent": F.lit(None).cast("string"), "store_id": F.lit(None).cast("string")})
    spoilt = tables | {"charges": tables["charges"].unionByName(charge).unionByName(charge), "checkouts": tables["checkouts"].unionByName(checkout)}
    before, after = ({r.check_name: r.n_violations for r in audits.quality_checks(t).collect()} for t in (tables, spoilt))
    assert {k: after[k] - before[k] for k in after if after[k] != before[k]} == {
        "repeat:charges": 1, "unique:charges.id": 2, "range:outcome_risk_score": 2, "fk:checkouts.customer": 1}


def test_invariants_count_broken_rows(spark):
    stats = spark.createDataFrame([("a@x", 1, 0, 0.0), ("nobody", -1, 0, 1.5), (None, 2, -2, -0.1), ("b@x", None, None, None)],
                                  "email string, n_charges long, n_failures long, failure_rate double")
    got = {r.rule: r.n_violations for r in invariants.count_violations(stats, invariants.rules_for({})["charge_stats"]).collect()}
    assert got == {"rate_range:charge_stats.failure_rate": 2, "count_nonnegative:charge_stats.n_charges": 1,
                   "count_nonnegative:charge_stats.n_failures": 1, "email_format:charge_stats.email": 2}
    charges = spark.createDataFrame([("a@x", DAY(1))] * 3 + [("a@x", DAY(2)), ("b@x", DAY(1)), (None, DAY(1)), (None, DAY(1))], "email string, created timestamp")
    assert invariants.shared_email_instants(charges).first().n_violations == 3
    assert invariants.shared_email_instants(charges.limit(0)).first().n_violations == 0


def test_approximate_quantiles_stay_within_their_rank_error(spark):
    scores = spark.range(1, 20_001).select(F.col("id").cast("double").alias("outcome_risk_score"))
    amounts = spark.createDataFrame([(None,), (5.0,)], "amount double")
    got = {(r.column_name, r.p): r.value for r in audits.approx_quantiles(scores, amounts).collect()}
    for p in audits.QUANTILES:
        assert abs(got["outcome_risk_score", p] - 20_000 * p) <= 3 and got["amount", p] == 5.0
