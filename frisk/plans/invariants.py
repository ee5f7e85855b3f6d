"""Invariants of the feature tables and sources, counted per rule (0 when the rule holds).

Each table is checked by one aggregation with a conditional count per rule; the rule rows of all tables are
unioned.  The feature tables are read from their written form (see :mod:`frisk.plans.store`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.plans.geo import POSTAL_WINDOWS, PROVINCE_WINDOWS
from frisk.plans.store import feature_tables
from frisk.sources.tables import read_table, read_unique


def _in(c: str, lo: float, hi: float) -> Column:
    return F.col(c).isNull() | ((F.col(c) >= lo) & (F.col(c) <= hi))


def rules_for(views: dict[str, DataFrame]) -> dict[str, dict[str, Column]]:
    """table -> {rule name: predicate that must hold on every row}."""
    geo_rates = [f"province_fraud_rate_{w}d" for w in PROVINCE_WINDOWS] + [f"postal_fraud_rate_{w}d"
                                                                           for w in POSTAL_WINDOWS]
    geo_counts = [f"province_n_{k}_{w}d" for k in ("requests", "frauds") for w in PROVINCE_WINDOWS] + \
        [f"postal_n_{k}_{w}d" for k in ("requests", "frauds") for w in POSTAL_WINDOWS]
    nonneg = lambda c: F.col(c).isNull() | (F.col(c) >= 0)
    return {
        "charge_stats": {
            "rate_range:charge_stats.failure_rate": _in("failure_rate", 0, 1),
            "count_nonnegative:charge_stats.n_charges": nonneg("n_charges"),
            "count_nonnegative:charge_stats.n_failures": nonneg("n_failures"),
            "email_format:charge_stats.email": F.col("email").contains("@"),
        },
        "payment_intent_stats": {
            "rate_range:payment_intent_stats.failure_rate": _in("failure_rate", 0, 1),
            "rate_range:payment_intent_stats.success_rate": _in("success_rate", 0, 1),
            "count_nonnegative:payment_intent_stats.n_payment_intents": nonneg("n_payment_intents"),
            "count_nonnegative:payment_intent_stats.n_failures": nonneg("n_failures"),
            "count_nonnegative:payment_intent_stats.n_succeeded": nonneg("n_succeeded"),
        },
        "store_stats": {
            "rate_range:store_stats.store_success_rate": _in("store_success_rate", 0, 1),
        },
        "customer_profile": {
            "flag:customer_profile.is_address_mismatch": F.col("is_address_mismatch").isin(0, 1),
            "count_nonnegative:customer_profile.n_emails_per_fiscal_code": nonneg("n_emails_per_fiscal_code"),
        },
        "checkout_velocity": {
            "rate_range:checkout_velocity.expired_ratio_7d": _in("expired_ratio_7d", 0, 1),
            "count_nonnegative:checkout_velocity.n_checkouts_7d": nonneg("n_checkouts_7d"),
            "count_nonnegative:checkout_velocity.n_expired_7d": nonneg("n_expired_7d"),
            "count_nonnegative:checkout_velocity.n_distinct_categories_30d": nonneg("n_distinct_categories_30d"),
        },
        "geo_time_features": {
            "hour_range:geo_time_features.checkout_hour": _in("checkout_hour", 0, 23),
            "dow_range:geo_time_features.checkout_dow": _in("checkout_dow", 0, 6),
            "flag:geo_time_features.is_weekend": F.col("is_weekend").isin(0, 1),
            "flag:geo_time_features.is_late_night": F.col("is_late_night").isin(0, 1),
            **{f"rate_range:geo_time_features.{c}": _in(c, 0, 1) for c in geo_rates},
            **{f"count_nonnegative:geo_time_features.{c}": nonneg(c) for c in geo_counts},
        },
        "charges": {
            "score_range:charges.outcome_risk_score": _in("outcome_risk_score", 0, 100),
            "email_format:charges.email": F.col("email").isNull() | F.col("email").contains("@"),
        },
    }


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    names = list(rules)
    row = df.agg(*[F.count_if(~F.coalesce(rules[n], F.lit(False))).alias(f"_v{i}") for i, n in enumerate(names)])
    structs = [F.struct(F.lit(n).alias("rule"), F.col(f"_v{i}").cast("long").alias("n_violations"))
               for i, n in enumerate(names)]
    return row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.rule", "_s.n_violations")


def shared_email_instants(charges: DataFrame) -> DataFrame:
    """Charges (one per id) sharing their (email, created) with another charge."""
    per = charges.where(F.col("email").isNotNull()).groupBy("email", "created").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("n_violations")) \
        .select(F.lit("unique:charges.email_created").alias("rule"), "n_violations")


def feature_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    views = feature_tables(spark, data_dir)
    tables = {**views, "charges": read_table(spark, data_dir, "charges")}
    frames = [count_violations(tables[t], r) for t, r in rules_for(views).items()]
    frames.append(shared_email_instants(read_unique(spark, data_dir, "charges")))
    return reduce(lambda a, b: a.unionByName(b), frames)
