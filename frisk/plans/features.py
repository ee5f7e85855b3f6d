"""Feature tables: clean base tables and point-in-time feature views.

Each view is a time-versioned table keyed by an entity (email, store, customer, card) and ``created``; a value is
valid from ``created`` on and is read "as of" a decision time with :func:`frisk.operators.asof.asof_join`.

Every builder has two forms: a DataFrame form (``running_charge_stats(charges)``) to compose with other plans,
and a path form (``charge_stats(spark, data_dir)``) that reads the source tables itself.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import (
    MATCH_SCORE_COLUMNS,
    STATIC_VALID_FROM,
    null_to_empty,
    rescale_match_score,
    safe_ratio,
)
from frisk.operators.asof import asof_join, latest_per_key
from frisk.operators.lookback import Lookback, positional_lookback
from frisk.operators.running import hour_bucket, running_totals
from frisk.session import new_work_dir, stored
from frisk.sources.tables import attach_email, read_table

log = logging.getLogger(__name__)

CHARGE_TEXT_COLUMNS = (
    "customer", "failure_code", "payment_intent", "status", "email", "outcome_status", "outcome_risk",
    "outcome_risk_level", "outcome_type", "card_fingerprint", "card_brand", "card_funding", "card_issuer",
    "card_cvc_check",
)
PI_FAILED_STATUSES = ("requires_payment_method", "canceled")


def _observe_drop(df: DataFrame, name: str, dropped) -> tuple[DataFrame, Observation]:
    """Count, while the data flows, the rows a later filter will drop (no extra pass over the data)."""
    obs = Observation(name)
    return df.observe(obs, F.count_if(dropped).alias("dropped")), obs


def saved(df: DataFrame, name: str, *observations: Observation) -> DataFrame:
    """Write the result of a job to a new folder under the shared folder, log the observed counts and read it back."""
    table = stored(df, name)
    for counts in observations:
        log.info("%s: %s", name, counts.get)
    return table


# ---------------------------------------------------------------------------------------------------------------
# Base tables


def clean_base_charges(charges: DataFrame) -> tuple[DataFrame, Observation]:
    """One row per charge id with an email; listed text columns have null replaced by ''."""
    observed, obs = _observe_drop(charges.dropDuplicates(["id"]), "base_charges_null_email", F.col("email").isNull())
    kept = observed.where(F.col("email").isNotNull())
    out = kept.withColumns({c: null_to_empty(c) for c in CHARGE_TEXT_COLUMNS})
    return out.select(*charges.columns), obs


def base_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, dropped = clean_base_charges(read_table(spark, data_dir, "charges"))
    return saved(rows, "base_charges", dropped)


def clean_base_checkouts(checkouts: DataFrame, customers: DataFrame) -> tuple[DataFrame, Observation]:
    """Checkouts with their customer's email; rows with no email are dropped and counted."""
    unique = checkouts.dropDuplicates(["id"])
    emails = customers.where(F.col("email").isNotNull()).select(F.col("id").alias("_cid"), F.col("email"))
    joined = unique.join(emails, unique["customer"] == emails["_cid"], "left")
    observed, obs = _observe_drop(joined, "base_checkouts_no_email", F.col("_cid").isNull())
    kept = observed.where(F.col("_cid").isNotNull())
    out = kept.select(
        "id", "created", null_to_empty("customer").alias("customer"), "email",
        *[null_to_empty(c).alias(c) for c in ("status", "mode", "store_id", "category", "grade")],
        "subscription_value",
    )
    return out, obs


def base_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, dropped = clean_base_checkouts(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"))
    return saved(rows, "base_checkouts", dropped)


def clean_base_payment_intents(intents: DataFrame, customers: DataFrame) -> tuple[DataFrame, Observation]:
    unique = intents.dropDuplicates(["id"])
    emails = customers.where(F.col("email").isNotNull()).select(F.col("id").alias("_cid"), F.col("email"))
    joined = unique.join(emails, unique["customer"] == emails["_cid"], "left")
    observed, obs = _observe_drop(joined, "base_payment_intents_no_email", F.col("_cid").isNull())
    kept = observed.where(F.col("_cid").isNotNull())
    out = kept.select(
        "id", "created", null_to_empty("customer").alias("customer"), "email", null_to_empty("status").alias("status"),
        "amount", "amount_received", "subscription_value", "n_failures",
        null_to_empty("payment_error_code").alias("payment_error_code"),
    )
    return out, obs


def base_payment_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, dropped = clean_base_payment_intents(
        read_table(spark, data_dir, "payment_intents"), read_table(spark, data_dir, "customers")
    )
    return saved(rows, "base_payment_intents", dropped)


def clean_base_customers(customers: DataFrame) -> DataFrame:
    """Customers keyed by ``customer_id`` with out-of-range match scores rescaled into [0, 1]."""
    out = customers.withColumns({c: rescale_match_score(c) for c in MATCH_SCORE_COLUMNS})
    out = out.withColumnRenamed("id", "customer_id")
    return out.where(F.col("customer_id").isNotNull())


def base_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(clean_base_customers(read_table(spark, data_dir, "customers")), "base_customers")


def address_owners(customers: DataFrame) -> DataFrame:
    """(address id, owning customer): a residential owner wins over a shipping one; among several customers of
    the same role the smallest customer id is taken (a deterministic choice)."""
    res = customers.select(F.col("residential_address_id").alias("_aid"), F.col("id").alias("customer_id"),
                           F.lit(0).alias("_role"))
    ship = customers.select(F.col("shipping_address_id").alias("_aid"), F.col("id").alias("customer_id"),
                            F.lit(1).alias("_role"))
    both = res.unionByName(ship).where(F.col("_aid").isNotNull())
    return both.groupBy("_aid").agg(
        F.min_by("customer_id", F.struct("_role", "customer_id")).alias("customer_id")
    )


def clean_base_addresses(addresses: DataFrame, customers: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    observed, null_id = _observe_drop(addresses, "base_addresses_null_id", F.col("id").isNull())
    with_id = observed.where(F.col("id").isNotNull())
    owners = address_owners(customers)
    joined = with_id.join(owners, with_id["id"] == owners["_aid"], "left")
    joined, no_owner = _observe_drop(joined, "base_addresses_no_owner", F.col("_aid").isNull())
    kept = joined.where(F.col("_aid").isNotNull())
    out = kept.select(
        "id", "customer_id",
        *[null_to_empty(c).alias(c) for c in ("locality", "city", "state", "country", "postal_code")],
        F.lit(STATIC_VALID_FROM).cast("timestamp").alias("created"),
    )
    return out, null_id, no_owner


def base_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, *dropped = clean_base_addresses(read_table(spark, data_dir, "addresses"), read_table(spark, data_dir, "customers"))
    return saved(rows, "base_addresses", *dropped)


STORE_TEXT_COLUMNS = ("store_id", "name", "partner_name", "store_name", "address", "zip", "state", "province", "area")


def clean_base_stores(stores: DataFrame) -> DataFrame:
    kept = stores.where(F.col("store_id").isNotNull())
    return kept.select(
        *[null_to_empty(c).alias(c) for c in STORE_TEXT_COLUMNS],
        F.lit(STATIC_VALID_FROM).cast("timestamp").alias("created"),
    )


def base_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(clean_base_stores(read_table(spark, data_dir, "stores")), "base_stores")


# ---------------------------------------------------------------------------------------------------------------
# Running (expanding) views, inclusive of the current row


def running_charge_stats(charges: DataFrame) -> DataFrame:
    """Per email (exact text), position and failures of each charge in (created, id) order."""
    rows = charges.where(F.col("email").isNotNull()).select("id", "email", "created", "status")
    out = running_totals(
        rows, ["email"], ["created", "id"],
        {"n_charges": F.lit(1).cast("long"), "n_failures": (F.col("status") == "failed").cast("long")},
        bucket=hour_bucket("created"), drop_copies_of="id",
    )
    return out.select(
        F.col("id").alias("charge_id"), "email", "created", "n_charges", "n_failures",
        (F.col("n_failures") / F.col("n_charges")).alias("failure_rate"),
    )


def charge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(running_charge_stats(read_table(spark, data_dir, "charges")), "charge_stats")


def running_payment_intent_stats(intents: DataFrame, customers: DataFrame) -> DataFrame:
    rows = attach_email(intents.select("id", "created", "customer", "status"), customers)
    out = running_totals(
        rows, ["email"], ["created", "id"],
        {
            "n_payment_intents": F.lit(1).cast("long"),
            "n_failures": F.col("status").isin(*PI_FAILED_STATUSES).cast("long"),
            "n_succeeded": (F.col("status") == "succeeded").cast("long"),
        },
        bucket=hour_bucket("created"), drop_copies_of="id",
    )
    return out.select(
        F.col("id").alias("payment_intent_id"), "email", "created", "n_payment_intents", "n_failures",
        (F.col("n_failures") / F.col("n_payment_intents")).alias("failure_rate"), "n_succeeded",
        (F.col("n_succeeded") / F.col("n_payment_intents")).alias("success_rate"),
    )


def payment_intent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(running_payment_intent_stats(
        read_table(spark, data_dir, "payment_intents"), read_table(spark, data_dir, "customers")
    ), "payment_intent_stats")


def running_store_stats(checkouts: DataFrame) -> DataFrame:
    """Per store id (exact text): running completion share and mean value (null value read as 0.0).

    Stores do not grow with the data, so each store holds a large share of all checkouts; the two-level running
    totals keep every task to one store-hour.
    """
    rows = checkouts.where(F.col("store_id").isNotNull()).select("id", "store_id", "created", "status",
                                                                 "subscription_value")
    out = running_totals(
        rows, ["store_id"], ["created", "id"],
        {
            "_n": F.lit(1).cast("long"),
            "_complete": (F.col("status") == "complete").cast("long"),
            "_value": F.coalesce(F.col("subscription_value"), F.lit(0.0)),
        },
        bucket=hour_bucket("created"), drop_copies_of="id",
    )
    return out.select(
        F.col("id").alias("checkout_id"), "store_id", "created",
        (F.col("_complete") / F.col("_n")).alias("store_success_rate"),
        (F.col("_value") / F.col("_n")).alias("store_avg_value"),
    )


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(running_store_stats(read_table(spark, data_dir, "checkouts")), "store_stats")


def running_customer_profile(customers: DataFrame) -> DataFrame:
    """Running number of distinct emails per fiscal code, and the address-mismatch flag.

    A distinct email is counted at its first occurrence: first occurrences are found with an aggregation
    (``min`` of (created, id) per (fiscal code, email), partial-aggregated map-side) and added to a running total
    over the fiscal code, so no window ever holds one (fiscal code, email) group.  A null email is one value.
    """
    mismatch = F.when(
        F.col("residential_address_id").isNull() | F.col("shipping_address_id").isNull()
        | (F.col("residential_address_id") != F.col("shipping_address_id")), 1
    ).otherwise(0)
    base = customers.select("id", "created", "fiscal_code", "email", mismatch.alias("is_address_mismatch"))
    with_fc = base.where(F.col("fiscal_code").isNotNull())
    firsts = with_fc.groupBy("fiscal_code", "email").agg(F.min(F.struct("created", "id")).alias("_first"))
    firsts = firsts.select(F.col("_first.id").alias("_fid"), F.lit(1).cast("long").alias("_is_first"))
    flagged = with_fc.join(firsts, with_fc["id"] == firsts["_fid"], "left")
    counted = running_totals(
        flagged, ["fiscal_code"], ["created", "id"],
        {"n_emails_per_fiscal_code": F.coalesce(F.col("_is_first"), F.lit(0).cast("long"))},
        bucket=hour_bucket("created"),
    ).select(F.col("id").alias("customer_id"), "created", "n_emails_per_fiscal_code", "is_address_mismatch")
    without_fc = base.where(F.col("fiscal_code").isNull()).select(
        F.col("id").alias("customer_id"), "created", F.lit(None).cast("long").alias("n_emails_per_fiscal_code"),
        "is_address_mismatch",
    )
    return counted.unionByName(without_fc)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(running_customer_profile(read_table(spark, data_dir, "customers")), "customer_profile")


def earliest_card_attributes(charges: DataFrame) -> DataFrame:
    """Per fingerprint: earliest created and, per column independently, the first non-null value.

    One aggregation with ``min_by`` keyed on (created, id); rows where the column is null carry a null ordering
    value and are ignored.  Repeated deliveries are identical and cannot change a minimum.
    """
    rows = charges.where(F.col("card_fingerprint").isNotNull())
    order = F.struct("created", "id")
    attrs = ("card_brand", "card_funding", "card_cvc_check")
    return rows.groupBy("card_fingerprint").agg(
        F.min("created").alias("created"),
        *[F.coalesce(F.min_by(c, F.when(F.col(c).isNotNull(), order)), F.lit("")).alias(c) for c in attrs],
    )


def card_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(earliest_card_attributes(read_table(spark, data_dir, "charges")), "card_attributes")


# ---------------------------------------------------------------------------------------------------------------
# Look-back views


def velocity_specs() -> tuple[Lookback, ...]:
    return (
        Lookback("n_checkouts_7d", 7, "count"),
        Lookback("n_expired_7d", 7, "sum", (F.col("status") == "expired").cast("long")),
        Lookback("_n_30d", 30, "count"),
        Lookback("_categories_30d", 30, "distinct", F.col("category")),
        Lookback("_max_value_30d", 30, "max", F.col("subscription_value")),
    )


def lookback_checkout_velocity(base_checkouts_df: DataFrame) -> DataFrame:
    """Per email: prior checkouts and expirations in 7 days, distinct categories and max value in 30 days.

    ``max_value_30d`` is 0.0 without prior rows and null when prior rows exist but all their values are null.
    """
    rows = base_checkouts_df.select("id", "email", "created", "status", "category", "subscription_value")
    out = positional_lookback(rows, ["email"], "created", ["id"], velocity_specs())
    return out.select(
        F.col("id").alias("checkout_id"), "email", "created", "n_checkouts_7d", "n_expired_7d",
        safe_ratio(F.col("n_expired_7d"), F.col("n_checkouts_7d")).alias("expired_ratio_7d"),
        F.col("_categories_30d").alias("n_distinct_categories_30d"),
        F.when(F.col("_n_30d") == 0, F.lit(0.0)).otherwise(F.col("_max_value_30d")).alias("max_value_30d"),
    )


def checkout_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    base, dropped = clean_base_checkouts(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"))
    return saved(lookback_checkout_velocity(base), "checkout_velocity", dropped)


# ---------------------------------------------------------------------------------------------------------------
# Online snapshot


DEFAULT_LOAD_START = datetime(2023, 7, 1, tzinfo=timezone.utc)
DEFAULT_LOAD_END = datetime(2025, 7, 1, tzinfo=timezone.utc)


def latest_charge_stats(stats: DataFrame, start: datetime | None = DEFAULT_LOAD_START,
                        end: datetime | None = DEFAULT_LOAD_END) -> DataFrame:
    """Latest charge-stat row per email among rows with start <= created <= end (None = unbounded)."""
    rows = stats
    if start is not None:
        rows = rows.where(F.col("created") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("created") <= F.lit(end))
    return latest_per_key(rows, "email", "created", ["charge_id"], ["n_charges", "n_failures", "failure_rate"])


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "latest_features")
    write_snapshot_version(latest_charge_stats(running_charge_stats(read_table(spark, data_dir, "charges"))), out)
    return read_current_snapshot(spark, out)


def write_snapshot_version(snapshot: DataFrame, out_dir: str) -> str:
    """Write a snapshot as a new version folder ``out_dir/version=<utc timestamp>``; the newest version replaces
    the previous ones for readers (:func:`read_current_snapshot`), and no older version is deleted."""
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{out_dir.rstrip('/')}/version={version}"
    snapshot.write.mode("errorifexists").parquet(path)
    return path


def read_current_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete snapshot version under ``out_dir`` (versions sort by their timestamp)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(st.getPath().getName() for st in fs.listStatus(root)
                      if st.getPath().getName().startswith("version=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    if not versions:
        raise FileNotFoundError(f"no snapshot version under {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{versions[-1]}")


FAR_FUTURE = datetime(9999, 12, 31, tzinfo=timezone.utc)


def parity_mismatches(stats: DataFrame, latest: DataFrame) -> DataFrame:
    """Emails whose as-of value at a far-future time differs from the latest snapshot (expected: none)."""
    spine = stats.select("email").distinct().withColumn("_at", F.lit(FAR_FUTURE).cast("timestamp"))
    asof = asof_join(spine, stats, "email", "_at", "email", "created", ["charge_id"],
                     ["n_charges", "n_failures", "failure_rate"])
    a = asof.select(F.col("email").alias("_ae"), F.col("n_charges").alias("asof_n_charges"),
                    F.col("n_failures").alias("_af"), F.col("failure_rate").alias("_ar"))
    j = a.join(latest, a["_ae"] == latest["email"], "full_outer")
    differs = (
        j["_ae"].isNull() | j["email"].isNull()
        | ~j["asof_n_charges"].eqNullSafe(j["n_charges"]) | ~j["_af"].eqNullSafe(j["n_failures"])
        | ~j["_ar"].eqNullSafe(j["failure_rate"])
    )
    return j.where(differs).select(F.coalesce("_ae", "email").alias("email"), "asof_n_charges",
                                   F.col("n_charges").alias("latest_n_charges"))


def offline_online_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = charge_stats(spark, data_dir)
    return parity_mismatches(stats, latest_charge_stats(stats, None, None))


# ---------------------------------------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect); the tests compare both.

UNIQUE_CHARGES_SQL = "(SELECT DISTINCT ON (id) * FROM charges)"
UNIQUE_CHECKOUTS_SQL = "(SELECT DISTINCT ON (id) * FROM checkouts)"
UNIQUE_INTENTS_SQL = "(SELECT DISTINCT ON (id) * FROM payment_intents)"

CHARGE_STATS_SQL = f"""
SELECT id AS charge_id, email, created,
       CAST(row_number() OVER w AS BIGINT) AS n_charges,
       CAST(sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS n_failures,
       sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) OVER w / row_number() OVER w AS failure_rate
FROM {UNIQUE_CHARGES_SQL} c
WHERE email IS NOT NULL
WINDOW w AS (PARTITION BY email ORDER BY created, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PAYMENT_INTENT_STATS_SQL = f"""
WITH p AS (
  SELECT i.id, i.created, i.status, c.email
  FROM {UNIQUE_INTENTS_SQL} i JOIN customers c ON i.customer = c.id
  WHERE c.email IS NOT NULL
)
SELECT id AS payment_intent_id, email, created,
       CAST(row_number() OVER w AS BIGINT) AS n_payment_intents,
       CAST(sum(CASE WHEN status IN ('requires_payment_method', 'canceled') THEN 1 ELSE 0 END) OVER w AS BIGINT)
         AS n_failures,
       sum(CASE WHEN status IN ('requires_payment_method', 'canceled') THEN 1 ELSE 0 END) OVER w
         / row_number() OVER w AS failure_rate,
       CAST(sum(CASE WHEN status = 'succeeded' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS n_succeeded,
       sum(CASE WHEN status = 'succeeded' THEN 1 ELSE 0 END) OVER w / row_number() OVER w AS success_rate
FROM p
WINDOW w AS (PARTITION BY email ORDER BY created, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STORE_STATS_SQL = f"""
SELECT id AS checkout_id, store_id, created,
       avg(CASE WHEN status = 'complete' THEN 1.0 ELSE 0.0 END) OVER w AS store_success_rate,
       avg(coalesce(subscription_value, 0.0)) OVER w AS store_avg_value
FROM {UNIQUE_CHECKOUTS_SQL} c
WHERE store_id IS NOT NULL
WINDOW w AS (PARTITION BY store_id ORDER BY created, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_PROFILE_SQL = """
WITH firsts AS (
  SELECT id, CASE WHEN row_number() OVER (PARTITION BY fiscal_code, email ORDER BY created, id) = 1
                  THEN 1 ELSE 0 END AS is_first
  FROM customers WHERE fiscal_code IS NOT NULL
)
SELECT c.id AS customer_id, c.created,
       CASE WHEN c.fiscal_code IS NULL THEN NULL
            ELSE CAST(sum(coalesce(f.is_first, 0)) OVER (PARTITION BY c.fiscal_code ORDER BY c.created, c.id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS n_emails_per_fiscal_code,
       CASE WHEN c.residential_address_id IS NULL OR c.shipping_address_id IS NULL
                 OR c.residential_address_id <> c.shipping_address_id THEN 1 ELSE 0 END AS is_address_mismatch
FROM customers c LEFT JOIN firsts f ON c.id = f.id
"""

CARD_ATTRIBUTES_SQL = """
SELECT card_fingerprint, min(created) AS created,
       coalesce(arg_min(card_brand, (created, id)) FILTER (WHERE card_brand IS NOT NULL), '') AS card_brand,
       coalesce(arg_min(card_funding, (created, id)) FILTER (WHERE card_funding IS NOT NULL), '') AS card_funding,
       coalesce(arg_min(card_cvc_check, (created, id)) FILTER (WHERE card_cvc_check IS NOT NULL), '')
         AS card_cvc_check
FROM charges WHERE card_fingerprint IS NOT NULL
GROUP BY card_fingerprint
"""

BASE_CHECKOUTS_SQL = f"""
SELECT k.id, k.created, coalesce(k.customer, '') AS customer, c.email, coalesce(k.status, '') AS status,
       coalesce(k.mode, '') AS mode, coalesce(k.store_id, '') AS store_id, coalesce(k.category, '') AS category,
       coalesce(k.grade, '') AS grade, k.subscription_value
FROM {UNIQUE_CHECKOUTS_SQL} k JOIN customers c ON k.customer = c.id
WHERE c.email IS NOT NULL
"""

CHECKOUT_VELOCITY_SQL = f"""
WITH b AS ({BASE_CHECKOUTS_SQL})
SELECT a.id AS checkout_id, a.email, a.created,
       CAST(count(p.id) FILTER (WHERE p.created >= a.created - INTERVAL 7 DAY) AS BIGINT) AS n_checkouts_7d,
       CAST(count(p.id) FILTER (WHERE p.created >= a.created - INTERVAL 7 DAY AND p.status = 'expired') AS BIGINT)
         AS n_expired_7d,
       CASE WHEN count(p.id) FILTER (WHERE p.created >= a.created - INTERVAL 7 DAY) > 0
            THEN (count(p.id) FILTER (WHERE p.created >= a.created - INTERVAL 7 DAY AND p.status = 'expired'))
                 / (count(p.id) FILTER (WHERE p.created >= a.created - INTERVAL 7 DAY))
            ELSE 0.0 END AS expired_ratio_7d,
       CAST(count(DISTINCT p.category) AS BIGINT) AS n_distinct_categories_30d,
       CASE WHEN count(p.id) = 0 THEN 0.0 ELSE max(p.subscription_value) END AS max_value_30d
FROM b a LEFT JOIN b p
  ON p.email = a.email AND p.created >= a.created - INTERVAL 30 DAY
 AND (p.created < a.created OR (p.created = a.created AND p.id < a.id))
GROUP BY a.id, a.email, a.created
"""

LATEST_FEATURES_SQL = f"""
WITH s AS ({CHARGE_STATS_SQL})
SELECT email, arg_max(created, (created, charge_id)) AS created,
       arg_max(n_charges, (created, charge_id)) AS n_charges,
       arg_max(n_failures, (created, charge_id)) AS n_failures,
       arg_max(failure_rate, (created, charge_id)) AS failure_rate
FROM s
WHERE created >= TIMESTAMPTZ '2023-07-01 00:00:00+00' AND created <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY email
"""

BASE_CUSTOMERS_SQL = """
SELECT id AS customer_id, email, created, fiscal_code, gender, birth_date, birth_province, birth_country,
       birth_continent, residential_address_id, shipping_address_id, dunning_days,
       CASE WHEN card_owner_names_card_owner_names_match_score > 1
            THEN card_owner_names_card_owner_names_match_score / 1000
            ELSE card_owner_names_card_owner_names_match_score END AS card_owner_names_card_owner_names_match_score,
       CASE WHEN doc_name_email_match_score > 1 THEN doc_name_email_match_score / 1000
            ELSE doc_name_email_match_score END AS doc_name_email_match_score,
       CASE WHEN email_emails_match_score > 1 THEN email_emails_match_score / 1000
            ELSE email_emails_match_score END AS email_emails_match_score,
       CASE WHEN account_card_names_match_score > 1 THEN account_card_names_match_score / 1000
            ELSE account_card_names_match_score END AS account_card_names_match_score,
       high_end_count, high_end_rate
FROM customers
"""

BASE_PAYMENT_INTENTS_SQL = f"""
SELECT i.id, i.created, coalesce(i.customer, '') AS customer, c.email, coalesce(i.status, '') AS status,
       i.amount, i.amount_received, i.subscription_value, i.n_failures,
       coalesce(i.payment_error_code, '') AS payment_error_code
FROM {UNIQUE_INTENTS_SQL} i JOIN customers c ON i.customer = c.id
WHERE c.email IS NOT NULL
"""

BASE_STORES_SQL = """
SELECT coalesce(store_id, '') AS store_id, coalesce(name, '') AS name, coalesce(partner_name, '') AS partner_name,
       coalesce(store_name, '') AS store_name, coalesce(address, '') AS address, coalesce(zip, '') AS zip,
       coalesce(state, '') AS state, coalesce(province, '') AS province, coalesce(area, '') AS area,
       TIMESTAMPTZ '2020-01-01 00:00:00+00' AS created
FROM stores WHERE store_id IS NOT NULL
"""

BASE_CHARGES_SQL = f"""
SELECT id, created, coalesce(customer, '') AS customer, coalesce(failure_code, '') AS failure_code, paid,
       coalesce(payment_intent, '') AS payment_intent, coalesce(status, '') AS status, email, is_recurrent,
       coalesce(outcome_status, '') AS outcome_status, coalesce(outcome_risk, '') AS outcome_risk,
       coalesce(outcome_risk_level, '') AS outcome_risk_level, outcome_risk_score,
       coalesce(outcome_type, '') AS outcome_type, coalesce(card_fingerprint, '') AS card_fingerprint,
       coalesce(card_brand, '') AS card_brand, coalesce(card_funding, '') AS card_funding,
       coalesce(card_issuer, '') AS card_issuer, coalesce(card_cvc_check, '') AS card_cvc_check
FROM {UNIQUE_CHARGES_SQL} c WHERE email IS NOT NULL
"""
