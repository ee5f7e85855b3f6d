"""Training spine and point-in-time joins onto it.

The spine has one row per real checkout (mode payment or subscription) of a customer with a known email, the
fraud label of that customer, and request-time fields derived from the checkout itself.  Feature views are then
attached "as of" the checkout time, so no value from after the decision leaks into training.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import (
    UNKNOWN_KEY,
    as_int,
    card_flags,
    category_risk_tier,
    email_domain,
    fraud_label,
    has_high_end_device,
    is_night,
    is_smartphone_or_watch,
    is_storage_variant,
)
from frisk.operators.asof import asof_join
from frisk.operators.running import hour_bucket, running_totals
from frisk.plans import features as fe
from frisk.session import cut_lineage, new_work_dir
from frisk.sources.tables import read_table

REAL_MODES = ("payment", "subscription")

# Half-open UTC time splits of the training spine.
SPLITS = (
    ("train", datetime(2024, 3, 1, tzinfo=timezone.utc), datetime(2024, 8, 5, tzinfo=timezone.utc)),
    ("validation", datetime(2024, 8, 5, tzinfo=timezone.utc), datetime(2024, 8, 10, tzinfo=timezone.utc)),
    ("test", datetime(2024, 8, 10, tzinfo=timezone.utc), datetime(2024, 8, 31, tzinfo=timezone.utc)),
)


def split_of(ts: str | Column) -> Column:
    """Name of the time split holding ``ts`` (null outside all three)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    expr = None
    for name, lo, hi in SPLITS:
        cond = (t >= F.lit(lo)) & (t < F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def in_split(ts: str | Column, name: str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = next((lo, hi) for n, lo, hi in SPLITS if n == name)
    return (t >= F.lit(lo)) & (t < F.lit(hi))


# ---------------------------------------------------------------------------------------------------------------
# Spine


def build_spine(checkouts: DataFrame, customers: DataFrame) -> DataFrame:
    """One labelled row per real checkout (payment or subscription) of a customer with a known email."""
    real = checkouts.where(F.col("mode").isin(*REAL_MODES)).dropDuplicates(["id"])
    return build_spine_rows(real, customers.where(F.col("email").isNotNull()))


def build_spine_rows(checkouts: DataFrame, customers: DataFrame) -> DataFrame:
    """Spine columns for the given checkouts (one row per id) of existing customers, without further filters."""
    cust = customers.select(
        F.col("id").alias("customer_id"), "email", "dunning_days", "gender", "birth_date", "birth_province",
        "birth_country", "high_end_count",
    )
    j = checkouts.join(cust, checkouts["customer"] == cust["customer_id"], "inner")
    value = F.coalesce(F.col("subscription_value"), F.lit(0.0))
    return j.select(
        F.col("id").alias("checkout_id"), "customer_id", "email", "store_id",
        F.col("created").alias("event_timestamp"),
        fraud_label("dunning_days").alias("label"),
        "gender", "birth_date", "birth_province", "birth_country",
        as_int(has_high_end_device("high_end_count")).alias("has_high_end_device"),
        as_int(is_night("created")).alias("is_night_time"),
        value.alias("subscription_value"),
        as_int(value > 100).alias("is_high_value"),
        email_domain("email").alias("email_domain"),
        as_int(is_storage_variant("category")).alias("is_storage_variant"),
        as_int(is_smartphone_or_watch("category")).alias("is_smartphone_or_watch"),
        category_risk_tier("category").alias("category_risk_tier"),
    )


def training_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_spine(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"))


def first_charge_per_intent(charges: DataFrame) -> DataFrame:
    """Card attributes of the first charge (smallest created, id) of every payment intent, nulls included.

    An aggregation with ``min_by``: partial aggregation keeps hot intents cheap, repeated deliveries cannot change
    the minimum.
    """
    card = F.struct("card_fingerprint", "card_brand", "card_funding", "card_cvc_check")
    first = charges.where(F.col("payment_intent").isNotNull()).groupBy("payment_intent").agg(
        F.min_by(card, F.struct("created", "id")).alias("_card")
    )
    return first.select(
        F.col("payment_intent").alias("_pi"),
        *[F.col(f"_card.{c}").alias(c) for c in ("card_fingerprint", "card_brand", "card_funding", "card_cvc_check")],
    )


def last_charge_per_intent(charges: DataFrame) -> DataFrame:
    card = F.struct("card_fingerprint", "card_brand", "card_funding", "card_cvc_check")
    last = charges.where(F.col("payment_intent").isNotNull()).groupBy("payment_intent").agg(
        F.max_by(card, F.struct("created", "id")).alias("_card")
    )
    return last.select(
        F.col("payment_intent").alias("_pi"),
        *[F.col(f"_card.{c}").alias(c) for c in ("card_fingerprint", "card_brand", "card_funding", "card_cvc_check")],
    )


def card_of_checkouts(checkouts: DataFrame, charges: DataFrame) -> DataFrame:
    unique = checkouts.dropDuplicates(["id"]).select("id", "payment_intent")
    first = first_charge_per_intent(charges)
    j = unique.join(first, unique["payment_intent"] == first["_pi"], "left")
    fp = F.coalesce(F.col("card_fingerprint"), F.lit(UNKNOWN_KEY))
    brand, funding, cvc = (F.coalesce(F.col(c), F.lit("")) for c in ("card_brand", "card_funding", "card_cvc_check"))
    flags = card_flags(funding, cvc)
    return j.select(
        F.col("id").alias("checkout_id"), fp.alias("card_fingerprint"), brand.alias("card_brand"),
        funding.alias("card_funding"), cvc.alias("card_cvc_check"),
        *[as_int(flags[n]).alias(n) for n in
          ("is_debit_card", "is_prepaid_card", "card_cvc_fail", "card_cvc_unavailable", "is_high_risk_card")],
    )


def checkout_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_of_checkouts(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "charges"))


# ---------------------------------------------------------------------------------------------------------------
# As-of joins


STAT_VALUES = ("n_charges", "n_failures", "failure_rate")


def asof_charge_stats_of(spine: DataFrame, stats: DataFrame, ttl_seconds: int | None = None) -> DataFrame:
    left = spine.select("checkout_id", "email", "event_timestamp")
    out = asof_join(left, stats, "email", "event_timestamp", "email", "created", ["charge_id"], list(STAT_VALUES),
                    ttl_seconds=ttl_seconds)
    return out.select("checkout_id", "feature_created", *STAT_VALUES)


def asof_charge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof_charge_stats_of(training_spine(spark, data_dir), fe.running_charge_stats(read_table(spark, data_dir, "charges")))


DEFAULT_TTL_DAYS = 30


def asof_with_ttl(spark: SparkSession, data_dir: str, ttl_days: int = DEFAULT_TTL_DAYS) -> DataFrame:
    """As :func:`asof_charge_stats`, with values older than ``ttl_days`` read as absent (0 = no limit)."""
    ttl = ttl_days * 86_400 if ttl_days else None
    return asof_charge_stats_of(training_spine(spark, data_dir), fe.running_charge_stats(read_table(spark, data_dir, "charges")), ttl)


# ---------------------------------------------------------------------------------------------------------------
# Splits


def summarise_splits(spine: DataFrame) -> DataFrame:
    spark = spine.sparkSession
    names = spark.createDataFrame([(n, i) for i, (n, _, _) in enumerate(SPLITS)], "split string, _pos int")
    counts = spine.select(split_of("event_timestamp").alias("_split"), "label").where(F.col("_split").isNotNull())
    agg = counts.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_f"))
    j = names.join(agg, names["split"] == agg["_split"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    f = F.coalesce(F.col("_f"), F.lit(0)).cast("long")
    return j.select("split", n.alias("n_rows"), f.alias("n_fraud"),
                    F.when(n > 0, 100.0 * f / n).alias("fraud_pct"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits of the spine under one folder per run, then count their rows."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    spine = training_spine(spark, data_dir)
    path = write_splits(spine, new_work_dir(spark, "splits"), run_id)
    return summarise_splits(spark.read.schema(spine.schema).parquet(path))


def write_splits(rows: DataFrame, out_dir: str, run_id: str, ts: str = "event_timestamp") -> str:
    """Write train/validation/test under ``out_dir/run_id=<run_id>/split=<name>``; returns the run folder."""
    path = f"{out_dir.rstrip('/')}/run_id={run_id}"
    rows.withColumn("split", split_of(ts)).where(F.col("split").isNotNull()).write.mode("errorifexists") \
        .partitionBy("split").parquet(path)
    return path


def latest_run_dir(spark: SparkSession, out_dir: str) -> str:
    """The lexicographically last ``run_id=...`` folder under ``out_dir`` (run ids are sortable timestamps)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(conf)
    runs = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("run_id="))
    if not runs:
        raise FileNotFoundError(f"no run folder under {out_dir}")
    return f"{out_dir.rstrip('/')}/{runs[-1]}"


# ---------------------------------------------------------------------------------------------------------------
# Missing-view indicators

MISSING_SHARE_THRESHOLD = 0.20


def missing_view_flags(spine: DataFrame, charges: DataFrame, intents: DataFrame, customers: DataFrame,
                       addresses: DataFrame) -> DataFrame:
    """Per spine checkout: 1 when a feature view has no row at or before its time (wide form)."""
    first_charge = charges.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_ce")).agg(
        F.min("created").alias("_c_first"))
    emails = customers.where(F.col("email").isNotNull()).select(F.col("id").alias("_cid"), F.col("email").alias("_pe"))
    pi = intents.join(emails, intents["customer"] == emails["_cid"], "inner")
    first_pi = pi.groupBy("_pe").agg(F.min("created").alias("_p_first"))
    owned, _, _ = fe.clean_base_addresses(addresses, customers)
    owners = owned.select(F.col("customer_id").alias("_owner")).distinct()
    s = spine.select("checkout_id", "email", "customer_id", "event_timestamp")
    s = s.join(first_charge, s["email"] == first_charge["_ce"], "left")
    s = s.join(first_pi, s["email"] == first_pi["_pe"], "left")
    s = s.join(owners, s["customer_id"] == owners["_owner"], "left")
    absent = lambda first: F.when(F.col(first).isNull() | (F.col(first) > F.col("event_timestamp")), 1).otherwise(0)
    return s.select(
        "checkout_id",
        absent("_c_first").alias("charge_features__missing"),
        absent("_p_first").alias("pi_features__missing"),
        F.when(F.col("_owner").isNull(), 1).otherwise(0).alias("address_features__missing"),
    )


INDICATORS = ("charge_features__missing", "pi_features__missing", "address_features__missing")


def kept_indicators(flags: DataFrame, threshold: float = MISSING_SHARE_THRESHOLD) -> DataFrame:
    """Long form (checkout_id, indicator, value) of the indicators whose share of 1s is at least ``threshold``.

    The shares are one global aggregate row, joined back with a broadcast of that single row.  The flags are
    written once, since both the shares and the rows read them.
    """
    flags = cut_lineage(flags)
    shares = flags.agg(*[F.avg(c).alias(c) for c in INDICATORS])
    long_shares = shares.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_ind"), F.col(c).alias("_share")) for c in INDICATORS
    ])).alias("_s")).select("_s._ind", "_s._share")
    long = flags.select("checkout_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value")) for c in INDICATORS
    ])).alias("_r")).select("checkout_id", "_r.indicator", "_r.value")
    keep = long_shares.where(F.col("_share") >= threshold)
    return long.join(F.broadcast(keep), long["indicator"] == keep["_ind"], "inner").select(
        "checkout_id", "indicator", F.col("value").cast("int").alias("value"))


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = training_spine(spark, data_dir)
    flags = missing_view_flags(
        spine, read_table(spark, data_dir, "charges"), read_table(spark, data_dir, "payment_intents"),
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "addresses"),
    )
    return kept_indicators(flags)


# ---------------------------------------------------------------------------------------------------------------
# Decision context and request features


def resolve_context(checkouts: DataFrame, customers: DataFrame, charges: DataFrame
                    ) -> tuple[DataFrame, Observation]:
    """Checkout + customer + card of the first charge of its payment intent, one row per checkout.

    Checkouts whose customer is null or unknown are counted in the returned observation (``missing_customer``).
    """
    unique = checkouts.dropDuplicates(["id"])
    cust = customers.select(
        F.col("id").alias("customer_id"), "email", "fiscal_code", "gender", "birth_date", "birth_province",
        "birth_country", "high_end_count",
    )
    j = unique.join(cust, unique["customer"] == cust["customer_id"], "left")
    obs = Observation("checkout_context")
    j = j.observe(obs, F.count_if(F.col("customer_id").isNull()).alias("missing_customer"))
    j = j.where(F.col("customer_id").isNotNull())
    first = first_charge_per_intent(charges)
    j = j.join(first, j["payment_intent"] == first["_pi"], "left")
    out = j.select(
        F.col("id").alias("checkout_id"), "customer_id", "email", "fiscal_code", "store_id", "created",
        "subscription_value", "grade", "category", "gender", "birth_date", "birth_province", "birth_country",
        has_high_end_device("high_end_count").alias("has_high_end_device"),
        "card_fingerprint", "card_brand", "card_funding", "card_cvc_check",
    )
    return out, obs


def checkout_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved contexts, written once; the number of checkouts without a known customer is logged."""
    rows, missing = resolve_context(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"),
                                    read_table(spark, data_dir, "charges"))
    return fe.saved(rows, "checkout_context", missing)


REQUEST_TEXT = ("grade", "category", "gender", "birth_date", "birth_province", "birth_country")
CARD_TEXT = ("card_brand", "card_funding", "card_cvc_check")


def request_features_of(context: DataFrame) -> DataFrame:
    """The 23 request features of each checkout context, with defaults for missing values."""
    value = F.coalesce(F.col("subscription_value"), F.lit(0.0))
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in (*REQUEST_TEXT, *CARD_TEXT)}
    flags = card_flags(text["card_funding"], text["card_cvc_check"])
    storage = is_storage_variant("category")
    phone = is_smartphone_or_watch("category")
    b = lambda c: F.coalesce(c, F.lit(False))
    return context.select(
        "checkout_id", value.alias("subscription_value"),
        *[text[c].alias(c) for c in REQUEST_TEXT],
        b(F.col("has_high_end_device")).alias("has_high_end_device"),
        b(is_night("created")).alias("is_night_time"),
        (value > 100).alias("is_high_value"),
        F.coalesce(email_domain("email", empty_without_at=True), F.lit("")).alias("email_domain"),
        b(storage | phone).alias("is_high_risk_category"),
        b(storage).alias("is_storage_variant"),
        b(phone).alias("is_smartphone_or_watch"),
        category_risk_tier("category").alias("category_risk_tier"),
        *[text[c].alias(c) for c in CARD_TEXT],
        flags["is_debit_card"].alias("is_debit_card"),
        flags["is_prepaid_card"].alias("is_prepaid_card"),
        flags["is_high_risk_card"].alias("is_high_risk_card"),
        flags["card_cvc_fail"].alias("card_cvc_fail"),
        flags["card_cvc_unavailable"].alias("card_cvc_unavailable"),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_features_of(checkout_context(spark, data_dir))


# ---------------------------------------------------------------------------------------------------------------
# Payment history strictly before each checkout


def prior_intent_counts(checkouts: DataFrame, intents: DataFrame) -> DataFrame:
    """Per checkout, the customer's payment intents created strictly before it.

    Checkouts and intents are unioned per customer and ordered by (created, kind) with checkouts first at equal
    times, so a running total of intents read at a checkout row counts only strictly earlier intents.  The running
    totals are two-level (see :mod:`frisk.operators.running`), so a customer with a huge history never fills a
    task.
    """
    ck = checkouts.where(F.col("customer").isNotNull()).select(
        F.col("id").alias("_id"), "customer", "created", F.lit(0).alias("_kind"),
        F.lit(0).cast("long").alias("_i"), F.lit(0).cast("long").alias("_s"), F.lit(0).cast("long").alias("_f"),
    )
    pi = intents.where(F.col("customer").isNotNull()).select(
        F.col("id").alias("_id"), "customer", "created", F.lit(1).alias("_kind"),
        F.lit(1).cast("long").alias("_i"), (F.col("status") == "succeeded").cast("long").alias("_s"),
        F.col("status").isin(*fe.PI_FAILED_STATUSES).cast("long").alias("_f"),
    )
    rows = ck.unionByName(pi).withColumn("_rid", F.concat(F.col("_kind").cast("string"), F.lit(":"), F.col("_id")))
    out = running_totals(
        rows, ["customer"], ["created", "_kind", "_rid"],
        {"prior_intents": F.col("_i"), "prior_succeeded": F.col("_s"), "prior_failed": F.col("_f")},
        bucket=hour_bucket("created"), drop_copies_of="_rid",
    )
    out = out.where(F.col("_kind") == 0)
    return out.select(
        F.col("_id").alias("checkout_id"), "customer", "prior_intents", "prior_succeeded", "prior_failed",
        F.when(F.col("prior_intents") > 0, F.col("prior_succeeded") / F.col("prior_intents"))
        .alias("prior_success_rate"),
    )


def prior_intent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_intent_counts(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "payment_intents"))


# ---------------------------------------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect); the tests compare both.

SPINE_SQL = """
SELECT k.id AS checkout_id, c.id AS customer_id, c.email, k.store_id, k.created AS event_timestamp,
       CASE WHEN c.dunning_days > 15 THEN 1 ELSE 0 END AS label,
       c.gender, c.birth_date, c.birth_province, c.birth_country,
       CASE WHEN coalesce(TRY_CAST(c.high_end_count AS DOUBLE), 0) > 0 THEN 1 ELSE 0 END AS has_high_end_device,
       CASE WHEN hour(k.created) >= 22 OR hour(k.created) < 6 THEN 1 ELSE 0 END AS is_night_time,
       coalesce(k.subscription_value, 0.0) AS subscription_value,
       CASE WHEN coalesce(k.subscription_value, 0.0) > 100 THEN 1 ELSE 0 END AS is_high_value,
       lower(string_split(c.email, '@')[-1]) AS email_domain,
       CASE WHEN lower(trim(coalesce(k.category, ''))) SIMILAR TO '.*(gb|tb|cpu).*' THEN 1 ELSE 0 END
         AS is_storage_variant,
       CASE WHEN lower(trim(coalesce(k.category, ''))) SIMILAR TO '.*(smartphone|smartwatch).*' THEN 1 ELSE 0 END
         AS is_smartphone_or_watch,
       CASE WHEN lower(trim(coalesce(k.category, ''))) SIMILAR TO '.*(gb|tb|cpu).*' THEN 'high'
            WHEN lower(trim(coalesce(k.category, ''))) SIMILAR TO '.*(smartphone|smartwatch).*' THEN 'medium'
            ELSE 'low' END AS category_risk_tier
FROM (SELECT DISTINCT ON (id) * FROM checkouts) k JOIN customers c ON k.customer = c.id
WHERE k.mode IN ('payment', 'subscription') AND c.email IS NOT NULL
"""

CHECKOUT_CARD_SQL = """
WITH first AS (
  SELECT payment_intent,
         arg_min_null(card_fingerprint, (created, id)) AS fp, arg_min_null(card_brand, (created, id)) AS brand,
         arg_min_null(card_funding, (created, id)) AS funding, arg_min_null(card_cvc_check, (created, id)) AS cvc,
         count(*) AS n
  FROM charges WHERE payment_intent IS NOT NULL GROUP BY payment_intent
), j AS (
  SELECT k.id AS checkout_id, coalesce(f.fp, '__UNKNOWN__') AS card_fingerprint,
         coalesce(f.brand, '') AS card_brand, coalesce(f.funding, '') AS card_funding,
         coalesce(f.cvc, '') AS card_cvc_check
  FROM (SELECT DISTINCT ON (id) * FROM checkouts) k LEFT JOIN first f ON k.payment_intent = f.payment_intent
)
SELECT checkout_id, card_fingerprint, card_brand, card_funding, card_cvc_check,
       CASE WHEN lower(trim(card_funding)) = 'debit' THEN 1 ELSE 0 END AS is_debit_card,
       CASE WHEN lower(trim(card_funding)) = 'prepaid' THEN 1 ELSE 0 END AS is_prepaid_card,
       CASE WHEN lower(trim(card_cvc_check)) = 'fail' THEN 1 ELSE 0 END AS card_cvc_fail,
       CASE WHEN lower(trim(card_cvc_check)) = 'unavailable' THEN 1 ELSE 0 END AS card_cvc_unavailable,
       CASE WHEN lower(trim(card_funding)) = 'debit' OR lower(trim(card_cvc_check)) IN ('fail', 'unavailable')
            THEN 1 ELSE 0 END AS is_high_risk_card
FROM j
"""

ASOF_CHARGE_STATS_SQL = f"""
WITH s AS ({SPINE_SQL}), f AS ({fe.CHARGE_STATS_SQL})
SELECT s.checkout_id, max(f.created) AS feature_created,
       arg_max(f.n_charges, (f.created, f.charge_id)) AS n_charges,
       arg_max(f.n_failures, (f.created, f.charge_id)) AS n_failures,
       arg_max(f.failure_rate, (f.created, f.charge_id)) AS failure_rate
FROM s LEFT JOIN f ON s.email = f.email AND f.created <= s.event_timestamp
GROUP BY s.checkout_id
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({SPINE_SQL}), names(split, pos) AS (VALUES ('train', 0), ('validation', 1), ('test', 2)),
t AS (
  SELECT CASE WHEN event_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
                AND event_timestamp < TIMESTAMPTZ '2024-08-05 00:00:00+00' THEN 'train'
              WHEN event_timestamp >= TIMESTAMPTZ '2024-08-05 00:00:00+00'
                AND event_timestamp < TIMESTAMPTZ '2024-08-10 00:00:00+00' THEN 'validation'
              WHEN event_timestamp >= TIMESTAMPTZ '2024-08-10 00:00:00+00'
                AND event_timestamp < TIMESTAMPTZ '2024-08-31 00:00:00+00' THEN 'test' END AS split, label
  FROM s
)
SELECT n.split, CAST(count(t.split) AS BIGINT) AS n_rows, CAST(coalesce(sum(t.label), 0) AS BIGINT) AS n_fraud,
       CASE WHEN count(t.split) > 0 THEN 100.0 * coalesce(sum(t.label), 0) / count(t.split) END AS fraud_pct
FROM names n LEFT JOIN t ON n.split = t.split
GROUP BY n.split
"""

PRIOR_INTENT_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT ON (id) * FROM checkouts WHERE customer IS NOT NULL),
     p AS (SELECT DISTINCT ON (id) * FROM payment_intents)
SELECT k.id AS checkout_id, k.customer,
       CAST(count(p.id) AS BIGINT) AS prior_intents,
       CAST(count(p.id) FILTER (WHERE p.status = 'succeeded') AS BIGINT) AS prior_succeeded,
       CAST(count(p.id) FILTER (WHERE p.status IN ('requires_payment_method', 'canceled')) AS BIGINT) AS prior_failed,
       CASE WHEN count(p.id) > 0 THEN (count(p.id) FILTER (WHERE p.status = 'succeeded')) / count(p.id) END
         AS prior_success_rate
FROM k LEFT JOIN p ON p.customer = k.customer AND p.created < k.created
GROUP BY k.id, k.customer
"""

CHECKOUT_CONTEXT_SQL = """
WITH first AS (
  SELECT payment_intent,
         arg_min_null(card_fingerprint, (created, id)) AS card_fingerprint, arg_min_null(card_brand, (created, id)) AS card_brand,
         arg_min_null(card_funding, (created, id)) AS card_funding, arg_min_null(card_cvc_check, (created, id)) AS card_cvc_check
  FROM charges WHERE payment_intent IS NOT NULL GROUP BY payment_intent
)
SELECT k.id AS checkout_id, c.id AS customer_id, c.email, c.fiscal_code, k.store_id, k.created,
       k.subscription_value, k.grade, k.category, c.gender, c.birth_date, c.birth_province, c.birth_country,
       coalesce(TRY_CAST(c.high_end_count AS DOUBLE), 0) > 0 AS has_high_end_device,
       f.card_fingerprint, f.card_brand, f.card_funding, f.card_cvc_check
FROM (SELECT DISTINCT ON (id) * FROM checkouts) k JOIN customers c ON k.customer = c.id
LEFT JOIN first f ON k.payment_intent = f.payment_intent
"""
