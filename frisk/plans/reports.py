"""Recurring reports: monthly customers, value histograms, and payment intents whose records disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import fraud_label
from frisk.sources.tables import read_table, unique_by_id

HISTOGRAM_BINS = {
    "customers": ("dunning_days", 50),
    "checkouts": ("subscription_value", 30),
    "payment_intents": ("n_failures", 20),
    "charges": ("outcome_risk_score", 30),
}


def monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers and their fraud rate in percent per month, months without new customers included.

    A month is named by its last day; an empty month has no fraud rate.
    """
    customers = read_table(spark, data_dir, "customers").select(
        F.trunc("created", "month").alias("first_day"), fraud_label().alias("label"))
    counts = customers.groupBy("first_day").agg(F.count("*").alias("n"), (100 * F.avg("label")).alias("fraud_rate"))
    span = counts.agg(F.min("first_day").alias("first"), F.max("first_day").alias("last"))
    months = span.where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("first_day"))
    return months.join(counts, "first_day", "left").select(
        F.last_day("first_day").alias("month"), F.coalesce("n", F.lit(0)).alias("total_customers"), "fraud_rate")


def histogram(df: DataFrame, column: str, bins: int, name: str) -> DataFrame:
    """Counts of finite values of ``column`` in ``bins`` intervals of equal width, empty ones included."""
    value = F.col(column).cast("double")
    values = df.select(value.alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != float("inf")))
    per_value = values.groupBy("v").agg(F.count("*").alias("n"))
    limits = per_value.agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low is not null")
    width = F.col("high") - F.col("low")
    place = F.when(width == 0, 0).otherwise(
        F.least(F.floor(F.try_divide(bins * (F.col("v") - F.col("low")), width)), F.lit(bins - 1))).cast("int")
    counts = per_value.crossJoin(F.broadcast(limits)).groupBy(place.alias("b")).agg(F.sum("n").alias("n"))
    edge = lambda i: F.col("low") + i * width / bins
    every = limits.select("low", "high", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return every.join(counts, F.col("bin") == F.col("b"), "left").select(
        F.lit(name).alias("column_name"), "bin", edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("high")).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        F.coalesce("n", F.lit(0)).alias("n"))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the audited amounts, scores and counts."""
    found = None
    for table, (column, bins) in HISTOGRAM_BINS.items():
        rows = unique_by_id(read_table(spark, data_dir, table).select("id", column))
        one = histogram(rows, column, bins, f"{table}.{column}")
        found = one if found is None else found.unionByName(one)
    return found


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment intents that disagree with their card charges, one row per intent and issue."""
    intents = unique_by_id(read_table(spark, data_dir, "payment_intents").select("id", "status", "latest_charge", "amount"))
    charges = unique_by_id(read_table(spark, data_dir, "charges").select(
        F.col("id").alias("charge"), "payment_intent", F.col("status").alias("charge_status")), "charge")
    latest = F.col("charge") == F.col("latest_charge")
    paid = F.col("charge_status") == "succeeded"
    joined = intents.join(charges, F.col("id") == F.col("payment_intent"), "left")
    facts = joined.groupBy("id", "status", "latest_charge", "amount").agg(
        F.count("charge").alias("n_charges"), F.count_if(paid).alias("n_succeeded"),
        F.count_if(latest).alias("n_latest"))
    succeeded = F.col("status") == "succeeded"
    issues = F.array_compact(F.array(
        F.when(succeeded & (F.col("n_succeeded") == 0), "paid_without_charge"),
        F.when(~succeeded & (F.col("n_succeeded") > 0), "charge_without_payment"),
        F.when(F.col("n_succeeded") > 1, "charged_twice"),
        F.when(F.col("latest_charge").isNotNull() & (F.col("n_latest") == 0), "latest_charge_wrong")))
    return facts.select(F.col("id").alias("payment_intent_id"), F.explode(issues).alias("issue"), "n_charges",
                        "n_succeeded", "amount")


# The same results in SQL (DuckDB dialect); the tests compare both.

MONTHLY_CUSTOMERS_SQL = """
WITH m AS (SELECT date_trunc('month', created) AS d, dunning_days FROM customers),
     months AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)) AS d FROM m)
SELECT last_day(months.d) AS month, count(m.d) AS total_customers,
       100.0 * avg(CASE WHEN m.d IS NULL THEN NULL WHEN dunning_days > 15 THEN 1 ELSE 0 END) AS fraud_rate
FROM months LEFT JOIN m USING (d) GROUP BY months.d
"""

NUMERIC_HISTOGRAMS_SQL = """
WITH v AS (
    SELECT 'customers.dunning_days' AS c, 50 AS k, dunning_days::DOUBLE AS x FROM (SELECT DISTINCT ON (id) * FROM customers)
    UNION ALL SELECT 'checkouts.subscription_value', 30, subscription_value FROM (SELECT DISTINCT ON (id) * FROM checkouts)
    UNION ALL SELECT 'payment_intents.n_failures', 20, n_failures FROM (SELECT DISTINCT ON (id) * FROM payment_intents)
    UNION ALL SELECT 'charges.outcome_risk_score', 30, outcome_risk_score FROM (SELECT DISTINCT ON (id) * FROM charges)),
f AS (SELECT * FROM v WHERE isfinite(x)),
e AS (SELECT c, k, min(x) AS lo, max(x) AS hi FROM f GROUP BY c, k),
b AS (SELECT *, unnest(range(k)) AS bin FROM e),
n AS (SELECT c, CASE WHEN lo = hi THEN 0 ELSE least(floor(k * (x - lo) / (hi - lo)), k - 1) END AS bin, count(*) AS n
      FROM f JOIN e USING (c, k) GROUP BY 1, 2)
SELECT c AS column_name, CAST(bin AS INTEGER) AS bin, lo + bin * (hi - lo) / k AS lower,
       CASE WHEN bin = k - 1 THEN hi ELSE lo + (bin + 1) * (hi - lo) / k END AS upper, coalesce(n, 0) AS n
FROM b LEFT JOIN n USING (c, bin)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT ON (id) * FROM payment_intents), c AS (SELECT DISTINCT ON (id) * FROM charges),
f AS (SELECT i.id, any_value(i.status) AS status, any_value(i.latest_charge) AS latest, any_value(i.amount) AS amount,
             count(c.id) AS n, count(*) FILTER (c.status = 'succeeded') AS s, count(*) FILTER (c.id = i.latest_charge) AS l
      FROM i LEFT JOIN c ON c.payment_intent = i.id GROUP BY i.id)
SELECT id AS payment_intent_id, issue, n AS n_charges, s AS n_succeeded, amount FROM f, (VALUES ('paid_without_charge'),
    ('charge_without_payment'), ('charged_twice'), ('latest_charge_wrong')) t(issue)
WHERE CASE issue WHEN 'paid_without_charge' THEN status = 'succeeded' AND s = 0
                 WHEN 'charge_without_payment' THEN status <> 'succeeded' AND s > 0
                 WHEN 'charged_twice' THEN s > 1 ELSE latest IS NOT NULL AND l = 0 END
"""
