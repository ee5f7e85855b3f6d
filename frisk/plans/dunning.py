"""When customers fell behind with their payments, rebuilt from the payment requests.

``dunning_days`` of a customer is one final figure.  The requests tell more: a delay starts with an unpaid one and ends
with the next paid one.  Counting the paid requests so far numbers the delays of a customer, so each delay is one group
of an aggregation, however many requests a customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.functions.columns import FRAUD_DUNNING_DAYS, MICROS_PER_DAY
from frisk.operators.running import hour_bucket, running_totals
from frisk.session import stored
from frisk.sources.tables import read_table

UNPAID = ("requires_payment_method", "canceled")
PAID = "succeeded"


def delays_of(intents: DataFrame) -> DataFrame:
    """(customer_id, first_intent, started_at, ended_at, n_unpaid, days, is_dunning) per delay.

    A delay that still runs has no ``ended_at`` and is counted up to the latest request of the table.  Requests without
    customer, and those neither paid nor unpaid, are left out; repeated deliveries count once.
    """
    known = intents.where((F.col("customer") != "") & F.col("status").isin(PAID, *UNPAID)).select(
        "id", "created", F.col("customer").alias("customer_id"), (F.col("status") == PAID).cast("int").alias("paid"))
    numbered = running_totals(known, ["customer_id"], ["created", "id"], {"n_paid": F.col("paid")}, hour_bucket("created"),
                              drop_copies_of="id")
    unpaid = F.col("paid") == 0
    delays = numbered.groupBy("customer_id", (F.col("n_paid") - F.col("paid")).alias("delay")).agg(
        F.min(F.when(unpaid, F.struct("created", "id"))).alias("first"), F.max(F.when(~unpaid, F.col("created"))).alias("ended_at"),
        F.count_if(unpaid).alias("n_unpaid")).where("n_unpaid > 0")
    latest = intents.agg(F.max("created").alias("latest"))
    days = (F.unix_micros(F.coalesce("ended_at", "latest")) - F.unix_micros("first.created")) / MICROS_PER_DAY
    return delays.crossJoin(F.broadcast(latest)).select(  # one row
        "customer_id", F.col("first.id").alias("first_intent"), F.col("first.created").alias("started_at"), "ended_at",
        "n_unpaid", days.alias("days"), (days > FRAUD_DUNNING_DAYS).alias("is_dunning"))


def dunning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a customer fell behind, and for how long."""
    return delays_of(read_table(spark, data_dir, "payment_intents"))


def month_number(ts: str | Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def late_by_cohort(customers: DataFrame, delays: DataFrame, intents: DataFrame) -> DataFrame:
    """(cohort, months_since, n_customers, n_late, late_pct) for each sign-up month and every month since.

    A customer turns late when their first long delay has lasted for the days that make it one.  Cohorts differ in age,
    so they can only be compared at the same number of months.
    """
    late = delays.where("is_dunning").groupBy(F.col("customer_id").alias("id")).agg(
        (F.min("started_at") + F.expr(f"INTERVAL {FRAUD_DUNNING_DAYS} DAYS")).alias("late_at"))
    people = customers.groupBy("id").agg(F.min("created").alias("created")).join(late, "id", "left")
    people = people.select(month_number("created").alias("month"), F.when(F.col("late_at").isNotNull(), F.greatest(
        month_number("late_at") - month_number("created"), F.lit(0))).alias("months_since"))  # null: never late
    turned = people.groupBy("month", "months_since").agg(F.count("*").alias("n"))
    turned = stored(turned, "cohorts")
    last = intents.agg(month_number(F.max("created")).alias("last"))
    sizes = turned.groupBy("month").agg(F.sum("n").alias("n_customers")).crossJoin(F.broadcast(last)).where("month <= last")
    grid = sizes.select("month", "n_customers", F.explode(F.expr("sequence(0, last - month)")).alias("months_since"))
    so_far = Window.partitionBy("month").orderBy("months_since")  # a row per calendar month
    filled = grid.join(turned, ["month", "months_since"], "left").withColumn("n_late", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return filled.select(first_day.alias("cohort"), "months_since", "n_customers", "n_late",
                         (100.0 * F.col("n_late") / F.col("n_customers")).alias("late_pct"))


def dunning_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers had fallen behind after any number of months."""
    intents = read_table(spark, data_dir, "payment_intents")
    return late_by_cohort(read_table(spark, data_dir, "customers"), delays_of(intents), intents)


DUNNING_HISTORY_SQL = f"""
WITH p AS (SELECT DISTINCT ON (id) * FROM payment_intents), k AS (
  SELECT id, created, customer, status = 'succeeded' AS paid,
         count(*) FILTER (WHERE status = 'succeeded') OVER (PARTITION BY customer ORDER BY created, id) AS n
  FROM p WHERE customer <> '' AND status IN ('succeeded', 'requires_payment_method', 'canceled')),
d AS (SELECT customer, n, min(created) AS started_at, arg_min(id, (created, id)) AS first_intent, count(*) AS n_unpaid
      FROM k WHERE NOT paid GROUP BY customer, n),
e AS (SELECT d.*, k.created AS ended_at, date_diff('microsecond', started_at, coalesce(k.created, (SELECT max(created) FROM p)))
        / {MICROS_PER_DAY}.0 AS days
      FROM d LEFT JOIN k ON k.customer = d.customer AND k.paid AND k.n = d.n + 1)
SELECT customer AS customer_id, first_intent, started_at, ended_at, n_unpaid, days, days > {FRAUD_DUNNING_DAYS} AS is_dunning FROM e
"""

DUNNING_VINTAGES_SQL = f"""
WITH h AS ({DUNNING_HISTORY_SQL}),
late AS (SELECT customer_id, min(started_at) + INTERVAL {FRAUD_DUNNING_DAYS} DAY AS late_at FROM h WHERE is_dunning GROUP BY ALL),
c AS (SELECT date_trunc('month', created) AS month, late_at FROM customers LEFT JOIN late ON id = customer_id),
cohorts AS (SELECT month, count(*) AS n_customers FROM c GROUP BY month),
grid AS (SELECT *, unnest(range(date_diff('month', month, (SELECT max(created) FROM payment_intents)) + 1)) AS months_since
         FROM cohorts)
SELECT CAST(g.month AS DATE) AS cohort, CAST(months_since AS INTEGER) AS months_since, n_customers,
       count(*) FILTER (WHERE late_at < g.month + to_months(CAST(months_since + 1 AS INTEGER))) AS n_late,
       100.0 * n_late / n_customers AS late_pct
FROM grid g JOIN c ON c.month = g.month GROUP BY g.month, months_since, n_customers
"""
