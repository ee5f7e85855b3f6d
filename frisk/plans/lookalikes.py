"""Customers whose email is a blocked one written slightly differently, which an exact match lets through.

Two texts that differ by at most one character share a *variant*: the text itself or the text without one of its
characters.  An equi-join on the variants' hashes therefore finds every pair without comparing all emails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import fraud_label
from frisk.sources.blacklist import blocked_emails
from frisk.sources.tables import read_table


def with_variants(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` once per variant of ``text``, whose hash is in ``variant``."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(
        F.concat(F.left(text, i - 1), F.substring(F.col(text), i + 1, F.char_length(text)))))
    return rows.withColumn("variant", F.explode(F.array_distinct(F.array_append(without, F.xxhash64(text)))))


def near_blocked(customers: DataFrame, blocked: DataFrame) -> DataFrame:
    """(customer_id, email, blocked_email, edits, is_fraud) for emails at most one character off a blocked one.

    Emails are compared without case and surrounding spaces.  Customers with a blocked email as it stands are left out.
    """
    compared = lambda email: F.lower(F.trim(email))
    people = customers.where("trim(email) <> ''").join(blocked.select("email"), "email", "left_anti").select(
        F.col("id").alias("customer_id"), "email", compared("email").alias("own"), (fraud_label() == 1).alias("is_fraud"))
    wanted = blocked.select(compared("email").alias("blocked_email")).where("blocked_email <> ''").distinct()
    met = with_variants(people, "own").join(with_variants(wanted, "blocked_email"), "variant")
    edits = F.levenshtein("own", "blocked_email")
    return met.select("customer_id", "email", "blocked_email", edits.alias("edits"), "is_fraud").where("edits <= 1").distinct()


def blacklist_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that slip past the blocked-email rule by a small change."""
    return near_blocked(read_table(spark, data_dir, "customers"), blocked_emails(read_table(spark, data_dir, "blacklist")))


BLACKLIST_LOOKALIKES_SQL = """
WITH raw AS (SELECT DISTINCT unnest(emails) AS email FROM blacklist),
b AS (SELECT DISTINCT lower(trim(email, ' ')) AS blocked_email FROM raw WHERE trim(email, ' ') <> ''),
c AS (SELECT id, email, lower(trim(email, ' ')) AS own, coalesce(dunning_days > 15, false) AS is_fraud FROM customers
      WHERE trim(email, ' ') <> '' AND email NOT IN (SELECT email FROM raw WHERE email IS NOT NULL))
SELECT id AS customer_id, email, blocked_email, CAST(levenshtein(own, blocked_email) AS INTEGER) AS edits, is_fraud
FROM c JOIN b ON abs(length(own) - length(blocked_email)) <= 1 AND levenshtein(own, blocked_email) <= 1
"""
