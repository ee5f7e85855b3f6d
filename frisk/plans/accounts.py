"""Rings of customer accounts: who is tied to whom by a shared email, fiscal code or payment card.

Fraudsters open several accounts but rarely change everything at once: one account shares its card with the second,
which shares its email with a third.  Each shared value links its holders to one of them, not each to each, so a card on
a million accounts gives a million links.  Connected components then follow chains of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import fraud_label
from frisk.operators.components import connected_components
from frisk.session import stored
from frisk.sources.tables import read_table


def shared_values(customers: DataFrame, charges: DataFrame) -> DataFrame:
    """(kind, value, customer) for emails, fiscal codes and cards, each once; blank values are left out.

    Emails are compared without case and surrounding spaces.  Cards come from charges of known customers.
    """
    own = customers.select(F.col("id").alias("customer"), F.inline(F.array(
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
        F.struct(F.lit("fiscal_code").alias("kind"), F.col("fiscal_code").alias("value")))))
    cards = charges.select("customer", F.lit("card").alias("kind"), F.col("card_fingerprint").alias("value")).distinct()
    cards = cards.join(customers.select(F.col("id").alias("customer")).distinct(), "customer", "left_semi")
    return own.unionByName(cards).where("trim(value) <> ''").select("kind", "value", "customer").distinct()


def account_links(held: DataFrame) -> DataFrame:
    """(customer, hub): every holder of a shared value with the smallest of them."""
    held = stored(held, "held_values")
    hubs = held.groupBy("kind", "value").agg(F.min("customer").alias("hub"), F.max("customer").alias("last"))
    return held.join(hubs.where("hub <> last").drop("last"), ["kind", "value"]).select("customer", "hub")


def group_accounts(customers: DataFrame, charges: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size, n_fraud) per customer; ``group_id`` is the smallest id of the group."""
    groups = connected_components(account_links(shared_values(customers, charges)), "customer", "hub")
    people = customers.groupBy(F.col("id").alias("customer_id")).agg(F.max(fraud_label("dunning_days")).alias("fraud"))
    people = people.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", "fraud", F.coalesce("component", "customer_id").alias("group_id"))
    sizes = people.groupBy("group_id").agg(F.count("*").alias("group_size"), F.sum("fraud").alias("n_fraud"))
    return people.join(sizes, "group_id").select("customer_id", "group_id", "group_size", "n_fraud")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers with the ring they belong to."""
    return group_accounts(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "charges"))
