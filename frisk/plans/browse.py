"""Browsing checkouts: period, equality filters, case-insensitive search, time sort and one page.

Filters are plain predicates, so the period and equality filters reach the Parquet scan.  The page is a global
top-k (``orderBy(...).offset(...).limit(...)`` plans as a take-ordered over partitions, never a full sort on one
task), and the total is one aggregate row joined back.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import fraud_label
from frisk.plans.training import last_charge_per_intent
from frisk.sources.tables import read_table

PAGE_SIZE = 50


@dataclass(frozen=True)
class BrowseRequest:
    start: datetime = datetime(2024, 8, 10, tzinfo=timezone.utc)
    end: datetime = datetime(2024, 8, 31, tzinfo=timezone.utc)
    filters: dict = field(default_factory=dict)  # equality on mode, status, category, grade, is_fraud
    q: str | None = None
    order: str = "desc"
    page: int = 1
    size: int = PAGE_SIZE


def browse(checkouts: DataFrame, customers: DataFrame, charges: DataFrame, req: BrowseRequest) -> DataFrame:
    # Copies of a checkout are identical, so filtering first changes nothing and reaches the scan.
    k = checkouts.where((F.col("created") >= F.lit(req.start)) & (F.col("created") < F.lit(req.end)))
    for c in ("mode", "status", "category", "grade"):
        if req.filters.get(c) is not None:
            k = k.where(F.col(c) == F.lit(req.filters[c]))
    k = k.dropDuplicates(["id"])
    cust = customers.select(F.col("id").alias("_cid"), F.col("email"),
                            (fraud_label() == 1).alias("_fraud"))
    j = k.join(cust, k["customer"] == cust["_cid"], "left")
    j = j.withColumn("is_fraud", F.coalesce(F.col("_fraud"), F.lit(False)))
    if req.filters.get("is_fraud") is not None:
        j = j.where(F.col("is_fraud") == F.lit(bool(req.filters["is_fraud"])))
    if req.q is not None and req.q.strip():
        needle = req.q.strip().lower()
        hit = F.lit(False)
        for c in ("email", "customer", "sku"):
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        j = j.where(hit)
    rows = j.select(F.col("id").alias("checkout_id"), "created", "customer", "email", "sku", "status", "mode",
                    "category", "grade", "is_fraud", "payment_intent")
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    desc = req.order.lower() == "desc"
    order = [F.col("created").desc(), F.col("checkout_id").desc()] if desc else [F.col("created").asc(),
                                                                                   F.col("checkout_id").asc()]
    page = rows.orderBy(*order).offset((req.page - 1) * req.size).limit(req.size)
    # Only the charges of the page's own payment intents are looked at.
    asked = page.select("payment_intent").distinct()
    cards = last_charge_per_intent(charges.join(F.broadcast(asked), "payment_intent", "left_semi")).select("_pi", "card_brand")
    page = page.join(F.broadcast(cards), F.col("payment_intent") == F.col("_pi"), "left").drop("payment_intent", "_pi")
    pages = F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(req.size))).cast("long")
    return page.crossJoin(F.broadcast(total)).select(*page.columns, F.col("total").cast("long").alias("total"),
                                                     pages.alias("total_pages")).orderBy(*order)


def browse_checkouts(spark: SparkSession, data_dir: str, req: BrowseRequest | None = None) -> DataFrame:
    return browse(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"),
                  read_table(spark, data_dir, "charges"), req or BrowseRequest())


BROWSE_CHECKOUTS_SQL = """
WITH k AS (SELECT DISTINCT ON (id) * FROM checkouts
           WHERE created >= TIMESTAMPTZ '2024-08-10 00:00:00+00' AND created < TIMESTAMPTZ '2024-08-31 00:00:00+00'),
last AS (SELECT payment_intent, arg_max_null(card_brand, (created, id)) AS card_brand FROM charges
         WHERE payment_intent IS NOT NULL GROUP BY payment_intent),
r AS (SELECT k.id AS checkout_id, k.created, k.customer, c.email, k.sku, k.status, k.mode, k.category, k.grade,
             coalesce(c.dunning_days > 15, false) AS is_fraud, l.card_brand
      FROM k LEFT JOIN customers c ON k.customer = c.id LEFT JOIN last l ON k.payment_intent = l.payment_intent)
SELECT *, CAST((SELECT count(*) FROM r) AS BIGINT) AS total,
       CAST(greatest(1, ceil((SELECT count(*) FROM r) / 50)) AS BIGINT) AS total_pages
FROM r ORDER BY created DESC, checkout_id DESC LIMIT 50
"""
