"""How well the processor's charge risk score predicts the customer fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.functions.columns import fraud_label
from frisk.operators.metrics import average_precision, confusion_at, roc_auc
from frisk.sources.tables import read_table, unique_by_id

CONFUSION_THRESHOLDS = (50.0, 65.0, 75.0, 90.0)


def scored_charges(charges: DataFrame, customers: DataFrame) -> DataFrame:
    """Charges (one per id) of existing customers with a risk score, labelled by their customer."""
    labels = customers.select(F.col("id").alias("_cid"), fraud_label().alias("label"))
    c = charges.where(F.col("outcome_risk_score").isNotNull())
    return c.join(labels, c["customer"] == labels["_cid"], "inner").select("outcome_risk_score", "label")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    charges = read_table(spark, data_dir, "charges").where(F.col("outcome_risk_score").isNotNull())
    return scored_charges(unique_by_id(charges), read_table(spark, data_dir, "customers"))


def risk_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_rows(spark, data_dir), "outcome_risk_score", "label")


def risk_score_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_precision(_rows(spark, data_dir), "outcome_risk_score", "label")


def confusion_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_at(_rows(spark, data_dir), "outcome_risk_score", "label", CONFUSION_THRESHOLDS)


_SCORED_SQL = """
SELECT ch.outcome_risk_score AS s, CASE WHEN cu.dunning_days > 15 THEN 1 ELSE 0 END AS y
FROM (SELECT DISTINCT ON (id) * FROM charges) ch JOIN customers cu ON ch.customer = cu.id
WHERE ch.outcome_risk_score IS NOT NULL
"""

RISK_SCORE_ROC_AUC_SQL = f"""
WITH r AS ({_SCORED_SQL}),
pos AS (SELECT s FROM r WHERE y = 1), neg AS (SELECT s FROM r WHERE y = 0)
SELECT CAST((SELECT count(*) FROM r) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM pos) AS BIGINT) AS n_positive,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
         (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) FROM pos p, neg n)
         / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
"""

RISK_SCORE_AVERAGE_PRECISION_SQL = f"""
WITH r AS ({_SCORED_SQL}),
d AS (SELECT s, sum(y) AS p, count(*) AS n FROM r GROUP BY s),
c AS (SELECT s, p, sum(p) OVER (ORDER BY s DESC) AS cp, sum(n) OVER (ORDER BY s DESC) AS cn FROM d)
SELECT CAST((SELECT count(*) FROM r) AS BIGINT) AS n_rows, CAST((SELECT sum(y) FROM r) AS BIGINT) AS n_positive,
       CASE WHEN (SELECT sum(y) FROM r) > 0 THEN sum(p * cp / cn) / (SELECT sum(y) FROM r) END AS average_precision
FROM c
"""

CONFUSION_AT_THRESHOLD_SQL = f"""
WITH r AS ({_SCORED_SQL}),
c AS (SELECT t AS threshold, count(*) FILTER (WHERE s >= t AND y = 1) AS tp, count(*) FILTER (WHERE s >= t AND y = 0)
             AS fp, count(*) FILTER (WHERE s < t AND y = 1) AS fn, count(*) FILTER (WHERE s < t AND y = 0) AS tn
      FROM (VALUES (50.0), (65.0), (75.0), (90.0)) v(t), r GROUP BY t),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN precision + recall > 0 THEN 1.25 * precision * recall / (0.25 * precision + recall) ELSE 0.0 END
         AS f05,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM m
"""
