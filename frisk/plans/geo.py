"""Geo-time features: time-of-day flags and smoothed fraud rates of a checkout's province and postal code.

For each checkout (all modes) the customer's residential address gives a province (trimmed state) and a postal
code; every address row with that id joins, so a repeated address id repeats the checkout.  All rows are in one
global order ``(created, checkout_id, province, postal)``; the prior rows of a row at ``t`` over ``w`` days are
the rows earlier in that order with ``created >= t - w``.

* national rate ``N_w``: fraud share of all prior rows (0 without prior rows);
* province ``w`` in 5/10/30/60 days: prior rows of the same province, shrunk toward ``N_w`` with weight 10;
* postal ``w`` in 5/10/30 days: prior rows of the same postal code, shrunk toward the province rate.

Scale: the province and postal windows use the bucketed look-back operator (no task holds a whole province).  The
national rate is a global window, which Spark would run on a single partition; instead prefix counts are built
per hour plus a small offset table with one row per hour, and the prefix at ``t - w`` is read by inserting probe
rows at ``t - w`` into their hour, ordered before data rows of the same instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.functions.columns import MICROS_PER_DAY, fraud_label, is_night, weekday_mon0
from frisk.operators.lookback import Lookback, positional_lookback
from frisk.session import stored, with_written_order
from frisk.sources.tables import read_table

PROVINCE_WINDOWS = (5, 10, 30, 60)
POSTAL_WINDOWS = (5, 10, 30)
PRIOR_WEIGHT = 10.0
MICROS_PER_HOUR = MICROS_PER_DAY // 24


def _valid(c: str):
    col = F.col(c)
    return col.isNotNull() & (col != "") & (col != "nan")


def geo_rows(checkouts: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per (checkout, address row of its customer's residential address id)."""
    k = checkouts.dropDuplicates(["id"]).select("id", "created", "customer")
    cust = customers.select(F.col("id").alias("_cid"), "email", fraud_label("dunning_days").alias("label"),
                            "residential_address_id")
    addr = addresses.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_aid"), F.trim("state").alias("province"), F.trim("postal_code").alias("postal"))
    j = k.join(cust, k["customer"] == cust["_cid"], "left")
    j = j.join(addr, j["residential_address_id"] == addr["_aid"], "left")
    return j.select(F.col("id").alias("checkout_id"), "created", "email", F.coalesce("label", F.lit(0)).alias("label"),
                    "province", "postal")


def numbered(rows: DataFrame) -> DataFrame:
    """The rows, written once, with ``_row``: whole numbers that rise in the global order of the rows."""
    order = [F.col(c).asc_nulls_first() for c in ("created", "checkout_id", "province", "postal")]
    return with_written_order(stored(rows.orderBy(*order), "geo_rows"), "_row")


def national_prior(rows: DataFrame, windows=PROVINCE_WINDOWS) -> DataFrame:
    """Count and label sum of all prior rows per window, for every row (keyed by _row)."""
    data = rows.select("_row", "created", "label", F.lit(1).alias("_kind"), F.lit(0).alias("_w"))
    probes = rows.select("_row", F.explode(F.array(*[F.lit(w) for w in windows])).alias("_w"), "created")
    since = F.timestamp_micros(F.unix_micros("created") - F.col("_w") * F.lit(MICROS_PER_DAY))
    probes = probes.select("_row", since.alias("created"), F.lit(0).alias("label"), F.lit(0).alias("_kind"), "_w")
    hour = F.floor(F.unix_micros("created") / F.lit(MICROS_PER_HOUR))
    u = data.unionByName(probes).withColumn("_hour", hour)
    w_hour = Window.partitionBy("_hour").orderBy(F.col("created"), F.col("_kind"), F.col("_row")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumns({"_cnt": F.coalesce(F.sum("_kind").over(w_hour), F.lit(0)),
                       "_lab": F.coalesce(F.sum(F.col("label") * F.col("_kind")).over(w_hour), F.lit(0))})
    per_hour = data.groupBy(hour.alias("_h")).agg(F.count(F.lit(1)).alias("_hn"), F.sum("label").alias("_hl"))
    # Totals of all earlier hours, for every hour between the first and the last with data.  The calendar is
    # bounded by the time span (one row per hour), not by the data size; probes before the first hour with data
    # find no offset and read 0.
    span = per_hour.agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_h")).join(per_hour, "_h", "left")
    before = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = calendar.select(F.col("_h").alias("_oh"),
                              F.coalesce(F.sum("_hn").over(before), F.lit(0)).alias("_on"),
                              F.coalesce(F.sum("_hl").over(before), F.lit(0)).alias("_ol"))
    u = u.join(offsets, u["_hour"] == offsets["_oh"], "left")
    u = u.withColumns({"_pos_n": F.coalesce(F.col("_on"), F.lit(0)) + F.col("_cnt"),
                       "_pos_l": F.coalesce(F.col("_ol"), F.lit(0)) + F.col("_lab")})
    agg = u.groupBy("_row").agg(
        F.max(F.when(F.col("_kind") == 1, F.col("_pos_n"))).alias("_p_n"),
        F.max(F.when(F.col("_kind") == 1, F.col("_pos_l"))).alias("_p_l"),
        *[F.max(F.when(F.col("_w") == w, F.col("_pos_n"))).alias(f"_c_n_{w}") for w in windows],
        *[F.max(F.when(F.col("_w") == w, F.col("_pos_l"))).alias(f"_c_l_{w}") for w in windows],
    )
    out = agg.select("_row", *[
        F.when(F.col("_p_n") - F.col(f"_c_n_{w}") > 0,
               (F.col("_p_l") - F.col(f"_c_l_{w}")) / (F.col("_p_n") - F.col(f"_c_n_{w}")))
        .otherwise(F.lit(0.0)).alias(f"_nat_{w}") for w in windows])
    return out


def _lookback_counts(rows: DataFrame, key: str, windows) -> DataFrame:
    """Prior rows and frauds of the same ``key`` per window, for every row with a valid one (keyed by _row)."""
    specs, label = [], F.col("label").cast("long")
    for w in windows:
        specs.append(Lookback(f"{key}_n_requests_{w}d", w, "count"))
        specs.append(Lookback(f"{key}_n_frauds_{w}d", w, "sum", label))
    valid = rows.where(_valid(key) & F.col("created").isNotNull()).select(key, "created", "_row", "label")
    return positional_lookback(valid, [key], "created", ["_row"], specs).select("_row", *[s.name for s in specs])


def geo_time_table(checkouts: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    # The three passes (national, province, postal) read and shuffle only a row's number, time, label and area.
    rows = numbered(geo_rows(checkouts, customers, addresses))
    province, postal = _lookback_counts(rows, "province", PROVINCE_WINDOWS), _lookback_counts(rows, "postal", POSTAL_WINDOWS)
    counts = {c: F.coalesce(c, F.lit(0)) for c in (*province.columns, *postal.columns) if c != "_row"}
    j = rows.select("_row", "checkout_id", "email", "created").join(national_prior(rows), "_row")
    j = j.join(province, "_row", "left").join(postal, "_row", "left").withColumns(counts)
    j = j.where(F.col("email").isNotNull())
    out = [F.col("checkout_id"), F.col("email"), F.col("created"),
           F.hour("created").cast("double").alias("checkout_hour"),
           weekday_mon0("created").cast("double").alias("checkout_dow"),
           (weekday_mon0("created") >= 5).cast("double").alias("is_weekend"),
           is_night("created").cast("double").alias("is_late_night")]
    prov_rate = {}
    for w in PROVINCE_WINDOWS:
        n, f = F.col(f"province_n_requests_{w}d"), F.col(f"province_n_frauds_{w}d")
        prov_rate[w] = (f + PRIOR_WEIGHT * F.col(f"_nat_{w}")) / (n + PRIOR_WEIGHT)
        out += [n.cast("double").alias(f"province_n_requests_{w}d"), f.cast("double").alias(f"province_n_frauds_{w}d"),
                prov_rate[w].alias(f"province_fraud_rate_{w}d")]
    for w in POSTAL_WINDOWS:
        n, f = F.col(f"postal_n_requests_{w}d"), F.col(f"postal_n_frauds_{w}d")
        out += [n.cast("double").alias(f"postal_n_requests_{w}d"), f.cast("double").alias(f"postal_n_frauds_{w}d"),
                ((f + PRIOR_WEIGHT * prov_rate[w]) / (n + PRIOR_WEIGHT)).alias(f"postal_fraud_rate_{w}d")]
    return j.select(*out)


def geo_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(geo_time_table(read_table(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"),
                                 read_table(spark, data_dir, "addresses")), "geo_time_features")


def _geo_sql() -> str:
    prov = ",\n".join(
        f"""  CAST(count(p.rn) FILTER (WHERE p.created >= a.created - INTERVAL {w} DAY AND p.province = a.province
                AND a.pv) AS DOUBLE) AS pn{w},
  CAST(coalesce(sum(p.label) FILTER (WHERE p.created >= a.created - INTERVAL {w} DAY AND p.province = a.province
                AND a.pv), 0) AS DOUBLE) AS pf{w},
  coalesce(avg(p.label) FILTER (WHERE p.created >= a.created - INTERVAL {w} DAY), 0.0) AS nat{w}"""
        for w in PROVINCE_WINDOWS)
    post = ",\n".join(
        f"""  CAST(count(p.rn) FILTER (WHERE p.created >= a.created - INTERVAL {w} DAY AND p.postal = a.postal
                AND a.sv) AS DOUBLE) AS sn{w},
  CAST(coalesce(sum(p.label) FILTER (WHERE p.created >= a.created - INTERVAL {w} DAY AND p.postal = a.postal
                AND a.sv), 0) AS DOUBLE) AS sf{w}"""
        for w in POSTAL_WINDOWS)
    cols = []
    for w in PROVINCE_WINDOWS:
        cols.append(f"pn{w} AS province_n_requests_{w}d, pf{w} AS province_n_frauds_{w}d, "
                    f"(pf{w} + 10 * nat{w}) / (pn{w} + 10) AS province_fraud_rate_{w}d")
    for w in POSTAL_WINDOWS:
        cols.append(f"sn{w} AS postal_n_requests_{w}d, sf{w} AS postal_n_frauds_{w}d, "
                    f"(sf{w} + 10 * ((pf{w} + 10 * nat{w}) / (pn{w} + 10))) / (sn{w} + 10) AS postal_fraud_rate_{w}d")
    return f"""
WITH r AS (
  SELECT k.id AS checkout_id, k.created, c.email, CASE WHEN c.dunning_days > 15 THEN 1 ELSE 0 END AS label,
         trim(a.state) AS province, trim(a.postal_code) AS postal
  FROM (SELECT DISTINCT ON (id) * FROM checkouts) k LEFT JOIN customers c ON k.customer = c.id
  LEFT JOIN (SELECT * FROM addresses WHERE id IS NOT NULL) a ON c.residential_address_id = a.id
), o AS (
  SELECT *, row_number() OVER (ORDER BY created, checkout_id NULLS FIRST, province NULLS FIRST,
                               postal NULLS FIRST) AS rn,
         coalesce(province NOT IN ('', 'nan'), false) AS pv, coalesce(postal NOT IN ('', 'nan'), false) AS sv
  FROM r
), g AS (
  SELECT a.checkout_id, a.email, a.created,
{prov},
{post}
  FROM o a LEFT JOIN o p ON p.rn < a.rn AND p.created >= a.created - INTERVAL 60 DAY
  GROUP BY a.rn, a.checkout_id, a.email, a.created
)
SELECT checkout_id, email, created, CAST(hour(created) AS DOUBLE) AS checkout_hour,
       CAST(isodow(created) - 1 AS DOUBLE) AS checkout_dow, CAST(isodow(created) >= 6 AS DOUBLE) AS is_weekend,
       CAST(hour(created) >= 22 OR hour(created) < 6 AS DOUBLE) AS is_late_night,
       {", ".join(cols)}
FROM g WHERE email IS NOT NULL
"""


GEO_TIME_FEATURES_SQL = _geo_sql()
