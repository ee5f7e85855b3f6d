"""Data-quality and exploration audits of the source tables, each returned as a DataFrame.

Every audit is a grouped aggregation (partial aggregation runs map-side, so hot groups stay cheap); small result
tables are shaped with unpivots and joins against literal step/bucket tables of fixed size.  Tables with
repeated deliveries are reduced to one row per id unless an audit says "as delivered".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.functions.columns import MATCH_SCORE_COLUMNS, fraud_label, rescale_match_score, weekday_mon0
from frisk.operators.ranking import exact_quantiles, global_row_number
from frisk.sources.tables import SOURCE_TABLES, read_table, read_unique

FK_CHECKS = (
    ("checkouts", "customer", "customers", "id"),
    ("charges", "customer", "customers", "id"),
    ("payment_intents", "customer", "customers", "id"),
    ("checkouts", "payment_intent", "payment_intents", "id"),
    ("charges", "payment_intent", "payment_intents", "id"),
    ("checkouts", "store_id", "stores", "store_id"),
    ("customers", "residential_address_id", "addresses", "id"),
    ("customers", "shipping_address_id", "addresses", "id"),
    ("payment_intents", "latest_charge", "charges", "id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _pct(n: Column, d: Column) -> Column:
    return F.when(d > 0, 100.0 * n / d)


def _long(c: Column) -> Column:
    return c.cast("long")


def _unpivot_one_row(row: DataFrame, names: list[str], prefix_cols: dict[str, str]) -> DataFrame:
    """Turn one wide aggregate row into one row per name; ``prefix_cols`` maps output column -> template."""
    structs = [F.struct(F.lit(n).alias("_name"), *[F.col(t.format(n)).alias(o) for o, t in prefix_cols.items()])
               for n in names]
    return row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


# ---------------------------------------------------------------------------------------------------------------
# Profiles


def row_digests(df: DataFrame) -> DataFrame:
    """Distinct rows of a table as digests, with the count ``_cnt`` of each.

    A row is known by 128 bits of hashes and by which of its columns are null (``_m0``, ``_m1``, ... for 60 columns each),
    so only that is shuffled, never the row.
    """
    cols = df.columns
    marks = [sum(F.when(F.col(c).isNull(), 1 << i).otherwise(0).cast("long") for i, c in enumerate(cols[at:at + 60]))
             for at in range(0, len(cols), 60)]
    digest = {"_h": F.xxhash64(*cols), "_g": F.xxhash64(F.lit(1), *cols), **{f"_m{i}": m for i, m in enumerate(marks)}}
    return df.select(*[c.alias(n) for n, c in digest.items()]).groupBy(*digest).agg(F.count(F.lit(1)).alias("_cnt"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: type, rows, columns, fully repeated rows and nulls, all from the rows' digests."""
    cols = df.columns
    is_null = lambda i: F.col(f"_m{i // 60}").bitwiseAND(F.lit(1 << i % 60)) != 0
    stats = row_digests(df).agg(F.sum("_cnt").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                        *[F.sum(F.when(is_null(i), F.col("_cnt")).otherwise(0)).alias(f"_null_{i}") for i in range(len(cols))])
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_null_{i}").alias("n_nulls")) for i, c in enumerate(cols)]
    long = stats.select(F.coalesce("_rows", F.lit(0)).alias("_rows"), "_distinct",
                        F.explode(F.array(*structs)).alias("_s"))
    return long.select(
        F.lit(name).alias("table_name"), "_s.column_name", "_s.data_type", _long(F.col("_rows")).alias("n_rows"),
        F.lit(len(cols)).alias("n_columns"), _long(F.col("_rows") - F.col("_distinct")).alias("n_repeated_rows"),
        _long(F.coalesce(F.col("_s.n_nulls"), F.lit(0))).alias("n_nulls"),
        F.when(F.col("_rows") > 0, 100.0 * F.col("_s.n_nulls") / F.col("_rows")).alias("null_pct"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_all([profile_table(t, read_table(spark, data_dir, t)) for t in SOURCE_TABLES])


def null_counts(df: DataFrame) -> DataFrame:
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}")
                                                      for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("n")) for i, c in enumerate(cols)]
    long = row.select("_rows", F.explode(F.array(*structs)).alias("_s"))
    return long.select("_s.column_name", _long(F.col("_s.n")).alias("n_null"),
                       _pct(F.col("_s.n"), F.col("_rows")).alias("null_pct"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(read_table(spark, data_dir, "customers"))


SUMMARY_COLUMNS = ("amount", "amount_received", "subscription_value", "n_failures")


def describe_columns(df: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, exact linear-interpolated quartiles and max per numeric column.

    Columns are unpivoted to (column_name, value); moments come from one grouped aggregation and the quartiles
    from :func:`frisk.operators.ranking.exact_quantiles` (distributed, no per-group value buffer).
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_s")).select("_s.column_name", "_s.v")
    moments = long.groupBy("column_name").agg(
        _long(F.count("v")).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "column_name", "v", (0.25, 0.5, 0.75)).groupBy(F.col("column_name").alias("_c")).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"),
                                                                                  (0.75, "q75"))])
    j = moments.join(q, moments["column_name"] == q["_c"], "left")
    return j.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(read_table(spark, data_dir, "payment_intents"))


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency, share and rank (n desc, value asc, null last) of every value, null included.

    The ranking window runs over the aggregated table, one row per distinct value.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("value").asc_nulls_last()])
    return ranked.crossJoin(F.broadcast(total)).select(
        "value", _long(F.col("n")).alias("n"), (F.col("n") / F.col("_total")).alias("share"), F.col("rank").cast("int").alias("rank"),
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_value_counts(read_unique(spark, data_dir, "charges"), "failure_code")


# ---------------------------------------------------------------------------------------------------------------
# Keys and references


def duplicated_keys(df: DataFrame, column: str, source: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    stats = counts.agg(
        F.count_if(F.col("n_rows") > 1).alias("n_duplicate_keys"),
        F.max(F.when(F.col("n_rows") > 1, F.col("n_rows"))).alias("max_occurrences"),
        F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows")).otherwise(0)).alias("_dup_rows"),
        F.sum("n_rows").alias("_rows"),
    )
    dups = counts.where(F.col("n_rows") > 1)
    return dups.crossJoin(F.broadcast(stats)).select(
        F.lit(source).alias("source"), "key", _long(F.col("n_rows")).alias("n_rows"),
        _long(F.col("n_duplicate_keys")).alias("n_duplicate_keys"),
        _long(F.col("max_occurrences")).alias("max_occurrences"),
        (F.col("_dup_rows") / F.col("_rows")).alias("duplicate_rate"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicated_keys(read_table(spark, data_dir, "customers"), "email", "customers.email").unionByName(
        duplicated_keys(read_table(spark, data_dir, "addresses"), "id", "addresses.id"))


def occurrence_histogram(df: DataFrame, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.groupBy(_long(F.col("occurrences")).alias("occurrences")).agg(
        _long(F.count(F.lit(1))).alias("n_ids"))


def duplicate_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return occurrence_histogram(read_table(spark, data_dir, "addresses"), "id")


def fk_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """n_rows, n_null, n_invalid, n_valid of one foreign key (exact text match against distinct parent keys)."""
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("_pk")).distinct()
    c = child.select(F.col(column).alias("_fk"))
    j = c.join(keys, c["_fk"] == keys["_pk"], "left")
    agg = j.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_fk").isNull()).alias("n_null"),
        F.count_if(F.col("_fk").isNotNull() & F.col("_pk").isNull()).alias("n_invalid"),
        F.count_if(F.col("_pk").isNotNull()).alias("n_valid"),
    )
    return agg.select(
        F.lit(name).alias("fk"), *[_long(F.col(c)).alias(c) for c in ("n_rows", "n_null", "n_invalid", "n_valid")],
        _pct(F.col("n_null"), F.col("n_rows")).alias("null_pct"),
        _pct(F.col("n_valid"), F.col("n_rows") - F.col("n_null")).alias("valid_pct"),
    )


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([fk_counts(tables[c], col, tables[p], pcol, f"{c}.{col}") for c, col, p, pcol in FK_CHECKS])


def foreign_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return foreign_key_report({t: read_table(spark, data_dir, t) for t in SOURCE_TABLES})


def coverage_of(child: DataFrame, customers: DataFrame, name: str) -> DataFrame:
    ids = customers.select(F.col("id").alias("_cid"))
    n_customers = customers.agg(F.count(F.lit(1)).alias("_nc"))
    c = child.select("customer")
    j = c.join(ids, c["customer"] == ids["_cid"], "left")
    agg = j.agg(F.count(F.lit(1)).alias("child_rows"), F.count("_cid").alias("with_c"),
                F.count_distinct("_cid").alias("custs"))
    row = agg.crossJoin(n_customers)
    return row.select(
        F.lit(name).alias("child"), _long(F.col("child_rows")).alias("child_rows"),
        _long(F.col("with_c")).alias("child_rows_with_customer"),
        _pct(F.col("with_c"), F.col("child_rows")).alias("child_coverage_pct"),
        _long(F.col("custs")).alias("customers_with_child"),
        _pct(F.col("custs"), F.col("_nc")).alias("customer_coverage_pct"),
    )


def relationship_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customers")
    return _union_all([coverage_of(read_unique(spark, data_dir, t), customers, t)
                       for t in ("checkouts", "charges", "payment_intents")])


UNIQUE_KEYS = (("customers", "id"), ("checkouts", "id"), ("charges", "id"), ("payment_intents", "id"),
               ("addresses", "id"), ("stores", "store_id"))


def quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All checks with their violation counts (zero included)."""
    checks = []
    fk = foreign_key_report(tables).select(F.concat(F.lit("fk:"), F.col("fk")).alias("check_name"),
                                           F.col("n_invalid").alias("n_violations"))
    checks.append(fk)
    for t, k in UNIQUE_KEYS:
        counts = tables[t].where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_n"))
        checks.append(counts.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("n")).select(
            F.lit(f"unique:{t}.{k}").alias("check_name"), _long(F.coalesce(F.col("n"), F.lit(0))).alias("n_violations")))
    for t in SOURCE_TABLES:
        repeated = row_digests(tables[t]).agg(F.coalesce(F.sum(F.col("_cnt") - 1), F.lit(0)).alias("n"))
        checks.append(repeated.select(F.lit(f"repeat:{t}").alias("check_name"), _long(F.col("n")).alias("n_violations")))
    customers = tables["customers"]
    checks.append(_unpivot_one_row(
        customers.agg(*[F.count_if((F.col(c) < 0) | (F.col(c) > 1)).alias(c) for c in MATCH_SCORE_COLUMNS]),
        list(MATCH_SCORE_COLUMNS), {"n_violations": "{}"},
    ).select(F.concat(F.lit("range:"), F.col("_name")).alias("check_name"), _long(F.col("n_violations"))
             .alias("n_violations")))
    charges = tables["charges"]
    checks.append(charges.agg(F.count_if((F.col("outcome_risk_score") < 0) | (F.col("outcome_risk_score") > 100))
                              .alias("n")).select(F.lit("range:outcome_risk_score").alias("check_name"),
                                                  _long(F.col("n")).alias("n_violations")))
    return _union_all(checks)


def data_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t) for t in SOURCE_TABLES}
    return quality_checks(tables).where(F.col("n_violations") > 0)


# ---------------------------------------------------------------------------------------------------------------
# Customers


def address_presence(customers: DataFrame) -> DataFrame:
    spark = customers.sparkSession
    combos = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False)],
                                   "has_residential boolean, has_shipping boolean")
    counts = customers.groupBy(F.col("residential_address_id").isNotNull().alias("_r"),
                               F.col("shipping_address_id").isNotNull().alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"))
    total = customers.agg(F.count(F.lit(1)).alias("_t"))
    j = combos.join(counts, (combos["has_residential"] == counts["_r"]) & (combos["has_shipping"] == counts["_s"]),
                    "left").crossJoin(total)
    n = F.coalesce(F.col("_n"), F.lit(0))
    return j.select("has_residential", "has_shipping", _long(n).alias("n_customers"),
                    _pct(n, F.col("_t")).alias("pct"))


def address_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_presence(read_table(spark, data_dir, "customers"))


DUNNING_THRESHOLDS = (5, 10, 15, 20, 30, 45, 60)


def dunning_sweep(customers: DataFrame, thresholds=DUNNING_THRESHOLDS) -> DataFrame:
    row = customers.agg(F.count(F.lit(1)).alias("_t"),
                        *[F.count_if(F.col("dunning_days") > t).alias(f"_a{t}") for t in thresholds])
    structs = [F.struct(F.lit(t).alias("threshold"), F.col(f"_a{t}").alias("n")) for t in thresholds]
    long = row.select("_t", F.explode(F.array(*structs)).alias("_s"))
    return long.select("_s.threshold", _long(F.col("_s.n")).alias("n_above"), _pct(F.col("_s.n"), F.col("_t"))
                       .alias("pct"))


def dunning_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return dunning_sweep(read_table(spark, data_dir, "customers"))


CUSTOMER_NUMERIC = (*MATCH_SCORE_COLUMNS, "high_end_count", "high_end_rate")


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation, null when either side has zero variance."""
    return F.when((F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0), F.corr(x, y))


def correlations_with_label(df: DataFrame, columns, label: Column) -> DataFrame:
    long = df.select(label.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_x")) for c in columns
    ])).alias("_s")).select("_s.column_name", "_s._x", "_y").where(F.col("_x").isNotNull())
    agg = long.groupBy("column_name").agg(_long(F.count(F.lit(1))).alias("n_pairs"),
                                          guarded_corr(F.col("_x"), F.col("_y").cast("double")).alias("correlation"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(agg, "column_name", "left").select(
        "column_name", _long(F.coalesce(F.col("n_pairs"), F.lit(0))).alias("n_pairs"), "correlation")


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customers")
    return correlations_with_label(customers, CUSTOMER_NUMERIC, fraud_label())


def group_fraud_rates(customers: DataFrame) -> DataFrame:
    email_counts = customers.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_e")).agg(
        F.count(F.lit(1)).alias("_ne"))
    c = customers.join(email_counts, customers["email"] == email_counts["_e"], "left")
    shared = F.when(F.coalesce(F.col("_ne"), F.lit(0)) > 1, "true").otherwise("false")
    has_res = F.when(F.col("residential_address_id").isNotNull(), "true").otherwise("false")
    groups = {"gender": F.col("gender"), "birth_country": F.col("birth_country"), "shared_email": shared,
              "has_residential_address": has_res}
    long = c.select(fraud_label().alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(g).alias("grouping"), e.cast("string").alias("grp")) for g, e in groups.items()
    ])).alias("_s")).select("_s.grouping", "_s.grp", "_y")
    agg = long.groupBy("grouping", "grp").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("f"))
    return agg.select("grouping", "grp", _long(F.col("n")).alias("n_customers"), _long(F.col("f")).alias("n_fraud"),
                      (F.col("f") / F.col("n")).alias("fraud_rate"))


def fraud_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_fraud_rates(read_table(spark, data_dir, "customers"))


def domain_fraud(customers: DataFrame, min_customers: int = 10, min_rate: float = 0.15) -> DataFrame:
    c = customers.where(F.col("email").contains("@"))
    domain = F.trim(F.lower(F.substring_index("email", "@", -1)))
    agg = c.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("n"), F.sum(fraud_label()).alias("f"))
    out = agg.select("domain", _long(F.col("n")).alias("n_customers"), _long(F.col("f")).alias("n_fraud"),
                     (F.col("f") / F.col("n")).alias("fraud_rate"))
    return out.where((F.col("n_customers") >= min_customers) & (F.col("fraud_rate") > min_rate))


def email_domain_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_fraud(read_table(spark, data_dir, "customers"))


def many_customer_emails(customers: DataFrame) -> DataFrame:
    agg = customers.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count_distinct("id").alias("n")).where(F.col("n") >= 2)
    ranked = global_row_number(agg, [F.col("n").desc(), F.col("email").asc()])
    return ranked.select("email", _long(F.col("n")).alias("n_customers"), F.col("rank").cast("int").alias("rank"))


def emails_with_many_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return many_customer_emails(read_table(spark, data_dir, "customers"))


def class_means(customers: DataFrame) -> DataFrame:
    cols = {c: rescale_match_score(c) for c in MATCH_SCORE_COLUMNS}
    cols.update({"high_end_count": F.col("high_end_count").cast("double"), "high_end_rate": F.col("high_end_rate")})
    long = customers.select(fraud_label().alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), e.alias("_x")) for c, e in cols.items()
    ])).alias("_s")).select("_s.column_name", "_s._x", "_y")
    agg = long.groupBy("column_name").agg(F.avg(F.when(F.col("_y") == 1, F.col("_x"))).alias("mean_fraud"),
                                          F.avg(F.when(F.col("_y") == 0, F.col("_x"))).alias("mean_clean"))
    return agg.select("column_name", "mean_fraud", "mean_clean", (F.col("mean_fraud") - F.col("mean_clean"))
                      .alias("diff"))


def class_conditional_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_means(read_table(spark, data_dir, "customers"))


# ---------------------------------------------------------------------------------------------------------------
# Addresses and stores


FIVE_DIGITS = "^[0-9]{5}$"


def postal_lengths(addresses: DataFrame) -> DataFrame:
    codes = addresses.where(F.col("postal_code").isNotNull())
    agg = codes.groupBy(F.length("postal_code").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    totals = codes.agg(F.count(F.lit(1)).alias("_t"), F.count_if(F.col("postal_code").rlike(FIVE_DIGITS))
                       .alias("_valid"))
    return agg.crossJoin(F.broadcast(totals)).select(
        "length", _long(F.col("n")).alias("n"), _pct(F.col("n"), F.col("_t")).alias("pct"),
        (F.col("_valid") / F.col("_t")).alias("valid_share"))


def postal_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return postal_lengths(read_table(spark, data_dir, "addresses"))


def composite_address_reuse(addresses: DataFrame) -> DataFrame:
    key = F.concat_ws("_", "city", "state", "postal_code")
    agg = addresses.groupBy(key.alias("address_key")).agg(F.count(F.lit(1)).alias("n"),
                                                          F.count_distinct("id").alias("d"))
    return agg.where(F.col("n") >= 2).select("address_key", _long(F.col("n")).alias("n_rows"),
                                             _long(F.col("d")).alias("n_distinct_ids"))


def reused_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return composite_address_reuse(read_table(spark, data_dir, "addresses"))


def region_sets(stores: DataFrame, addresses: DataFrame) -> DataFrame:
    def clean(df):
        t = F.trim(F.col("state"))
        return df.where(t.isNotNull() & (t != "") & (t != "nan")).withColumn("_region", t)
    s = clean(stores).groupBy("_region").agg(F.count_distinct("store_id").alias("_ns"))
    a = clean(addresses).select("_region").distinct().withColumn("_in_a", F.lit(True))
    j = s.join(a, "_region", "full_outer")
    return j.select(F.col("_region").alias("region"), F.col("_ns").isNotNull().alias("in_stores"),
                    F.coalesce(F.col("_in_a"), F.lit(False)).alias("in_addresses"),
                    _long(F.coalesce(F.col("_ns"), F.lit(0))).alias("n_stores"))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_sets(read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "addresses"))


def partner_store_counts(stores: DataFrame) -> DataFrame:
    agg = stores.groupBy("partner_name").agg(F.count_distinct("store_id").alias("n"))
    return agg.select("partner_name", _long(F.col("n")).alias("n_stores"), (F.col("n") >= 5).alias("is_major"),
                      (F.col("n") == 1).alias("is_single"))


def partner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_store_counts(read_table(spark, data_dir, "stores"))


ONLINE_PATTERN = "(?i)(b2c|online|web)"


def partner_group_counts(stores: DataFrame, checkouts: DataFrame) -> DataFrame:
    s = stores.select(F.trim("partner_name").alias("partner_group"),
                      F.when(F.col("partner_name").rlike(ONLINE_PATTERN), "online").otherwise("physical")
                      .alias("channel"), "store_id").distinct()
    per_store = checkouts.where(F.col("store_id").isNotNull()).groupBy(F.col("store_id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_n"))
    j = s.join(per_store, s["store_id"] == per_store["_sid"], "left")
    agg = j.groupBy("partner_group", "channel").agg(F.count_distinct("store_id").alias("n_stores"),
                                                    F.sum(F.coalesce(F.col("_n"), F.lit(0))).alias("n_checkouts"))
    return agg.select("partner_group", "channel", _long(F.col("n_stores")).alias("n_stores"),
                      _long(F.col("n_checkouts")).alias("n_checkouts"), (F.col("n_stores") >= 5).alias("is_major"))


def partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_group_counts(read_table(spark, data_dir, "stores"), read_unique(spark, data_dir, "checkouts"))


def top_stores(checkouts: DataFrame, min_checkouts: int = 10, k: int = 10) -> DataFrame:
    agg = checkouts.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "complete").alias("c"))
    kept = agg.where(F.col("n") >= min_checkouts).orderBy(F.col("n").desc(), F.col("store_id").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("store_id").asc())
    return kept.select("store_id", _long(F.col("n")).alias("n_checkouts"), _long(F.col("c")).alias("n_complete"),
                       (F.col("c") / F.col("n")).alias("completion_rate"), F.row_number().over(w).alias("rank"))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stores(read_unique(spark, data_dir, "checkouts"))


# ---------------------------------------------------------------------------------------------------------------
# Checkouts


def temporal_counts(checkouts: DataFrame) -> DataFrame:
    long = checkouts.select(F.explode(F.array(
        F.struct(F.lit("hour").alias("dimension"), F.hour("created").alias("bucket")),
        F.struct(F.lit("dow").alias("dimension"), weekday_mon0("created").alias("bucket")),
        F.struct(F.lit("month").alias("dimension"), F.month("created").alias("bucket")),
    )).alias("_s")).select("_s.dimension", F.col("_s.bucket").cast("int").alias("bucket"))
    return long.groupBy("dimension", "bucket").agg(_long(F.count(F.lit(1))).alias("n"))


def temporal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_counts(read_unique(spark, data_dir, "checkouts"))


def iqr_outlier_counts(df: DataFrame, column: str) -> DataFrame:
    v = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    qs = exact_quantiles(v.withColumn("_all", F.lit(1)), "_all", "v", (0.25, 0.75))
    q = qs.agg(F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
               F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    q = q.select("q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    q = q.withColumn("upper", F.col("q3") + 3 * F.col("iqr"))
    j = v.crossJoin(F.broadcast(q))
    return j.agg(*[F.max(c).alias(c) for c in q.columns], _long(F.count_if(F.col("v") > F.col("upper"))).alias("n_outliers"), _long(F.count(F.lit(1))).alias("n_values"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_outlier_counts(read_unique(spark, data_dir, "checkouts"), "subscription_value")


def nulls_per_group(df: DataFrame, group: str) -> DataFrame:
    cols = df.columns
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"),
                                *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("n")) for i, c in enumerate(cols)]
    long = agg.select(group, "_rows", F.explode(F.array(*structs)).alias("_s"))
    return long.select(group, "_s.column_name", _long(F.col("_rows")).alias("n_rows"),
                       _long(F.col("_s.n")).alias("n_null"), _pct(F.col("_s.n"), F.col("_rows")).alias("null_pct"))


def nulls_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return nulls_per_group(read_unique(spark, data_dir, "checkouts"), "mode")


def funnel_steps(checkouts: DataFrame) -> DataFrame:
    real = F.col("mode").isin("payment", "subscription")
    row = checkouts.agg(F.count(F.lit(1)).alias("s1"), F.count_if(real).alias("s2"),
                        F.count_if(real & (F.col("status") == "complete")).alias("s3"))
    steps = F.array(
        F.struct(F.lit(1).alias("step_no"), F.lit("all").alias("step"), F.col("s1").alias("n"), F.col("s1").alias("p")),
        F.struct(F.lit(2).alias("step_no"), F.lit("payment_request").alias("step"), F.col("s2").alias("n"),
                 F.col("s1").alias("p")),
        F.struct(F.lit(3).alias("step_no"), F.lit("complete").alias("step"), F.col("s3").alias("n"),
                 F.col("s2").alias("p")),
    )
    long = row.select("s1", F.explode(steps).alias("_s"))
    return long.select("_s.step_no", "_s.step", _long(F.col("_s.n")).alias("n"),
                       _pct(F.col("_s.n"), F.col("s1")).alias("pct_of_first"),
                       _pct(F.col("_s.n"), F.col("_s.p")).alias("pct_of_previous"))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_steps(read_unique(spark, data_dir, "checkouts"))


INTENT_STATUS_ORDER = ("succeeded", "requires_payment_method", "canceled", "requires_action", "processing")


def status_funnel(intents: DataFrame, order=INTENT_STATUS_ORDER) -> DataFrame:
    spark = intents.sparkSession
    listed = spark.createDataFrame([(s, i) for i, s in enumerate(order)], "status string, _fixed int")
    counts = intents.groupBy("status").agg(F.count(F.lit(1)).alias("_n"))
    total = intents.agg(F.count(F.lit(1)).alias("_t"))
    j = listed.join(counts, "status", "full_outer").crossJoin(total)
    w = Window.orderBy(F.coalesce(F.col("_fixed"), F.lit(len(order))), F.col("status"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return j.select(F.row_number().over(w).alias("position"), "status", _long(n).alias("n"),
                    _pct(n, F.col("_t")).alias("pct"))


def intent_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_funnel(read_unique(spark, data_dir, "payment_intents"))


def crosstab_row_pct(df: DataFrame, a: str, b: str) -> DataFrame:
    d = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = d.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    totals = d.groupBy(F.col(a).alias("_a")).agg(F.count(F.lit(1)).alias("_t"))
    j = counts.join(totals, counts[a] == totals["_a"])
    return j.select(a, b, _long(F.col("n")).alias("n"), (100.0 * F.col("n") / F.col("_t")).alias("row_pct"))


def category_grade_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab_row_pct(read_unique(spark, data_dir, "checkouts"), "category", "grade")


def crosstab_margins(df: DataFrame, a: str, b: str) -> DataFrame:
    """Two-way counts plus row, column and grand totals labelled 'All' (``cube`` with grouping ids)."""
    d = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    agg = d.cube(a, b).agg(F.count(F.lit(1)).alias("n"), F.grouping(a).alias("_ga"), F.grouping(b).alias("_gb"))
    return agg.select(F.when(F.col("_ga") == 1, F.lit("All")).otherwise(F.col(a)).alias(a),
                      F.when(F.col("_gb") == 1, F.lit("All")).otherwise(F.col(b)).alias(b),
                      _long(F.col("n")).alias("n"))


def charge_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstab_margins(read_unique(spark, data_dir, "charges"), "status", "card_funding")


VALUE_BUCKETS = ((0.0, 20.0), (20.0, 40.0), (40.0, 60.0), (60.0, 80.0), (80.0, 100.0), (100.0, 200.0),
                 (200.0, 300.0))


def half_open_buckets(df: DataFrame, column: str, buckets=VALUE_BUCKETS) -> DataFrame:
    v = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    row = v.agg(F.count(F.lit(1)).alias("_t"),
                *[F.count_if((F.col("v") >= lo) & (F.col("v") < hi)).alias(f"_b{i}") for i, (lo, hi) in
                  enumerate(buckets)])
    structs = [F.struct(F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), F.col(f"_b{i}").alias("n"))
               for i, (lo, hi) in enumerate(buckets)]
    long = row.select("_t", F.explode(F.array(*structs)).alias("_s"))
    return long.select("_s.lower", "_s.upper", _long(F.col("_s.n")).alias("n"), _pct(F.col("_s.n"), F.col("_t"))
                       .alias("pct"))


def subscription_value_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return half_open_buckets(read_unique(spark, data_dir, "checkouts"), "subscription_value")


ADDONS = ("has_linked_products", "has_vetrino", "has_protezione_totale", "has_protezione_furto")


def addon_completion(checkouts: DataFrame, addons=ADDONS) -> DataFrame:
    long = checkouts.select((F.col("status") == "complete").alias("_c"), F.explode(F.array(*[
        F.struct(F.lit(a).alias("addon"), F.col(a).alias("flag")) for a in addons
    ])).alias("_s")).select("_s.addon", "_s.flag", "_c").where(F.col("flag").isNotNull())
    agg = long.groupBy("addon", "flag").agg(F.count(F.lit(1)).alias("n"), F.count_if("_c").alias("c"))
    return agg.select("addon", "flag", _long(F.col("n")).alias("n"), _long(F.col("c")).alias("n_complete"),
                      (F.col("c") / F.col("n")).alias("completion_rate"))


def addon_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return addon_completion(read_unique(spark, data_dir, "checkouts"))


# ---------------------------------------------------------------------------------------------------------------
# Payment intents


FAILURE_BINS = (("0", -1, 0), ("1-2", 0, 2), ("3-5", 2, 5), ("6-10", 5, 10), ("11-100", 10, 100))


def failure_bin_success(intents: DataFrame, bins=FAILURE_BINS) -> DataFrame:
    """Right-closed bins (lo, hi] of n_failures with the success share per bin, empty bins included."""
    v = intents.where(F.col("n_failures").isNotNull())
    ok = F.col("status") == "succeeded"
    row = v.agg(*[F.count_if((F.col("n_failures") > lo) & (F.col("n_failures") <= hi)).alias(f"_n{i}")
                  for i, (_, lo, hi) in enumerate(bins)],
                *[F.count_if((F.col("n_failures") > lo) & (F.col("n_failures") <= hi) & ok).alias(f"_s{i}")
                  for i, (_, lo, hi) in enumerate(bins)])
    structs = [F.struct(F.lit(name).alias("bin"), F.col(f"_n{i}").alias("n"), F.col(f"_s{i}").alias("s"))
               for i, (name, _, _) in enumerate(bins)]
    long = row.select(F.explode(F.array(*structs)).alias("_x"))
    return long.select("_x.bin", _long(F.col("_x.n")).alias("n"),
                       F.when(F.col("_x.n") > 0, F.col("_x.s") / F.col("_x.n")).alias("success_rate"))


def failure_bins_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_bin_success(read_unique(spark, data_dir, "payment_intents"))


def paid_classes(intents: DataFrame) -> DataFrame:
    v = intents.where(F.col("amount").isNotNull() & F.col("amount_received").isNotNull())
    full = F.col("amount_received") >= F.col("amount")
    none = F.col("amount_received") <= 0
    partial = (F.col("amount_received") > 0) & (F.col("amount_received") < F.col("amount"))
    row = v.agg(F.count(F.lit(1)).alias("_t"), F.count_if(full).alias("_f"), F.count_if(partial & ~full).alias("_p"),
                F.count_if(none & ~full).alias("_z"))
    structs = [F.struct(F.lit(n).alias("class"), F.col(c).alias("n")) for n, c in
               (("full", "_f"), ("partial", "_p"), ("none", "_z"))]
    long = row.select("_t", F.explode(F.array(*structs)).alias("_s"))
    return long.select("_s.class", _long(F.col("_s.n")).alias("n"), _pct(F.col("_s.n"), F.col("_t")).alias("pct"))


def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return paid_classes(read_unique(spark, data_dir, "payment_intents"))


FAILURE_COUNT_KS = (0, 1, 5, 10, 20, 50)


def failure_count_success(intents: DataFrame, ks=FAILURE_COUNT_KS) -> DataFrame:
    v = intents.where(F.col("n_failures").isNotNull())
    ok = F.col("status") == "succeeded"
    row = v.agg(F.count(F.lit(1)).alias("_t"),
                *[F.count_if(F.col("n_failures") > k).alias(f"_e{k}") for k in ks],
                *[F.count_if(F.col("n_failures") == k).alias(f"_x{k}") for k in ks],
                *[F.count_if((F.col("n_failures") == k) & ok).alias(f"_s{k}") for k in ks])
    structs = [F.struct(F.lit(k).alias("k"), F.col(f"_e{k}").alias("e"), F.col(f"_x{k}").alias("x"),
                        F.col(f"_s{k}").alias("s")) for k in ks]
    long = row.select("_t", F.explode(F.array(*structs)).alias("_r"))
    return long.select("_r.k", _long(F.col("_r.e")).alias("n_exceeding"),
                       _pct(F.col("_r.e"), F.col("_t")).alias("pct_exceeding"), _long(F.col("_r.x")).alias("n_exact"),
                       F.when(F.col("_r.x") > 0, F.col("_r.s") / F.col("_r.x")).alias("success_rate_exact"))


def success_by_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_count_success(read_unique(spark, data_dir, "payment_intents"))


def conditional_shares(charges: DataFrame, intents: DataFrame) -> DataFrame:
    def shares(df: DataFrame, cond: Column, col: str, source: str) -> DataFrame:
        d = df.where(cond)
        counts = d.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        total = d.agg(F.count(F.lit(1)).alias("_t"))
        return counts.crossJoin(F.broadcast(total)).select(F.lit(source).alias("source"), "value",
                                                           _long(F.col("n")).alias("n"),
                                                           (F.col("n") / F.col("_t")).alias("share"))
    return shares(charges, F.col("status") == "failed", "failure_code", "charges.failure_code").unionByName(
        shares(intents, F.col("status") == "canceled", "cancellation_reason", "payment_intents.cancellation_reason"))


def failure_code_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditional_shares(read_unique(spark, data_dir, "charges"), read_unique(spark, data_dir, "payment_intents"))


# ---------------------------------------------------------------------------------------------------------------
# Charges


RETRY_BANDS = (("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("21+", 21, None))


def retry_band_counts(charges: DataFrame, bands=RETRY_BANDS) -> DataFrame:
    per = charges.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("status") == "succeeded").alias("s"))
    band = None
    for name, lo, hi in bands:
        cond = (F.col("k") >= lo) if hi is None else ((F.col("k") >= lo) & (F.col("k") <= hi))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    agg = per.groupBy(band.alias("_band")).agg(F.count(F.lit(1)).alias("_nc"), F.sum("k").alias("_k"),
                                                F.sum("s").alias("_s"))
    mx = per.agg(F.max("k").alias("_max"))
    names = charges.sparkSession.createDataFrame([(n,) for n, _, _ in bands], "band string")
    j = names.join(agg, names["band"] == agg["_band"], "left").crossJoin(mx)
    k = F.coalesce(F.col("_k"), F.lit(0))
    return j.select("band", _long(F.coalesce(F.col("_nc"), F.lit(0))).alias("n_customers"),
                    _long(k).alias("n_charges"), F.when(k > 0, F.col("_s") / k).alias("success_rate"),
                    _long(F.col("_max")).alias("max_charges"))


def retry_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return retry_band_counts(read_unique(spark, data_dir, "charges"))


def payment_segments(charges: DataFrame) -> DataFrame:
    per = charges.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.col("status") == "succeeded").alias("s"))
    rate = F.col("s") / F.col("t")
    failed = F.col("t") - F.col("s")
    row = per.agg(F.count(F.lit(1)).alias("_c"), F.count_if(rate < 0.30).alias("low_success"),
                  F.count_if(rate == 1.0).alias("always_success"), F.count_if(rate == 0).alias("never_success"),
                  F.count_if(failed > 10).alias("many_failures"))
    names = ["low_success", "always_success", "never_success", "many_failures"]
    structs = [F.struct(F.lit(n).alias("segment"), F.col(n).alias("n")) for n in names]
    long = row.select("_c", F.explode(F.array(*structs)).alias("_s"))
    return long.select("_s.segment", _long(F.col("_s.n")).alias("n_customers"), _pct(F.col("_s.n"), F.col("_c"))
                       .alias("pct"))


def customer_payment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_segments(read_unique(spark, data_dir, "charges"))


def card_usage_summary(charges: DataFrame) -> DataFrame:
    per = charges.where(F.col("card_fingerprint").isNotNull()).groupBy("card_fingerprint").agg(
        F.count(F.lit(1)).alias("k"))
    row = per.agg(F.count(F.lit(1)).alias("c"), F.sum("k").alias("n"), F.count_if(F.col("k") > 5).alias("o"),
                  F.max("k").alias("m"))
    return row.select(_long(F.col("c")).alias("n_cards"), _long(F.coalesce(F.col("n"), F.lit(0))).alias("n_charges"),
                      F.when(F.col("c") > 0, F.col("n") / F.col("c")).alias("avg_charges_per_card"),
                      _long(F.col("o")).alias("n_cards_over_5"), _long(F.col("m")).alias("max_charges_per_card"))


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_usage_summary(read_unique(spark, data_dir, "charges"))


def failing_email_watchlist(charges: DataFrame, k: int = 20) -> DataFrame:
    per = charges.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count_if(F.col("status") == "failed").alias("f"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("card_fingerprint").alias("c"))
    top = per.orderBy(F.col("f").desc(), F.col("email").asc()).limit(k)
    w = Window.orderBy(F.col("f").desc(), F.col("email").asc())
    return top.select("email", _long(F.col("f")).alias("n_failed"), _long(F.col("n")).alias("n_charges"),
                      _long(F.col("c")).alias("n_cards"), F.row_number().over(w).alias("rank"))


def top_failing_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return failing_email_watchlist(read_unique(spark, data_dir, "charges"))


def daily_counts(charges: DataFrame, customers: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last charge day: count and fraud share, empty days included.

    The calendar is generated from one (min, max) row with ``sequence``; its size is the number of days spanned.
    """
    labels = customers.select(F.col("id").alias("_cid"), fraud_label().alias("_y"))
    c = charges.join(labels, charges["customer"] == labels["_cid"], "left")
    c = c.select(F.to_date("created").alias("day"), F.coalesce(F.col("_y"), F.lit(0)).alias("_y"))
    per_day = c.groupBy(F.col("day").alias("_d")).agg(F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_share"))
    span = per_day.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    j = days.join(per_day, days["day"] == per_day["_d"], "left")
    return j.select("day", _long(F.coalesce(F.col("_n"), F.lit(0))).alias("n_charges"),
                    F.col("_share").alias("fraud_share"))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(read_unique(spark, data_dir, "charges"), read_table(spark, data_dir, "customers"))


def charge_presence_rates(customers: DataFrame, charges: DataFrame) -> DataFrame:
    emails = charges.where(F.col("email").isNotNull()).select(F.col("email").alias("_ce")).distinct()
    j = customers.join(emails, customers["email"] == emails["_ce"], "left")
    seen = F.col("_ce").isNotNull()
    agg = j.groupBy(seen.alias("_seen")).agg(F.count(F.lit(1)).alias("n"), F.sum(fraud_label()).alias("f"))
    names = customers.sparkSession.createDataFrame([(True,), (False,)], "seen boolean")
    out = names.join(agg, names["seen"] == agg["_seen"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select("seen", _long(n).alias("n_customers"), _long(F.coalesce(F.col("f"), F.lit(0))).alias("n_fraud"),
                      F.when(n > 0, F.col("f") / n).alias("fraud_rate"))


def label_by_charge_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_presence_rates(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "charges"))


def measure_label_report(rows: DataFrame, measures: list[str], label: str = "label",
                         with_counts: bool = False) -> DataFrame:
    """Per (measure, label): mean (and row count), plus the measure's correlation with the label over all rows."""
    long = rows.select(F.col(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("_x")) for m in measures
    ])).alias("_s")).select("_s.measure", "_s._x", "label")
    by_class = long.groupBy("measure", "label").agg(F.avg("_x").alias("mean"), F.count(F.lit(1)).alias("_n"))
    corr = long.groupBy(F.col("measure").alias("_m")).agg(
        guarded_corr(F.col("_x"), F.col("label").cast("double")).alias("correlation"))
    j = by_class.join(corr, by_class["measure"] == corr["_m"])
    cols = ["measure", F.col("label").cast("int").alias("label")]
    if with_counts:
        cols.append(_long(F.col("_n")).alias("n_rows"))
    return j.select(*cols, "mean", "correlation")


def outcomes_by_class(customers: DataFrame, charges: DataFrame) -> DataFrame:
    per = charges.where(F.col("customer").isNotNull()).groupBy(F.col("customer").alias("_c")).agg(
        F.count_if(F.col("status") == "succeeded").alias("_s"), F.count_if(F.col("status") == "failed").alias("_f"),
        F.count(F.lit(1)).alias("_t"))
    j = customers.join(per, customers["id"] == per["_c"], "left")
    rows = j.select(fraud_label().alias("label"), F.coalesce(F.col("_s"), F.lit(0)).alias("succeeded"),
                    F.coalesce(F.col("_f"), F.lit(0)).alias("failed"), F.coalesce(F.col("_t"), F.lit(0)).alias("total"))
    return measure_label_report(rows, ["succeeded", "failed", "total"])


def customer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes_by_class(read_table(spark, data_dir, "customers"), read_unique(spark, data_dir, "charges"))


def history_report(history: DataFrame, customers: DataFrame) -> DataFrame:
    labels = customers.select(F.col("id").alias("_cid"), fraud_label().alias("label"))
    j = history.join(labels, history["customer"] == labels["_cid"], "inner").where(F.col("prior_intents") > 0)
    return measure_label_report(j, ["prior_intents", "prior_succeeded", "prior_failed", "prior_success_rate"],
                                with_counts=True)


def pre_checkout_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from frisk.plans.training import prior_intent_history
    return history_report(prior_intent_history(spark, data_dir), read_table(spark, data_dir, "customers"))


# ---------------------------------------------------------------------------------------------------------------
# Approximate aggregates for very large inputs


def approx_cards_per_email(charges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct fingerprints per email with a HyperLogLog sketch.

    The DataSketches HLL keeps exact coupon lists while a sketch is small, so small counts are exact, and its
    relative error at ``lg_config_k = 14`` is about 0.8 % for large counts.  Sketches merge map-side, so a card
    tester with millions of charges costs one sketch per partition.
    """
    rows = charges.where(F.col("email").isNotNull() & F.col("card_fingerprint").isNotNull())
    agg = rows.groupBy("email").agg(F.hll_sketch_agg("card_fingerprint", lg_config_k).alias("_sk"))
    return agg.select("email", _long(F.hll_sketch_estimate("_sk")).alias("approx_cards"))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cards_per_email(read_table(spark, data_dir, "charges"))


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_quantiles(charges: DataFrame, intents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error at most 1/accuracy of n) with Greenwald-Khanna summaries."""
    def one(df: DataFrame, col: str) -> DataFrame:
        v = df.where(F.col(col).isNotNull())
        row = v.agg(F.percentile_approx(F.col(col).cast("double"), list(QUANTILES), accuracy).alias("_q"))
        structs = [F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(QUANTILES)]
        return row.select(F.explode(F.array(*structs)).alias("_s")).select(
            F.lit(col).alias("column_name"), "_s.p", "_s.value")
    return one(charges, "outcome_risk_score").unionByName(one(intents, "amount"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(read_unique(spark, data_dir, "charges"), read_unique(spark, data_dir, "payment_intents"))


# ---------------------------------------------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect); the tests compare both.

_UQ_CHECKOUTS = "(SELECT DISTINCT ON (id) * FROM checkouts)"
_UQ_CHARGES = "(SELECT DISTINCT ON (id) * FROM charges)"
_UQ_INTENTS = "(SELECT DISTINCT ON (id) * FROM payment_intents)"
_LABEL = "CASE WHEN dunning_days > 15 THEN 1 ELSE 0 END"

VALUE_FREQUENCIES_SQL = f"""
WITH c AS (SELECT failure_code AS value, count(*) AS n FROM {_UQ_CHARGES} GROUP BY failure_code)
SELECT value, CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

DUPLICATE_COUNT_HISTOGRAM_SQL = """
SELECT CAST(k AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS n_ids
FROM (SELECT id, count(*) AS k FROM addresses WHERE id IS NOT NULL GROUP BY id) GROUP BY k
"""

DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'customers.email' AS source, email AS key, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email
  UNION ALL
  SELECT 'addresses.id', id, count(*) FROM addresses WHERE id IS NOT NULL GROUP BY id
), s AS (
  SELECT source, count(*) FILTER (WHERE n > 1) AS nd, max(n) FILTER (WHERE n > 1) AS mx,
         sum(n) FILTER (WHERE n > 1) / sum(n) AS rate
  FROM k GROUP BY source
)
SELECT k.source, k.key, CAST(k.n AS BIGINT) AS n_rows, CAST(s.nd AS BIGINT) AS n_duplicate_keys,
       CAST(s.mx AS BIGINT) AS max_occurrences, s.rate AS duplicate_rate
FROM k JOIN s USING (source) WHERE k.n > 1
"""

ADDRESS_LINKAGE_SQL = """
WITH combos(r, s) AS (VALUES (true, true), (true, false), (false, true), (false, false)),
c AS (SELECT residential_address_id IS NOT NULL AS r, shipping_address_id IS NOT NULL AS s, count(*) AS n
      FROM customers GROUP BY ALL)
SELECT combos.r AS has_residential, combos.s AS has_shipping, CAST(coalesce(c.n, 0) AS BIGINT) AS n_customers,
       100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM customers) AS pct
FROM combos LEFT JOIN c ON combos.r = c.r AND combos.s = c.s
"""

TEMPORAL_DISTRIBUTION_SQL = f"""
WITH k AS {_UQ_CHECKOUTS}
SELECT 'hour' AS dimension, CAST(hour(created) AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS n FROM k GROUP BY 2
UNION ALL SELECT 'dow', CAST(isodow(created) - 1 AS INTEGER), CAST(count(*) AS BIGINT) FROM k GROUP BY 2
UNION ALL SELECT 'month', CAST(month(created) AS INTEGER), CAST(count(*) AS BIGINT) FROM k GROUP BY 2
"""

DUNNING_THRESHOLD_SWEEP_SQL = """
SELECT t AS threshold, CAST(count(c.id) FILTER (WHERE c.dunning_days > t) AS BIGINT) AS n_above,
       100.0 * count(c.id) FILTER (WHERE c.dunning_days > t) / count(c.id) AS pct
FROM (VALUES (5), (10), (15), (20), (30), (45), (60)) v(t), customers c
GROUP BY t
"""

LABEL_CORRELATIONS_SQL = f"""
WITH l AS (
  SELECT {_LABEL} AS y, * FROM customers
), u AS (
  SELECT 'card_owner_names_card_owner_names_match_score' AS column_name,
         card_owner_names_card_owner_names_match_score AS x, y FROM l
  UNION ALL SELECT 'doc_name_email_match_score', doc_name_email_match_score, y FROM l
  UNION ALL SELECT 'email_emails_match_score', email_emails_match_score, y FROM l
  UNION ALL SELECT 'account_card_names_match_score', account_card_names_match_score, y FROM l
  UNION ALL SELECT 'high_end_count', CAST(high_end_count AS DOUBLE), y FROM l
  UNION ALL SELECT 'high_end_rate', high_end_rate, y FROM l
)
SELECT column_name, CAST(count(x) AS BIGINT) AS n_pairs,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(x, y) END
         AS correlation
FROM u GROUP BY column_name
"""

EMAIL_DOMAIN_FRAUD_SQL = f"""
SELECT domain, CAST(n AS BIGINT) AS n_customers, CAST(f AS BIGINT) AS n_fraud, f / n AS fraud_rate FROM (
  SELECT trim(lower(string_split(email, '@')[-1])) AS domain, count(*) AS n, sum({_LABEL}) AS f
  FROM customers WHERE email LIKE '%@%' GROUP BY 1
) WHERE n >= 10 AND f / n > 0.15
"""

POSTAL_CODE_FORMAT_SQL = """
WITH p AS (SELECT postal_code FROM addresses WHERE postal_code IS NOT NULL)
SELECT CAST(length(postal_code) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / (SELECT count(*) FROM p) AS pct,
       (SELECT count(*) FILTER (WHERE regexp_full_match(postal_code, '[0-9]{5}')) FROM p) / (SELECT count(*) FROM p)
         AS valid_share
FROM p GROUP BY 1
"""

IQR_OUTLIERS_SQL = f"""
WITH v AS (SELECT subscription_value AS v FROM {_UQ_CHECKOUTS} WHERE subscription_value IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v)
SELECT q1, q3, q3 - q1 AS iqr, q3 + 3 * (q3 - q1) AS upper,
       CAST((SELECT count(*) FROM v WHERE v > q3 + 3 * (q3 - q1)) AS BIGINT) AS n_outliers,
       CAST((SELECT count(*) FROM v) AS BIGINT) AS n_values
FROM q
"""

CHECKOUT_FUNNEL_SQL = f"""
WITH k AS {_UQ_CHECKOUTS},
s AS (SELECT count(*) AS s1, count(*) FILTER (WHERE mode IN ('payment', 'subscription')) AS s2,
             count(*) FILTER (WHERE mode IN ('payment', 'subscription') AND status = 'complete') AS s3 FROM k)
SELECT 1 AS step_no, 'all' AS step, CAST(s1 AS BIGINT) AS n, 100.0 AS pct_of_first, 100.0 AS pct_of_previous FROM s
UNION ALL SELECT 2, 'payment_request', CAST(s2 AS BIGINT), 100.0 * s2 / s1, 100.0 * s2 / s1 FROM s
UNION ALL SELECT 3, 'complete', CAST(s3 AS BIGINT), 100.0 * s3 / s1, 100.0 * s3 / s2 FROM s
"""

INTENT_STATUS_FUNNEL_SQL = f"""
WITH p AS {_UQ_INTENTS},
fixed(status, pos) AS (VALUES ('succeeded', 0), ('requires_payment_method', 1), ('canceled', 2),
                              ('requires_action', 3), ('processing', 4)),
c AS (SELECT status, count(*) AS n FROM p GROUP BY status),
a AS (SELECT coalesce(fixed.status, c.status) AS status, fixed.pos, coalesce(c.n, 0) AS n
      FROM fixed FULL OUTER JOIN c ON fixed.status = c.status)
SELECT CAST(row_number() OVER (ORDER BY coalesce(pos, 5), status) AS INTEGER) AS position, status,
       CAST(n AS BIGINT) AS n, 100.0 * n / (SELECT count(*) FROM p) AS pct
FROM a
"""

CATEGORY_GRADE_CROSSTAB_SQL = f"""
WITH k AS (SELECT * FROM {_UQ_CHECKOUTS} WHERE category IS NOT NULL AND grade IS NOT NULL)
SELECT category, grade, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY category) AS row_pct
FROM k GROUP BY category, grade
"""

CHARGE_STATUS_CROSSTAB_SQL = f"""
WITH c AS (SELECT * FROM {_UQ_CHARGES} WHERE status IS NOT NULL AND card_funding IS NOT NULL)
SELECT CASE WHEN grouping(status) = 1 THEN 'All' ELSE status END AS status,
       CASE WHEN grouping(card_funding) = 1 THEN 'All' ELSE card_funding END AS card_funding,
       CAST(count(*) AS BIGINT) AS n
FROM c GROUP BY CUBE (status, card_funding)
"""

SUBSCRIPTION_VALUE_BUCKETS_SQL = f"""
WITH v AS (SELECT subscription_value AS v FROM {_UQ_CHECKOUTS} WHERE subscription_value IS NOT NULL),
b(lower, upper) AS (VALUES (0.0, 20.0), (20.0, 40.0), (40.0, 60.0), (60.0, 80.0), (80.0, 100.0), (100.0, 200.0),
                           (200.0, 300.0))
SELECT CAST(b.lower AS DOUBLE) AS lower, CAST(b.upper AS DOUBLE) AS upper, CAST(count(v.v) AS BIGINT) AS n,
       100.0 * count(v.v) / (SELECT count(*) FROM v) AS pct
FROM b LEFT JOIN v ON v.v >= b.lower AND v.v < b.upper GROUP BY b.lower, b.upper
"""

FAILURE_BINS_SUCCESS_SQL = f"""
WITH p AS (SELECT * FROM {_UQ_INTENTS} WHERE n_failures IS NOT NULL),
b(bin, lo, hi) AS (VALUES ('0', -1, 0), ('1-2', 0, 2), ('3-5', 2, 5), ('6-10', 5, 10), ('11-100', 10, 100))
SELECT b.bin, CAST(count(p.id) AS BIGINT) AS n,
       CASE WHEN count(p.id) > 0 THEN count(p.id) FILTER (WHERE p.status = 'succeeded') / count(p.id) END
         AS success_rate
FROM b LEFT JOIN p ON p.n_failures > b.lo AND p.n_failures <= b.hi GROUP BY b.bin
"""

ADDON_IMPACT_SQL = f"""
WITH k AS {_UQ_CHECKOUTS},
u AS (SELECT 'has_linked_products' AS addon, has_linked_products AS flag, status FROM k
      UNION ALL SELECT 'has_vetrino', has_vetrino, status FROM k
      UNION ALL SELECT 'has_protezione_totale', has_protezione_totale, status FROM k
      UNION ALL SELECT 'has_protezione_furto', has_protezione_furto, status FROM k)
SELECT addon, flag, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE status = 'complete') AS BIGINT)
         AS n_complete, count(*) FILTER (WHERE status = 'complete') / count(*) AS completion_rate
FROM u WHERE flag IS NOT NULL GROUP BY addon, flag
"""

RETRY_BANDS_SQL = f"""
WITH per AS (SELECT customer, count(*) AS k, count(*) FILTER (WHERE status = 'succeeded') AS s
             FROM {_UQ_CHARGES} WHERE customer IS NOT NULL GROUP BY customer),
b(band, lo, hi) AS (VALUES ('1', 1, 1), ('2-5', 2, 5), ('6-20', 6, 20), ('21+', 21, 9223372036854775807))
SELECT b.band, CAST(count(per.customer) AS BIGINT) AS n_customers, CAST(coalesce(sum(per.k), 0) AS BIGINT)
         AS n_charges,
       CASE WHEN coalesce(sum(per.k), 0) > 0 THEN sum(per.s) / sum(per.k) END AS success_rate,
       CAST((SELECT max(k) FROM per) AS BIGINT) AS max_charges
FROM b LEFT JOIN per ON per.k >= b.lo AND per.k <= b.hi GROUP BY b.band
"""

CUSTOMER_PAYMENT_SEGMENTS_SQL = f"""
WITH per AS (SELECT customer, count(*) AS t, count(*) FILTER (WHERE status = 'succeeded') AS s
             FROM {_UQ_CHARGES} WHERE customer IS NOT NULL GROUP BY customer),
n AS (SELECT count(*) AS c FROM per)
SELECT 'low_success' AS segment, CAST(count(*) FILTER (WHERE s / t < 0.30) AS BIGINT) AS n_customers,
       100.0 * count(*) FILTER (WHERE s / t < 0.30) / (SELECT c FROM n) AS pct FROM per
UNION ALL SELECT 'always_success', CAST(count(*) FILTER (WHERE s = t) AS BIGINT),
       100.0 * count(*) FILTER (WHERE s = t) / (SELECT c FROM n) FROM per
UNION ALL SELECT 'never_success', CAST(count(*) FILTER (WHERE s = 0) AS BIGINT),
       100.0 * count(*) FILTER (WHERE s = 0) / (SELECT c FROM n) FROM per
UNION ALL SELECT 'many_failures', CAST(count(*) FILTER (WHERE t - s > 10) AS BIGINT),
       100.0 * count(*) FILTER (WHERE t - s > 10) / (SELECT c FROM n) FROM per
"""

AMOUNT_CONSISTENCY_SQL = f"""
WITH p AS (SELECT CASE WHEN amount_received >= amount THEN 'full'
                       WHEN amount_received > 0 THEN 'partial' ELSE 'none' END AS cls
           FROM {_UQ_INTENTS} WHERE amount IS NOT NULL AND amount_received IS NOT NULL),
c(cls) AS (VALUES ('full'), ('partial'), ('none'))
SELECT c.cls AS class, CAST(count(p.cls) AS BIGINT) AS n, 100.0 * count(p.cls) / (SELECT count(*) FROM p) AS pct
FROM c LEFT JOIN p ON c.cls = p.cls GROUP BY c.cls
"""

FAILURE_CODE_SHARES_SQL = f"""
SELECT 'charges.failure_code' AS source, failure_code AS value, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM {_UQ_CHARGES} WHERE status = 'failed' GROUP BY failure_code
UNION ALL
SELECT 'payment_intents.cancellation_reason', cancellation_reason, CAST(count(*) AS BIGINT),
       count(*) / sum(count(*)) OVER ()
FROM {_UQ_INTENTS} WHERE status = 'canceled' GROUP BY cancellation_reason
"""

SUCCESS_BY_FAILURE_COUNT_SQL = f"""
WITH p AS (SELECT * FROM {_UQ_INTENTS} WHERE n_failures IS NOT NULL)
SELECT k, CAST(count(*) FILTER (WHERE n_failures > k) AS BIGINT) AS n_exceeding,
       100.0 * count(*) FILTER (WHERE n_failures > k) / count(*) AS pct_exceeding,
       CAST(count(*) FILTER (WHERE n_failures = k) AS BIGINT) AS n_exact,
       CASE WHEN count(*) FILTER (WHERE n_failures = k) > 0
            THEN count(*) FILTER (WHERE n_failures = k AND status = 'succeeded')
                 / count(*) FILTER (WHERE n_failures = k) END AS success_rate_exact
FROM (VALUES (0), (1), (5), (10), (20), (50)) v(k), p GROUP BY k
"""

DAILY_VOLUME_SQL = f"""
WITH c AS (SELECT CAST(ch.created AS DATE) AS day, coalesce(CASE WHEN cu.dunning_days > 15 THEN 1 ELSE 0 END, 0) AS y
           FROM {_UQ_CHARGES} ch LEFT JOIN customers cu ON ch.customer = cu.id),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT d.day, CAST(count(c.day) AS BIGINT) AS n_charges, avg(c.y) AS fraud_share
FROM d LEFT JOIN c ON d.day = c.day GROUP BY d.day
"""

REGION_COVERAGE_SQL = """
WITH s AS (SELECT trim(state) AS region, count(DISTINCT store_id) AS n FROM stores
           WHERE trim(state) IS NOT NULL AND trim(state) NOT IN ('', 'nan') GROUP BY 1),
a AS (SELECT DISTINCT trim(state) AS region FROM addresses WHERE trim(state) IS NOT NULL
      AND trim(state) NOT IN ('', 'nan'))
SELECT coalesce(s.region, a.region) AS region, s.region IS NOT NULL AS in_stores, a.region IS NOT NULL AS in_addresses,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_stores
FROM s FULL OUTER JOIN a ON s.region = a.region
"""

REUSED_ADDRESSES_SQL = """
SELECT concat_ws('_', city, state, postal_code) AS address_key, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT id) AS BIGINT) AS n_distinct_ids
FROM addresses GROUP BY 1 HAVING count(*) >= 2
"""

PARTNER_COVERAGE_SQL = """
SELECT partner_name, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores, count(DISTINCT store_id) >= 5 AS is_major,
       count(DISTINCT store_id) = 1 AS is_single
FROM stores GROUP BY partner_name
"""

PARTNER_GROUPS_SQL = f"""
WITH s AS (SELECT DISTINCT trim(partner_name) AS partner_group,
                  CASE WHEN regexp_matches(partner_name, '(?i)(b2c|online|web)') THEN 'online' ELSE 'physical' END
                    AS channel, store_id
           FROM stores),
k AS (SELECT store_id, count(*) AS n FROM {_UQ_CHECKOUTS} WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT partner_group, channel, CAST(count(DISTINCT s.store_id) AS BIGINT) AS n_stores,
       CAST(coalesce(sum(k.n), 0) AS BIGINT) AS n_checkouts, count(DISTINCT s.store_id) >= 5 AS is_major
FROM s LEFT JOIN k ON s.store_id = k.store_id GROUP BY partner_group, channel
"""

STORE_PERFORMANCE_SQL = f"""
SELECT store_id, CAST(n AS BIGINT) AS n_checkouts, CAST(c AS BIGINT) AS n_complete, c / n AS completion_rate,
       CAST(row_number() OVER (ORDER BY n DESC, store_id) AS INTEGER) AS rank
FROM (SELECT store_id, count(*) AS n, count(*) FILTER (WHERE status = 'complete') AS c
      FROM {_UQ_CHECKOUTS} WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) >= 10)
ORDER BY n DESC, store_id LIMIT 10
"""

CARD_USAGE_SQL = f"""
WITH per AS (SELECT card_fingerprint, count(*) AS k FROM {_UQ_CHARGES} WHERE card_fingerprint IS NOT NULL
             GROUP BY card_fingerprint)
SELECT CAST(count(*) AS BIGINT) AS n_cards, CAST(sum(k) AS BIGINT) AS n_charges, sum(k) / count(*)
         AS avg_charges_per_card, CAST(count(*) FILTER (WHERE k > 5) AS BIGINT) AS n_cards_over_5,
       CAST(max(k) AS BIGINT) AS max_charges_per_card
FROM per
"""

TOP_FAILING_EMAILS_SQL = f"""
SELECT email, CAST(f AS BIGINT) AS n_failed, CAST(n AS BIGINT) AS n_charges, CAST(c AS BIGINT) AS n_cards,
       CAST(row_number() OVER (ORDER BY f DESC, email) AS INTEGER) AS rank
FROM (SELECT email, count(*) FILTER (WHERE status = 'failed') AS f, count(*) AS n,
             count(DISTINCT card_fingerprint) AS c FROM {_UQ_CHARGES} WHERE email IS NOT NULL GROUP BY email)
ORDER BY f DESC, email LIMIT 20
"""

EMAILS_WITH_MANY_CUSTOMERS_SQL = """
SELECT email, CAST(n AS BIGINT) AS n_customers, CAST(row_number() OVER (ORDER BY n DESC, email) AS INTEGER) AS rank
FROM (SELECT email, count(DISTINCT id) AS n FROM customers WHERE email IS NOT NULL GROUP BY email)
WHERE n >= 2
"""

LABEL_BY_CHARGE_PRESENCE_SQL = f"""
WITH e AS (SELECT DISTINCT email FROM charges WHERE email IS NOT NULL),
c AS (SELECT e.email IS NOT NULL AS seen, {_LABEL} AS y FROM customers cu LEFT JOIN e ON cu.email = e.email),
s(seen) AS (VALUES (true), (false))
SELECT s.seen, CAST(count(c.y) AS BIGINT) AS n_customers, CAST(coalesce(sum(c.y), 0) AS BIGINT) AS n_fraud,
       CASE WHEN count(c.y) > 0 THEN sum(c.y) / count(c.y) END AS fraud_rate
FROM s LEFT JOIN c ON s.seen = c.seen GROUP BY s.seen
"""

CLASS_CONDITIONAL_MEANS_SQL = f"""
WITH l AS (SELECT {_LABEL} AS y, * FROM customers),
u AS (
  SELECT 'card_owner_names_card_owner_names_match_score' AS column_name,
         CASE WHEN card_owner_names_card_owner_names_match_score > 1
              THEN card_owner_names_card_owner_names_match_score / 1000
              ELSE card_owner_names_card_owner_names_match_score END AS x, y FROM l
  UNION ALL SELECT 'doc_name_email_match_score', CASE WHEN doc_name_email_match_score > 1
       THEN doc_name_email_match_score / 1000 ELSE doc_name_email_match_score END, y FROM l
  UNION ALL SELECT 'email_emails_match_score', CASE WHEN email_emails_match_score > 1
       THEN email_emails_match_score / 1000 ELSE email_emails_match_score END, y FROM l
  UNION ALL SELECT 'account_card_names_match_score', CASE WHEN account_card_names_match_score > 1
       THEN account_card_names_match_score / 1000 ELSE account_card_names_match_score END, y FROM l
  UNION ALL SELECT 'high_end_count', CAST(high_end_count AS DOUBLE), y FROM l
  UNION ALL SELECT 'high_end_rate', high_end_rate, y FROM l
)
SELECT column_name, avg(x) FILTER (WHERE y = 1) AS mean_fraud, avg(x) FILTER (WHERE y = 0) AS mean_clean,
       avg(x) FILTER (WHERE y = 1) - avg(x) FILTER (WHERE y = 0) AS diff
FROM u GROUP BY column_name
"""

NULL_PROFILE_SQL = """
UNPIVOT (SELECT count(*) AS _rows, {cols} FROM customers) ON {names} INTO NAME column_name VALUE n_null
"""

FOREIGN_KEY_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS fk, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE x.{col} IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE x.{col} IS NOT NULL AND p.k IS NULL) AS BIGINT) AS n_invalid,
       CAST(count(p.k) AS BIGINT) AS n_valid,
       100.0 * count(*) FILTER (WHERE x.{col} IS NULL) / count(*) AS null_pct,
       CASE WHEN count(x.{col}) > 0 THEN 100.0 * count(p.k) / count(x.{col}) END AS valid_pct
FROM {c} x LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM {p} WHERE {pcol} IS NOT NULL) p ON x.{col} = p.k"""
    for c, col, p, pcol in FK_CHECKS
)

RELATIONSHIP_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS child, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(c.id) AS BIGINT)
         AS child_rows_with_customer, 100.0 * count(c.id) / count(*) AS child_coverage_pct,
       CAST(count(DISTINCT c.id) AS BIGINT) AS customers_with_child,
       100.0 * count(DISTINCT c.id) / (SELECT count(*) FROM customers) AS customer_coverage_pct
FROM (SELECT DISTINCT ON (id) * FROM {t}) x LEFT JOIN customers c ON x.customer = c.id"""
    for t in ("checkouts", "charges", "payment_intents")
)

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM payment_intents"""
    for c in SUMMARY_COLUMNS
)

FRAUD_RATE_BY_GROUP_SQL = f"""
WITH e AS (SELECT email, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email),
c AS (SELECT cu.*, {_LABEL} AS y, CASE WHEN coalesce(e.n, 0) > 1 THEN 'true' ELSE 'false' END AS shared
      FROM customers cu LEFT JOIN e ON cu.email = e.email),
u AS (SELECT 'gender' AS grouping, gender AS grp, y FROM c
      UNION ALL SELECT 'birth_country', birth_country, y FROM c
      UNION ALL SELECT 'shared_email', shared, y FROM c
      UNION ALL SELECT 'has_residential_address',
                       CASE WHEN residential_address_id IS NOT NULL THEN 'true' ELSE 'false' END, y FROM c)
SELECT grouping, grp, CAST(count(*) AS BIGINT) AS n_customers, CAST(sum(y) AS BIGINT) AS n_fraud,
       sum(y) / count(*) AS fraud_rate
FROM u GROUP BY grouping, grp
"""

CUSTOMER_OUTCOMES_SQL = f"""
WITH per AS (SELECT customer, count(*) FILTER (WHERE status = 'succeeded') AS s,
                    count(*) FILTER (WHERE status = 'failed') AS f, count(*) AS t
             FROM {_UQ_CHARGES} WHERE customer IS NOT NULL GROUP BY customer),
c AS (SELECT {_LABEL} AS label, coalesce(per.s, 0) AS succeeded, coalesce(per.f, 0) AS failed,
             coalesce(per.t, 0) AS total FROM customers cu LEFT JOIN per ON cu.id = per.customer),
u AS (SELECT 'succeeded' AS measure, CAST(succeeded AS DOUBLE) AS x, label FROM c
      UNION ALL SELECT 'failed', failed, label FROM c UNION ALL SELECT 'total', total, label FROM c),
r AS (SELECT measure, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(label) > 0 THEN corr(x, label) END AS correlation
      FROM u GROUP BY measure)
SELECT u.measure, CAST(u.label AS INTEGER) AS label, avg(u.x) AS mean, any_value(r.correlation) AS correlation
FROM u JOIN r ON u.measure = r.measure GROUP BY u.measure, u.label
"""


def null_profile_sql(columns: list[str]) -> str:
    """SQL statement of :func:`null_profile` for the given customer columns."""
    parts = [f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS n_null,
       100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS null_pct FROM customers""" for c in columns]
    return "\nUNION ALL\n".join(parts)


CUSTOMER_COLUMNS = (
    "id", "email", "created", "fiscal_code", "gender", "birth_date", "birth_province", "birth_country",
    "birth_continent", "residential_address_id", "shipping_address_id", "dunning_days",
    *MATCH_SCORE_COLUMNS, "high_end_count", "high_end_rate",
)
NULL_PROFILE_SQL = null_profile_sql(list(CUSTOMER_COLUMNS))


# ---------------------------------------------------------------------------------------------------------------
# Card testing and store risk

BURST_MIN_SAME_SECOND = 3
BURST_MIN_CARDS_PER_HOUR = 5


def card_testing_burst_emails(charges: DataFrame, min_same_second: int = BURST_MIN_SAME_SECOND,
                              min_cards_per_hour: int = BURST_MIN_CARDS_PER_HOUR) -> DataFrame:
    """Emails that look like card testing: several attempts in one second or many cards within one clock hour.

    Two aggregation levels (per email and second / hour, then per email), each partial-aggregated map-side, so a
    tester with millions of attempts costs small partial rows, never one task holding its history.
    """
    c = charges.where(F.col("email").isNotNull())
    per_second = c.groupBy("email", "created").agg(F.count(F.lit(1)).alias("_a"))
    per_hour = c.where(F.col("card_fingerprint").isNotNull()).groupBy(
        "email", F.date_trunc("hour", "created").alias("_h")).agg(F.count_distinct("card_fingerprint").alias("_c"))
    s = per_second.groupBy(F.col("email").alias("_se")).agg(F.max("_a").alias("max_attempts_same_second"),
                                                           F.sum("_a").alias("n_charges"))
    h = per_hour.groupBy(F.col("email").alias("_he")).agg(F.max("_c").alias("max_cards_per_hour"))
    cards = c.groupBy(F.col("email").alias("_ce")).agg(F.count_distinct("card_fingerprint").alias("n_cards"))
    j = s.join(h, s["_se"] == h["_he"], "left").join(cards, s["_se"] == cards["_ce"], "left")
    out = j.select(F.col("_se").alias("email"), _long(F.col("n_charges")).alias("n_charges"),
                   _long(F.coalesce(F.col("n_cards"), F.lit(0))).alias("n_cards"),
                   _long(F.col("max_attempts_same_second")).alias("max_attempts_same_second"),
                   _long(F.coalesce(F.col("max_cards_per_hour"), F.lit(0))).alias("max_cards_per_hour"))
    return out.where((F.col("max_attempts_same_second") >= min_same_second)
                     | (F.col("max_cards_per_hour") >= min_cards_per_hour))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_testing_burst_emails(read_unique(spark, data_dir, "charges"))


def store_fraud(checkouts: DataFrame, customers: DataFrame, min_checkouts: int = 10,
                min_rate: float = 0.15) -> DataFrame:
    """Stores (exact id) with at least ``min_checkouts`` checkouts whose customers' fraud share exceeds
    ``min_rate``; unknown customers count as not fraud."""
    labels = customers.select(F.col("id").alias("_cid"), fraud_label().alias("_y"))
    k = checkouts.where(F.col("store_id").isNotNull())
    j = k.join(labels, k["customer"] == labels["_cid"], "left")
    agg = j.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("_y", F.lit(0))).alias("f"))
    out = agg.select("store_id", _long(F.col("n")).alias("n_checkouts"), _long(F.col("f")).alias("n_fraud"),
                     (F.col("f") / F.col("n")).alias("fraud_rate"))
    return out.where((F.col("n_checkouts") >= min_checkouts) & (F.col("fraud_rate") > min_rate))


def store_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_fraud(read_unique(spark, data_dir, "checkouts"), read_table(spark, data_dir, "customers"))


CARD_TESTING_BURSTS_SQL = f"""
WITH c AS (SELECT * FROM {_UQ_CHARGES} WHERE email IS NOT NULL),
s AS (SELECT email, max(a) AS mx, sum(a) AS n FROM (SELECT email, created, count(*) AS a FROM c GROUP BY ALL)
      GROUP BY email),
h AS (SELECT email, max(k) AS mh FROM (SELECT email, date_trunc('hour', created) AS hr,
      count(DISTINCT card_fingerprint) AS k FROM c WHERE card_fingerprint IS NOT NULL GROUP BY ALL) GROUP BY email),
d AS (SELECT email, count(DISTINCT card_fingerprint) AS nc FROM c GROUP BY email)
SELECT s.email, CAST(s.n AS BIGINT) AS n_charges, CAST(coalesce(d.nc, 0) AS BIGINT) AS n_cards,
       CAST(s.mx AS BIGINT) AS max_attempts_same_second, CAST(coalesce(h.mh, 0) AS BIGINT) AS max_cards_per_hour
FROM s LEFT JOIN h ON s.email = h.email LEFT JOIN d ON s.email = d.email
WHERE s.mx >= 3 OR coalesce(h.mh, 0) >= 5
"""

STORE_FRAUD_RATES_SQL = f"""
SELECT k.store_id, CAST(count(*) AS BIGINT) AS n_checkouts,
       CAST(sum(CASE WHEN c.dunning_days > 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud,
       sum(CASE WHEN c.dunning_days > 15 THEN 1 ELSE 0 END) / count(*) AS fraud_rate
FROM {_UQ_CHECKOUTS} k LEFT JOIN customers c ON k.customer = c.id
WHERE k.store_id IS NOT NULL GROUP BY k.store_id
HAVING count(*) >= 10 AND sum(CASE WHEN c.dunning_days > 15 THEN 1 ELSE 0 END) / count(*) > 0.15
"""
