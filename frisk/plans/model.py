"""Training set, feature selection, the fraud classifier and model-based decisions.

* The training set is the spine with every feature view attached as of the checkout time; views sharing an entity
  key are joined in one pass (:func:`frisk.operators.asof.asof_join_many`).
* Selection drops constant features, ranks by mutual information with the label (binned estimator), prunes
  correlated members of a look-back family and high-VIF features.  The statistics are single aggregations; only
  the small feature-by-feature results (a Gram matrix, a score per feature) are read on the driver.
* The classifier is a ``pyspark.ml`` model of gradient-boosted trees (grown by :mod:`frisk.operators.boosting`) inside one ``Pipeline`` with its imputation, saved as
  one artefact under the shared folder and re-used by scoring, tuning and decisions.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from frisk.functions.columns import MATCH_SCORE_COLUMNS, rescale_match_score
from frisk.operators.asof import asof_join, asof_join_many
from frisk.operators.boosting import BoostedTrees
from frisk.operators.metrics import average_precision, best_grid_threshold, roc_auc
from frisk.plans import features as fe
from frisk.plans import geo
from frisk.plans import rules as ru
from frisk.plans import training as tr
from frisk.plans.serving import merge_request, missing_by_prefix
from frisk.plans.store import _mark_success, _run_root, cached_path, feature_tables
from frisk.session import cut_lineage, new_work_dir, stored, tune_planner, with_written_order
from frisk.sources.tables import read_table

# The feature tables that a model's rows are put together from.
MODEL_VIEWS = ("charge_stats", "payment_intent_stats", "store_stats", "customer_profile", "checkout_velocity",
               "geo_time_features", "base_customers", "base_addresses")
ID_COLUMNS = ("checkout_id", "customer_id", "email", "store_id", "event_timestamp", "label", "split",
              "card_fingerprint")

# Features of the shadow model (fixed).
SHADOW_FEATURES = (
    "charge__failure_rate", "charge__n_charges", "pi__failure_rate", "pi__n_payment_intents",
    "velocity__n_checkouts_7d", "is_night_time", "subscription_value", "is_high_risk_card",
)
# Production baseline when no stored selection exists.
BASELINE_FEATURES = (
    "charge__n_charges", "charge__n_failures", "charge__failure_rate", "pi__n_payment_intents", "pi__failure_rate",
    "pi__success_rate", "velocity__n_checkouts_7d", "velocity__n_expired_7d", "velocity__max_value_30d",
    "geo__province_fraud_rate_30d", "store__store_success_rate", "customer__n_emails_per_fiscal_code",
    "subscription_value", "is_high_risk_card",
)

# Gradient-boosted trees: learning rate, trees, depth, rows per leaf, weight of positive rows.
GBT_PARAMS = {"stepSize": 0.05, "maxIter": 300, "maxDepth": 10, "minInstancesPerNode": 30, "seed": 42}
PATIENCE = 50  # rounds without gain on the validation split
TASK_ROWS = 50_000  # training rows per task
POSITIVE_WEIGHT = 3.0
IMPUTE_VALUE = -1.0
CANARY_PERCENT = 30

# Feature selection defaults.
MI_MIN_SCORE = 0.01
CORRELATION_THRESHOLD = 0.5
VIF_THRESHOLD = 10.0
MI_BINS = 10


# ---------------------------------------------------------------------------------------------------------------
# Training set


def attach_features(rows: DataFrame, tables: dict[str, DataFrame], views: dict[str, DataFrame],
                    latest: bool = False) -> DataFrame:
    """Attach card flags and every feature view as of ``event_timestamp`` to rows keyed like the spine.

    ``views`` are the written feature tables (see :func:`frisk.plans.store.feature_tables`).  With ``latest``, a view
    that has no row yet at that time gives its latest one, as an online store does.
    """
    tune_planner(rows.sparkSession)
    card = tr.card_of_checkouts(tables["checkouts"], tables["charges"]).withColumnRenamed("checkout_id", "_card_id")
    out = rows.join(card, rows["checkout_id"] == card["_card_id"], "left").drop("_card_id")
    before = out.columns
    # Addresses have no history, so whether a customer has one is the same at any time.
    owners = views["base_addresses"].select(
        "customer_id", F.lit("0001-01-01").cast("timestamp").alias("created"), F.lit(1).alias("known"))
    # Views are looked up for a row's number, key and time; what is found meets the other columns once, at the end.
    # Rows of one time are told apart by the counts that rise from one to the next, which are shorter than their ids.
    out = with_written_order(stored(out, "asked"), "_row")
    geo_rows = views["geo_time_features"]
    wanted = {
        "email": [
            ("charge", views["charge_stats"], "email", "created", "n_charges",
             ["n_charges", "n_failures", "failure_rate"]),
            ("pi", views["payment_intent_stats"], "email", "created", "n_payment_intents",
             ["n_payment_intents", "n_failures", "failure_rate", "n_succeeded", "success_rate"]),
            ("velocity", views["checkout_velocity"], "email", "created", "n_checkouts_7d",
             ["n_checkouts_7d", "n_expired_7d", "expired_ratio_7d", "n_distinct_categories_30d", "max_value_30d"]),
            ("geo", geo_rows, "email", "created", "checkout_id",
             [c for c in geo_rows.columns if c.startswith(("province_", "postal_", "checkout_", "is_"))]),
        ],
        "customer_id": [
            ("customer", views["customer_profile"], "customer_id", "created", "customer_id",
             ["n_emails_per_fiscal_code", "is_address_mismatch"]),
            ("customer", views["base_customers"], "customer_id", "created", "customer_id",
             [*MATCH_SCORE_COLUMNS, "high_end_count", "high_end_rate"]),
            ("address", owners, "customer_id", "created", "known", ["known"]),
        ],
        "store_id": [
            ("store", views["store_stats"], "store_id", "created", "checkout_id", ["store_success_rate", "store_avg_value"]),
        ],
    }
    found = []
    for key, of_key in wanted.items():
        asked = out.select("_row", key, "event_timestamp")
        found.append(asof_join_many(asked, key, "event_timestamp", of_key, latest=latest).drop(key, "event_timestamp"))
    for values in found:
        out = out.join(values, "_row")
    # A view is missing where the look-up found no row of it.
    sign = dict(zip(tr.INDICATORS, ("charge__n_charges", "pi__n_payment_intents", "address__known")))
    return out.select(*before, *[c for values in found for c in values.columns if c not in ("_row", "address__known")],
                      *[F.col(c).isNull().cast("int").alias(flag) for flag, c in sign.items()])


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in ("checkouts", "customers", "charges", "payment_intents",
                                                        "addresses", "stores", "blacklist")}


def apply_missing_policy(df: DataFrame) -> DataFrame:
    """Numeric features keep nulls (the model pipeline imputes them); text nulls become ''."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in ID_COLUMNS]
    return df.na.fill("", subset=text) if text else df


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine rows with all features and missing-view flags."""
    tables = load_tables(spark, data_dir)
    spine = tr.build_spine(tables["checkouts"], tables["customers"])
    wide = attach_features(spine, tables, feature_tables(spark, data_dir, MODEL_VIEWS))
    return apply_missing_policy(wide).withColumn("split", tr.split_of("event_timestamp"))


def telling_flags(rows: DataFrame) -> DataFrame:
    """The rows with only those missing-view flags that are set often enough to tell anything."""
    shares = rows.agg(*[F.avg(c).alias(c) for c in tr.INDICATORS]).first()
    return rows.drop(*[c for c in tr.INDICATORS if (shares[c] or 0) < tr.MISSING_SHARE_THRESHOLD])


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the train, validation and test splits, written under one folder per run."""
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    rows = materialised_training_set(spark, data_dir)
    return spark.read.schema(rows.schema).parquet(tr.write_splits(rows, new_work_dir(spark, "training"), run_id))


def numeric_features(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in ID_COLUMNS]


def materialised_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set written once under the shared folder (keyed by the input folder) and read back.

    Writing cuts the long lineage of the as-of joins: later jobs (selection, training, scoring) start from files,
    and a lost executor never forces the whole feature pipeline to be recomputed.
    """
    path, complete = cached_path(spark, f"{_run_root(spark, data_dir)}/training_set")
    if not complete:
        build_training_set(spark, data_dir).write.mode("errorifexists").parquet(path)
    return telling_flags(spark.read.parquet(path))




# ---------------------------------------------------------------------------------------------------------------
# Feature selection


def feature_variances(df: DataFrame, features: list[str]) -> DataFrame:
    """Population variance of each feature with nulls read as 0; kept when positive."""
    row = df.agg(*[F.var_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_v{i}")
                   for i, c in enumerate(features)])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"_v{i}").alias("variance")) for i, c in enumerate(features)]
    long = row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.feature", "_s.variance")
    return long.withColumn("kept", F.coalesce(F.col("variance") > 0, F.lit(False)))


CUSTOMER_FEATURES = (*MATCH_SCORE_COLUMNS, "high_end_count", "high_end_rate")


def customer_feature_frame(customers: DataFrame) -> DataFrame:
    cols = {c: rescale_match_score(c) for c in MATCH_SCORE_COLUMNS}
    cols["high_end_count"] = F.col("high_end_count").cast("double")
    cols["high_end_rate"] = F.col("high_end_rate")
    return customers.select(*[e.alias(c) for c, e in cols.items()])


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_variances(customer_feature_frame(read_table(spark, data_dir, "customers")), list(CUSTOMER_FEATURES))


def gram_matrix(df: DataFrame, features: list[str]) -> np.ndarray:
    """X^T X (nulls as 0) in one aggregation; only the p x p result reaches the driver."""
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    p = len(features)
    row = df.agg(*[F.sum(x[i] * x[j]).alias(f"_g_{i}_{j}") for i in range(p) for j in range(i, p)]).first()
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = row[f"_g_{i}_{j}"] or 0.0
    return g


def vif_steps(g: np.ndarray, features: list[str], threshold: float = VIF_THRESHOLD) -> list[tuple]:
    """Iterative VIF pruning on a Gram matrix: rows (feature, kept, vif, drop_step)."""
    remaining = list(range(len(features)))
    result: dict[int, tuple] = {}
    step = 0
    while remaining:
        sub = g[np.ix_(remaining, remaining)]
        if len(remaining) == 1:
            vifs = [1.0]
        elif np.linalg.matrix_rank(sub) < len(remaining):
            vifs = [float("inf")] * len(remaining)
        else:
            inv = np.linalg.inv(sub)
            vifs = [float(sub[i, i] * inv[i, i]) for i in range(len(remaining))]
        worst = max(range(len(remaining)), key=lambda i: (vifs[i], -i))
        if len(remaining) > 1 and vifs[worst] > threshold:
            step += 1
            result[remaining[worst]] = (features[remaining[worst]], False, vifs[worst], step)
            remaining.pop(worst)
            continue
        for i, idx in enumerate(remaining):
            result[idx] = (features[idx], True, vifs[i], None)
        break
    return [result[i] for i in range(len(features))]


def vif_table(spark: SparkSession, df: DataFrame, features: list[str], threshold: float = VIF_THRESHOLD) -> DataFrame:
    rows = vif_steps(gram_matrix(df, features), features, threshold)
    return spark.createDataFrame(rows, "feature string, kept boolean, vif double, drop_step int")


def vif_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = customer_feature_frame(read_table(spark, data_dir, "customers"))
    return vif_table(spark, frame, list(CUSTOMER_FEATURES))


def mutual_information(df: DataFrame, features: list[str], label: str = "label", bins: int = MI_BINS) -> DataFrame:
    """Mutual information (nats) of each feature with a binary label, features binned at approximate quantiles.

    Features are unpivoted to (feature, value, label); bin edges come from one ``percentile_approx`` per feature,
    and the (feature, bin, label) contingency counts from one grouped aggregation.  Nulls read as 0.
    """
    long = df.select(F.col(label).cast("int").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("_x"))
        for c in features])).alias("_s")).select("_s.feature", "_s._x", "_y")
    probs = [i / bins for i in range(1, bins)]
    edges = long.groupBy("feature").agg(F.percentile_approx("_x", probs, 1000).alias("_edges"))
    binned = long.join(edges, "feature")
    binned = binned.select("feature", "_y", F.size(F.array_distinct(F.filter("_edges", lambda e: e < F.col("_x"))))
                           .alias("_bin"))
    joint = binned.groupBy("feature", "_bin", "_y").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    by_feature = Window.partitionBy("feature")
    joint = joint.withColumns({
        "_t": F.sum("_n").over(by_feature),
        "_nb": F.sum("_n").over(Window.partitionBy("feature", "_bin")),
        "_ny": F.sum("_n").over(Window.partitionBy("feature", "_y")),
    })
    term = (F.col("_n") / F.col("_t")) * F.log((F.col("_n") * F.col("_t")) / (F.col("_nb") * F.col("_ny")))
    return joint.groupBy("feature").agg(F.sum(term).alias("mutual_information"))


def family_of(feature: str) -> str:
    """Look-back family: the name without a trailing ``_<n>d`` window suffix."""
    import re
    return re.sub(r"_\d+d$", "", feature)


def select_from(spark: SparkSession, df: DataFrame, features: list[str]) -> DataFrame:
    """The selection pipeline; one row per candidate feature with its scores and the step that dropped it."""
    var = {r["feature"]: r["variance"] for r in feature_variances(df, features).collect()}
    live = [f for f in features if (var.get(f) or 0) > 0]
    mi = {r["feature"]: r["mutual_information"] for r in mutual_information(df, live).collect()} if live else {}
    ranked = sorted([f for f in live if mi.get(f, 0) >= MI_MIN_SCORE], key=lambda f: (-mi[f], f))
    dropped = {f: "variance" for f in features if f not in live}
    dropped.update({f: "mutual_information" for f in live if f not in ranked})
    # Correlation pruning inside look-back families: keep the best-MI member, drop members correlated with it.
    families: dict[str, list[str]] = {}
    for f in ranked:
        families.setdefault(family_of(f), []).append(f)
    pairs = [(m[0], o) for m in families.values() if len(m) > 1 for o in m[1:]]
    if pairs:
        x = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        row = df.agg(*[F.corr(x(a), x(b)).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)]).first()
        for i, (_a, b) in enumerate(pairs):
            c = row[f"_c{i}"]
            if c is not None and not np.isnan(c) and abs(c) > CORRELATION_THRESHOLD:
                dropped[b] = "correlation"
    survivors = [f for f in ranked if f not in dropped]
    vif = {r[0]: r for r in vif_steps(gram_matrix(df, survivors), survivors)} if survivors else {}
    for f, (_n, kept, _v, _s) in vif.items():
        if not kept:
            dropped[f] = "vif"
    rows = []
    for f in features:
        rank = ranked.index(f) + 1 if f in ranked else None
        rows.append((f, var.get(f), mi.get(f), rank, vif[f][2] if f in vif else None, f not in dropped,
                     dropped.get(f)))
    return spark.createDataFrame(rows, "feature string, variance double, mutual_information double, mi_rank int, "
                                       "vif double, selected boolean, dropped_by string")


def selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection on the training split, cached under the shared folder with the stored feature list."""
    return spark.read.parquet(_selection_paths(spark, data_dir)[0])


def _selection_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """(selection table, stored feature list), computed on the training split on first use."""
    root = _run_root(spark, data_dir)
    path, complete = cached_path(spark, f"{root}/selection")
    listing = f"{path}/selected_features"
    if not complete:
        ts = materialised_training_set(spark, data_dir)
        train = ts.where(F.col("split") == "train")
        table = select_from(spark, train, numeric_features(ts))
        chosen = [r["feature"] for r in table.where("selected").orderBy("mi_rank").collect()]
        spark.createDataFrame([(json.dumps(chosen), len(features_of(table)), len(chosen))],
                              "features string, n_candidates int, n_selected int") \
            .write.mode("errorifexists").json(listing)
        table.write.mode("errorifexists").parquet(f"{path}/table")
        _mark_success(spark, path)
    return f"{path}/table", listing


def features_of(table: DataFrame) -> list[str]:
    return [r["feature"] for r in table.select("feature").collect()]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)


def mutual_information_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = selection(spark, data_dir)
    return t.where(F.col("mi_rank").isNotNull()).select("feature", "mutual_information", "mi_rank")


def correlation_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    t = selection(spark, data_dir)
    return t.where(F.col("mi_rank").isNotNull()).select(
        "feature", F.regexp_replace("feature", r"_\d+d$", "").alias("family"), "mi_rank",
        (F.coalesce(F.col("dropped_by"), F.lit("")) != "correlation").alias("kept"))


def selected_features(spark: SparkSession, data_dir: str) -> list[str]:
    row = spark.read.json(_selection_paths(spark, data_dir)[1]).first()
    chosen = json.loads(row["features"]) if row else []
    return chosen or list(BASELINE_FEATURES)


# ---------------------------------------------------------------------------------------------------------------
# Classifier


def model_pipeline(features: list[str], rounds: int = GBT_PARAMS["maxIter"]) -> Pipeline:
    """Impute null features as -1, assemble, boost.  One artefact: imputation travels with the trees."""
    imputed = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {IMPUTE_VALUE}) AS `_imp_{c}`" for c in features)
    impute = SQLTransformer(statement=f"SELECT *, {imputed} FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"_imp_{c}" for c in features], outputCol="_features",
                               handleInvalid="keep")
    gbt = BoostedTrees(featuresCol="_features", labelCol="label", weightCol="_weight", **GBT_PARAMS | {"maxIter": rounds})
    return Pipeline(stages=[impute, assemble, gbt])


def require_columns(df: DataFrame, features: list[str]) -> None:
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing: {missing}")


def best_round(losses: list[float], patience: int = PATIENCE) -> tuple[int, bool]:
    """Number of the best round before ``patience`` rounds brought no gain, and whether that point was reached."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def weighted_rows(rows: DataFrame, features: list[str]) -> DataFrame:
    """Training and validation rows in as many partitions as their number needs, with the weight of their class."""
    require_columns(rows, features)
    data = rows.where(F.col("split").isin("train", "validation")).select(
        *features, "split", F.col("label").cast("double").alias("label"),
        F.when(F.col("label") == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0)).alias("_weight"))
    return data.repartition(max(1, data.count() // TASK_ROWS))


def boost(data: DataFrame, features: list[str]) -> tuple[PipelineModel, int]:
    """A boosted model and how many of its rounds count: those up to the best before ``PATIENCE`` rounds without gain.

    Without validation rows all rounds count.
    """
    train, validation = data.where("split = 'train'"), data.where("split = 'validation'")
    model = model_pipeline(features, GBT_PARAMS["maxIter"]).fit(train)
    if validation.isEmpty():
        return model, model.stages[-1].getNumTrees
    prepared = PipelineModel(model.stages[:-1]).transform(validation)
    return model, best_round(model.stages[-1].evaluateEachIteration(prepared))[0]


def first_rounds(spark: SparkSession, model: PipelineModel, rounds: int) -> PipelineModel:
    """The model that boosting would have given after ``rounds``, taken from the saved trees instead of fitted again."""
    whole, short = new_work_dir(spark, "trees"), new_work_dir(spark, "first_trees")
    model.stages[-1].write().save(whole)
    for part, tree in (("data", "treeID"), ("treesMetadata", "_1")):
        spark.read.parquet(f"{whole}/{part}").where(F.col(tree) < rounds).write.parquet(f"{short}/{part}")
    about = json.loads(spark.read.text(f"{whole}/metadata").first()[0]) | {"numTrees": rounds}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{short}/metadata")
    return PipelineModel([*model.stages[:-1], GBTClassificationModel.load(short)])


def fit_model(rows: DataFrame, features: list[str]) -> PipelineModel:
    """A model of the rounds that count (see :func:`boost`)."""
    data = weighted_rows(rows, features).persist()
    model, chosen = boost(data, features)
    data.unpersist()
    return first_rounds(rows.sparkSession, model, chosen) if chosen < model.stages[-1].getNumTrees else model


def profiles(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    return {"production": selected_features(spark, data_dir), "shadow": list(SHADOW_FEATURES)}


def trained_model(spark: SparkSession, data_dir: str, profile: str) -> PipelineModel:
    """The saved model of a profile, trained and saved on first use."""
    path, complete = cached_path(spark, f"{_run_root(spark, data_dir)}/model_{profile}")
    if not complete:
        ts = materialised_training_set(spark, data_dir)
        model = fit_model(ts, profiles(spark, data_dir)[profile])
        model.write().save(path)
        _mark_success(spark, path)
    return PipelineModel.load(path)


def score_with(model: PipelineModel, rows: DataFrame, out: str = "score") -> DataFrame:
    features = model.stages[1].getInputCols()
    require_columns(rows, [c[len("_imp_"):] for c in features])
    scored = model.transform(rows)
    return scored.withColumn(out, vector_to_array("probability")[1])


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both profiles (saved) and report ROC AUC and step-wise AP on validation and test."""
    ts = materialised_training_set(spark, data_dir)
    names = list(profiles(spark, data_dir))
    with ThreadPoolExecutor() as pool:  # each tree waits for the one before, so one model alone leaves executors idle
        models = dict(zip(names, pool.map(lambda name: trained_model(spark, data_dir, name), names)))
    frames = []
    for profile, model in models.items():
        scored = score_with(model, ts.where(F.col("split").isin("validation", "test"))).select(
            "split", "score", "label")
        auc = roc_auc(scored, "score", "label", ["split"])
        ap = average_precision(scored, "score", "label", ["split"]).select(F.col("split").alias("_s"),
                                                                            "average_precision")
        frames.append(auc.join(ap, auc["split"] == ap["_s"]).select(
            F.lit(profile).alias("profile"), "split", "n_rows", "roc_auc", "average_precision"))
    return frames[0].unionByName(frames[1])


def score_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = materialised_training_set(spark, data_dir)
    return score_with(trained_model(spark, data_dir, "production"), ts).select("checkout_id", "score")


def canary(checkout_id) -> "F.Column":
    """A stable 30 % of checkouts: the hash of the id, never a random draw."""
    return F.pmod(F.xxhash64(checkout_id), F.lit(100)) < CANARY_PERCENT


def shadow_canary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = materialised_training_set(spark, data_dir)
    prod = score_with(trained_model(spark, data_dir, "production"), ts, "production_score") \
        .select("checkout_id", "production_score")
    shadow = score_with(trained_model(spark, data_dir, "shadow"), ts, "shadow_score") \
        .select(F.col("checkout_id").alias("_sid"), "shadow_score")
    j = prod.join(shadow, prod["checkout_id"] == shadow["_sid"], "left")
    use_shadow = canary(F.col("checkout_id")) & F.col("shadow_score").isNotNull()
    return j.select("checkout_id", "production_score", "shadow_score", canary(F.col("checkout_id")).alias("canary"),
                    F.when(use_shadow, F.col("shadow_score")).otherwise(F.col("production_score"))
                    .alias("effective_score"),
                    F.when(use_shadow, F.lit("shadow")).otherwise(F.lit("production")).alias("scored_by"))


# Missing-view flags of a served row, and the columns they are read from.
SERVED_VIEWS = {"charge_features": ("charge__",), "pi_features": ("pi__",)}


def served_inputs(checkouts: DataFrame, tables: dict[str, DataFrame], views: dict[str, DataFrame]) -> DataFrame:
    """One row per checkout of a known customer with all values that a model can ask for.

    Feature views give their row as of the checkout, or without one their latest.  Values that came with the request
    replace stored ones of the same name.  Flags tell which views have nothing at all.
    """
    customers, charges = tables["customers"], tables["charges"]
    keys = ["checkout_id", "customer_id", "email", "store_id", "event_timestamp"]
    spine = tr.build_spine_rows(checkouts.dropDuplicates(["id"]), customers).select(*keys)
    served = attach_features(spine, tables, views, latest=True)
    request = tr.request_features_of(tr.resolve_context(checkouts, customers, charges)[0])
    both = {c: c for c in request.columns if c in served.columns and c != "checkout_id"}
    merged = merge_request(served, request, overrides=both)
    return apply_missing_policy(missing_by_prefix(merged.drop(*[f"{v}__missing" for v in SERVED_VIEWS]), SERVED_VIEWS))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the production model receives for all checkouts, written to the shared folder."""
    tables = load_tables(spark, data_dir)
    return stored(served_inputs(tables["checkouts"], tables, feature_tables(spark, data_dir, MODEL_VIEWS)), "model_inputs")


# ---------------------------------------------------------------------------------------------------------------
# Thresholds and decisions


def charge_segment_rows(spine: DataFrame, charges: DataFrame) -> DataFrame:
    """Spine rows with the as-of risk score of the email and NEW/RETURNING by the as-of charge count.

    The as-of charge count is positive exactly when the email has a charge at or before the checkout, i.e. when
    the as-of charge row exists, so one as-of join gives both the score and the segment.
    """
    rows = charges.where(F.col("email").isNotNull()).select("email", "created", "id", "outcome_risk_score")
    s = asof_join(spine.select("checkout_id", "email", "event_timestamp", "label"), rows, "email",
                  "event_timestamp", "email", "created", ["id"], ["outcome_risk_score"], right_ts_alias="_seen")
    seg = F.when(F.col("_seen").isNull(), F.lit("NEW_CUSTOMER")).otherwise(F.lit("RETURNING"))
    return s.withColumn("segment", seg).drop("_seen")


def threshold_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir)
    spine = tr.build_spine(tables["checkouts"].where(tr.in_split("created", "validation")), tables["customers"])
    rows = charge_segment_rows(spine, tables["charges"]).withColumn(
        "score", F.coalesce(F.col("outcome_risk_score") / 100.0, F.lit(0.0)))
    return best_grid_threshold(rows, "score", "label", ["segment"])


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir)
    ts = materialised_training_set(spark, data_dir).where(F.col("split") == "validation")
    scored = score_with(trained_model(spark, data_dir, "production"), ts).select("checkout_id", "email",
                                                                                 "event_timestamp", "label", "score")
    seg = charge_segment_rows(scored.drop("score"), tables["charges"]).select(F.col("checkout_id").alias("_id"),
                                                                             "segment")
    rows = scored.join(seg, scored["checkout_id"] == seg["_id"])
    best = best_grid_threshold(rows, "score", "label", ["segment"])
    return stored(best.select("segment", "best_threshold", F.round("best_threshold", 2).alias("recommended_threshold"),
                              "f05", "precision", "recall", "n_rows"), "recommended_thresholds")


def decision_rows(spark: SparkSession, data_dir: str, checkouts: DataFrame | None = None,
                  segs: DataFrame | None = None) -> DataFrame:
    """Decide checkouts: rule cascade first; the model scores only rows no rule blocks.

    ``checkouts`` limits the decided rows (default: all); ``segs`` gives their customers' segments (default: by the
    checkouts table).
    """
    tables = load_tables(spark, data_dir)
    all_checkouts = tables["checkouts"]
    decided = all_checkouts if checkouts is None else checkouts
    views = feature_tables(spark, data_dir, MODEL_VIEWS)
    known = ru.known_checkouts(decided, tables["customers"])
    rules = ru.cascade(known, tables["blacklist"], tables["charges"], tables["customers"],
                       tables["payment_intents"])
    segs = (ru.segments(all_checkouts) if segs is None else segs).select(F.col("checkout_id").alias("_sid"), "segment")
    base = cut_lineage(rules.join(segs, rules["checkout_id"] == segs["_sid"]).drop("_sid"))
    unblocked = base.where(F.col("rule").isNull()).select(F.col("checkout_id").alias("id"))
    k = decided.dropDuplicates(["id"]).join(unblocked, "id", "left_semi")
    feats = attach_features(tr.build_spine_rows(k, tables["customers"]), tables, views)
    model = trained_model(spark, data_dir, "production")
    scored = score_with(model, feats).select(F.col("checkout_id").alias("_scid"), "score")
    out = base.join(scored, base["checkout_id"] == scored["_scid"], "left")
    threshold = ru.threshold_for(F.col("segment"))
    blocked = F.col("rule").isNotNull()
    decision = F.when(blocked, F.lit("BLOCK")).otherwise(ru.decide_on_score(F.col("score"), threshold))
    return out.select("checkout_id", "segment", "rule", F.when(blocked, F.lit(None).cast("double"))
                      .otherwise(F.col("score")).alias("score"), threshold.alias("threshold"), decision.alias("decision"),
                      F.when(blocked | F.col("score").isNull(), F.lit(None).cast("string"))
                      .otherwise(F.lit("production")).alias("scored_by"))


def decide_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(decision_rows(spark, data_dir), "decisions")


# ---------------------------------------------------------------------------------------------------------------
# Feature-label report


def feature_label_table(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Per feature: correlation, signed AUC, class means, difference and null share (one unpivot, grouped)."""
    long = df.select(F.col(label).cast("int").alias("label"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("_x")) for c in features
    ])).alias("_s")).select("_s.feature", "_s._x", "label")
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_x").alias("_nn"),
        F.when((F.stddev_pop("_x") > 0) & (F.stddev_pop("label") > 0), F.corr("_x", "label")).alias("correlation"),
        F.avg(F.when(F.col("label") == 1, F.col("_x"))).alias("mean_fraud"),
        F.avg(F.when(F.col("label") == 0, F.col("_x"))).alias("mean_clean"),
        F.count_if(F.col("_x").isNotNull() & (F.col("label") == 1)).alias("_p"),
        F.count_if(F.col("_x").isNotNull() & (F.col("label") == 0)).alias("_q"),
    )
    auc = roc_auc(long.where(F.col("_x").isNotNull()), "_x", "label", ["feature"]).select(
        F.col("feature").alias("_f"), "roc_auc")
    j = stats.join(auc, stats["feature"] == auc["_f"], "left")
    usable = (F.col("_nn") > 10) & (F.col("_p") > 0) & (F.col("_q") > 0)
    signed = F.when(usable, F.when(F.col("roc_auc") >= 0.5, F.col("roc_auc")).otherwise(-(1 - F.col("roc_auc"))))
    return j.select("feature", "correlation", signed.alias("signed_auc"), "mean_fraud", "mean_clean",
                    (F.col("mean_fraud") - F.col("mean_clean")).alias("diff"),
                    (100.0 * (F.col("_n") - F.col("_nn")) / F.col("_n")).alias("null_pct"))


def feature_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = materialised_training_set(spark, data_dir)
    return feature_label_table(ts, numeric_features(ts))


THRESHOLD_GRID_SEARCH_SQL = """
WITH s AS (
  SELECT k.id AS checkout_id, c.email, k.created AS t, CASE WHEN c.dunning_days > 15 THEN 1 ELSE 0 END AS y
  FROM (SELECT DISTINCT ON (id) * FROM checkouts) k JOIN customers c ON k.customer = c.id
  WHERE k.mode IN ('payment', 'subscription') AND c.email IS NOT NULL
    AND k.created >= TIMESTAMPTZ '2024-08-05 00:00:00+00' AND k.created < TIMESTAMPTZ '2024-08-10 00:00:00+00'
), ch AS (SELECT DISTINCT ON (id) * FROM charges WHERE email IS NOT NULL),
a AS (
  SELECT s.checkout_id, any_value(s.y) AS y,
         coalesce(arg_max_null(ch.outcome_risk_score, (ch.created, ch.id)) / 100.0, 0.0) AS score,
         CASE WHEN count(ch.id) = 0 THEN 'NEW_CUSTOMER' ELSE 'RETURNING' END AS segment
  FROM s LEFT JOIN ch ON ch.email = s.email AND ch.created <= s.t GROUP BY s.checkout_id
), g AS (SELECT i, 0.01 + i * (0.94 / 199) AS t FROM range(200) r(i)),
m AS (
  SELECT a.segment, g.i, g.t, count(*) FILTER (WHERE a.score >= g.t) AS pp,
         count(*) FILTER (WHERE a.score >= g.t AND a.y = 1) AS tp, sum(a.y) AS p, count(*) AS n
  FROM a, g GROUP BY a.segment, g.i, g.t
), f AS (
  SELECT *, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision, CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall
  FROM m
), f2 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 1.25 * precision * recall / (0.25 * precision + recall) ELSE 0.0 END
              AS f05 FROM f
)
SELECT segment, arg_max(t, (f05, -i)) AS best_threshold, max(f05) AS f05, arg_max(precision, (f05, -i)) AS precision,
       arg_max(recall, (f05, -i)) AS recall, CAST(any_value(n) AS BIGINT) AS n_rows
FROM f2 GROUP BY segment
"""
