"""Writing the base and feature tables, and reading them back for downstream jobs.

``build_all_features`` runs every feature job in dependency order and writes each table as Parquet.  Downstream
jobs (training set, selection, model, decisions) read the written tables instead of recomputing their lineage:
plans stay small, and a lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.plans import features as fe
from frisk.plans import geo
from frisk.session import new_work_dir, shared_dir
from frisk.sources.tables import read_table, table_path

# Feature tables and the entity key each is sorted by within its files.
FEATURE_KEYS = {
    "charge_stats": "email",
    "payment_intent_stats": "email",
    "store_stats": "store_id",
    "customer_profile": "customer_id",
    "card_attributes": "card_fingerprint",
    "checkout_velocity": "email",
    "geo_time_features": "email",
}
BASE_TABLES = ("base_charges", "base_checkouts", "base_payment_intents", "base_customers", "base_addresses",
               "base_stores")


# Bumped whenever the layout or the content of the derived tables changes, so older copies are never read.
CACHE_LAYOUT = "6"


def _input_signature(spark: SparkSession, data_dir: str) -> str:
    """Path, total size and modification time of every source table: derived tables are reused only for the
    very same inputs (file metadata only, no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [data_dir.rstrip("/")]
    for name in ("charges", "checkouts", "customers", "payment_intents", "addresses", "stores", "blacklist"):
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            parts.append(f"{name}:{fs.getContentSummary(p).getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return "|".join(parts)


def _run_root(spark: SparkSession, data_dir: str) -> str:
    """Folder under the shared folder for everything derived from one set of input tables."""
    digest = hashlib.sha1(_input_signature(spark, data_dir).encode()).hexdigest()[:16]
    return f"{shared_dir(spark).rstrip('/')}/frisk-runs/layout-{CACHE_LAYOUT}/{digest}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _mark_success(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker of a folder written in several steps, once all of them are done."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False).close()


def _builders(spark: SparkSession, data_dir: str, names: Sequence[str] = (*BASE_TABLES, *FEATURE_KEYS)) -> dict[str, tuple]:
    """name -> (DataFrame, observations of dropped rows) in dependency order.

    The geo features start to compute as soon as they are described, so they are left out unless ``names`` has them.
    """
    t = {n: read_table(spark, data_dir, n) for n in ("charges", "checkouts", "customers", "payment_intents",
                                                     "addresses", "stores")}
    base_charges, obs_c = fe.clean_base_charges(t["charges"])
    base_checkouts, obs_k = fe.clean_base_checkouts(t["checkouts"], t["customers"])
    base_intents, obs_p = fe.clean_base_payment_intents(t["payment_intents"], t["customers"])
    base_addresses, obs_a1, obs_a2 = fe.clean_base_addresses(t["addresses"], t["customers"])
    found = {
        "base_charges": (base_charges, [obs_c]),
        "base_checkouts": (base_checkouts, [obs_k]),
        "base_payment_intents": (base_intents, [obs_p]),
        "base_customers": (fe.clean_base_customers(t["customers"]), []),
        "base_addresses": (base_addresses, [obs_a1, obs_a2]),
        "base_stores": (fe.clean_base_stores(t["stores"]), []),
        "charge_stats": (fe.running_charge_stats(t["charges"]), []),
        "payment_intent_stats": (fe.running_payment_intent_stats(t["payment_intents"], t["customers"]), []),
        "store_stats": (fe.running_store_stats(t["checkouts"]), []),
        "customer_profile": (fe.running_customer_profile(t["customers"]), []),
        "card_attributes": (fe.earliest_card_attributes(t["charges"]), []),
        "checkout_velocity": (fe.lookback_checkout_velocity(base_checkouts), []),
    }
    if "geo_time_features" in names:
        found["geo_time_features"] = geo.geo_time_table(t["checkouts"], t["customers"], t["addresses"]), []
    return found


def write_table(df: DataFrame, path: str, key: str | None = None) -> None:
    """Write one table as Parquet into a new folder (an existing folder is an error, never replaced), rows sorted
    by (key, created) inside each file for fast key lookups."""
    if key is not None and "created" in df.columns:
        df = df.sortWithinPartitions(key, "created")
    df.write.mode("errorifexists").parquet(path)


def cached_path(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where a reusable derived table lives: ``(folder, True)`` when a complete copy exists in ``path`` or in a
    sibling of it; otherwise a folder to write to -- ``path`` itself if free, or a fresh sibling when an incomplete
    copy is in the way (nothing is ever deleted)."""
    if _exists(spark, f"{path}/_SUCCESS"):
        return path, True
    if not _exists(spark, path):
        return path, False
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}-{'[0-9a-f]' * 12}/_SUCCESS")
    complete = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if complete:
        return min(str(found.getPath().getParent()) for found in complete), True
    return f"{path}-{uuid.uuid4().hex[:12]}", False


def build_all_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every base and feature job in dependency order and write each table; one report row per table."""
    root = (out_dir or new_work_dir(spark, "features")).rstrip("/")
    report = []
    for name, (df, observations) in _builders(spark, data_dir).items():
        start = time.time()
        write_table(df, f"{root}/{name}", FEATURE_KEYS.get(name))
        dropped = sum(int(o.get.get("dropped", 0)) for o in observations)
        report.append((name, f"{root}/{name}", dropped, round(time.time() - start, 3)))
    summary = spark.createDataFrame(report, "table string, path string, dropped_rows long, seconds double")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("_t"), "n_rows")
              for n, p, _, _ in report]
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    return summary.join(all_counts, summary["table"] == all_counts["_t"]).drop("_t")


def feature_tables(spark: SparkSession, data_dir: str, names: Sequence[str] = (*FEATURE_KEYS, "base_customers", "base_addresses")
                   ) -> dict[str, DataFrame]:
    """The written base and feature tables of ``data_dir`` called ``names`` (each written on first use)."""
    root = f"{_run_root(spark, data_dir)}/features"
    places = {name: cached_path(spark, f"{root}/{name}") for name in names}
    missing = [name for name, (_, complete) in places.items() if not complete]
    builders = _builders(spark, data_dir, missing) if missing else {}
    for name in missing:
        write_table(builders[name][0], places[name][0], FEATURE_KEYS.get(name))
    return {name: spark.read.parquet(path) for name, (path, _) in places.items()}
