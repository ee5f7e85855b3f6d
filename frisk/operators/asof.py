"""Point-in-time ("as of") join and latest-row snapshots.

``asof_join`` attaches to every left row the right row of the same key with the largest ``(ts, tiebreak)`` such
that ``ts <= left ts`` (inclusive), or nulls.  Spark has no as-of join operator; a range join would pair every
left row with all earlier right rows.  Instead both sides are unioned and one ordered window carries the last
right row forward.

Hot keys (one email with a tenth of all charges) would put a whole key into one window partition, so the union
is partitioned by ``(key, bucket)`` with a coarse time bucket.  A left row whose own bucket has no earlier right
row takes the last right row of the key's earlier buckets, from a small per-bucket table (one row per key and
bucket, pre-aggregated with ``max_by``) scanned by a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from frisk.functions.columns import col_

FREQUENT = 0.001  # share of the rows from which on a key is cut into buckets


def day_bucket(ts: str | Column) -> Column:
    return F.date_trunc("day", col_(ts))


def _salted_key(key: str, cols: Sequence[str]) -> Column:
    """The join key; left rows without a key get a distinct hash key that no right row has, so they spread over
    partitions (no null-key hot spot) and find no match, without splitting the input into two branches."""
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in cols]).cast("string"))
    return F.coalesce(F.col(key).cast("string"), salt).alias("_k")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_ts: str,
    right_key: str,
    right_ts: str,
    right_tiebreak: Sequence[str],
    values: Sequence[str],
    right_ts_alias: str = "feature_created",
    bucket=day_bucket,
    ttl_seconds: int | None = None,
) -> DataFrame:
    """Left rows with ``right_ts_alias`` and ``values`` of the as-of right row (nulls when there is none).

    Rows with a null key or timestamp on the left keep nulls.  With ``ttl_seconds`` (> 0) the chosen row's values
    are returned only when ``left ts - right ts <= ttl``.
    """
    struct_fields = [F.col(right_ts).alias("ts"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(right_tiebreak)]]
    struct_fields += [F.col(v).alias(v) for v in values]
    feat = right.where(F.col(right_key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(right_key).alias("_k"),
        F.col(right_ts).alias("_ts"),
        F.lit(0).alias("_kind"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_tiebreak)],
        F.struct(*struct_fields).alias("_f"),
    )
    left_cols = left.columns
    lrows = left.select(
        _salted_key(left_key, left_cols),
        F.col(left_ts).alias("_ts"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(right_tiebreak)],
        F.lit(None).cast(feat.schema["_f"].dataType).alias("_f"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
    )
    feat = feat.withColumn("_left", F.lit(None).cast(lrows.schema["_left"].dataType))
    keyed = lrows

    u = feat.unionByName(keyed).withColumn("_b", bucket(F.col("_ts")))
    order = ["_ts", "_kind", *[f"_o{i}" for i in range(len(right_tiebreak))]]
    w = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = u.withColumn("_hit", F.last("_f", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    # Last right row of every earlier bucket of the key: one pre-aggregated row per (key, bucket).
    per_bucket = feat.withColumn("_b", bucket(F.col("_ts"))).groupBy("_k", "_b").agg(
        F.max_by("_f", F.struct(*order)).alias("_f")
    )
    left_buckets = keyed.select("_k", bucket(F.col("_ts")).alias("_b")).distinct()
    marks = per_bucket.withColumn("_side", F.lit(1)).unionByName(
        left_buckets.withColumn("_f", F.lit(None).cast(feat.schema["_f"].dataType)).withColumn("_side", F.lit(0))
    )
    earlier = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        marks.withColumn("_carry", F.last("_f", ignorenulls=True).over(earlier))
        .where(F.col("_side") == 0)
        .select(F.col("_k").alias("_ck"), F.col("_b").alias("_cb"), "_carry")
    )
    joined = local.join(carry, (local["_k"] == carry["_ck"]) & (local["_b"] == carry["_cb"]), "left")
    hit = F.coalesce(F.col("_hit"), F.col("_carry"))
    if ttl_seconds:
        fresh = (F.unix_micros(F.col("_ts")) - F.unix_micros(hit["ts"])) <= F.lit(ttl_seconds * 1_000_000)
        hit = F.when(fresh, hit)
    result = joined.select("_left", hit.alias("_hit"))
    return result.select(
        *[F.col("_left")[c].alias(c) for c in left_cols],
        F.col("_hit")["ts"].alias(right_ts_alias),
        *[F.col("_hit")[v].alias(v) for v in values],
    )


def latest_per_key(
    df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key with the values of its last row in ``(ts, tiebreak)`` order.

    A plain aggregation with ``max_by``: partial aggregation runs map-side, so a hot key costs one small row per
    input partition, never a whole key in one task.
    """
    order = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    payload = F.struct(F.col(ts).alias(ts), *[F.col(v).alias(v) for v in values])
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, order).alias("_last"))
    return agg.select(key, F.col(f"_last.{ts}").alias(ts), *[F.col(f"_last.{v}").alias(v) for v in values])


def frequent_keys(rows: DataFrame, key: str, share: float = FREQUENT) -> list:
    """All keys that hold more than ``share`` of the rows, and perhaps some others; at most ``1 / share`` of them."""
    return rows.stat.freqItems([key], share).first()[0]


def asof_join_many(
    left: DataFrame,
    left_key: str,
    left_ts: str,
    views: Sequence[tuple[str, DataFrame, str, str, str, Sequence[str]]],
    bucket=day_bucket,
    latest: bool = False,
) -> DataFrame:
    """As-of join of several views sharing one entity key, in a single union and window pass.

    ``views`` holds ``(prefix, df, key, ts, tiebreak_col, values)``; output columns are ``<prefix>__<value>``.  Whole
    numbers break ties as numbers, anything else as text.
    Every view contributes its own struct column, and the window carries the last non-null struct of each view,
    so an entity with many views costs one shuffle instead of one per view.  With ``latest``, a row without an earlier
    row in a view gets the view's last one, whenever that was.

    Only frequent keys are cut into buckets.  The rows of any other key meet in one window, so nothing has to be carried
    from bucket to bucket for them.
    """
    left_cols = left.columns
    parts = []
    for i, (prefix, df, key, ts, tie, values) in enumerate(views):
        st = F.struct(*[F.col(v).alias(v) for v in values])
        number, text = F.lit(None).cast("long"), F.col(tie).cast("string")
        if isinstance(df.schema[tie].dataType, NumericType):
            number, text = F.col(tie).cast("long"), F.lit(None).cast("string")
        parts.append((i, df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
            F.col(key).alias("_k"), F.col(ts).alias("_ts"), F.lit(0).alias("_kind"),
            number.alias("_n"), text.alias("_o"), st.alias(f"_f{i}"))))
    types = {i: p.schema[f"_f{i}"].dataType for i, p in parts}
    lrows = left.select(_salted_key(left_key, left_cols), F.col(left_ts).alias("_ts"), F.lit(1).alias("_kind"),
                        F.lit(None).cast("long").alias("_n"), F.lit(None).cast("string").alias("_o"), F.struct(*[F.col(c) for c in left_cols])
                        .alias("_left"))
    ltype = lrows.schema["_left"].dataType
    frames = []
    for i, p in parts:
        cols = {f"_f{j}": F.lit(None).cast(types[j]) for j in types if j != i}
        frames.append(p.withColumns(cols).withColumn("_left", F.lit(None).cast(ltype)))
    keyed_u = lrows.withColumns({f"_f{j}": F.lit(None).cast(types[j]) for j in types})
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    u = u.unionByName(keyed_u)
    u = u.withColumn("_b", F.when(F.col("_k").isin(frequent_keys(u.select("_k"), "_k")), bucket(F.col("_ts"))))
    bucket_rows = Window.partitionBy("_k", "_b").orderBy("_ts", "_kind", "_n", "_o")
    so_far = bucket_rows.rowsBetween(Window.unboundedPreceding, 0)
    seen = u.withColumns({**{f"_h{j}": F.last(f"_f{j}", ignorenulls=True).over(so_far) for j in types},
                          "_asked": F.last("_left", ignorenulls=True).over(so_far),
                          # The bucket is read through the window, as a filter on it would shuffle the rows a second time.
                          "_last": F.lead("_kind").over(bucket_rows).isNull() & F.last("_b").over(so_far).isNotNull()})
    if latest:
        whole = bucket_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        seen = seen.withColumns({f"_w{j}": F.when(F.col("_b").isNull(), F.last(f"_f{j}", ignorenulls=True).over(whole)) for j in types})
    local = seen.where(F.col("_kind") == 1)

    # The last row of a bucket has seen all of it, so what later buckets start from is read off the same shuffle.
    per_bucket = seen.where("_last").select("_k", "_b", F.col("_asked").isNotNull().alias("_asked"),
                                            *[F.col(f"_h{j}").alias(f"_f{j}") for j in types])
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumns({f"_c{j}": F.last(f"_f{j}", ignorenulls=True).over(earlier) for j in types}) \
        .where("_asked").select(F.col("_k").alias("_ck"), F.col("_b").alias("_cb"), *[f"_c{j}" for j in types])
    joined = local.join(carry, (local["_k"] == carry["_ck"]) & (local["_b"] == carry["_cb"]), "left")
    hits = {j: F.coalesce(F.col(f"_h{j}"), F.col(f"_c{j}")) for j in types}
    if latest:
        # Aggregated where the rows are read, so a few rows per task move and not the views.
        last = u.where("_b is not null").groupBy(F.col("_k").alias("_lk")).agg(*[
            F.max_by(f"_f{j}", F.when(F.col(f"_f{j}").isNotNull(), F.struct("_ts", "_n", "_o"))).alias(f"_l{j}") for j in types])
        joined = joined.join(F.broadcast(last), joined["_k"] == last["_lk"], "left")  # frequent keys are few
        hits = {j: F.coalesce(hit, F.col(f"_w{j}"), F.col(f"_l{j}")) for j, hit in hits.items()}
    result = joined.select("_left", *[hits[j].alias(f"_r{j}") for j in types])
    out = [F.col("_left")[c].alias(c) for c in left_cols]
    for i, (prefix, _df, _key, _ts, _tie, values) in enumerate(views):
        out += [F.col(f"_r{i}")[v].alias(f"{prefix}__{v}") for v in values]
    return result.select(*out)
