"""Global row numbers and running sums without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one task.  Here the rows are
range-partitioned on the order (Spark samples the boundaries) and written once with the number of their range, so
that every later branch sees the same ranges.  Rows are numbered inside each range and shifted by the row counts of
all earlier ranges, taken from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frisk.session import stored


def _ranged(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` in ranges of ``order``, written once with the range number ``_part``."""
    return stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number in ``order`` (which must be a total order for stable numbers)."""
    ranged = _ranged(df, order)
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the shuffle partition count, so broadcasting it is safe.
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_part", "_rn", "_offset")


def cumulative_sums(df: DataFrame, group: Sequence[str], order: Sequence[Column], values: dict[str, Column],
                    inclusive: bool = True) -> DataFrame:
    """Add running sums of ``values`` per ``group`` in ``order`` (inclusive of the row, or of earlier rows only).

    Rows are range-partitioned on (group, order), summed inside each range partition, and shifted by the totals
    of the group's earlier partitions (a table of one row per group and partition).  A group with billions of
    rows is therefore spread over many tasks instead of one window partition.
    """
    group = list(group)
    ranged = _ranged(df, [*[F.col(g) for g in group], *order])
    ranged = ranged.withColumns({f"_v_{n}": v for n, v in values.items()})
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.withColumns({f"_l_{n}": F.coalesce(F.sum(f"_v_{n}").over(w), F.lit(0)) for n in values})
    totals = ranged.groupBy("_part", *group).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.col(g).alias(f"_og_{g}") for g in group],
                            *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])
    cond = [local["_part"] == offsets["_part"]] + [local[g].eqNullSafe(offsets[f"_og_{g}"]) for g in group]
    out = local.join(offsets, cond, "inner").drop(offsets["_part"])
    out = out.withColumns({n: F.col(f"_l_{n}") + F.col(f"_o_{n}") for n in values})
    return out.drop("_part", *[f"_v_{n}" for n in values], *[f"_l_{n}" for n in values],
                    *[f"_o_{n}" for n in values], *[f"_og_{g}" for g in group])


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (as ``percentile``), per group.

    Values are counted per (group, value), cumulative counts come from :func:`cumulative_sums`, and the two order
    statistics around ``p * (n - 1)`` are found by an equi-join on the group with a range condition, so each task
    holds at most one range partition of distinct values.  Returns (group, p, quantile); nulls are ignored.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = cumulative_sums(counts, [group], [F.col(value)], {"_cum": F.col("_cnt")})
    cum = cum.withColumn("_first", F.col("_cum") - F.col("_cnt"))
    totals = counts.groupBy(F.col(group).alias("_g")).agg(F.sum("_cnt").alias("_n"))
    want = totals.select("_g", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "_n")
    want = want.withColumn("_pos", F.col("p") * (F.col("_n") - 1))
    want = want.select("_g", "p", "_pos", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("_pos").cast("long").alias("rank")),
        F.struct(F.lit(1).alias("side"), F.ceil("_pos").cast("long").alias("rank")))).alias("_r"))
    hit = want.join(cum, (want["_g"].eqNullSafe(cum[group])) & (cum["_first"] <= want["_r.rank"])
                    & (want["_r.rank"] < cum["_cum"]), "inner")
    picked = hit.groupBy("_g", "p", "_pos").agg(
        F.max(F.when(F.col("_r.side") == 0, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_r.side") == 1, F.col(value))).alias("_hi"))
    q = F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))
    return picked.select(F.col("_g").alias(group), "p", q.cast("double").alias("quantile"))
