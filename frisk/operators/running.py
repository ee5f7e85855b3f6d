"""Running (expanding) totals per key, safe for hot keys.

A plain ``sum(...) OVER (PARTITION BY key ORDER BY ts ROWS UNBOUNDED PRECEDING)`` sends every row of a key to
one task.  With a card tester owning a tenth of all charges, or 140 stores sharing all checkouts, that task holds
a large slice of the table.  Here the work is split in two levels:

1. rows are cut into slices ``(key, bucket)`` where ``bucket`` is a coarse time bucket that grows with the order
   (default: the hour of the timestamp); each slice computes local running sums with a window;
2. per-slice totals (one small row per slice, pre-aggregated) are summed over the earlier slices of the same key
   and added back with an equi-join on ``(key, bucket)``.

The big side is shuffled once, by ``(key, bucket)``; the join back reuses that partitioning, so only the small
offset table moves again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frisk.functions.columns import col_


def hour_bucket(ts: str | Column) -> Column:
    return F.date_trunc("hour", col_(ts))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Mapping[str, Column],
    bucket: Column,
    drop_copies_of: str | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a truncation of the leading order column).
    Keys must be non-null (callers drop or handle null keys first).  When ``drop_copies_of`` names an id column,
    rows repeating the previous row's id inside a slice are dropped first -- repeated deliveries are identical, so
    they are adjacent in the order and this removes them without a separate shuffle.
    """
    keys = list(keys)
    b = "_slice"
    value_cols = {f"_v_{name}": v for name, v in values.items()}
    data = df.withColumn(b, bucket)
    w_slice = Window.partitionBy(*keys, b).orderBy(*order)
    if drop_copies_of:
        prev = F.lag(drop_copies_of).over(w_slice)
        data = data.withColumn("_copy", F.coalesce(prev == F.col(drop_copies_of), F.lit(False)))
        data = data.where(~F.col("_copy")).drop("_copy")
    data = data.withColumns(value_cols)
    upto = w_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumns({f"_l_{n}": F.sum(f"_v_{n}").over(upto) for n in values})

    totals = local.groupBy(*keys, b).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_key_{i}") for i, k in enumerate(keys)],
        F.col(b).alias("_o_slice"),
        *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values],
    )
    cond = [local[k] == offsets[f"_o_key_{i}"] for i, k in enumerate(keys)] + [local[b] == offsets["_o_slice"]]
    joined = local.join(offsets, cond, "inner")
    out = joined.withColumns({n: F.col(f"_l_{n}") + F.col(f"_o_{n}") for n in values})
    drop = [b, *value_cols, *[f"_l_{n}" for n in values], *[f"_o_{n}" for n in values], "_o_slice"]
    drop += [f"_o_key_{i}" for i in range(len(keys))]
    return out.drop(*drop)


def counts_at(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    ts: str,
    values: Mapping[str, Column],
    inclusive: bool = True,
    probe_id: str = "id",
    event_id: str = "id",
    bucket=hour_bucket,
) -> DataFrame:
    """For every probe row, sums of ``values`` over the events of its key up to its time.

    ``inclusive`` counts events at the probe's own instant; otherwise only strictly earlier events count.  Probes
    and events are unioned per key and ordered by time, with events placed before (inclusive) or after (strict)
    probes of the same instant; one two-level running total (see :func:`running_totals`) then reads the sums at
    the probe rows.  Repeated event deliveries (same ``event_id``) count once.  Probe columns are kept; probes with
    a null key get nulls.
    """
    event_kind, probe_kind = (0, 1) if inclusive else (1, 0)
    probe_cols = probes.columns
    ev = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.lit(event_kind).alias("_kind"),
        F.concat(F.lit("e:"), F.col(event_id).cast("string")).alias("_rid"),
        *[v.cast("long").alias(f"_x_{n}") for n, v in values.items()],
        F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType).alias("_probe"),
    )
    pr = probes.select(
        F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.lit(probe_kind).alias("_kind"),
        F.concat(F.lit("p:"), F.col(probe_id).cast("string")).alias("_rid"),
        *[F.lit(0).cast("long").alias(f"_x_{n}") for n in values],
        F.struct(*probe_cols).alias("_probe"),
    )
    keyed = pr.where(F.col("_key").isNotNull())
    rows = ev.unionByName(keyed)
    out = running_totals(rows, ["_key"], ["_ts", "_kind", "_rid"], {n: F.col(f"_x_{n}") for n in values},
                         bucket=bucket(F.col("_ts")), drop_copies_of="_rid")
    found = out.where(F.col("_kind") == probe_kind).select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
                                                            *values)
    missing = pr.where(F.col("_key").isNull()).select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
                                                       *[F.lit(None).cast("long").alias(n) for n in values])
    return found.unionByName(missing)
