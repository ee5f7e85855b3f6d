"""Look-back (sliding) window aggregates over "prior rows", put together from daily slices.

Prior rows of a row at time ``t`` are the rows of the same key that come *earlier in the order*
``(ts, tiebreak...)`` and have ``ts >= t - window``: the lower edge is inclusive, rows at the same instant count
when they sort earlier, and the row itself never counts.

A window of some days reaches over three parts, and all aggregates here can be merged from them:

* earlier rows of the row's own day, a frame that only grows;
* the whole days in between, from a table with one row per key and day;
* the end of the first day.  Each row asks for it with a mark at ``t - window``, and a frame that grows from the end of
  that day backwards answers all marks of the day.

Hot keys: a task holds one day of a key, never a whole window, however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frisk.functions.columns import MICROS_PER_DAY, micros

NO_DAY = -(10**9)  # day of rows without a time
AGGREGATES = {"count": F.count, "sum": F.sum, "max": F.max, "distinct": F.collect_set}


@dataclass(frozen=True)
class Lookback:
    """One look-back aggregate: ``kind`` is 'count', 'sum', 'max' or 'distinct' (number of distinct values).

    'distinct' keeps the set of values seen, so it is meant for columns with few of them (categories, countries).
    """

    name: str
    days: int
    kind: str
    value: Column | None = None

    @property
    def x(self) -> Column:
        return F.col(f"_x_{self.name}")

    def aggregate(self, window) -> Column:
        return AGGREGATES[self.kind](self.x).over(window)

    def over_days(self, by_day: Column, window) -> Column:
        """The aggregate of several days from those of each."""
        if self.days == 1:
            return F.lit(None)
        merge = {"count": F.sum, "sum": F.sum, "max": F.max, "distinct": F.collect_list}[self.kind]
        merged = merge(by_day).over(window.rangeBetween(1 - self.days, -1))
        return F.array_distinct(F.flatten(merged)) if self.kind == "distinct" else merged

    def merged(self, parts: list[Column]) -> Column:
        if self.kind == "max":
            return F.greatest(*parts)
        if self.kind == "distinct":
            return F.size(F.array_distinct(F.flatten(F.filter(F.array(*parts), lambda p: p.isNotNull())))).cast("long")
        return reduce(Column.__add__, [F.coalesce(p, F.lit(0)) for p in parts])


def _left_join(rows: DataFrame, found: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on columns of which some may be null; ``found`` has at most one row for each.

    Columns that are never null are compared plainly, as rows that are already dealt by them need not move again then.
    """
    found = found.withColumnsRenamed({c: f"_on_{c}" for c in on})
    same = lambda c: rows[c].eqNullSafe(found[f"_on_{c}"]) if rows.schema[c].nullable else rows[c] == found[f"_on_{c}"]
    match = reduce(Column.__and__, [same(c) for c in on])
    return rows.join(found, match, "left").drop(*[f"_on_{c}" for c in on])


def positional_lookback(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                        specs: Sequence[Lookback]) -> DataFrame:
    """Add one column per spec with the aggregate over the prior rows of each row (see module doc)."""
    keys, tiebreak = list(keys), list(tiebreak)
    # Windows of different length over the same value share its column and all but the merging of days.
    like = {}
    for s in specs:
        like.setdefault((s.kind, id(s.value)), s)
    source, distinct = {s.name: like[s.kind, id(s.value)].name for s in specs}, list(like.values())
    values = [f"_x_{s.name}" for s in distinct]
    base = df.withColumn("_t", micros(ts)).withColumns(
        {f"_x_{s.name}": F.lit(1) if s.value is None else s.value for s in distinct})
    base = base.withColumn("_day", F.coalesce(F.floor(F.col("_t") / F.lit(MICROS_PER_DAY)), F.lit(NO_DAY)))
    day = Window.partitionBy(*keys, "_day")

    own = day.orderBy("_t", *tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumns({f"_own_{s.name}": s.aggregate(own) for s in distinct})

    days = base.groupBy(*keys, "_day").agg(*[AGGREGATES[s.kind](s.x).alias(f"_d_{s.name}") for s in distinct])
    calendar = Window.partitionBy(*keys).orderBy("_day")
    between = days.select(*keys, "_day", *[
        s.over_days(F.col(f"_d_{source[s.name]}"), calendar).alias(f"_between_{s.name}") for s in specs])

    marks = base.select(*keys, *tiebreak, "_t", "_day", F.explode(F.lit(sorted({s.days for s in specs}))).alias("_back"))
    marks = marks.withColumns({"_t": F.col("_t") - F.col("_back") * MICROS_PER_DAY, "_day": F.col("_day") - F.col("_back")})
    both = base.select(*keys, "_t", "_day", *values, F.lit(True).alias("_event")).unionByName(marks, allowMissingColumns=True)
    since = day.orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumns({"_any": F.max("_event").over(since), **{f"_end_{s.name}": s.aggregate(since) for s in distinct}})
    answers = both.where("_back is not null and _any").withColumn("_t", F.col("_t") + F.col("_back") * MICROS_PER_DAY)
    first_day = answers.groupBy(*keys, "_t", *tiebreak).agg(*[
        F.max(F.when(F.col("_back") == s.days, F.col(f"_end_{source[s.name]}"))).alias(f"_end_{s.name}") for s in specs])

    joined = _left_join(_left_join(rows, between, [*keys, "_day"]), first_day, [*keys, "_t", *tiebreak])
    parts = lambda s: [F.col(c) for c in (f"_own_{source[s.name]}", f"_between_{s.name}", f"_end_{s.name}")]
    return joined.select(*df.columns, *[s.merged(parts(s)).alias(s.name) for s in specs])
