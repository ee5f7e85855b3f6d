"""Interleaving sources in the proportions of target weights by Pfair scheduling.

Each source is cut into blocks of documents.  A block gets a release time and a deadline from the source's weight, and
each slot of the mixture goes to the released block with the earliest deadline.  While all sources last, each of them is
then less than one block off its target at every point.

Sources of equal weight and size form a lane and take turns.  A lane is scheduled like one source, so the schedule is as
long as the number of blocks, whatever the number of sources.  Very large corpora get larger blocks, which keeps the
schedule at some hundred thousand slots.  It is made first, as it depends on sizes and weights only; documents then find
their slots by a join.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.llm.columns import free_name
from frisk.operators.ranking import global_row_number
from frisk.sources.tables import read_table

BLOCK_DOCS = 16
MAX_BLOCKS = 1 << 18
BUCKET_ROWS = 2000
TICKS = 1 << 20  # parts of a slot in which time is counted


def schedule(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """Slots of each task's ``blocks``, by earliest deadline among the released ones.

    With shares ``w`` of the total weight, block ``k`` of a task is released at ``k / w`` and due at ``(k + 1) / w``.
    Times are whole numbers throughout, so rounding moves no block.  Once a task's last block is due, the
    others' time goes faster.
    """
    ratios = [w.as_integer_ratio() for w in map(float, weights)]
    scale = max((low for _, low in ratios), default=1)  # powers of two
    shares = [max(1, high * (scale // low)) for high, low in ratios]
    whole = active = sum(shares)
    slots: list[list[int]] = [[] for _ in weights]
    waiting = [(0, i) for i, n in enumerate(blocks) if n]
    ready: list[tuple[int, int]] = []
    ends = sorted((n * whole * TICKS // share, share) for n, share in zip(blocks, shares))
    now = ended = 0
    for slot in range(sum(blocks)):
        while ended < len(ends) and ends[ended][0] <= now:
            active -= ends[ended][1]
            ended += 1
        now += TICKS * whole // max(1, active)
        if not ready and waiting[0][0] >= now:
            now = waiting[0][0] + 1
        while waiting and waiting[0][0] < now:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * whole * TICKS // shares[i]), i))
        i = heapq.heappop(ready)[1]
        slots[i].append(slot)
        if len(slots[i]) < blocks[i]:
            heapq.heappush(waiting, (len(slots[i]) * whole * TICKS // shares[i], i))
    return slots


def mix_sources(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """``docs`` with ``block``, ``slot`` and ``position``; reading in order of ``position`` gives the mixture.

    ``weight`` is computed from ``source`` and its document ``count``; by default it is the root of the count, so that
    small sources gain weight.  Sources whose weight is null, infinite or not above 0 come last.  Rows without source
    form a source like any other.  No row is left out or repeated, and when a source has run out, the others go on in
    their proportions.  Within a source the order is pseudo-random by ``doc_id``.  Positions are unique and rise, with
    gaps.  Where ``docs`` has columns of the three names already, the new ones get an underscore in front.

    One row per lane is collected.  Weights that follow from the count have few lanes: n documents cannot form more
    than the root of 2n sources of different sizes.
    """
    names = [free_name(docs, c) for c in ("block", "slot", "position")]
    key, bucket, rank, n, before = (free_name(docs, c) for c in ("key", "bucket", "rank", "n", "before"))
    rows = docs.count()
    size, buckets = max(BLOCK_DOCS, -(-rows // MAX_BLOCKS)), max(1, rows // BUCKET_ROWS)
    order = F.xxhash64("doc_id")
    dealt = docs.withColumns({key: F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                              bucket: F.pmod(F.xxhash64(F.lit("bucket"), order), F.lit(buckets))})
    sizes = dealt.groupBy(key, bucket).agg(F.count("*").alias(n))

    sources = sizes.groupBy(key).agg(F.sum(n).alias("count")).withColumn(
        "source", F.when(F.col(key) != "", F.substring(key, 2, 2 ** 31 - 1)))
    wanted = (F.sqrt("count") if weight is None else weight).cast("double")
    sources = sources.select(key, "count", F.when((wanted > 0) & (wanted < float("inf")), wanted).otherwise(0.0).alias("weight"))
    sources = global_row_number(sources, [F.col("weight"), F.col("count"), F.col(key)], "number")
    lanes = sources.groupBy("weight", "count").agg(F.count("*").alias("members"), F.min("number").alias("first"))
    found = lanes.collect()
    # Sources smaller than a block share one: several of them take a turn together.
    together = [max(1, size // r["count"]) for r in found]
    slots = schedule([r["weight"] * r["members"] for r in found],
                     [-(-r["members"] // t) * -(-r["count"] // size) for r, t in zip(found, together)])
    table = json.dumps([{"first": r["first"], "members": -(-r["members"] // t), "together": t, "slots": s}
                        for r, t, s in zip(found, together, slots)])
    made = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(table), (
        "array<struct<first:long,members:long,together:long,slots:array<long>>>"))))
    turns = made.select("first", F.posexplode("slots").alias("at", "slot"))
    sources = sources.join(lanes.drop("members"), ["weight", "count"]).join(made.drop("slots"), "first")
    turn = F.col("number") - F.col("first")
    sources = sources.select(key, F.struct("first", "members", F.floor(turn / F.col("together")).alias("turn"), (
        turn % F.col("together") * F.col("count")).alias("shift")).alias("lane"))

    sizes = sizes.withColumn(before, F.sum(n).over(Window.partitionBy(key).orderBy(bucket)) - F.col(n)).drop(n)
    sizes = sizes.join(sources.withColumnRenamed("lane", n), key)
    ranked = dealt.withColumn(rank, F.row_number().over(Window.partitionBy(key, bucket).orderBy(order)) - 1)
    ranked = ranked.join(sizes, [key, bucket]).withColumn(rank, F.col(rank) + F.col(before))
    block, lane = F.floor(F.col(rank) / size), F.col(n)
    # At most MAX_BLOCKS full slots and one more per source size, so the schedule is small enough to send to every task.
    timed = ranked.withColumn(before, block * lane["members"] + lane["turn"]).join(F.broadcast(turns.select(
        F.struct("first", "at", "slot").alias(bucket + "_turn"))), (F.col(bucket + "_turn.first") == lane["first"]) & (
            F.col(bucket + "_turn.at") == F.col(before)))
    slot = F.col(bucket + "_turn.slot")
    return timed.select(*docs.columns, block.alias(names[0]), slot.alias(names[1]), (
        slot * size + F.col(rank) % size + lane["shift"]).alias(names[2]))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that gives large sources less than their natural weight."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the order of the mixture; the columns stay as they are."""
    of, position = free_name(docs, "place_of"), free_name(docs, "position")
    places = mix_sources(docs.select("doc_id", "source")).groupBy(F.col("doc_id").alias(of)).agg(
        F.min("position").alias(position))
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col(of))).orderBy(position).select(docs.columns)
