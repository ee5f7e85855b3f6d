"""Which deliveries of checkouts came too late for the velocity features, whatever the order in which they are read.

A delivery is late if its checkout was created more than a day before the latest one seen at its arrival.  Files can be
read in any order, so a later batch may show that an earlier verdict was wrong.  Verdicts are therefore kept per arrival
day: each batch updates the latest ``created`` of the days it touches, and judges anew those days and all days for which
the latest ``created`` of the days before them has moved.  In normal running that is today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frisk.session import cut_lineage
from frisk.streaming.jobs import run_available

ARRIVALS_SCHEMA = "arrival_id long, checkout_id string, created timestamp, arrived_at timestamp"
LIMIT = "INTERVAL 1 DAY"
EARLIER = (Window.unboundedPreceding, -1)


def stale_days(days: DataFrame, batch_id: int) -> DataFrame:
    """(arrival_day, carried) for days to judge again; ``carried`` is the latest ``created`` of all days before.

    ``days`` logs the latest ``created`` by day and batch.  There is one row per calendar day to put in order.
    """
    known = days.where(F.col("batch_id") <= batch_id).groupBy("arrival_day").agg(
        F.max("latest").alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))).alias("then"),
        (F.max("batch_id") == batch_id).alias("touched"))
    before = Window.orderBy("arrival_day").rowsBetween(*EARLIER)
    carried = known.select("arrival_day", "touched", F.max("now").over(before).alias("carried"), F.max("then").over(before).alias("was"))
    return carried.where("touched or not carried <=> was").select("arrival_day", "carried")


def late_deliveries(deliveries: DataFrame, days: DataFrame) -> DataFrame:
    """Late rows of ``deliveries`` on ``days`` (see :func:`stale_days`) with ``latest``, the latest ``created`` seen.

    The running maximum is taken over distinct arrival times, minute by minute, so neither a busy day nor a burst of
    deliveries in one second ends in one task.
    """
    times = deliveries.groupBy("arrival_day", "arrived_at").agg(F.max("created").alias("top")).withColumn(
        "minute", F.date_trunc("minute", "arrived_at"))
    minutes = times.groupBy("arrival_day", "minute").agg(F.max("top").alias("top")).withColumn(
        "earlier", F.max("top").over(Window.partitionBy("arrival_day").orderBy("minute").rowsBetween(*EARLIER)))
    within = Window.partitionBy("minute").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = times.withColumn("top", F.max("top").over(within)).join(minutes.drop("top", "arrival_day"), "minute").join(
        days, "arrival_day").select("arrived_at", F.greatest("top", "earlier", "carried").alias("latest"))
    return deliveries.join(seen, "arrived_at").where(F.col("created") < F.col("latest") - F.expr(LIMIT))


def stream_late_rows(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Read deliveries as a stream and keep the late-row table current; resumes from its checkpoint.

    Late rows are appended with the batch that judged their day; :func:`late_row_report` takes the last verdict.
    """
    out = out_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        append = lambda df, name, *by: df.write.mode("append").partitionBy(*by).parquet(f"{out}/{name}")
        read = batch.sparkSession.read
        rows = cut_lineage(batch.where("arrived_at is not null").withColumn("arrival_day", F.to_date("arrived_at")))
        append(rows.hint("rebalance", "arrival_day"), "deliveries", "arrival_day")  # few files per day, busy days split
        append(rows.groupBy("arrival_day").agg(F.max("created").alias("latest")).withColumn("batch_id", F.lit(batch_id)), "days")
        stale = cut_lineage(stale_days(read.parquet(f"{out}/days"), batch_id))
        wanted = [r.arrival_day for r in stale.select("arrival_day").collect()]  # at most one per calendar day
        deliveries = read.parquet(f"{out}/deliveries").where(F.col("arrival_day").isin(wanted))
        append(late_deliveries(deliveries, stale).withColumn("_version", F.lit(batch_id)), "late_rows")
        append(stale.select("arrival_day", F.lit(batch_id).alias("_version")), "verdicts")

    stream = spark.readStream.schema(ARRIVALS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoints/late_rows"))


def late_row_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival day, how many checkouts first arrived too late, and how many hours they were behind."""
    read = lambda name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
    verdicts = read("verdicts").groupBy("arrival_day").agg(F.max("_version").alias("_version"))
    late = read("late_rows").join(verdicts, ["arrival_day", "_version"]).dropDuplicates(["arrival_id"])
    firsts = read("deliveries").join(late.select("checkout_id").distinct(), "checkout_id", "left_semi").groupBy("checkout_id").agg(
        F.min(F.struct("arrived_at", "arrival_id")).alias("first"))
    counted = late.join(firsts, "checkout_id").where("arrival_id = first.arrival_id")
    behind = (F.unix_micros("latest") - F.unix_micros("created")) / 3.6e9
    return counted.groupBy("arrival_day").agg(F.count("*").alias("n_late"), F.avg(behind).alias("mean_hours_behind"),
                                              F.max(behind).alias("max_hours_behind"))
