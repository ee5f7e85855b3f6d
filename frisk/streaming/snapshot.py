"""The latest charge statistics of every email, kept current on the charge stream.

The totals of each email live in the stream's state store, so a batch costs what it brings: its charges are summed per
email, merged with the stored totals, and only the emails it touches are written.  Earlier charges are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frisk.streaming.jobs import CHARGES_SCHEMA, read_stream, run_available

COMPACT_EVERY = 32  # batches
VALUES = ["created", "n_charges", "n_failures"]
CHANGES = "email string, created timestamp, n_charges long, n_failures long, version long"


def _merged(spark: SparkSession, out: str, generation: int) -> DataFrame:
    """The newest row per email: changes of a generation over the table that holds everything before it."""
    folders = [f"{out}/changes/{generation}"] + ([f"{out}/tables/{generation}"] if generation else [])
    newest = F.max_by(F.struct(*VALUES, "version"), "version").alias("r")
    return spark.read.schema(CHANGES).parquet(*folders).groupBy("email").agg(newest).select("email", "r.*")


def stream_latest_stats(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Process the charges that have arrived and bring the snapshot up to date (read it with :func:`latest_stats`).

    A charge counts once however often it is delivered, and charges without an email are left out.  A late charge adds
    to the totals of its email without moving its latest time back.  Every ``COMPACT_EVERY`` batches a new generation
    begins: the newest rows are written as one table, and readers no longer need the changes before it.  A batch that
    is replayed after a failure writes the same rows under the same version, which readers collapse.
    """
    out = out_dir.rstrip("/")

    def process(totals: DataFrame, batch_id: int) -> None:
        session, generation = totals.sparkSession, batch_id // COMPACT_EVERY
        if generation and batch_id % COMPACT_EVERY == 0:
            _merged(session, out, generation - 1).write.mode("append").parquet(f"{out}/tables/{generation}")
        totals.withColumn("version", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/changes/{generation}")
        if batch_id % COMPACT_EVERY == 0:
            session.range(generation, generation + 1).write.mode("append").parquet(f"{out}/generations")

    totals = read_stream(spark, source_dir, CHARGES_SCHEMA, files_per_batch).where("email is not null") \
        .dropDuplicates(["id"]).groupBy("email").agg(
            F.max("created").alias("created"), F.count("*").alias("n_charges"),
            F.count_if(F.col("status") == "failed").alias("n_failures"))
    run_available(totals.writeStream.outputMode("update").foreachBatch(process)
                  .option("checkpointLocation", f"{out}/_checkpoints/latest"))


def latest_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per email: time of its latest charge, number of charges and failures, failure rate."""
    out = out_dir.rstrip("/")
    generation = spark.read.parquet(f"{out}/generations").agg(F.max("id")).first()[0]
    return _merged(spark, out, generation).select(
        "email", *VALUES, (F.col("n_failures") / F.col("n_charges")).alias("failure_rate"))
