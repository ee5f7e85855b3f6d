"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock for hour/day features, adaptive execution for skewed joins and
# partition coalescing, Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Long join pipelines with many aliased feature columns make constraint inference explode in planning time
    # and driver memory; the filters it would infer are not needed by these plans.
    "spark.sql.constraintPropagation.enabled": "false",
    # Streaming de-duplication and bucketed state live in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

PLANNER_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


def tune_planner(spark: SparkSession) -> None:
    """Apply :data:`PLANNER_CONF` to a session that was not built with :func:`build_session`, unless the user
    set those keys explicitly."""
    for key, value in PLANNER_CONF.items():
        if spark.conf.get(key, None) in (None, "true") and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "frisk", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or a checkpoint folder already set on the context).  Only a
    local-mode session without one gets a fresh temporary folder; on a cluster a machine-local folder would be
    invisible to other executors, so the setting is required there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="frisk-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named sub-folder of the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written data.

    Long pipelines of joins are cut this way: the plan of what follows stays small, and a lost executor only
    recomputes from the checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    What follows starts from files instead of a long lineage: expensive or order-dependent steps run once, every
    later branch sees the same rows, and a lost executor costs only the tasks it held.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_written_order(df, name: str):
    """Add ``name``: whole numbers that rise in the order in which the rows of a Parquet table were written.

    Spark reads the largest files first, so the order of a sorted table is lost when it is read.  It follows from the
    number of the task and of its file, both in the file's name (``part-00012-...-c000``), and the row in the file.
    """
    number = lambda pattern: F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long"), F.lit(0))
    task, file = number(r"^part-(\d+)"), number(r"[-.]c(\d+)\.[^-]*$")
    return df.withColumn(name, F.shiftleft(task, 40) + F.shiftleft(file, 30) + F.col("_metadata.row_index"))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local-mode folder can be handed to Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
