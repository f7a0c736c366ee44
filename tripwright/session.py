"""Session helpers: building a session for command-line runs and locating the
shared folder that jobs write their state and outputs under."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "tripwright") -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    On a cluster the master and resources come from spark-submit; locally the
    shuffle width follows the core count instead of the default 200.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master and master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none and runs in local mode (tests, laptops), a fresh
    local folder is set; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tripwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tripwright-runs/{job}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Materializes ``df`` into the checkpoint folder and cuts its lineage.

    Used for small intermediate results that several later steps read (a run's
    batch selection, each round of an iterative graph job), so they are
    computed once and survive the loss of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that a task of :func:`gathered` takes on average.
ROWS_PER_TASK = 500_000


def gathered(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Brings rows with equal keys together, in as many tasks as their number needs.

    For aggregates whose groups are nearly as many as their rows. Without it, each scan
    task first collects the groups of its whole block in memory, and joins hardly any.
    """
    return df.repartition(tasks_for(df), *keys)


def tasks_for(df: DataFrame) -> int:
    """As many tasks as the rows of ``df`` need, and at least one for each core.

    The rows are counted first, which for whole Parquet tables reads only their footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def part_of_file(line_no: str = "line_no") -> Column:
    """Tells the parts of a very large file apart, so that they need not share a task."""
    return F.floor(F.col(line_no) / ROWS_PER_TASK)
