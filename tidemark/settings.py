"""Session-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tasks for each core, so that all cores end heavy row work at about the same time.
TASKS_PER_CORE = 4


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from the SparkContext, else from the ``spark.checkpoint.dir``
    setting.  Jobs that cut lineage write there, so on a cluster it must be a
    shared file system path that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared path")
        # A single-machine session without the setting gets a folder of its own.
        import tempfile

        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a costly result is read several times (scored comments feed the
    bin counts, the order histogram and the final selection), so it is
    computed once and survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    Lookup tables such as the lexicon are fixed in size, but the bound is
    checked instead of assumed: a larger table falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a skinny input over the session's cores before heavy row work.

    A scan of one small file (one row group) gives one task, so tokenising
    every comment would use one core.  Larger scans are cut into about as many
    tasks as there are cores, of unequal size: most cores then wait for the last
    few tasks.  Inputs with fewer than TASKS_PER_CORE partitions for each core are
    repartitioned round-robin; a large table already has more splits than that and
    is left as it is, with no extra shuffle.  So is a stream, whose files are dealt
    out batch by batch.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
