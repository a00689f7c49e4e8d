"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC instants, ANSI arithmetic, adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(app: str = "huddle", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``. Only a
    local session without one gets a fresh folder of its own, since a
    machine-local folder is reachable by every task only in local mode.
    """
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="huddle-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of at most 4 MB, unless the session sets a size of its own.

    A batch is held several times over, by Spark and by each Python worker. With the usual
    10,000 rows, long texts would take most of an executor's memory beside the heap.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, "4m")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage by a checkpoint.

    Spark runs the last stage of a checkpointed result twice, once to count it and
    once to write it, so the rows are cached in between.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return join_path(root, "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table written once to the shared work folder, for results that several later steps read."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
