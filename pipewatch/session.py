"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "pipewatch", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on, the UI off and UTC as the session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Let Spark remove checkpoint files of DataFrames that are no longer referenced
        # (stream batches checkpoint their intermediates).
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that cut lineage or write intermediate tables put them here, so that they
    survive the loss of an executor.  A local-mode session with no folder configured
    gets a fresh temporary one; any other session must configure it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir or call "
                "sparkContext.setCheckpointDir(...)")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pipewatch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pipewatch-work/{name}-{uuid.uuid4().hex[:16]}"


def saved_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the work folder and read it back: later reads all see the same rows
    in the same partitions, and a lost executor does not compute them again."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the configured checkpoint root for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
