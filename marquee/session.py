"""Session helpers: sensible defaults, and shared folders for checkpoints and outputs."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session tuned for these jobs.

    On a cluster the launcher decides the master and memory; these settings only
    fix behaviour the jobs rely on: UTC time, adaptive execution with skew-join
    splitting, Arrow transfer for the pandas kernels, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    A cluster names this folder in its configuration. Only a local session with
    no such setting gets a fresh private folder, so that tests can run.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for checkpoints")
        path = tempfile.mkdtemp(prefix="marquee-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, spark: SparkSession | None = None):
    """Write ``df`` once as Parquet under a new folder of the shared checkpoint folder and
    return a DataFrame that reads it back.

    This cuts the lineage like a reliable ``checkpoint()`` does, but computes the
    plan only once (a checkpoint runs the plan for its count and again for its
    write unless the data is cached), and the copy is an ordinary table that any
    executor can read after another one is lost. The shuffle files of the write are freed when it
    ends, so a job of many steps holds on local disks what one step needs, not the sum.
    """
    spark = spark or df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES_CONF, "false")
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)
    return spark.read.parquet(path)


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of models and tables that nothing refers to any more.

    It does so after a garbage collection of the driver, which a job of several fits may otherwise not see."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
