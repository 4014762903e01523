"""Published tables as immutable versions.

A job never rewrites a table in place: each run writes a new version folder
``<table_dir>/v-<millis>-<id>`` and readers take the newest version that Spark
committed (it has a ``_SUCCESS`` marker). A stopped run leaves at most an
uncommitted folder that no reader sees, and a rerun publishes the same rows
again, so no run ever deletes anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def new_version_path(table_dir: str) -> str:
    """Folder for a new version of ``table_dir``; it counts once a writer commits into it."""
    sep = "" if table_dir.endswith("/") else "/"
    return f"{table_dir}{sep}v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return the version's path."""
    path = new_version_path(table_dir)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
