"""Streaming queries with state on disk, and per-batch outputs written at most once, so a micro-batch replayed
after a restart adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.published import _fs, latest_version, publish

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run_query(writer, spark: SparkSession, available_now: bool):
    """Start a streaming query; with ``available_now``, drain what has arrived first.

    Its state, such as every seq seen before, is kept on local disks with a bounded share in memory,
    whatever store the session names. The session's own settings stay as they are."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


def write_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Publish ``df`` as the output of ``batch_id`` unless a committed output already exists."""
    spark = df.sparkSession
    if latest_version(spark, f"{root}/batch={batch_id}") is None:
        publish(df, f"{root}/batch={batch_id}")


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed output of every batch under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and st.getPath().getName().startswith("batch="):
            v = latest_version(spark, st.getPath().toString())
            if v:
                out.append(v)
    return sorted(out)
