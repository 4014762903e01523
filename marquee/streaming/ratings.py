"""Streaming ingest, per-movie statistics and daily activity over arriving rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import is_valid_rating, rating_time, utc_day
from marquee.operators.cleaning import bad_line_reason
from marquee.operators.quality import WEEK_S
from marquee.operators.ordering import running_max_before
from marquee.session import remove_own_folder, scratch_dir
from marquee.sources.published import latest_version, publish, read_latest
from marquee.streaming.batches import committed_batches, run_query, write_once


def rating_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Rating lines arriving as Parquet files in ``source_dir``, oldest file first."""
    r = spark.readStream.schema(schemas.RATINGS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def ingest_stream(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = 1):
    """Validate arriving lines into ``<out_dir>/clean`` and ``<out_dir>/quarantine``.

    Two streaming queries, one per sink, each with its own checkpoint. Each
    drops lines whose seq it has already seen (state kept in the state store), and
    writes through the file sink, whose commit log makes every batch land exactly
    once across restarts. With ``available_now`` the call drains what has arrived
    and returns; otherwise it returns the running queries.
    """
    lines = rating_stream(spark, source_dir, max_files_per_trigger).withColumn("reason", bad_line_reason())
    good = (lines.where(F.col("reason").isNull()).dropDuplicates(["seq"])
            .select("seq", "user_id", "movie_id", "rating", rating_time("epoch_s").alias("ts")))
    bad = (lines.where(F.col("reason").isNotNull()).dropDuplicates(["seq"])
           .select("seq", "user_id", "movie_id", "rating", "epoch_s", "reason"))
    queries = []
    for name, df in (("clean", good), ("quarantine", bad)):
        w = (df.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
        queries.append(run_query(w, spark, available_now))
    return queries


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/clean")


def item_stats_stream(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = 1):
    """Keep per-movie count and mean of valid lines (each seq once) in a state table.

    The aggregation state lives in the state store; after each batch the per-movie
    table is published as a new version of ``<out_dir>/item_stats``.
    """
    lines = rating_stream(spark, source_dir, max_files_per_trigger).where(is_valid_rating("rating")) \
        .dropDuplicates(["seq"])
    agg = lines.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))

    def publish_batch(batch: DataFrame, batch_id: int):
        publish(batch.select("movie_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings"))
                             .alias("avg_rating")), f"{out_dir}/item_stats")

    w = (agg.writeStream.outputMode("complete").foreachBatch(publish_batch)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/item_stats"))
    return run_query(w, spark, available_now)


def item_stats_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_latest(spark, f"{out_dir}/item_stats")


def daily_activity_stream(spark: SparkSession, source_dir: str, out_dir: str, lateness_s: int = WEEK_S,
                          available_now: bool = True, max_files_per_trigger: int | None = 1):
    """Daily counts of valid lines, dropping lines more than ``lateness_s`` older than the
    latest rating time seen earlier in export order.

    Batches must arrive in export order (the files of ``source_dir`` are read
    oldest first, one per batch by default). The high-water mark of rating time is
    carried from batch to batch in ``<out_dir>/high_water/batch=N``; inside a
    batch it comes from the distributed running maximum. Accepted lines land in
    ``<out_dir>/accepted/batch=N`` and the dropped count in ``<out_dir>/dropped/batch=N``.
    A batch replayed after a restart finds its outputs committed and writes
    nothing, so nothing is counted twice.
    """
    lines = (rating_stream(spark, source_dir, max_files_per_trigger)
             .where(is_valid_rating("rating") & F.col("epoch_s").isNotNull()).dropDuplicates(["seq"]))

    def carried(batch_id: int):
        for b in range(batch_id - 1, -1, -1):
            v = latest_version(spark, f"{out_dir}/high_water/batch={b}")
            if v:
                return spark.read.parquet(v).collect()[0]["high_water"]
        return None

    def process(batch: DataFrame, batch_id: int):
        if latest_version(spark, f"{out_dir}/high_water/batch={batch_id}"):
            return
        prior = carried(batch_id)
        copy = scratch_dir(spark, "daily_batch")
        batch.select("seq", "user_id", "rating", "epoch_s").write.parquet(copy)
        b = spark.read.parquet(copy)
        hw = running_max_before(b, "seq", "epoch_s", "_hw", write_input=False)
        mark = F.greatest(F.col("_hw"), F.lit(prior).cast("bigint"))
        late = mark.isNotNull() & (F.col("epoch_s") < mark - F.lit(lateness_s))
        flagged = hw.withColumn("_late", late)
        write_once(flagged.where(~F.col("_late")).select(
            "seq", "user_id", "rating", utc_day("epoch_s").alias("day")),
            f"{out_dir}/accepted", batch_id)
        write_once(flagged.agg(F.count(F.when(F.col("_late"), F.lit(1))).alias("dropped")),
                    f"{out_dir}/dropped", batch_id)
        top = b.agg(F.max("epoch_s").alias("m")).collect()[0]["m"]
        marks = [x for x in (prior, top) if x is not None]
        # Written last: its presence marks the batch as done.
        write_once(spark.createDataFrame([(max(marks) if marks else None,)], "high_water bigint"),
                    f"{out_dir}/high_water", batch_id)
        # The batch copy was made above by this call and is folded into the outputs now.
        remove_own_folder(spark, copy)

    w = (lines.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_activity"))
    return run_query(w, spark, available_now)


def daily_activity_table(spark: SparkSession, out_dir: str) -> DataFrame:
    paths = committed_batches(spark, f"{out_dir}/accepted")
    if not paths:
        return spark.createDataFrame([], "day date, n_ratings bigint, n_users bigint, avg_rating double")
    acc = spark.read.parquet(*paths)
    return acc.groupBy("day").agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                                  F.avg("rating").alias("avg_rating"))


def dropped_count(spark: SparkSession, out_dir: str) -> int:
    paths = committed_batches(spark, f"{out_dir}/dropped")
    if not paths:
        return 0
    return spark.read.parquet(*paths).agg(F.sum("dropped")).collect()[0][0] or 0
