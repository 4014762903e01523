"""Streaming counts of normalised tags per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import normalise_tag
from marquee.streaming.batches import committed_batches, run_query, write_once


def _tag_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    r = spark.readStream.schema(schemas.TAGS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def tag_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = 1):
    """Per (movie, normalised tag): distinct tag lines and distinct taggers, kept up to date.

    Two queries keep only de-duplication state: one drops lines seen before (all
    four columns), the other drops (movie, tag, tagger) triples seen before. What
    survives in a batch is new by construction, so each batch writes small additive
    counts, once per batch id, under ``<out_dir>/lines`` and ``<out_dir>/taggers``;
    the current table is their sum. No batch ever re-emits the whole state.
    """
    base = _tag_stream(spark, source_dir, max_files_per_trigger)
    lines = base.dropDuplicates(["user_id", "movie_id", "tag", "epoch_s"]) \
        .withColumn("tag_norm", normalise_tag("tag")).where(F.col("tag_norm") != "")
    taggers = base.withColumn("tag_norm", normalise_tag("tag")).where(F.col("tag_norm") != "") \
        .dropDuplicates(["movie_id", "tag_norm", "user_id"])
    queries = []
    for name, df in (("lines", lines), ("taggers", taggers)):
        def write_counts(batch: DataFrame, batch_id: int, name=name):
            write_once(batch.groupBy("movie_id", "tag_norm").agg(F.count(F.lit(1)).alias("n")),
                       f"{out_dir}/{name}", batch_id)
        w = (df.writeStream.foreachBatch(write_counts)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/tag_{name}"))
        queries.append(run_query(w, spark, available_now))
    return queries


def tag_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current (movie_id, tag_norm, n_lines, n_users) table: the sum of all batch counts."""
    parts = []
    for name, col in (("lines", "n_lines"), ("taggers", "n_users")):
        paths = committed_batches(spark, f"{out_dir}/{name}")
        if paths:
            d = spark.read.parquet(*paths)
            parts.append(d.select("movie_id", "tag_norm",
                                  (F.col("n") if col == "n_lines" else F.lit(0)).cast("bigint").alias("n_lines"),
                                  (F.col("n") if col == "n_users" else F.lit(0)).cast("bigint").alias("n_users")))
    if not parts:
        return spark.createDataFrame([], "movie_id bigint, tag_norm string, n_lines bigint, n_users bigint")
    allp = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return allp.groupBy("movie_id", "tag_norm").agg(F.sum("n_lines").alias("n_lines"),
                                                    F.sum("n_users").alias("n_users"))
