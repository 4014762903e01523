"""Approximate aggregates with bounded memory, for data too large to count exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import materialize


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, movies and (user, movie) pairs; exact distinct seq.

    Lines are first reduced to one per seq (one shuffle); then a single pass keeps
    three fixed-size sketches and a row count. Mixing the sketches with an exact
    ``count(DISTINCT seq)`` instead would make Spark build sketches per seq group.
    """
    return ratings.dropDuplicates(["seq"]).agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
        F.approx_count_distinct(F.struct("user_id", "movie_id"), rsd).alias("n_pairs"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_rating_quantiles(ratings: DataFrame, min_ratings: int = 25, accuracy: int = 1000) -> DataFrame:
    """Quartiles of each movie's ratings from mergeable quantile sketches (``percentile_approx``).

    The sketch is built map-side and merged, so a blockbuster is never sorted in one task.
    A rank error of ``1 / accuracy`` of the movie's row count is allowed.
    """
    g = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.where(F.col("n_ratings") >= min_ratings).select(
        "movie_id", "n_ratings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


_MG_SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("count", T.LongType())])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary with ``counters`` slots, fed one Arrow batch at a time.

    Each batch is counted exactly (vectorised) and merged into the summary; when the
    summary outgrows its slots, the (counters+1)-th largest count is subtracted from
    every slot and empty slots are dropped. Every kept count is at most the true
    count and at least the true count minus n/(counters+1). The partition's row
    total is emitted as a row with a NULL key.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            keys = pdf["key"]
            n += len(keys)
            vc = keys.dropna().astype("int64").value_counts()
            summary = summary.add(vc, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = np.partition(summary.to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"key": summary.index.astype("int64"), "count": summary.to_numpy().astype("int64")})
        total = pd.DataFrame({"key": pd.array([None], dtype="Int64"), "count": [n]})
        yield pd.concat([out, total], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, key_col: str, share: float = 0.01, error_share: float = 0.005) -> DataFrame:
    """Keys whose row count exceeds ``share`` of all rows, from mergeable Misra-Gries summaries.

    Each partition keeps at most ``ceil(1/error_share)`` counters, so memory is bounded
    whatever the data size. Summaries of partitions are summed per key (still an
    under-estimate by at most ``error_share`` of all rows). Returned: every key above
    ``share``, possibly others above ``share - error_share``; ``est_count`` never exceeds
    the exact count.
    """
    counters = int(np.ceil(1.0 / error_share))
    # At most (counters + 1) rows per input partition: written once, then read for the
    # row total (one scalar) and for the merge, so the Python pass runs once.
    summaries = materialize(df.select(F.col(key_col).cast("long").alias("key"))
                            .mapInPandas(_misra_gries(counters), _MG_SCHEMA), "misra_gries")
    total = summaries.where(F.col("key").isNull()).agg(F.sum("count")).collect()[0][0] or 0
    merged = summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("est_count"))
    threshold = float(total) * (share - error_share)
    return merged.where(F.col("est_count") > F.lit(threshold)).select(F.col("key").alias(key_col), "est_count")
