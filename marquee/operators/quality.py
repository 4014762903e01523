"""Data-quality reports over the raw rating export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import is_valid_rating
from marquee.operators.ordering import running_max_before

WEEK_S = 7 * 24 * 3600


def rating_value_profile(lines: DataFrame) -> DataFrame:
    """Lines per stored rating value (NULL and NaN each form one group) and whether the value is a
    half-star step on the scale."""
    r = F.col("rating")
    valid = F.coalesce(is_valid_rating(r) & (F.floor(r * 2) == r * 2), F.lit(False))
    return lines.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).select("rating", "n", valid.alias("valid"))


def orphan_ratings(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their line and distinct rater counts; lines
    ingested twice count once."""
    o = lines.join(movies.select("movie_id"), "movie_id", "left_anti").distinct()
    return o.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                     F.count_distinct("user_id").alias("n_users"))


def rating_duplicates_report(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with more than one seq, or a seq ingested more than once."""
    per_seq = ratings.groupBy("user_id", "movie_id", "seq").agg(
        F.count(F.lit(1)).alias("_lines"), F.first("rating", ignorenulls=True).alias("rating"))
    pair = per_seq.groupBy("user_id", "movie_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_seq"),
        F.count_distinct("rating").alias("n_values"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"))
    return pair.where((F.col("n_seq") > 1) | (F.col("n_lines") > F.col("n_seq")))


def newcomer_ratings_check(newcomers: DataFrame, movies: DataFrame) -> DataFrame:
    """Per typed-in (user, movie): entries, distinct values, catalogue membership, scale check, usability."""
    on = F.coalesce(is_valid_rating("rating"), F.lit(False))
    g = newcomers.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("rating").alias("n_values"),
        F.bool_and(on).alias("on_scale"))
    known = movies.select("movie_id", F.lit(True).alias("_k")).distinct()
    g = g.join(known, "movie_id", "left").withColumn("known", F.coalesce(F.col("_k"), F.lit(False)))
    usable = F.col("known") & F.col("on_scale") & (F.col("n_values") == 1)
    return g.select("user_id", "movie_id", "n_entries", "n_values", "known", "on_scale", usable.alias("usable"))


def late_lines(lines: DataFrame, slack_s: int = WEEK_S) -> DataFrame:
    """Lines made more than ``slack_s`` before the latest rating time already seen in export order."""
    hw = running_max_before(lines.where(F.col("epoch_s").isNotNull()), "seq", "epoch_s", "high_water")
    late = hw.where(F.col("epoch_s") < F.col("high_water") - F.lit(slack_s))
    return late.select("seq", "user_id", "movie_id", "epoch_s", "high_water",
                       (F.col("high_water") - F.col("epoch_s")).alias("lag_s"))


__all__ = ["WEEK_S", "rating_value_profile", "orphan_ratings",
           "rating_duplicates_report", "newcomer_ratings_check", "late_lines"]
