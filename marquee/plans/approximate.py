"""Approximate counts for data too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import is_valid_rating
from marquee.operators import approx as A
from marquee.plans.common import load, rating_lines, usable_ratings


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters, movies and rated pairs (within a few percent); exact distinct lines."""
    return A.approx_distinct_counts(load(spark, data_dir, "ratings").where(is_valid_rating("rating")))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each movie's ratings, for movies with at least 25 ratings."""
    return A.approx_rating_quantiles(usable_ratings(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with more than 1% of all rating lines, from bounded-memory summaries."""
    return A.heavy_hitters(rating_lines(spark, data_dir).select("movie_id"), "movie_id",
                           share=0.01, error_share=0.005)
