"""Candidate (user, movie) pairs for scoring: catalogued movies a user has not rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def unrated_candidates(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """Every (user of ``rated``, catalogued movie) pair the user has no row for.

    The pairs are the output, so users and catalogue are combined in full, in as many tasks as
    the two sides have partitions. Ratings of uncatalogued movies remove nothing.
    """
    users = rated.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    seen = rated.select("user_id", "movie_id").distinct()
    return movies.select("movie_id").distinct().crossJoin(users).select("user_id", "movie_id").join(
        seen, ["user_id", "movie_id"], "left_anti")


def candidate_counts(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user of ``rated``: catalogued movies not rated, and distinct catalogued movies rated.

    No pairs are built: the count is the catalogue size minus the rated ones.
    """
    catalogue = movies.select("movie_id").distinct()
    n_movies = catalogue.count()
    users = rated.select("user_id").distinct()
    n_rated = rated.select("user_id", "movie_id").distinct().join(catalogue, "movie_id", "left_semi") \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"))
    out = users.join(n_rated, "user_id", "left").withColumn("n_rated", F.coalesce(F.col("n_rated"), F.lit(0)))
    return out.select("user_id", (F.lit(n_movies) - F.col("n_rated")).cast("bigint").alias("n_candidates"),
                      F.col("n_rated").cast("bigint"))
