"""Candidate sets for new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import candidates as C
from marquee.plans.common import load


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new user, every catalogued movie they have not rated yet."""
    return C.unrated_candidates(load(spark, data_dir, "newcomer_ratings"), load(spark, data_dir, "movies"))


UNRATED_CANDIDATES_SQL = """
SELECT u.user_id, m.movie_id FROM (SELECT DISTINCT user_id FROM newcomer_ratings) u, movies m
WHERE NOT EXISTS (SELECT 1 FROM newcomer_ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)
"""


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalogued movies each new user has not rated, and how many they rated."""
    return C.candidate_counts(load(spark, data_dir, "newcomer_ratings"), load(spark, data_dir, "movies"))


CANDIDATE_COUNTS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM newcomer_ratings),
r AS (SELECT user_id, count(DISTINCT movie_id) AS n_rated FROM newcomer_ratings
      WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id)
SELECT u.user_id, (SELECT count(*) FROM movies) - coalesce(n_rated, 0) AS n_candidates,
       coalesce(n_rated, 0) AS n_rated
FROM u LEFT JOIN r ON u.user_id = r.user_id
"""
