"""Inputs shared by the jobs, and the SQL fragments shared by their DuckDB checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cleaning import distinct_lines, valid_ratings
from marquee.sources import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines with a valid rating, one row per seq."""
    return valid_ratings(load(spark, data_dir, "ratings"))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating lines, one row per seq, whatever the rating."""
    return distinct_lines(load(spark, data_dir, "ratings"))


# Valid rating lines, one row per seq (rows with equal seq are identical).
VALID_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, epoch_s, seq FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
"""

# All rating lines, one row per seq.
RATING_LINES_SQL = "SELECT DISTINCT user_id, movie_id, rating, epoch_s, seq FROM ratings"

# (movie_id, genre) with each distinct genre name of a catalogued movie.
MOVIE_GENRES_SQL = """
SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
WHERE genres <> '(no genres listed)'
"""
