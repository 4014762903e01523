"""Data-quality reports for the rating export and the typed-in ratings of new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality as Q
from marquee.plans.common import RATING_LINES_SQL, load, rating_lines


def rating_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per stored rating value, NULL and NaN included, with a validity flag."""
    return Q.rating_value_profile(rating_lines(spark, data_dir).select("rating"))


RATING_VALUE_PROFILE_SQL = f"""
WITH l AS ({RATING_LINES_SQL})
SELECT rating, count(*) AS n,
       coalesce(rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating) AND floor(rating * 2) = rating * 2, false) AS valid
FROM l GROUP BY rating
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with line and rater counts."""
    return Q.orphan_ratings(load(spark, data_dir, "ratings"), load(spark, data_dir, "movies"))


ORPHAN_RATINGS_SQL = f"""
WITH l AS ({RATING_LINES_SQL})
SELECT movie_id, count(*) AS n_lines, count(DISTINCT user_id) AS n_users FROM l
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""


def rating_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once and lines ingested twice."""
    return Q.rating_duplicates_report(load(spark, data_dir, "ratings"))


RATING_DUPLICATES_REPORT_SQL = """
SELECT user_id, movie_id, count(*) AS n_lines, count(DISTINCT seq) AS n_seq,
       count(DISTINCT rating) AS n_values, min(seq) AS first_seq, max(seq) AS last_seq
FROM ratings GROUP BY user_id, movie_id
HAVING count(DISTINCT seq) > 1 OR count(*) > count(DISTINCT seq)
"""


def newcomer_ratings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of new users' typed-in ratings: unknown movies, repeats, off-scale values."""
    return Q.newcomer_ratings_check(load(spark, data_dir, "newcomer_ratings"), load(spark, data_dir, "movies"))


NEWCOMER_RATINGS_CHECK_SQL = """
WITH g AS (SELECT user_id, movie_id, count(*) AS n_entries, count(DISTINCT rating) AS n_values,
                  bool_and(coalesce(rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating), false)) AS on_scale
           FROM newcomer_ratings GROUP BY user_id, movie_id)
SELECT user_id, movie_id, n_entries, n_values, movie_id IN (SELECT movie_id FROM movies) AS known, on_scale,
       (movie_id IN (SELECT movie_id FROM movies)) AND on_scale AND n_values = 1 AS usable
FROM g
"""


def late_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines made more than seven days before the latest rating time already seen in export order."""
    return Q.late_lines(rating_lines(spark, data_dir))


LATE_RATINGS_REPORT_SQL = f"""
WITH l AS (SELECT * FROM ({RATING_LINES_SQL}) WHERE epoch_s IS NOT NULL),
h AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM l)
SELECT seq, user_id, movie_id, epoch_s, high_water, high_water - epoch_s AS lag_s FROM h
WHERE epoch_s < high_water - 604800
"""
