"""Descriptive statistics of ratings, the catalogue, demographics and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import stats
from marquee.operators.cleaning import clean_viewers, with_tag_norm
from marquee.operators.ordering import first_appearance
from marquee.plans.common import (MOVIE_GENRES_SQL, VALID_RATINGS_SQL, load, rating_lines,
                                  usable_ratings)


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating of every rated movie, catalogued or not."""
    return stats.item_rating_stats(usable_ratings(spark, data_dir))


ITEM_RATING_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM v GROUP BY movie_id
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies, number of ratings and the mean rating, as one row."""
    return stats.dataset_summary(usable_ratings(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, avg(rating) AS mean_rating FROM v
"""


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last rating time."""
    return stats.user_activity_stats(usable_ratings(spark, data_dir))


USER_ACTIVITY_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       make_timestamp(min(epoch_s) * 1000000) AS first_ts, make_timestamp(max(epoch_s) * 1000000) AS last_ts
FROM v GROUP BY user_id
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct movies and mean rating per catalogue genre."""
    return stats.genre_rating_stats(usable_ratings(spark, data_dir), load(spark, data_dir, "movies"))


GENRE_RATING_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), g AS ({MOVIE_GENRES_SQL})
SELECT genre, count(*) AS n_ratings, count(DISTINCT v.movie_id) AS n_movies, avg(rating) AS avg_rating
FROM v JOIN g ON v.movie_id = g.movie_id GROUP BY genre
"""


def occupation_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per occupation of raters with a demographics row."""
    viewers = clean_viewers(load(spark, data_dir, "viewers"), load(spark, data_dir, "occupations"))
    return stats.occupation_rating_stats(usable_ratings(spark, data_dir), viewers)


OCCUPATION_RATING_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
occ AS (SELECT DISTINCT lower(trim(occupation)) AS o FROM occupations),
w AS (SELECT user_id, CASE WHEN lower(trim(occupation)) IN (SELECT o FROM occ)
                           THEN lower(trim(occupation)) ELSE 'unknown' END AS occupation FROM viewers)
SELECT occupation, count(*) AS n_ratings, count(DISTINCT v.user_id) AS n_users, avg(rating) AS avg_rating
FROM v JOIN w ON v.user_id = w.user_id GROUP BY occupation
"""


def demographic_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating by gender and age decade."""
    return stats.demographic_rating_stats(usable_ratings(spark, data_dir), load(spark, data_dir, "viewers"))


DEMOGRAPHIC_RATING_STATS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
w AS (SELECT user_id,
             CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) ELSE 'unknown' END AS gender,
             CAST(floor(age / 10) * 10 AS INTEGER) AS age_decade FROM viewers)
SELECT gender, age_decade, count(*) AS n_ratings, count(DISTINCT v.user_id) AS n_users,
       avg(rating) AS avg_rating
FROM v JOIN w ON v.user_id = w.user_id GROUP BY gender, age_decade
"""


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating per UTC calendar year of rating time."""
    return stats.ratings_per_year(usable_ratings(spark, data_dir))


RATINGS_PER_YEAR_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS year, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM v WHERE epoch_s IS NOT NULL GROUP BY 1
"""


def top_rated_movies(spark: SparkSession, data_dir: str, n: int = 25, min_ratings: int = 25) -> DataFrame:
    """The 25 catalogued movies with the highest mean among those with at least 25 ratings."""
    return stats.top_rated_movies(usable_ratings(spark, data_dir), load(spark, data_dir, "movies"),
                                  n=n, min_ratings=min_ratings)


TOP_RATED_MOVIES_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM v GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, m.title, avg_rating, n_ratings
FROM s JOIN movies m ON s.movie_id = m.movie_id
WHERE n_ratings >= 25
ORDER BY avg_rating DESC, s.movie_id LIMIT 25
"""


def popular_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most rated catalogued movies of each genre."""
    return stats.popular_movies_per_genre(usable_ratings(spark, data_dir), load(spark, data_dir, "movies"), n=n)


POPULAR_MOVIES_PER_GENRE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), g AS ({MOVIE_GENRES_SQL}),
s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM v GROUP BY movie_id),
r AS (SELECT g.genre, s.movie_id, s.n_ratings, s.avg_rating,
             row_number() OVER (PARTITION BY g.genre ORDER BY s.n_ratings DESC, s.movie_id) AS rank
      FROM s JOIN g ON s.movie_id = g.movie_id)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, n_ratings, avg_rating FROM r WHERE rank <= 10
"""


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings count, mean rating and share per genre."""
    return stats.user_genre_profile(usable_ratings(spark, data_dir), load(spark, data_dir, "movies"),
                                    load(spark, data_dir, "ratings").count())


USER_GENRE_PROFILE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), g AS ({MOVIE_GENRES_SQL}),
t AS (SELECT user_id, count(*) AS total FROM v WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id),
p AS (SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM v JOIN g ON v.movie_id = g.movie_id GROUP BY user_id, genre)
SELECT p.user_id, genre, n_ratings, avg_rating, n_ratings / total AS share
FROM p JOIN t ON p.user_id = t.user_id
"""


def active_users(spark: SparkSession, data_dir: str, min_ratings: int = 20) -> DataFrame:
    """Ratings of users with at least 20 ratings and complete demographics."""
    r = stats.active_user_ratings(usable_ratings(spark, data_dir), load(spark, data_dir, "viewers"), min_ratings)
    return r.select("seq", "user_id", "movie_id", "rating", "epoch_s")


ACTIVE_USERS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
busy AS (SELECT user_id FROM v GROUP BY user_id HAVING count(*) >= 20),
ok AS (SELECT user_id FROM viewers WHERE age IS NOT NULL AND trim(CAST(age AS VARCHAR)) <> ''
       AND gender IS NOT NULL AND trim(gender) <> '' AND occupation IS NOT NULL AND trim(occupation) <> ''
       AND zip IS NOT NULL AND trim(zip) <> '')
SELECT seq, user_id, movie_id, rating, epoch_s FROM v
WHERE user_id IN (SELECT user_id FROM busy) AND user_id IN (SELECT user_id FROM ok)
"""


def catalogue_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with external ids and rating counts, for a movie directory."""
    return stats.catalogue_with_links(load(spark, data_dir, "movies"), load(spark, data_dir, "links"),
                                      usable_ratings(spark, data_dir))


CATALOGUE_WITH_LINKS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), c AS (SELECT movie_id, count(*) AS n FROM v GROUP BY movie_id)
SELECT m.movie_id, m.title, l.imdb_id, l.tmdb_id, coalesce(c.n, 0) AS n_ratings
FROM movies m LEFT JOIN links l ON m.movie_id = l.movie_id LEFT JOIN c ON m.movie_id = c.movie_id
"""


def top_tags_per_movie(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each movie's five normalised tags with the most distinct taggers."""
    tags = load(spark, data_dir, "tags").select("movie_id", "user_id", "tag").distinct()
    return stats.top_tags_per_movie(with_tag_norm(tags), n=n)


TOP_TAGS_PER_MOVIE_SQL = """
WITH t AS (SELECT DISTINCT movie_id, user_id,
                  trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')) AS tag_norm FROM tags),
c AS (SELECT movie_id, tag_norm, count(*) AS n_users FROM t WHERE tag_norm <> '' GROUP BY movie_id, tag_norm),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag_norm) AS rank FROM c)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, tag_norm, n_users FROM r WHERE rank <= 5
"""


def distinct_users_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rater, in order of first appearance in the export."""
    return first_appearance(load(spark, data_dir, "ratings").select("user_id", "seq"))


DISTINCT_USERS_IN_ORDER_SQL = """
SELECT user_id, min(seq) AS first_seq FROM ratings GROUP BY user_id ORDER BY first_seq
"""



def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count and mean rating per genre and calendar year of rating, for catalogue planning."""
    return stats.genre_year_trends(usable_ratings(spark, data_dir), load(spark, data_dir, "movies"))


GENRE_YEAR_TRENDS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}), g AS ({MOVIE_GENRES_SQL})
SELECT genre, CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS year, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM v JOIN g ON v.movie_id = g.movie_id WHERE epoch_s IS NOT NULL GROUP BY 1, 2
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, how many valid ratings sit at each star value and their share of the movie's ratings."""
    return stats.rating_histogram(usable_ratings(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
h AS (SELECT movie_id, rating, count(*) AS n FROM v GROUP BY movie_id, rating)
SELECT movie_id, rating, n, n / sum(n) OVER (PARTITION BY movie_id) AS share FROM h
"""


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rater's sittings, which end after 30 minutes without a rating, for session-based models."""
    return stats.rating_sessions(usable_ratings(spark, data_dir))


RATING_SESSIONS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
s AS (SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER w <= 1800 THEN 0 ELSE 1 END AS starts
      FROM v WHERE epoch_s IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS session FROM s)
SELECT user_id, session, make_timestamp(min(epoch_s) * 1000000) AS started_at,
       make_timestamp(max(epoch_s) * 1000000) AS ended_at, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM n GROUP BY user_id, session
"""

__all__ = [name for name in dir() if not name.startswith("_") and name != "stats"]
