from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import cleaning, stats
from marquee.plans import statistics as S
from tests.oracle import assert_same

CASES = [
    (S.item_rating_stats, S.ITEM_RATING_STATS_SQL),
    (S.dataset_summary, S.DATASET_SUMMARY_SQL),
    (S.user_activity_stats, S.USER_ACTIVITY_STATS_SQL),
    (S.genre_rating_stats, S.GENRE_RATING_STATS_SQL),
    (S.occupation_rating_stats, S.OCCUPATION_RATING_STATS_SQL),
    (S.demographic_rating_stats, S.DEMOGRAPHIC_RATING_STATS_SQL),
    (S.ratings_per_year, S.RATINGS_PER_YEAR_SQL),
    (S.top_rated_movies, S.TOP_RATED_MOVIES_SQL),
    (S.popular_movies_per_genre, S.POPULAR_MOVIES_PER_GENRE_SQL),
    (S.user_genre_profile, S.USER_GENRE_PROFILE_SQL),
    (S.active_users, S.ACTIVE_USERS_SQL),
    (S.catalogue_with_links, S.CATALOGUE_WITH_LINKS_SQL),
    (S.top_tags_per_movie, S.TOP_TAGS_PER_MOVIE_SQL),
    (S.distinct_users_in_order, S.DISTINCT_USERS_IN_ORDER_SQL),
    (S.genre_year_trends, S.GENRE_YEAR_TRENDS_SQL),
    (S.rating_histogram, S.RATING_HISTOGRAM_SQL),
    (S.rating_sessions, S.RATING_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), sql, odd)


def test_years_do_not_depend_on_session_time_zone(spark, sf_small):
    utc = {r["year"]: r["n_ratings"] for r in S.ratings_per_year(spark, sf_small).collect()}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        far = {r["year"]: r["n_ratings"] for r in S.ratings_per_year(spark, sf_small).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert far == utc


def test_sessions_break_only_after_longer_gaps(spark):
    from marquee.operators.stats import rating_sessions
    # Times around the ends of slots, before 1970, repeated and missing.
    times = {1: [1799, 1800, 3600, 5401, 5401], 2: [-1801, -1, 1799, 3600], 3: [None], 4: [7, None]}
    rows = [(u, t, 4.0) for u, ts in times.items() for t in ts]
    found = rating_sessions(spark.createDataFrame(rows, "user_id long, epoch_s long, rating double"))
    got = sorted((r["user_id"], r["session"], int(r["started_at"].timestamp()), int(r["ended_at"].timestamp()),
                  r["n_ratings"]) for r in found.collect())
    assert got == [(1, 1, 1799, 3600, 3), (1, 2, 5401, 5401, 2), (2, 1, -1801, 1799, 3), (2, 2, 3600, 3600, 1),
                   (4, 1, 7, 7, 1)]


def test_lines_are_dealt_over_tasks_of_bounded_size_before_copies_are_dropped(spark, monkeypatch):
    # Made-up lines: 2000 of them in one input task, each ingested twice.
    monkeypatch.setattr(cleaning, "MOST_ROWS", 100)
    lines = spark.range(0, 2000, numPartitions=1).select((F.col("id") % 1000).alias("seq"), (F.col("id") % 1000 % 7).alias("user_id"))
    kept = cleaning.distinct_lines(lines).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["seq"], r["user_id"]) for r in kept) == [(i, i % 7) for i in range(1000)]
    assert max(Counter(r["task"] for r in kept).values()) <= 100


def test_genre_profiles_are_made_in_tasks_of_bounded_size(spark, monkeypatch):
    # Made-up ratings: 500 users with four each, of two movies.
    monkeypatch.setattr(cleaning, "MOST_ROWS", 100)
    ratings = spark.range(2000).select((F.col("id") % 500).alias("user_id"), (F.col("id") % 2).alias("movie_id"), F.lit(4.0).alias("rating"))
    movies = spark.createDataFrame([(0, "Drama|War"), (1, "War")], "movie_id long, genres string")
    out = stats.user_genre_profile(ratings, movies).withColumn("task", F.spark_partition_id()).collect()
    want = [(u, g, 4, 4.0, 1.0) for u in range(500) for g in (["Drama", "War"] if u % 2 == 0 else ["War"])]
    assert sorted(tuple(r)[:5] for r in out) == want
    assert max(Counter(r["task"] for r in out).values()) <= 100
