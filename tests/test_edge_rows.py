"""Small made-up tables at the edges: no training rows, one row, and white space other than blanks."""

import pytest

from marquee.operators import cleaning, stats

RATINGS = "user_id long, movie_id long, rating double, seq long"


def test_white_space_of_any_kind_is_trimmed(spark):
    movies = spark.createDataFrame([(1, "A (1999)\t", "War")], "movie_id long, title string, genres string")
    assert tuple(cleaning.parse_catalogue(movies).first())[:3] == (1, "A (1999)", 1999)
    viewers = spark.createDataFrame([(1, 31, "\tm", "writer", "\t"), (2, 20, " x", "writer", "1")],
                                    "user_id long, age int, gender string, occupation string, zip string")
    ratings = spark.createDataFrame([(u, m, 3.0, u * 50 + m) for u in (1, 2) for m in range(20)], RATINGS)
    groups = stats.demographic_rating_stats(ratings, viewers).collect()
    assert {(r.gender, r.age_decade) for r in groups} == {("M", 30), ("unknown", 20)}
    assert {r.user_id for r in stats.active_user_ratings(ratings, viewers).collect()} == {2}
    genres = spark.createDataFrame([("\tWar ", 1), ("\t", None)], "genre string, genre_id int")
    names = spark.createDataFrame([("writer\t",)], "occupation string")
    assert sorted(map(tuple, cleaning.lookups(genres, names).collect())) == [("genre", "War", 1), ("occupation", "writer", None)]
