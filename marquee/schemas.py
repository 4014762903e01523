"""Explicit schemas of every table the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("seq", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

N_GENRE_FLAGS = 19

MOVIES_WIDE = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
    + [T.StructField(f"flag_{i}", T.IntegerType()) for i in range(N_GENRE_FLAGS)]
)

LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

VIEWERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])

GENRES = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("genre_id", T.IntegerType()),
])

OCCUPATIONS = T.StructType([
    T.StructField("occupation", T.StringType()),
])

NEWCOMER_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])

POINTS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.StringType()),
])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

# Text exports: the four fields of a rating line, without seq.
RATING_LINE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
])

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "movies_wide": MOVIES_WIDE,
    "links": LINKS,
    "tags": TAGS,
    "viewers": VIEWERS,
    "genres": GENRES,
    "occupations": OCCUPATIONS,
    "newcomer_ratings": NEWCOMER_RATINGS,
    "points": POINTS,
    "probes": PROBES,
}
