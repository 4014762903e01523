"""Rating statistics.

Jobs that group by a movie or user attribute first collapse the ratings to one
row per movie (or per user) of partial sums, then join that far smaller table to
the catalogue or the demographics. The join then moves catalogue-sized data, not
rating-sized data, and a blockbuster or a heavy rater costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import rating_time, split_genres, trimmed, utc_day
from marquee.operators.cleaning import clean_gender, movie_genres, tasks_for
from marquee.operators.topk import top_n


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean rating per movie (re-ratings each count)."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def per_movie_sums(ratings: DataFrame) -> DataFrame:
    """Partial sums per movie: row count and rating sum, for later re-aggregation."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))


def per_user_sums(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))


def dataset_summary(ratings: DataFrame) -> DataFrame:
    """One row: distinct users, distinct movies, rows and the mean rating (NULL when empty)."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"))


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time (nulls ignored)."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        rating_time(F.min("epoch_s")).alias("first_ts"),
        rating_time(F.max("epoch_s")).alias("last_ts"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows, distinct movies and mean rating per genre of catalogued movies."""
    sums = per_movie_sums(ratings)
    g = movie_genres(movies).join(sums, "movie_id", "inner")
    return g.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def popular_movies_per_genre(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most rated catalogued movies of each genre, ties to the smaller movie id."""
    stats = per_movie_sums(ratings)
    g = movie_genres(movies).join(stats, "movie_id", "inner")
    return (top_n(g, n, [F.desc("_n"), F.asc("movie_id")], per=["genre"])
            .select("genre", "rank", "movie_id",
                    F.col("_n").alias("n_ratings"), (F.col("_s") / F.col("_n")).alias("avg_rating")))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 25, min_ratings: int = 25) -> DataFrame:
    """The ``n`` catalogued movies with the highest mean among those with at least ``min_ratings`` rows.

    The support filter runs on the per-movie aggregate before the join, and the
    final ordering is a top-n (``TakeOrderedAndProject``), not a full sort.
    """
    stats = item_rating_stats(ratings).where(F.col("n_ratings") >= min_ratings)
    top = top_n(stats.join(movies.select("movie_id", "title"), "movie_id", "inner"), n,
                [F.desc("avg_rating"), F.asc("movie_id")])
    return top.select("rank", "movie_id", "title", "avg_rating", "n_ratings")


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and mean rating per UTC calendar year of the rating time."""
    r = ratings.where(F.col("epoch_s").isNotNull()).withColumn("year", F.year(utc_day("epoch_s")))
    return r.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))


def occupation_rating_stats(ratings: DataFrame, viewers_clean: DataFrame) -> DataFrame:
    """Rows, raters and mean rating per cleaned occupation ('unknown' when missing or not a known name)."""
    u = per_user_sums(ratings).join(viewers_clean.select("user_id", "occupation"), "user_id", "inner")
    u = u.withColumn("occupation", F.coalesce(F.col("occupation"), F.lit("unknown")))
    return u.groupBy("occupation").agg(
        F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def audience_groups(viewers: DataFrame) -> DataFrame:
    """(user_id, gender, age_decade): gender 'unknown' unless M or F, the decade null without an age."""
    return viewers.select("user_id", F.coalesce(clean_gender("gender"), F.lit("unknown")).alias("gender"),
                          (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_decade"))


def demographic_rating_stats(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rows, raters and mean rating per (gender, age decade); gender 'unknown' unless M or F."""
    u = per_user_sums(ratings).join(audience_groups(viewers), "user_id", "inner")
    return u.groupBy("gender", "age_decade").agg(
        F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def user_genre_profile(ratings: DataFrame, movies: DataFrame, rows: int | None = None) -> DataFrame:
    """Per (user, genre): rows and mean rating, and the share of the user's catalogued rows.

    Ratings are first summed per (user, movie) so that re-ratings cost one row, then joined to the
    catalogue's genre lists and dealt by user. Genres are unfolded only there, so a rating moves as one
    row. The number of tasks follows ``rows``, the number of ratings or more (counted if not given).
    """
    tasks = tasks_for(ratings, 2 * (ratings.count() if rows is None else rows))
    um = ratings.repartition(tasks, "user_id", "movie_id").groupBy("user_id", "movie_id") \
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    cat = um.join(movies.select("movie_id", split_genres("genres", distinct=True).alias("_g")), "movie_id", "inner")
    # A NULL genre entry per catalogued rating carries the user's total through the
    # same aggregation, so no second pass or join is needed for the share.
    g = cat.repartition(tasks, "user_id").select(
        "user_id", "_n", "_s", F.explode(F.concat("_g", F.array(F.lit(None).cast("string")))).alias("genre"))
    prof = g.groupBy("user_id", "genre").agg(F.sum("_n").alias("n_ratings"), F.sum("_s").alias("_s"))
    total = F.max(F.when(F.col("genre").isNull(), F.col("n_ratings"))).over(Window.partitionBy("user_id"))
    return (prof.withColumn("_total", total).where(F.col("genre").isNotNull())
            .select("user_id", "genre", "n_ratings", (F.col("_s") / F.col("n_ratings")).alias("avg_rating"),
                    (F.col("n_ratings") / F.col("_total")).alias("share")))


def active_user_ratings(ratings: DataFrame, viewers: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Rows of users with at least ``min_ratings`` rows and complete, non-blank demographics."""
    def filled(c):
        return F.col(c).isNotNull() & (trimmed(F.col(c).cast("string")) != "")
    complete = viewers.where(filled("age") & filled("gender") & filled("occupation") & filled("zip")) \
        .select("user_id")
    busy = ratings.groupBy("user_id").count().where(F.col("count") >= min_ratings).select("user_id")
    keep = busy.join(complete, "user_id", "left_semi")
    return ratings.join(keep, "user_id", "left_semi")


def catalogue_with_links(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalogue row with its external ids (as stored text) and its rating count (0 when none)."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (movies.select("movie_id", "title")
            .join(links.select("movie_id", "imdb_id", "tmdb_id"), "movie_id", "left")
            .join(counts, "movie_id", "left")
            .select("movie_id", "title", "imdb_id", "tmdb_id",
                    F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings")))


def top_tags_per_movie(tags_norm: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` normalised tags of each movie with the most distinct taggers, ties by tag text."""
    t = tags_norm.where(F.col("tag_norm") != "").select("movie_id", "tag_norm", "user_id").distinct()
    c = t.groupBy("movie_id", "tag_norm").agg(F.count(F.lit(1)).alias("n_users"))
    return top_n(c, n, [F.desc("n_users"), F.asc("tag_norm")], per=["movie_id"]) \
        .select("movie_id", "rank", "tag_norm", "n_users")


def genre_year_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings count and mean per (genre, UTC year of rating), from per-(movie, year) partial sums."""
    r = ratings.where(F.col("epoch_s").isNotNull()).withColumn("year", F.year(utc_day("epoch_s")))
    sums = r.groupBy("movie_id", "year").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    g = movie_genres(movies).join(sums, "movie_id", "inner")
    return g.groupBy("genre", "year").agg(F.sum("_n").alias("n_ratings"),
                                          (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie, the number of ratings at each star value, with the movie's total."""
    h = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("movie_id")
    return h.withColumn("n_movie", F.sum("n").over(w)).withColumn("share", F.col("n") / F.col("n_movie")) \
        .select("movie_id", "rating", "n", "share")


def rating_sessions(ratings: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each user's sittings: runs of ratings with at most ``gap_s`` seconds between neighbours.

    Ratings in one slot of ``gap_s`` seconds are always in one sitting, so they are first collapsed
    to a row per user and slot. The window then sorts slots, not ratings: a user has no more of them
    than their time span holds, however many ratings they give. Ratings without a time are left out.
    """
    slots = ratings.where(F.col("epoch_s").isNotNull()).groupBy(
        "user_id", F.floor(F.col("epoch_s") / gap_s).alias("_slot")).agg(
        F.min("epoch_s").alias("_from"), F.max("epoch_s").alias("_to"),
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    w = Window.partitionBy("user_id").orderBy("_slot")
    starts = F.coalesce((F.col("_from") - F.lag("_to").over(w) > gap_s).cast("int"), F.lit(1))
    numbered = slots.withColumn("_starts", starts).withColumn("session", F.sum("_starts").over(w))
    return numbered.groupBy("user_id", "session").agg(
        rating_time(F.min("_from")).alias("started_at"), rating_time(F.max("_to")).alias("ended_at"),
        F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating"))
