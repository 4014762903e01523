"""Catalogue upkeep and publishing: duplicate movies, search documents, popular lists for silent viewers,
ratings with their history, and an anonymised dataset."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import is_valid_rating, split_genres
from marquee.operators.cleaning import wide_catalogue_genres, with_tag_norm
from marquee.operators.ordering import ordinal, sums_before
from marquee.operators.stats import audience_groups
from marquee.operators.topk import top_n
from marquee.plans.common import VALID_RATINGS_SQL, load, usable_ratings
from marquee.session import materialize, scratch_dir
from marquee.sources import text as T
from marquee.sources.published import publish, read_latest


def merge_duplicate_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movies that stand in the catalogue more than once under one title, and the entry that is kept.

    The one with most ratings stays. The ratings, moved to it, are published as ``<out_dir>/ratings``."""
    out = out_dir or scratch_dir(spark, "merged_movies")
    ratings = materialize(usable_ratings(spark, data_dir), "valid_ratings")
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    named = with_tag_norm(load(spark, data_dir, "movies").select("movie_id", F.col("title").alias("tag"))).where("tag_norm != ''")
    named = named.join(counts, "movie_id", "left").select("movie_id", F.col("tag").alias("title"), "tag_norm",
                                                          F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"))
    groups = named.groupBy("tag_norm").agg(F.count(F.lit(1)).alias("entries"), F.sum("n_ratings").alias("n_merged"), F.max_by(
        "movie_id", F.struct("n_ratings", -F.col("movie_id"))).alias("keep_id")).where("entries > 1")
    found = materialize(named.join(groups, "tag_norm").select("movie_id", "title", "n_ratings", "keep_id", "n_merged"), "duplicate_movies")
    moved = ratings.join(found.select("movie_id", "keep_id"), "movie_id", "left") \
        .withColumn("movie_id", F.coalesce("keep_id", "movie_id")).select(ratings.columns)
    publish(moved, f"{out}/ratings")
    return found


MERGE_DUPLICATE_MOVIES_SQL = rf"""
WITH v AS ({VALID_RATINGS_SQL}),
n AS (SELECT m.movie_id, title, trim(regexp_replace(lower(nfc_normalize(title)), '\s+', ' ', 'g')) AS norm,
             (SELECT count(*) FROM v WHERE v.movie_id = m.movie_id) AS n_ratings FROM movies m)
SELECT movie_id, title, n_ratings, first_value(movie_id) OVER (PARTITION BY norm ORDER BY n_ratings DESC, movie_id) AS keep_id,
       CAST(sum(n_ratings) OVER (PARTITION BY norm) AS BIGINT) AS n_merged
FROM n WHERE norm <> '' QUALIFY count(*) OVER (PARTITION BY norm) > 1
"""


def ratings_with_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each rating with the number and mean of the user's, the movie's and all ratings that arrived before it."""
    out = out_dir or scratch_dir(spark, "ratings_with_history")
    ratings = materialize(usable_ratings(spark, data_dir).select("seq", "user_id", "movie_id", "rating"), "valid_ratings")
    known = sums_before(ratings, "seq", "rating", {"user": ["user_id"], "movie": ["movie_id"], "all": []})

    def mean(name):
        return F.try_divide(f"{name}_sum", f"{name}_n").alias(f"{name}_avg")
    publish(known.select("seq", "user_id", "movie_id", "rating", "user_n", mean("user"), "movie_n", mean("movie"), mean("all")), out)
    return read_latest(spark, out)


RATINGS_WITH_HISTORY_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT seq, user_id, movie_id, rating, count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg, avg(rating) OVER a AS all_avg
FROM v WINDOW u AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              m AS (PARTITION BY movie_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              a AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def recommend_silent_viewers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For viewers without any rating, the ten movies that most people of their gender and age rated."""
    ratings, movies = load(spark, data_dir, "ratings"), load(spark, data_dir, "movies").select("movie_id", "title")
    # A viewer without an age is in a group as well, so the decade needs a value that joins.
    groups = audience_groups(load(spark, data_dir, "viewers")).select(
        "user_id", F.concat_ws(":", "gender", F.coalesce(F.col("age_decade").cast("string"), F.lit("none"))).alias("audience"))
    pairs = ratings.where(is_valid_rating("rating")).select("user_id", "movie_id").distinct()
    counts = pairs.join(groups, "user_id").groupBy("audience", "movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    best = top_n(counts.join(movies, "movie_id"), n, [F.desc("n_users"), F.asc("movie_id")], per=["audience"])
    silent = groups.join(ratings.select("user_id").distinct(), "user_id", "left_anti")
    return silent.join(best, "audience").select("user_id", "rank", "movie_id", "title", "n_users")


RECOMMEND_SILENT_VIEWERS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
w AS (SELECT user_id, CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) ELSE 'unknown' END AS g,
             coalesce(floor(age / 10) * 10, -99) AS d FROM viewers),
c AS (SELECT g, d, movie_id, count(DISTINCT v.user_id) AS n_users FROM v JOIN w USING (user_id)
      WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY g, d ORDER BY n_users DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT user_id, rank, movie_id, title, n_users FROM w JOIN r USING (g, d) JOIN movies USING (movie_id)
WHERE rank <= 10 AND user_id NOT IN (SELECT user_id FROM ratings)
"""


def _text(column: str) -> Column:
    """A text field as stored; an empty one is missing."""
    return F.when(F.col(column) != "", F.col(column)).alias(column)


def flatten_text_export(spark: SparkSession, ratings_tsv: str, users_txt: str, items_txt: str, genres_txt: str,
                        out_dir: str | None = None) -> DataFrame:
    """Load a headerless text export and publish one flat table: each rating line with what the export
    says about its user and its movie."""
    out = out_dir or scratch_dir(spark, "flat_ratings")
    users = T.read_users(spark, users_txt).select("user_id", "age", *map(_text, ("gender", "occupation", "zip")))
    items = wide_catalogue_genres(T.read_items_wide(spark, items_txt), T.read_lookup(spark, genres_txt, "genre"))
    items = items.select("movie_id", _text("title"), "release_date", "genres")
    flat = T.read_ratings_tsv(spark, ratings_tsv).join(users, "user_id", "left").join(items, "movie_id", "left")
    publish(flat.select("user_id", "movie_id", "rating", "epoch_s", "age", "gender", "occupation", "zip", "title", "release_date",
                        "genres"), out)
    return read_latest(spark, out)


def movie_search_documents(spark: SparkSession, movies_csv: str, links_csv: str, tags_csv: str,
                           out_dir: str | None = None) -> DataFrame:
    """One document per movie of a quoted text export: title, genres, external ids and normalised tags."""
    out = out_dir or scratch_dir(spark, "search_documents")
    tags = with_tag_norm(T.read_tags_csv(spark, tags_csv).select("movie_id", "tag").distinct()).where("tag_norm != ''")
    tags = tags.groupBy("movie_id").agg(F.array_sort(F.collect_set("tag_norm")).alias("tags"))
    documents = T.read_movies_csv(spark, movies_csv).join(T.read_links_csv(spark, links_csv), "movie_id", "left") \
        .join(tags, "movie_id", "left")
    none = F.array().cast("array<string>")
    publish(documents.select("movie_id", _text("title"), F.coalesce(split_genres(_text("genres")), none).alias("genres"),
                             _text("imdb_id"), _text("tmdb_id"), F.coalesce("tags", none).alias("tags")), out)
    return read_latest(spark, out)


def publish_dataset_release(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_ratings: int = 20) -> DataFrame:
    """Publish ratings and tags of active raters under new ids, with the catalogue and links they refer to.

    Writes ``ratings``, ``tags``, ``movies`` and ``links`` folders of headed comma-separated files under
    ``out_dir``. The returned rows, which also hold the original ids, are for checking only."""
    out = out_dir or scratch_dir(spark, "dataset_release")
    movies = load(spark, data_dir, "movies")
    lines = usable_ratings(spark, data_dir).where("epoch_s is not null").join(movies.select("movie_id"), "movie_id", "left_semi")
    current = lines.groupBy("user_id", "movie_id").agg(F.max_by(F.struct("rating", "epoch_s"), "seq").alias("last")) \
        .select("user_id", "movie_id", "last.*")
    current = materialize(current, "release_candidates")
    active = current.groupBy("user_id").count().where(F.col("count") >= min_ratings)
    # A secret salt decides the order of the public ids, so they can't be traced back from the user ids.
    salt = secrets.token_hex(16)
    # 52 bits of the digest keep their order as a double, which the numbering's range bounds need.
    place = F.conv(F.substring(F.sha2(F.concat(F.lit(salt), F.col("user_id").cast("string")), 256), 1, 13), 16, 10).cast("long")
    ids = materialize(ordinal(active.select("user_id", place.alias("place")), "place", out_col="public_id"), "public_ids")
    ratings = materialize(current.join(ids, "user_id").select("user_id", "public_id", "movie_id", "rating", "epoch_s"), "released_ratings")
    tags = materialize(load(spark, data_dir, "tags").join(ids, "user_id").join(movies.select("movie_id"), "movie_id", "left_semi"),
                       "released_tags")
    named = ratings.select("movie_id").union(tags.select("movie_id")).distinct()
    line = [F.col("public_id").alias("userId"), F.col("movie_id").alias("movieId")]
    T.write_quoted_csv(ratings.select(*line, "rating", F.col("epoch_s").alias("timestamp")), f"{out}/ratings", ["userId", "movieId"])
    T.write_quoted_csv(tags.select(*line, "tag", F.col("epoch_s").alias("timestamp")), f"{out}/tags", ["userId", "movieId", "timestamp", "tag"])
    T.write_movies_csv(movies.join(named, "movie_id", "left_semi"), f"{out}/movies")
    links = load(spark, data_dir, "links").join(named, "movie_id", "left_semi")
    T.write_quoted_csv(links.select(F.col("movie_id").alias("movieId"), F.col("imdb_id").alias("imdbId"), F.col("tmdb_id").alias("tmdbId")),
                       f"{out}/links", ["movieId"])
    return ratings
