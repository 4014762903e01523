"""Validation and normalisation of the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions.columns import trimmed


# Most rows that one task is dealt; a task of few rows isn't worth its start.
MOST_ROWS, LEAST_ROWS = 1_000_000, 50_000


def tasks_for(ratings: DataFrame, rows: int) -> int:
    """Number of tasks to deal ``rows`` rating lines over."""
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // MOST_ROWS), min(cores, -(-rows // LEAST_ROWS)))


def distinct_lines(ratings: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per seq: lines ingested twice are identical, so any copy will do.

    Lines are dealt by seq before they are compared, over a number of tasks that follows ``rows``,
    their number or more (counted if not given), so a task's memory doesn't grow with the table or its files.
    """
    rows = ratings.count() if rows is None else rows
    return ratings.repartition(tasks_for(ratings, rows), "seq").dropDuplicates(["seq"])


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating lines with a usable rating, one row per seq.

    The filter runs before the de-duplication so that bad lines never reach the
    shuffle, and it is pushed into the Parquet scan where it can be.
    """
    return distinct_lines(ratings.where(C.is_valid_rating("rating")), ratings.count())


def bad_line_reason(rating="rating", epoch_s="epoch_s"):
    """Why a rating line is unusable: 'rating' first, then 'time'; NULL for a good line."""
    return (F.when(~C.is_valid_rating(rating), F.lit("rating"))
            .when(F.col(epoch_s).isNull() if isinstance(epoch_s, str) else epoch_s.isNull(), F.lit("time")))


def clean_gender(gender="gender"):
    g = F.upper(trimmed(F.col(gender)))
    return F.when(g.isin("M", "F"), g)


def clean_zip(zip_code="zip"):
    z = trimmed(F.col(zip_code))
    return F.when(z != F.lit(""), z)


def clean_viewers(viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Demographics with gender, occupation and zip normalised and a completeness flag.

    The occupation lookup is a fixed dimension of a few dozen names; it is
    joined by name after trimming and lower-casing both sides.
    """
    names = (occupations.select(F.lower(trimmed("occupation")).alias("_occ"))
             .where(F.col("_occ") != "").distinct())
    v = viewers.select(
        "user_id", "age",
        clean_gender("gender").alias("gender"),
        F.lower(trimmed("occupation")).alias("_occ"),
        clean_zip("zip").alias("zip"),
    )
    v = v.join(names.withColumn("_known", F.lit(True)), "_occ", "left")
    v = v.withColumn("occupation", F.when(F.col("_known"), F.col("_occ")))
    complete = (F.col("age").isNotNull() & F.col("gender").isNotNull()
                & F.col("occupation").isNotNull() & F.col("zip").isNotNull())
    return v.select("user_id", "age", "gender", "occupation", "zip", complete.alias("complete"))


def parse_catalogue(movies: DataFrame) -> DataFrame:
    """Trimmed title, release year from a final '(YYYY)', and the genre list in stored order."""
    return movies.select(
        "movie_id",
        trimmed("title").alias("title"),
        C.title_year("title").alias("year"),
        C.split_genres("genres").alias("genres"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): one row per distinct genre name of each movie; '(no genres listed)' gives none."""
    return movies.select("movie_id", F.explode(C.split_genres("genres", distinct=True)).alias("genre"))


def wide_catalogue_genres(movies_wide: DataFrame, genres: DataFrame) -> DataFrame:
    """Turn the 0/1 genre flags of the wide export into an array of genre names ordered by id.

    The genre lookup has at most one row per flag position (19), so its names are
    gathered once and written into the expression as literals; the blank lookup
    line is ignored.
    """
    lookup = genres.where(F.col("genre_id").between(0, 18) & (trimmed("genre") != ""))
    names = {r["genre_id"]: r["genre"] for r in lookup.collect()}
    flags = [F.when(F.col(f"flag_{i}") == 1, F.lit(names[i])) for i in sorted(names)]
    arr = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return movies_wide.select(
        "movie_id", "title",
        C.parse_day_month_year("release_date").alias("release_date"),
        C.parse_day_month_year("video_release_date").alias("video_release_date"),
        "url",
        arr.cast("array<string>").alias("genres"),
    )


def lookups(genres: DataFrame, occupations: DataFrame) -> DataFrame:
    """Genre and occupation dimensions as one (kind, name, idx) table, blank lines dropped."""
    g = (genres.select(F.lit("genre").alias("kind"), trimmed("genre").alias("name"),
                       F.col("genre_id").cast("int").alias("idx"))
         .where(F.col("name").isNotNull() & (F.col("name") != "")))
    o = occupations.select(F.lit("occupation").alias("kind"), trimmed("occupation").alias("name"),
                           F.lit(None).cast("int").alias("idx"))
    return g.unionByName(o)


def with_tag_norm(tags: DataFrame) -> DataFrame:
    """Add ``tag_norm`` (NFC, lower case, squashed white space; '' for a missing tag).

    The Python normaliser runs once per distinct tag text, not once per line: the
    distinct texts are normalised and joined back, so the join and everything after
    it stay in the JVM.
    """
    texts = tags.select("tag").where(F.col("tag").isNotNull()).distinct() \
        .withColumn("tag_norm", C.normalise_tag("tag"))
    return tags.join(texts, "tag", "left").withColumn("tag_norm", F.coalesce(F.col("tag_norm"), F.lit("")))


def clean_tags(tags: DataFrame) -> DataFrame:
    """Distinct tag lines with a normalised tag; rows whose normalised tag is empty are kept
    with ``tag_norm`` empty so that the caller can route them to quarantine."""
    return with_tag_norm(tags.dropDuplicates(["user_id", "movie_id", "tag", "epoch_s"]))
