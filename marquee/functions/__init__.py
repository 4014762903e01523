"""Column expressions used across the jobs. All run inside the JVM except the
Unicode normaliser, which is an Arrow-batched pandas UDF."""

from marquee.functions.columns import (
    clip_rating,
    dot_product,
    euclidean_distance,
    is_valid_rating,
    normalise_tag,
    parse_day_month_year,
    rating_time,
    seeded_unit,
    split_genres,
    title_year,
    utc_day,
)

__all__ = [
    "clip_rating",
    "dot_product",
    "euclidean_distance",
    "is_valid_rating",
    "normalise_tag",
    "parse_day_month_year",
    "rating_time",
    "seeded_unit",
    "split_genres",
    "title_year",
    "utc_day",
]
