"""Scalar column expressions.

Everything here is a native Spark expression (whole-stage codegen, no Python per
row), except ``normalise_tag``: Spark SQL has no Unicode NFC function, so that one
step runs as a vectorised pandas UDF over Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The rating scale of the half-star export.
MIN_STARS = 0.5
MAX_STARS = 5.0
NO_GENRES = "(no genres listed)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(rating="rating") -> Column:
    """True when a rating is present, a number, and on the 0.5 to 5.0 scale."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r) & (r >= F.lit(MIN_STARS)) & (r <= F.lit(MAX_STARS))


def clip_rating(score, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Clamp a score to ``[lo, hi]``; NULL and NaN pass through unchanged.

    A bare least/greatest would turn NULL into ``lo`` and NaN into ``hi`` and so
    hide a failed join or a diverged model.
    """
    s = _col(score)
    return F.when(s.isNull() | F.isnan(s), s).otherwise(F.least(F.greatest(s, F.lit(lo)), F.lit(hi)))


def dot_product(a, b) -> Column:
    """Inner product of two array<double> columns; NULL when lengths differ or either is NULL."""
    a, b = _col(a), _col(b)
    prod = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), prod)


def euclidean_distance(a, b) -> Column:
    """L2 distance of two array<double> columns; NULL when lengths differ or either is NULL."""
    a, b = _col(a), _col(b)
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0).cast("double"),
                     lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), F.sqrt(sq))


def split_genres(genres="genres", distinct: bool = False) -> Column:
    """'|'-separated genre names to an array, stored order kept; the no-genres marker gives []."""
    g = _col(genres)
    arr = F.split(g, r"\|")
    if distinct:
        arr = F.array_distinct(arr)
    return F.when(g.isNull(), F.lit(None)).when(g == F.lit(NO_GENRES), F.array().cast("array<string>")) \
        .otherwise(arr)


def trimmed(text) -> Column:
    """A text column without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def title_year(title="title") -> Column:
    """The year of a title ending in '(YYYY)' after trimming; NULL otherwise."""
    t = trimmed(_col(title))
    y = F.regexp_extract(t, r"\((\d{4})\)$", 1)
    return F.when(y != F.lit(""), y.cast("int"))


def rating_time(epoch_s="epoch_s") -> Column:
    """Epoch seconds to a timestamp (an instant; shown in the session's time zone)."""
    return F.timestamp_seconds(_col(epoch_s))


def utc_day(epoch_s="epoch_s") -> Column:
    """The UTC calendar date of epoch seconds, whatever the session's time zone."""
    days = F.floor(_col(epoch_s) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def parse_day_month_year(text) -> Column:
    """'DD-Mon-YYYY' text (English month abbreviations) to a date; NULL when empty or unparsable."""
    t = trimmed(_col(text))
    return F.when(t.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"),
                  F.try_to_timestamp(F.initcap(t), F.lit("d-MMM-yyyy")).cast("date"))


@F.pandas_udf(T.StringType())
def _nfc_lower_squash(s: pd.Series) -> pd.Series:
    def one(x):
        if x is None:
            return None
        return " ".join(unicodedata.normalize("NFC", x).lower().split())
    return s.map(one)


# The normaliser is deterministic, but marking it otherwise keeps the optimiser from
# copying the Python call into filters it infers for other branches of a plan.
_nfc_lower_squash_once = _nfc_lower_squash.asNondeterministic()


def normalise_tag(tag="tag") -> Column:
    """Tag text in Unicode NFC, lower case, trimmed, with inner white-space runs squashed to one space."""
    return _nfc_lower_squash_once(_col(tag))


def seeded_unit(*parts) -> Column:
    """A reproducible pseudo-random value in [0, 1) from the given columns.

    The first 32 bits of the MD5 of the ':'-joined parts, divided by 2**32. It
    depends only on the values, never on partitioning or task order.
    """
    cols = [F.lit(p) if not isinstance(p, Column) else p for p in parts]
    hexpart = F.substring(F.md5(F.concat_ws(":", *[c.cast("string") for c in cols])), 1, 8)
    return F.conv(hexpart, 16, 10).cast("bigint") / F.lit(4294967296.0)
