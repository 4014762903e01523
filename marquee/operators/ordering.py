"""Positions in export order, computed without gathering a table on one machine.

DataFrames have no row order, so every operator here takes an explicit, unique
order column (``seq`` for the rating export). A plain ``row_number()`` over an
unpartitioned window would move every row into one task. Instead:

1. range bounds of the order column are fixed once with ``approxQuantile``;
2. rows are counted per (key, range bucket), a table far smaller than the input;
3. the running totals of those counts give each bucket's offset;
4. rows are numbered inside their (key, bucket) and shifted by the offset.

Splitting each key by order range also splits a key that holds a large share of
all rows (a very heavy rater), so no task holds more than one bucket of it. Keys with
no more rows than a bucket should have need no splitting: they are numbered by one
window, which moves each row once.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

_BUCKET = "_range_bucket"


# Rows per range bucket the numbering aims at; a bucket is sorted inside one task.
ROWS_PER_BUCKET = 2_000_000


def _bucket_count(df: DataFrame) -> int:
    """Enough buckets to use every shuffle partition, and to keep each bucket near
    ``ROWS_PER_BUCKET`` rows. Callers pass a written copy, whose count is read from
    Parquet footers."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.count()
    return max(8, min(100_000, max(shuffle, -(-rows // ROWS_PER_BUCKET))))


def with_range_bucket(df: DataFrame, order_col: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``_range_bucket``: a bucket index that never decreases as ``order_col`` rises."""
    n = n_buckets or _bucket_count(df)
    probs = [i / n for i in range(1, n)]
    bounds = df.approxQuantile(order_col, probs, 1.0 / (4 * n)) if n > 1 else []
    splits = sorted({float(b) for b in bounds if b is not None}) or [0.0]
    splits = [float("-inf")] + splits + [float("inf")]
    tmp = "_order_as_double"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=_BUCKET, handleInvalid="keep") \
        .transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.drop(tmp).withColumn(_BUCKET, F.col(_BUCKET).cast("int"))


def ordinal(df: DataFrame, order_col: str, keys: list[str] | None = None, out_col: str = "pos",
            total_col: str | None = None, n_buckets: int | None = None, write_input: bool = True) -> DataFrame:
    """Number rows 1, 2, ... by ``order_col`` within each group of ``keys`` (the whole table when
    no keys are given). ``order_col`` must be unique within a group.

    With ``total_col`` the group's row count is added as well, which is what
    contiguous folds need. The input is read three times (bounds, counts,
    numbering), so by default it is written once and read back: its upstream
    work, such as a de-duplicating shuffle, then runs once instead of three times.
    """
    keys = list(keys or [])
    if write_input:
        df = materialize(df, "ordinal_input")
    if not keys or n_buckets:
        return _ordinal_by_bucket(df, order_col, keys, out_col, total_col, n_buckets)
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    large = _large_keys(df, keys)
    small = df if large is None else df.join(F.broadcast(large), keys, "left_anti")
    each = Window.partitionBy(*keys)
    small = small.select(*keys, *[c for c in df.columns if c not in keys])
    if total_col:
        small = small.withColumn(total_col, F.count(F.lit(1)).over(each))
    place = F.row_number().over(each.orderBy(F.col(order_col).asc_nulls_last()))
    small = small.withColumn(out_col, place.cast("bigint"))
    if large is None:
        return small
    rest = df.join(F.broadcast(large), keys, "left_semi")
    return small.unionByName(_ordinal_by_bucket(rest, order_col, keys, out_col, total_col, None))


def _large_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """The keys with more than ``ROWS_PER_BUCKET`` rows, or None without any."""
    if df.count() <= ROWS_PER_BUCKET:
        return None
    large = materialize(df.groupBy(*keys).count().where(F.col("count") > ROWS_PER_BUCKET).select(*keys), "large_keys")
    return None if large.isEmpty() else large


def _ordinal_by_bucket(df: DataFrame, order_col: str, keys: list[str], out_col: str, total_col: str | None,
                       n_buckets: int | None) -> DataFrame:
    b = with_range_bucket(df, order_col, n_buckets)
    counts = b.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w = Window.partitionBy(*keys).orderBy(_BUCKET)
    counts = counts.withColumn(
        "_offset", F.coalesce(F.sum("_bucket_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if total_col:
        counts = counts.withColumn(total_col, F.sum("_bucket_rows").over(Window.partitionBy(*keys)))
    counts = counts.drop("_bucket_rows")
    if not keys:
        # One row per range bucket: the bucket count bounds this side's size.
        counts = F.broadcast(counts)
    joined = b.join(counts, keys + [_BUCKET], "inner")
    rn = F.row_number().over(Window.partitionBy(*keys, _BUCKET).orderBy(order_col))
    return joined.withColumn(out_col, (rn + F.col("_offset")).cast("bigint")).drop(_BUCKET, "_offset")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       write_input: bool = True) -> DataFrame:
    """The largest ``value_col`` among rows with a smaller ``order_col`` (NULL for the first row).

    Same range buckets as ``ordinal``: the maximum of each earlier bucket comes from a
    per-bucket aggregate, the rest from a running maximum inside the bucket.
    """
    if write_input:
        df = materialize(df, "running_max_input")
    b = with_range_bucket(df, order_col)
    per_bucket = b.groupBy(_BUCKET).agg(F.max(value_col).alias("_bmax"))
    w = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range bucket, so this small window and broadcast are bounded.
    prior = F.broadcast(per_bucket.withColumn("_prior", F.max("_bmax").over(w)).drop("_bmax"))
    joined = b.join(prior, _BUCKET, "inner")
    inside = F.max(value_col).over(
        Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    return joined.withColumn(out_col, F.greatest(F.col("_prior"), inside)).drop(_BUCKET, "_prior")


def first_appearance(ratings: DataFrame, key: str = "user_id", order_col: str = "seq") -> DataFrame:
    """Each distinct key with its smallest order value, sorted by that value."""
    return (ratings.groupBy(key).agg(F.min(order_col).alias(f"first_{order_col}"))
            .orderBy(f"first_{order_col}"))


def dense_index(ids: DataFrame, id_col: str = "id", keys: list[str] | None = None,
                out_col: str = "idx") -> DataFrame:
    """Dense 0-based indexes of the distinct ids (per group of ``keys``) in ascending id order."""
    keys = list(keys or [])
    d = ids.select(*keys, id_col).where(F.col(id_col).isNotNull()).distinct()
    return ordinal(d, id_col, keys=keys, out_col=out_col).withColumn(out_col, F.col(out_col) - 1)


def encode_ids(ratings: DataFrame) -> DataFrame:
    """(kind, id, idx) for the distinct user ids (kind 'user') and movie ids (kind 'movie')."""
    ids = (ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
           .unionByName(ratings.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"))))
    return dense_index(ids, "id", keys=["kind"]).select("kind", "id", "idx")


def sums_before(df: DataFrame, order_col: str, value_col: str, groups: dict[str, list[str]]) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_sum`` for each of ``groups``: the number and the sum of ``value_col`` of the
    rows with a smaller ``order_col`` and the same keys (all such rows if a group has no keys).

    Same range buckets as ``ordinal``: totals of earlier buckets, plus a running sum inside the bucket, so a
    key of any size is spread over the buckets. Keys with no more rows than a bucket should have aren't split, so only
    large keys need totals. ``df`` should be a written copy, as it is read several times.
    """
    out = buckets = with_range_bucket(df, order_col)
    for name, keys in groups.items():
        for key in keys:
            out = out.where(F.col(key).isNotNull())
        large = _large_keys(df, keys) if keys else None
        if keys and large is None:
            out = out.withColumn("_part", F.lit(0)).withColumn("_n", F.lit(0)).withColumn("_s", F.lit(0.0))
        else:
            split = buckets.join(F.broadcast(large), keys, "left_semi") if keys else buckets
            totals = split.groupBy(*keys, _BUCKET).agg(F.count(value_col).alias("_n"), F.sum(value_col).alias("_s"))
            earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            totals = totals.select(*keys, _BUCKET, F.col(_BUCKET).alias("_part"), F.sum("_n").over(earlier).alias("_n"),
                                   F.sum("_s").over(earlier).alias("_s"))
            # A row per bucket of each large key, of which there are few.
            out = out.join(F.broadcast(totals), [*keys, _BUCKET], "left").withColumn("_part", F.coalesce("_part", F.lit(-1)))
        inside = Window.partitionBy(*keys, "_part").orderBy(F.col(order_col).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(f"{name}_n", F.coalesce("_n", F.lit(0)) + F.count(value_col).over(inside)) \
            .withColumn(f"{name}_sum", F.coalesce("_s", F.lit(0.0)) + F.coalesce(F.sum(value_col).over(inside), F.lit(0.0))) \
            .drop("_part", "_n", "_s")
    return out.drop(_BUCKET)
