"""Mixing of sources to target weights by weighted random sampling without replacement.

Each document draws an exponential key, divided by its quality weight, and a source takes its
documents in the order of their keys until its word budget is met (Efraimidis and Spirakis,
2006). A budget above the source's size takes all of it as often as it fits, then a selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

ROWS_PER_BUCKET = 500_000
PARTS = 64  # quantiles of a source's keys


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the ASCII controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1: the share of a text's characters that are not marks such as # or |."""
    text = F.coalesce(text, F.lit(""))
    marks = F.length(text) - F.length(F.translate(text, "#$%&*|!<>{}[]=_~^\\/@+", ""))
    return F.greatest(F.lit(0.05), 1 - marks / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, most: float) -> DataFrame:
    """Add ``target`` to a table (source, source_size).

    Sources sorted by code point, null last, get ``weights`` in turn and share ``volume`` times all
    words; a target stops at ``most`` times its source, and the excess is shared anew by weight.
    In the order of size per weight the capped sources come first, so running sums give the share
    per unit of weight at which the targets add up. The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", given).withColumn("cap", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * float(volume) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
             ) / F.sum("weight").over(after)
    levels = ranked.withColumn("level", level)
    first_free = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("cap", F.coalesce(first_free * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5, most: float = 2.0,
                quality: Column | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, epochs.

    ``taken`` is the number of words that the mix takes of the document: ``epochs`` times its size.
    Keys depend on the seed and the id only, so reruns agree. The document at the end of a budget
    is taken if at least half of it fits. A null text has size 0 and is never taken; a null source
    is a source of its own; rows without an id take part, and repeated rows are taken together.

    Each source's keys are cut at their own quantiles, and evenly between these, into buckets; sums per
    bucket tell where each budget ends, so a source of any size is sorted bucket by bucket.
    """
    text = F.col(text_col)
    weight = F.least(F.lit(1.0), F.greatest(F.lit(0.001), F.coalesce(
        quality if quality is not None else text_quality(text), F.lit(0.001))))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(text).alias("size"), (-F.log(uniform) / weight).alias("key"))
    rows = materialize(rows, "mix_rows")
    cuts = rows.groupBy("source").agg(F.percentile_approx("key", [i / PARTS for i in range(PARTS + 1)], 1000).alias("cuts"))
    finer = -(-rows.count() // (ROWS_PER_BUCKET * PARTS)) or 1
    rows = rows.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))).select("r.*", "cuts")
    part = F.greatest(F.size(F.filter("cuts", lambda x: x <= F.col("key"))), F.lit(1)).cast("int")
    low, high = F.element_at("cuts", part), F.element_at("cuts", F.least(part + 1, F.size("cuts")))
    within = F.when(high > low, F.floor((F.col("key") - low) / (high - low) * finer)).otherwise(0)
    rows = rows.withColumn("bucket", part * finer + F.least(F.greatest(within, F.lit(0)), F.lit(finer - 1))).drop("cuts")
    sums = materialize(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix_sums")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, volume, most)
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("b")
    t = targets.alias("t")
    budget = starts.join(t, F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        "b.source", "b.bucket", "start", "source_size", "target", "whole", "rest").alias("p")
    r = rows.alias("r")
    placed = r.join(budget, F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.bucket") == F.col("p.bucket")))
    placed = placed.select("doc_id", "size", "key", "r.source", "r.bucket", "start", "source_size", "target", "whole",
                           "rest")
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.sum("size").over(within)
    chosen = (end - F.col("size") / 2 <= F.col("rest")) & (F.col("rest") > 0)
    return placed.withColumn("epochs", (F.col("whole") + F.when(chosen, 1).otherwise(0)).cast("long")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "epochs")
