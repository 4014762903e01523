"""Removal of boilerplate lines by a log-template tree.

A line goes down a tree of fixed depth: first by its number of tokens, then by its leading tokens,
with digits masked. The rest of the line is cut into a few runs of tokens. Within a leaf, runs that
recur across texts are the fixed part of a template and the others its variable fields. Lines of a
recurring template are dropped if what they add to it is a short field: one run of up to three tokens.

Long lines may be prose: the longer a line, the fewer texts make it a recurring passage, and one
text keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

LEADING, RUNS = 3, 4
LONG, PASSAGE = 16, 51  # tokens from which one text keeps a line, and from which two texts suffice
_LINE_RUNS = f"""
transform(sequence(0, greatest(least({RUNS}, size(tokens) - {LEADING}), 1) - 1), i -> shiftleft(shiftright(xxhash64(
    size(tokens), slice(tokens, 1, {LEADING}), i, slice(tokens,
    {LEADING} + 1 + int(i * (size(tokens) - {LEADING}) div least({RUNS}, greatest(size(tokens) - {LEADING}, 1))),
    greatest(0, int((i + 1) * (size(tokens) - {LEADING}) div least({RUNS}, greatest(size(tokens) - {LEADING}, 1)))
              - int(i * (size(tokens) - {LEADING}) div least({RUNS}, greatest(size(tokens) - {LEADING}, 1)))))), 8), 8)
    | cast(i * 64 + least(size(tokens), 63) as bigint))
"""


def drop_template_lines(docs: DataFrame, min_texts: int = 10, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped, text without the dropped lines.

    A run recurs when it stands in its leaf in at least ``min_texts`` different texts, so exact
    copies of a document count once and keep their lines. From ``LONG`` tokens on, fewer texts
    suffice, down to two at ``PASSAGE`` tokens, but all runs of the line must recur; the text that is
    first by its hash keeps such a long line, and so do its exact copies. Blank lines are kept. A
    null text stays null and has no lines; rows without an id keep all lines; repeated rows are
    repeated in the result. The lines are read once and their hashes written. Only these are shuffled and
    counted, with partial sums, so a line of any frequency is no hot key. A task holds one text at a time
    with its lines.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    masked = F.regexp_replace(F.trim(F.regexp_replace("value", r"[\x20\x09-\x0D]+", " ")), "[0-9]+", "0")
    lines = lines.select("doc_id", "copy", "line", F.split(masked, " ").alias("tokens")).where("tokens[0] != '' or size(tokens) > 1")
    # A run's lowest bits hold the line's number of tokens, up to 63, and the run's place in it.
    runs = materialize(lines.select("doc_id", "copy", "line", F.explode(F.expr(_LINE_RUNS)).alias("run")), "line_runs")
    size = F.col("run").bitwiseAND(63)
    fewer = F.floor((size - LONG) * (min_texts - 2) / (PASSAGE - LONG))
    needed = F.when(size < LONG, min_texts).otherwise(F.least(F.lit(min_texts), F.greatest(F.lit(2), min_texts - fewer)))
    recurring = runs.select("run", "copy").distinct().groupBy("run").agg(
        F.count("*").alias("texts"), F.min("copy").alias("first")).where(F.col("texts") >= needed)
    place = F.expr("shiftleft(1, cast(shiftright(run, 6) & 3 as int))")
    dropped = runs.join(recurring, "run").groupBy("doc_id", "copy", "line").agg(
        F.bit_count(F.bit_or(place)).alias("found"),
        F.bit_count(F.bit_or(F.when(F.col("texts") >= min_texts, place).otherwise(0))).alias("template"),
        F.max((size >= LONG) & (F.col("first") == F.col("copy"))).alias("keeps"),
        F.greatest(F.least(F.lit(RUNS), F.first(size) - LEADING), F.lit(1)).alias("runs"), F.first(size).alias("n")).where(
        f"not keeps and (found = runs or n < {LONG} and template * 2 >= runs and template >= runs - 1)")
    dropped = dropped.groupBy("doc_id", "copy").agg(F.collect_set("line").alias("dropped"))
    out = docs.withColumn("copy", F.xxhash64("text")).join(dropped, ["doc_id", "copy"], "left")
    none = F.array().cast("array<int>")
    out = out.withColumn("lines", F.split("text", "\n")).withColumn("dropped", F.coalesce("dropped", none))
    kept = F.filter("lines", lambda _, i: ~F.array_contains(F.col("dropped"), i))
    return out.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                      F.size("dropped").alias("n_dropped"), F.array_join(kept, "\n").alias("text"))
