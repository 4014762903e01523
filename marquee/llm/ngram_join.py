"""Groups of documents whose word n-gram sets are alike: an exact Jaccard self-join.

Documents and n-grams form a sparse 0/1 matrix M; the overlaps of all pairs are the entries of
M x M'. Only entries that can reach the similarity matter, and sizes bound which can:

1. Documents with equal n-gram sets become one row of M.
2. Two sets x, y with ``|x & y| >= t * |x | y|`` share at least ``t * |x|`` n-grams, so a row is
   dropped when too few of its columns hold a second row. This is tested first on the columns
   with the smallest hashes (a fixed share of each row), then on whole rows.
3. Of each remaining row only the rarest columns are used, as many as alike rows must meet in, so
   a passage that many documents quote pairs them only if it makes up most of their text.
   For each column, overlaps are taken between its rows and one of them, the pivot: the row with
   the smallest share of columns of its own, as an original has among its edits. Rows that link to
   the pivot are in one component and need no product with each other, so a large group of near
   copies costs one product a row, not one a pair.
4. Only rows of a column that are still in different components are paired, and only where
   their distances to the pivot differ by at most ``1 - t`` (Jaccard distance is a metric) and
   the similarity is possible if this column is the first they have in common: then they can
   share no more than the columns that follow it in either row.

No link between different components is lost, and no column is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.words import mix, parts, shingle_sets
from marquee.session import materialize

SLACK = 10  # the first test keeps one in SLACK of a row's columns beyond those it must
FLUSH = 2_000_000  # postings a task holds while it drops repeats


def _at_least(n, percent: int):
    """The smallest overlap that a set of ``n`` n-grams needs."""
    return -(-n * percent // 100)


def _digests(tokens: np.ndarray) -> tuple[int, int]:
    return tuple(int(mix(tokens, seed).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2))


def _sizes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, 1):
            sets = shingle_sets(b.column(1), size)
            ds = [_digests(s) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([d[0] for d in ds], pa.int64()),
                 pa.array([d[1] for d in ds], pa.int64())], ["doc_id", "n", "d1", "d2"])
    return run


def _outer_rows(grams: list, owners: list) -> pa.RecordBatch:
    """Per n-gram the smallest and largest owner: enough to see whether it has two."""
    g, o = np.concatenate(grams), np.concatenate(owners)
    order = np.lexsort((o, g))
    g, o = g[order], o[order]
    first = np.append(True, g[1:] != g[:-1])
    keep = first | np.append(first[1:], True)
    return pa.RecordBatch.from_arrays([pa.array(g[keep].view(np.int64)), pa.array(o[keep])], ["gram", "d1"])


def _first_columns(size: int, percent: int):
    """(gram, d1) for the columns with the smallest hashes of each row of the matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, owners, held = [], [], 0
        for b in parts(batches, 0):
            for tokens in shingle_sets(b.column(0), size):
                if len(tokens):
                    n = _first_count(len(tokens), percent)
                    grams.append(tokens[:n])
                    owners.append(np.full(n, _digests(tokens)[0]))
                    held += n
                if held >= FLUSH:
                    yield _outer_rows(grams, owners)
                    grams, owners, held = [], [], 0
        if held:
            yield _outer_rows(grams, owners)
    return run


def _first_count(n: int, percent: int) -> int:
    return n - _at_least(n, percent) - (-n // SLACK)


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, 1):
            sets = shingle_sets(b.column(1), size)
            at = np.cumsum([0, *map(len, sets)])
            grams = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([_digests(s)[0] if len(s) else 0 for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), grams)], ["row", "d1", "grams"])
    return run


def _alone(postings: DataFrame) -> DataFrame:
    """(d1, alone): how many of a row's columns hold no other row."""
    seen = postings.groupBy("gram").agg(F.min("d1").alias("d1"), F.max("d1").alias("other"))
    return seen.where("d1 = other").groupBy("d1").agg(F.count("*").alias("alone"))


def _overlaps(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Add the Jaccard ``distance`` of each pair (a, b) and whether it is a link."""
    left = rows.select(F.col("row").alias("a"), F.col("grams").alias("grams_a"))
    right = rows.select(F.col("row").alias("b"), F.col("grams").alias("grams_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("grams_a", "grams_b")).cast("long").alias("common"),
        (F.size("grams_a") + F.size("grams_b")).cast("long").alias("total"))
    union = F.col("total") - F.col("common")
    return both.select("a", "b", (1 - F.col("common") / union).alias("distance"),
                       (F.col("common") * 100 >= union * percent).alias("linked"))


def _sizes_allow(x: str, y: str, percent: int, most: str = "shared") -> Column:
    """Whether two rows can be alike: their overlap is at most the smaller of their columns ``most``,
    and their union is the sum of their sizes less the overlap."""
    most = F.least(F.col(f"{x}{most}"), F.col(f"{y}{most}"))
    return most * 100 >= (F.col(f"{x}n") + F.col(f"{y}n") - most) * percent


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every two rows of the matrix that are alike."""
    slack = (100 - percent) / 100 + 1e-9
    cells = rows.select("row", F.size("grams").cast("long").alias("n"), F.explode("grams").alias("gram"))
    common = cells.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1")
    row = Window.partitionBy("row")
    columns = cells.join(common, "gram").select(
        "row", "n", "gram", F.count("*").over(row).alias("shared"),
        F.row_number().over(row.orderBy("rows", "gram")).alias("place"))
    # Alike rows share one of their n - ceil(t * n) + 1 rarest columns; a row's own columns come first.
    columns = columns.where(F.col("place") <= F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1)
    columns = columns.withColumn("rest", F.col("shared") - F.col("place") + 1).drop("place")
    central = F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("own"), "row", "n", "shared"))
    pivots = columns.groupBy("gram").agg(central.alias("p"), F.count("*").alias("rows"))
    pivots = pivots.where("rows > 1").select("gram", F.col("p.row").alias("pivot"), F.col("p.n").alias("pivot_n"),
                                             F.col("p.shared").alias("pivot_shared"))
    columns = materialize(columns.join(pivots, "gram"), "columns")

    near = columns.where(F.col("row") != F.col("pivot")).where(
        _sizes_allow("", "pivot_", percent))
    near = materialize(_overlaps(near.select(F.col("row").alias("a"), F.col("pivot").alias("b")).distinct(),
                                 rows, percent), "overlaps")
    links = near.where("linked").select("a", "b")
    groups = connected_components(links)

    group = groups.select(F.col("node").alias("row"), "component")
    pivot_group = groups.select(F.col("node").alias("pivot"), F.col("component").alias("pivot_component"))
    placed = (columns.join(group, "row", "left").join(pivot_group, "pivot", "left")
              .join(near.select(F.col("a").alias("row"), F.col("b").alias("pivot"), "distance"), ["row", "pivot"], "left")
              .select("gram", "row", "n", "shared", "rest", F.coalesce("component", "row").alias("component"),
                      (F.coalesce("component", "row") == F.coalesce("pivot_component", "pivot")).alias("home"),
                      F.when(F.col("row") == F.col("pivot"), 0.0).otherwise(F.coalesce(
                          "distance", 1 - F.least("n", "pivot_n") / F.greatest("n", "pivot_n"))).alias("low"),
                      F.when(F.col("row") == F.col("pivot"), 0.0).otherwise(F.coalesce("distance", F.lit(1.0)))
                      .alias("high")))
    placed = materialize(placed, "placed")
    away = placed.where(~F.col("home")).groupBy("gram").agg(F.min("low").alias("nearest"))
    open_rows = placed.join(away, "gram").where(~F.col("home") | (F.col("high") + slack >= F.col("nearest")))
    x, y = open_rows.alias("x"), open_rows.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.row") < F.col("y.row"))
                  & (F.col("x.component") != F.col("y.component"))
                  & _sizes_allow("x.", "y.", percent, "rest")
                  & (F.col("x.low") - F.col("y.high") <= slack) & (F.col("y.low") - F.col("x.high") <= slack))
    rest = rest.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).distinct()
    return links.union(_overlaps(rest, rows, percent).where("linked").select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, set_copies.

    Words are runs of non-space characters with A-Z in lower case; a document's set holds its
    distinct runs of ``size`` words, or all its words as one run if it has fewer. Documents link
    when their sets' Jaccard similarity is at least ``percent`` / 100. ``component_id`` is the
    smallest id reachable over links, ``set_copies`` the number of documents with the same set.

    Texts that are null, empty or blank have no shingles and are alone. Rows without an id are
    left out, as no id could name them; repeated rows are repeated in the result. Other columns
    are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null")
    sizes = materialize(docs.mapInArrow(_sizes(size), "doc_id long, n long, d1 long, d2 long"), "set_sizes")
    sets = materialize(sizes.where("n > 0").groupBy("d1", "d2").agg(
        F.min("doc_id").alias("row"), F.max("n").alias("n"), F.count("*").alias("set_copies")), "sets")

    least = F.ceil(F.col("n") * percent / 100)
    needed = F.ceil(least / SLACK)
    tested = F.col("n") - least + F.ceil(F.col("n") / SLACK)
    postings = docs.select("text").mapInArrow(_first_columns(size, percent), "gram long, d1 long")
    some = sets.join(_alone(postings), "d1", "left").where(tested - F.coalesce("alone", F.lit(0)) >= needed)
    texts = docs.join(some.select(F.col("row").alias("doc_id")), "doc_id", "left_semi")
    rows = materialize(texts.mapInArrow(_full_sets(size), "row long, d1 long, grams array<long>"), "rows")
    rows = rows.join(sets.select("row", "d1"), ["row", "d1"], "left_semi")

    alone = _alone(rows.select("d1", F.explode("grams").alias("gram")))
    n = F.size("grams")
    rows = materialize(rows.join(alone, "d1", "left").where(
        n - F.coalesce("alone", F.lit(0)) >= F.ceil(n * percent / 100)).select("row", "grams"), "rows")
    groups = connected_components(_links(rows, percent)).withColumnRenamed("node", "row")

    named = sets.join(groups, "row", "left").select("d1", "d2", "set_copies",
                                                    F.coalesce("component", "row").alias("component_id"))
    found = sizes.where("n > 0").join(named, ["d1", "d2"]).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", "set_copies")
    return found.union(sizes.where("n = 0").select("doc_id", "n", "doc_id", F.lit(1).cast("long")))
