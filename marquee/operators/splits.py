"""Train/test splits that follow export order, and a seeded random split.

All splits are pure functions of the rows: they give the same result under any
partitioning, and none of them gathers the table on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import seeded_unit
from marquee.operators.ordering import ordinal


def kfold_split(ratings: DataFrame, k: int = 5, order_col: str = "seq") -> DataFrame:
    """Contiguous, disjoint folds by position: ``fold = floor((pos - 1) * k / n) + 1``.

    Neither shuffled nor stratified; fold sizes differ by at most one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    p = ordinal(ratings, order_col, out_col="_pos", total_col="_n")
    fold = (F.floor((F.col("_pos") - 1) * F.lit(k) / F.col("_n")) + 1).cast("int")
    return p.withColumn("fold", fold).drop("_pos", "_n")


def fold_train_set(folded: DataFrame, i: int) -> DataFrame:
    """Training rows of fold ``i``: everything outside it (a filter, so no shuffle)."""
    return folded.where(F.col("fold") != F.lit(i))


def with_user_ordinal(ratings: DataFrame, user_col: str = "user_id", order_col: str = "seq",
                      out_col: str = "ordinal") -> DataFrame:
    """Number each user's rows 1, 2, ... in export order (not rating time)."""
    return ordinal(ratings, order_col, keys=[user_col], out_col=out_col)


def user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, user_col: str = "user_id",
                 order_col: str = "seq", keep_ordinal: bool = False) -> DataFrame:
    """Each user's rows number ``start`` to ``stop`` (inclusive, export order) are 'test', the rest 'train'."""
    o = with_user_ordinal(ratings, user_col, order_col, "ordinal")
    split = F.when(F.col("ordinal").between(start, stop), F.lit("test")).otherwise(F.lit("train"))
    o = o.withColumn("split", split)
    return o if keep_ordinal else o.drop("ordinal")


def user_holdout_capped(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int | None = 100000,
                        user_col: str = "user_id", order_col: str = "seq",
                        test_label: str = "test", train_label: str = "train") -> DataFrame:
    """As ``user_holdout``, but only the first ``max_test`` eligible rows in export order are test.

    A cap that is missing, zero or negative means no cap. The eligible rows are numbered with the
    distributed ``ordinal``, and only the ``order_col`` of the last test row, which must be unique, is
    looked up.
    """
    o = with_user_ordinal(ratings, user_col, order_col, "ordinal")
    eligible = F.col("ordinal").between(start, stop)
    if not max_test or max_test <= 0:
        return o.withColumn("split", F.when(eligible, F.lit(test_label)).otherwise(F.lit(train_label)))
    last = ordinal(o.where(eligible).select(order_col), order_col, out_col="_place") \
        .where(F.col("_place") == max_test).select(order_col).first()
    if last:
        eligible = eligible & (F.col(order_col) <= F.lit(last[0]))
    return o.withColumn("split", F.when(eligible, F.lit(test_label)).otherwise(F.lit(train_label)))


def random_split(ratings: DataFrame, weights=(7, 3), seed: int = 0,
                 labels=("train", "validation"), row_cols=("user_id", "movie_id", "seq")) -> DataFrame:
    """Split rows by normalised ``weights`` with a seeded hash of the row's identity.

    Unlike ``DataFrame.randomSplit`` the draw depends only on the seed and the row,
    so repeated runs and any partitioning put each row in the same part.
    """
    if len(weights) != len(labels):
        raise ValueError("one label per weight")
    w = [float(x) for x in weights]
    if any(x < 0 for x in w) or sum(w) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = sum(w)
    u = seeded_unit(F.lit(seed), *[F.col(c) for c in row_cols])
    expr = None
    acc = 0.0
    for label, x in zip(labels[:-1], w[:-1]):
        acc += x / total
        expr = (F.when(u < F.lit(acc), F.lit(label)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(label)))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return ratings.withColumn("split", expr)
