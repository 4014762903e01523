"""Splits and positions must not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import ordering as O
from marquee.operators import splits as X
from marquee.plans.common import rating_lines, usable_ratings


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_positions_and_splits_stable(spark, sf_small, parts):
    base = usable_ratings(spark, sf_small)
    shuffled = base.repartition(parts, "movie_id")
    for f in (lambda d: O.ordinal(d.select("seq"), "seq"),
              lambda d: X.kfold_split(d).select("seq", "fold"),
              lambda d: X.user_holdout(d).select("seq", "split"),
              lambda d: X.user_holdout_capped(d, 1, 10, 50).select("seq", "split"),
              lambda d: X.random_split(d).select("seq", "split")):
        assert _rows(f(base), "seq") == _rows(f(shuffled), "seq")


def test_worked_holdouts_and_folds(spark):
    # Ten made-up lines with seq 1 to 10 by users 1, 2, 1, 1, 3, 2, 2, 1, 3, 2.
    users = [1, 2, 1, 1, 3, 2, 2, 1, 3, 2]
    df = spark.createDataFrame([(u, i, 3.0, i) for i, u in enumerate(users, 1)],
                               "user_id long, movie_id long, rating double, seq long")

    def test_seqs(d):
        return sorted(r["seq"] for r in d.where(F.col("split") == "test").collect())
    assert test_seqs(X.user_holdout(df, 1, 2)) == [1, 2, 3, 5, 6, 9]
    assert test_seqs(X.user_holdout(df, 2, 3)) == [3, 4, 6, 7, 9]
    assert test_seqs(X.user_holdout_capped(df, 2, 3, 3)) == [3, 4, 6]
    assert test_seqs(X.user_holdout_capped(df, 2, 3, 0)) == [3, 4, 6, 7, 9]
    folds = {r["seq"]: r["fold"] for r in X.kfold_split(df, 5).collect()}
    assert sorted(s for s, f in folds.items() if f == 2) == [3, 4]


def test_ordinal_with_a_hot_key(spark):
    # One made-up key holds a third of all rows; the ordinal must still be exact.
    df = spark.range(0, 3000, numPartitions=5).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("k"))
    got = {r["seq"]: r["o"] for r in O.ordinal(df, "seq", keys=["k"], out_col="o", n_buckets=16).collect()}
    hot = sorted(s for s in range(3000) if s % 3 == 0)
    assert [got[s] for s in hot] == list(range(1, len(hot) + 1))


@pytest.mark.parametrize("most", [10_000, 100])
def test_ordinal_numbers_keys_of_all_sizes_and_moves_small_ones_once(spark, monkeypatch, capsys, most):
    # Made-up rows: key 1 has 1000 of them, more than a bucket should have in the second case; one has no key.
    monkeypatch.setattr(O, "ROWS_PER_BUCKET", most)
    df = spark.range(0, 3000, numPartitions=5).select(
        F.col("id").alias("seq"), F.when(F.col("id") == 7, None).when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50 + 2).alias("k"))
    out = O.ordinal(df, "seq", keys=["k"], out_col="o", total_col="n")
    want, seen = {}, {}
    for s in (s for s in range(3000) if s != 7):
        k = 1 if s % 3 == 0 else s % 50 + 2
        seen[k] = seen.get(k, 0) + 1
        want[s] = (k, seen[k])
    assert {r["seq"]: (r["k"], r["o"], r["n"]) for r in out.collect()} == {s: (k, o, seen[k]) for s, (k, o) in want.items()}
    if most > 3000:
        out.explain()
        assert "Join" not in capsys.readouterr().out


def test_running_max_matches_scan(spark, sf_small):
    lines = rating_lines(spark, sf_small).where(F.col("epoch_s").isNotNull()).select("seq", "epoch_s")
    got = {r["seq"]: r["hw"] for r in O.running_max_before(lines, "seq", "epoch_s", "hw").collect()}
    best, want = None, {}
    for r in sorted(lines.collect()):
        want[r["seq"]] = best
        best = r["epoch_s"] if best is None else max(best, r["epoch_s"])
    assert got == want


def test_sums_before_are_the_same_for_keys_cut_into_buckets(spark, monkeypatch):
    # Key 0 holds most rows; rows without a key belong to no group.
    rows = [(s, None if s % 50 == 7 else 0 if s % 3 else s % 7, float(s % 10)) for s in range(400)]
    df = spark.createDataFrame(rows, "seq long, k long, v double")
    want, seen = {}, {}
    for s, k, v in rows:
        if k is not None:
            want[s] = tuple(seen.get(k, (0, 0.0)))
            seen[k] = (want[s][0] + 1, want[s][1] + v)
    for most in (100, 10_000):
        monkeypatch.setattr(O, "ROWS_PER_BUCKET", most)
        out = O.sums_before(df, "seq", "v", {"k": ["k"]})
        assert {r.seq: (r.k_n, r.k_sum) for r in out.collect()} == want
    # Keys of ordinary size need one move of the rows and no table of totals.
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
