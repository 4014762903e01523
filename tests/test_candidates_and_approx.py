import os

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.plans import approximate as A
from marquee.plans import candidates as C
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_candidates_match_sql(spark, where):
    d = os.path.join(data_root(), where)
    assert_same(C.unrated_candidates(spark, d), C.UNRATED_CANDIDATES_SQL, d)
    assert_same(C.candidate_counts(spark, d), C.CANDIDATE_COUNTS_SQL, d)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, where):
    d = os.path.join(data_root(), where)
    got = A.approx_distinct_counts(spark, d).collect()[0]
    exact = duck("""SELECT count(DISTINCT user_id) u, count(DISTINCT movie_id) m,
                    count(DISTINCT (user_id, movie_id)) p, count(DISTINCT seq) s FROM ratings
                    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5""", d).iloc[0]
    assert abs(got["n_users"] - exact.u) <= 0.05 * exact.u
    assert abs(got["n_movies"] - exact.m) <= 0.05 * exact.m
    assert abs(got["n_pairs"] - exact.p) <= 0.05 * exact.p
    assert got["n_rows"] == exact.s


def test_approx_quantiles_rank_error(spark, sf_mid):
    got = {r["movie_id"]: r for r in A.approx_rating_quantiles(spark, sf_mid).collect()}
    con = duckdb.connect()
    vals = con.sql(f"""SELECT movie_id, list(rating ORDER BY rating) r FROM (SELECT DISTINCT * FROM
        read_parquet('{sf_mid}/ratings.parquet') WHERE rating IS NOT NULL AND NOT isnan(rating)
        AND rating BETWEEN 0.5 AND 5) GROUP BY movie_id HAVING count(*) >= 25""").fetchall()
    assert len(vals) == len(got)
    for movie, rs in vals:
        g = got[movie]
        n = len(rs)
        assert g["n_ratings"] == n
        assert g["q25"] <= g["q50"] <= g["q75"]
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            ranks = [i + 1 for i, x in enumerate(rs) if x == g[q]]
            assert ranks, (movie, q)
            assert min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, where):
    d = os.path.join(data_root(), where)
    got = {r["movie_id"]: r["est_count"] for r in A.approx_top_movies(spark, d).collect()}
    exact = duck("SELECT movie_id, count(*) c FROM (SELECT DISTINCT * FROM ratings) GROUP BY movie_id", d)
    total = int(exact.c.sum())
    counts = dict(zip(exact.movie_id, exact.c))
    for m, c in counts.items():
        if c > 0.01 * total:
            assert m in got
    for m, est in got.items():
        assert counts[m] > 0.005 * total
        assert est <= counts[m]
        assert counts[m] - est <= 0.005 * total


def test_heavy_hitters_many_partitions(spark):
    # Made-up keys: key 1 takes a third of the rows, the rest are spread thin.
    df = spark.range(0, 30000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("k"))
    from marquee.operators.approx import heavy_hitters
    got = {r["k"]: r["est_count"] for r in heavy_hitters(df, "k").collect()}
    assert set(got) == {1}
    assert 10000 - 0.005 * 30000 <= got[1] <= 10000
