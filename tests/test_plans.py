"""Physical-plan checks: pushdown, pruning and no row-at-a-time Python in the hot path."""

from marquee.plans import ordering, statistics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    p = _plan(statistics.item_rating_stats(spark, sf_small))
    assert "PushedFilters: [IsNotNull(rating)" in p
    assert "ReadSchema: struct<movie_id:bigint,rating:double,seq:bigint>" in p


def test_no_python_udf_in_statistics(spark, sf_small):
    for job in (statistics.top_rated_movies, statistics.genre_rating_stats, ordering.kfold_split,
                statistics.user_genre_profile):
        p = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_position_window_is_partitioned(spark, sf_small):
    text = _formatted(ordering.global_position(spark, sf_small))
    blocks = text.split("\n\n")
    single = [b for b in blocks if "Arguments: SinglePartition" in b]
    # The only single-partition exchange carries the per-bucket counts, never rows.
    assert single and all("_bucket_rows" in b and "seq" not in b.split("Input")[1].split("\n")[0] for b in single)
    assert any("hashpartitioning(_range_bucket" in b for b in blocks)
