import os

from marquee.__main__ import main


def test_runs_a_job_into_a_new_folder(spark, sf_small, tmp_out):
    out = os.path.join(tmp_out, "top")
    assert main(["top_rated_movies", sf_small, out]) == 0
    assert spark.read.parquet(out).count() > 0
