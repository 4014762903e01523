import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import catalogue as C
from marquee.plans.common import usable_ratings
from marquee.sources.published import read_latest
from tests.oracle import assert_same

JOBS = [(C.merge_duplicate_movies, C.MERGE_DUPLICATE_MOVIES_SQL), (C.ratings_with_history, C.RATINGS_WITH_HISTORY_SQL),
        (C.recommend_silent_viewers, C.RECOMMEND_SILENT_VIEWERS_SQL)]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, sf_small, where, job, sql):
    d = os.path.join(os.path.dirname(sf_small), where)
    assert_same(job(spark, d), sql, d)


def test_merged_ratings_keep_every_line(spark, sf_mid, tmp_out):
    found = C.merge_duplicate_movies(spark, sf_mid, tmp_out)
    keep = {r.movie_id: r.keep_id for r in found.collect()}
    assert keep and set(keep.values()) <= set(keep)
    moved = {r.seq: r for r in read_latest(spark, f"{tmp_out}/ratings").collect()}
    lines = usable_ratings(spark, sf_mid).collect()
    assert len(moved) == len(lines)
    for r in lines:
        assert tuple(moved[r.seq]) == (r.user_id, keep.get(r.movie_id, r.movie_id), r.rating, r.epoch_s, r.seq)


def test_flat_table_and_search_documents_read_quoted_text(spark, tmp_out):
    # Made-up export files with quotes, separators, a line break, leading zeros and missing fields.
    def write(name, text):
        path = os.path.join(tmp_out, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        return path
    flags = "|".join(["0", "1"] + ["0"] * 16 + ["1"])
    wide = f'7|"A ""B"" | C\nD"|01-Jan-1995|||{flags}\n8| Ω |no date|||' + "|".join(["0"] * 19) + "\n"
    flat = C.flatten_text_export(
        spark, write("r.tsv", "1\t7\t4.5\t99\n1\t7\t4.5\t99\n2\t8\t3.0\t\n3\t9\t1.0\t5\n"), write("u.txt", "1|30|M|writer|01234\n2||||\n"),
        write("i.txt", wide), write("g.txt", "unknown|0\nAction|1\nWestern|18\n\n")).collect()
    rows = {r.user_id: tuple(r)[1:] for r in flat}
    assert len(flat) == 4
    assert rows[1][:8] == (7, 4.5, 99, 30, "M", "writer", "01234", 'A "B" | C\nD') and str(rows[1][8]) == "1995-01-01"
    assert rows[1][9] == ["Action", "Western"]
    assert rows[2] == (8, 3.0, None, None, None, None, None, " Ω ", None, [])
    assert rows[3] == (9, 1.0, 5, None, None, None, None, None, None, None)
    docs = C.movie_search_documents(
        spark, write("m.csv", 'movieId,title,genres\n7,"Harbor, The ""1""",Action|War\n8,,(no genres listed)\n'),
        write("l.csv", "movieId,imdbId,tmdbId\n7,0012,\n"), write("t.csv", 'userId,movieId,tag,timestamp\n1,7," Slow,  RAIN ",1\n2,7,slow,2\n2,7, ,3\n'))
    assert {r.movie_id: tuple(r)[1:] for r in docs.collect()} == {
        7: ('Harbor, The "1"', ["Action", "War"], "0012", None, ["slow", "slow, rain"]), 8: (None, [], None, None, [])}


def test_released_files_agree_and_hide_user_ids(spark, sf_mid, tmp_out):
    got = C.publish_dataset_release(spark, sf_mid, tmp_out).collect()
    ids = {r.user_id: r.public_id for r in got}
    assert sorted(ids.values()) == list(range(1, len(ids) + 1))
    assert [ids[u] for u in sorted(ids)] != sorted(ids.values()) and len(got) == len({(r.user_id, r.movie_id) for r in got})
    files = {n: spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{tmp_out}/{n}") for n in (
        "ratings", "tags", "movies", "links")}
    assert files["ratings"].columns == ["userId", "movieId", "rating", "timestamp"]
    lines = [(int(r.userId), int(r.movieId), float(r.rating), int(r.timestamp)) for r in files["ratings"].collect()]
    assert sorted(lines) == sorted((r.public_id, r.movie_id, r.rating, r.epoch_s) for r in got)
    named = {int(r.movieId) for n in ("ratings", "tags") for r in files[n].select("movieId").collect()}
    assert {int(r.movieId) for r in files["movies"].collect()} == named
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{sf_mid}/movies.parquet").collect()}
    assert all((r.title or "") == titles[int(r.movieId)] for r in files["movies"].collect())
    tags = spark.read.parquet(f"{sf_mid}/tags.parquet").where(F.col("user_id").isin(list(ids)) & F.col("movie_id").isin(list(titles)))
    assert files["tags"].count() == tags.count() and {int(r.userId) for r in files["tags"].collect()} <= set(ids.values())
