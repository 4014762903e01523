"""Export-order positions, splits and the mean baselines that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import evaluation as E
from marquee.operators import ordering as O
from marquee.operators import splits as X
from marquee.plans.common import RATING_LINES_SQL, VALID_RATINGS_SQL, load, rating_lines, usable_ratings


def global_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rating lines 1 to n in export order, without gathering them on one task."""
    return O.ordinal(rating_lines(spark, data_dir).select("seq"), "seq", out_col="pos")


GLOBAL_POSITION_SQL = f"""
WITH l AS ({RATING_LINES_SQL}) SELECT seq, row_number() OVER (ORDER BY seq) AS pos FROM l
"""


def user_rating_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's rating lines from 1 in export order."""
    return X.with_user_ordinal(rating_lines(spark, data_dir).select("seq", "user_id")) \
        .select("seq", "user_id", "ordinal")


USER_RATING_ORDINAL_SQL = f"""
WITH l AS ({RATING_LINES_SQL})
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS ordinal FROM l
"""


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based indexes for user and movie ids, in ascending id order."""
    return O.encode_ids(load(spark, data_dir, "ratings").select("user_id", "movie_id"))


ENCODE_IDS_SQL = """
WITH ids AS (SELECT DISTINCT 'user' AS kind, user_id AS id FROM ratings
             UNION SELECT DISTINCT 'movie' AS kind, movie_id AS id FROM ratings)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx FROM ids
"""


def kfold_split(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Assign rating lines to k contiguous folds by export position."""
    return X.kfold_split(usable_ratings(spark, data_dir), k).select("seq", "user_id", "movie_id", "rating", "fold")


# Five contiguous folds of the valid lines by seq.
KFOLD_SPLIT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS n FROM v)
SELECT seq, user_id, movie_id, rating, CAST(floor((pos - 1) * 5 / n) + 1 AS INTEGER) AS fold FROM p
"""


def fold_train_set(spark: SparkSession, data_dir: str, i: int = 1, k: int = 5) -> DataFrame:
    """The training set of fold i: every valid line outside that fold."""
    folded = X.kfold_split(usable_ratings(spark, data_dir), k)
    return X.fold_train_set(folded, i).select("seq", "user_id", "movie_id", "rating", "epoch_s")


FOLD_TRAIN_SET_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS n FROM v)
SELECT seq, user_id, movie_id, rating, epoch_s FROM p WHERE floor((pos - 1) * 5 / n) + 1 <> 1
"""


def user_holdout(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Each user's valid lines number start to stop are test; the rest train."""
    return X.user_holdout(usable_ratings(spark, data_dir), start, stop) \
        .select("seq", "user_id", "movie_id", "rating", "split")


USER_HOLDOUT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS ordinal FROM v)
SELECT seq, user_id, movie_id, rating, CASE WHEN ordinal BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM o
"""


def user_holdout_capped(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                        max_test: int | None = 100000) -> DataFrame:
    """Per-user ordinal range as test, up to a global cap in export order; invalid ratings kept."""
    return X.user_holdout_capped(rating_lines(spark, data_dir), start, stop, max_test) \
        .select("seq", "user_id", "movie_id", "ordinal", "split")


USER_HOLDOUT_CAPPED_SQL = f"""
WITH l AS ({RATING_LINES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS ordinal FROM l),
e AS (SELECT seq, row_number() OVER (ORDER BY seq) AS epos FROM o WHERE ordinal BETWEEN 1 AND 10)
SELECT o.seq, user_id, movie_id, ordinal,
       CASE WHEN e.epos IS NOT NULL AND e.epos <= 100000 THEN 'test' ELSE 'train' END AS split
FROM o LEFT JOIN e ON o.seq = e.seq
"""


def random_split(spark: SparkSession, data_dir: str, weights=(7, 3), seed: int = 0) -> DataFrame:
    """Seeded split into training and validation by weights 7 and 3, stable under repartitioning."""
    return X.random_split(usable_ratings(spark, data_dir), weights, seed) \
        .select("seq", "user_id", "movie_id", "rating", "split")


RANDOM_SPLIT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT seq, user_id, movie_id, rating,
       CASE WHEN CAST(concat('0x', substr(md5(concat_ws(':', 0, user_id, movie_id, seq)), 1, 8)) AS BIGINT)
                 / 4294967296 < 0.7 THEN 'train' ELSE 'validation' END AS split
FROM v
"""


def holdout_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on the per-user holdout of always answering the training mean."""
    return E.holdout_mean_baseline(X.user_holdout(usable_ratings(spark, data_dir), 1, 10))


HOLDOUT_MEAN_BASELINE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS ordinal FROM v),
m AS (SELECT avg(rating) AS mu FROM o WHERE ordinal > 10)
SELECT mu, count(*) AS n, sqrt(avg((rating - mu) * (rating - mu))) AS rmse FROM o, m WHERE ordinal <= 10
GROUP BY mu
"""


def cross_validate_mean_baseline(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold error of the predictor that always answers the training mean."""
    return E.cross_validate_mean_baseline(X.kfold_split(usable_ratings(spark, data_dir), k))


CROSS_VALIDATE_MEAN_BASELINE_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
p AS (SELECT *, CAST(floor((row_number() OVER (ORDER BY seq) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
      FROM v),
f AS (SELECT DISTINCT fold FROM p),
mu AS (SELECT f.fold, (SELECT avg(rating) FROM p WHERE p.fold <> f.fold) AS mu FROM f),
r AS (SELECT p.fold, count(*) AS n, sqrt(avg((rating - mu) * (rating - mu))) AS rmse
      FROM p JOIN mu ON p.fold = mu.fold GROUP BY p.fold)
SELECT fold, n, rmse FROM r
UNION ALL SELECT 0, CAST(sum(n) AS BIGINT), avg(rmse) FROM r
"""
