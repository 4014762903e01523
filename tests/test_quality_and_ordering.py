import os

import pytest

from marquee.plans import ordering as O
from marquee.plans import quality as Q
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (Q.rating_value_profile, Q.RATING_VALUE_PROFILE_SQL),
    (Q.orphan_ratings, Q.ORPHAN_RATINGS_SQL),
    (Q.rating_duplicates_report, Q.RATING_DUPLICATES_REPORT_SQL),
    (Q.newcomer_ratings_check, Q.NEWCOMER_RATINGS_CHECK_SQL),
    (Q.late_ratings_report, Q.LATE_RATINGS_REPORT_SQL),
    (O.global_position, O.GLOBAL_POSITION_SQL),
    (O.user_rating_ordinal, O.USER_RATING_ORDINAL_SQL),
    (O.encode_ids, O.ENCODE_IDS_SQL),
    (O.kfold_split, O.KFOLD_SPLIT_SQL),
    (O.fold_train_set, O.FOLD_TRAIN_SET_SQL),
    (O.user_holdout, O.USER_HOLDOUT_SQL),
    (O.user_holdout_capped, O.USER_HOLDOUT_CAPPED_SQL),
    (O.random_split, O.RANDOM_SPLIT_SQL),
    (O.holdout_mean_baseline, O.HOLDOUT_MEAN_BASELINE_SQL),
    (O.cross_validate_mean_baseline, O.CROSS_VALIDATE_MEAN_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), sql, odd)
