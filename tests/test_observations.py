import pytest

from icebed.plans import observations as obs
from tests.oracle import assert_matches

EXACT = [
    ("keep_finite_rows", obs.keep_finite_rows, obs.KEEP_FINITE_ROWS_SQL, ["row_id"]),
    ("drop_missing_any", obs.drop_missing_any, obs.DROP_MISSING_ANY_SQL, ["row_id"]),
    ("drop_missing_in_features", obs.drop_missing_in_features, obs.DROP_MISSING_IN_FEATURES_SQL, ["row_id"]),
    ("velocity_magnitude", obs.velocity_magnitude, obs.VELOCITY_MAGNITUDE_SQL, ["row_id"]),
    ("velocity_squared", obs.velocity_squared, obs.VELOCITY_SQUARED_SQL, ["row_id"]),
    ("missing_value_profile", obs.missing_value_profile, obs.MISSING_VALUE_PROFILE_SQL, ["feature"]),
    ("cleaning_rule_counts", obs.cleaning_rule_counts, obs.CLEANING_RULE_COUNTS_SQL, ["rule"]),
    ("preview_rows", obs.preview_rows, obs.PREVIEW_ROWS_SQL, ["row_id"]),
    ("head_fraction", obs.head_fraction, obs.HEAD_FRACTION_SQL, ["row_id"]),
    ("sample_fraction", obs.sample_fraction, obs.SAMPLE_FRACTION_SQL, ["row_id"]),
    ("shuffle_subsample", obs.shuffle_subsample, obs.SHUFFLE_SUBSAMPLE_SQL, ["row_id"]),
    ("split_exact", obs.split_exact, obs.SPLIT_EXACT_SQL, ["row_id"]),
    ("split_random", obs.split_random, obs.SPLIT_RANDOM_SQL, ["row_id"]),
    ("fit_population_scaler", obs.fit_population_scaler, obs.FIT_POPULATION_SCALER_SQL, ["feature"]),
    ("fit_sample_scaler", obs.fit_sample_scaler, obs.FIT_SAMPLE_SCALER_SQL, ["feature"]),
    ("apply_scaler", obs.apply_scaler, obs.APPLY_SCALER_SQL, ["row_id"]),
    ("scale_train_test", obs.scale_train_test, obs.SCALE_TRAIN_TEST_SQL, ["row_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("which", ["odd", "sf_small"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), sql, folder, key=key, rel=1e-7, abs_tol=1e-9)


def test_sample_n_rows_needs_enough_rows(spark, sf_small):
    with pytest.raises(ValueError, match="larger than the table"):
        obs.sample_n_rows(spark, sf_small)


def test_sample_n_rows_matches_sql(spark, sf_mid):
    assert_matches(obs.sample_n_rows(spark, sf_mid), obs.SAMPLE_N_ROWS_SQL, sf_mid, key=["row_id"])
