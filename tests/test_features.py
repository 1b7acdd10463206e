"""Feature jobs against SQL statements of the same results."""

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from tidecast.plans import features as jobs

CASES = [
    (jobs.base_frame, jobs.BASE_FRAME_SQL),
    (jobs.log_returns, jobs.LOG_RETURNS_SQL),
    (jobs.lagged_returns, jobs.LAGGED_RETURNS_SQL),
    (jobs.rolling_mean_returns, jobs.ROLLING_MEAN_RETURNS_SQL),
    (jobs.rolling_volatility, jobs.ROLLING_VOLATILITY_SQL),
    (jobs.volume_ratio, jobs.VOLUME_RATIO_SQL),
    (jobs.moving_average_ratio, jobs.MOVING_AVERAGE_RATIO_SQL),
    (jobs.daily_range, jobs.DAILY_RANGE_SQL),
    (jobs.market_context_features, jobs.MARKET_CONTEXT_FEATURES_SQL),
    (jobs.volatility_index_features, jobs.VOLATILITY_INDEX_FEATURES_SQL),
    (jobs.calendar_features, jobs.CALENDAR_FEATURES_SQL),
    (jobs.earnings_proximity_flag, jobs.EARNINGS_PROXIMITY_FLAG_SQL),
    (jobs.forward_return_targets, jobs.FORWARD_RETURN_TARGETS_SQL),
    (jobs.feature_matrix, jobs.FEATURE_MATRIX_SQL),
    (jobs.training_rows, jobs.TRAINING_ROWS_SQL),
    (jobs.training_window, jobs.TRAINING_WINDOW_SQL),
    (jobs.latest_feature_row, jobs.LATEST_FEATURE_ROW_SQL),
    (jobs.walk_forward_folds, jobs.WALK_FORWARD_FOLDS_SQL),
    (jobs.cv_baseline_predictions, jobs.CV_BASELINE_PREDICTIONS_SQL),
    (jobs.cv_baseline_metrics, jobs.CV_BASELINE_METRICS_SQL),
    (jobs.business_day_targets, jobs.BUSINESS_DAY_TARGETS_SQL),
    (jobs.input_checks, jobs.INPUT_CHECKS_SQL),
    (jobs.feature_null_profile, jobs.FEATURE_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
