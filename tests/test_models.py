"""Model-store jobs and saved-model scoring against SQL statements."""

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from tidecast.plans import models as jobs

CASES = [
    (jobs.model_load, jobs.MODEL_LOAD_SQL),
    (jobs.model_inventory, jobs.MODEL_INVENTORY_SQL),
    (jobs.model_store_compact, jobs.MODEL_STORE_COMPACT_SQL),
    (jobs.model_split_counts, jobs.MODEL_SPLIT_COUNTS_SQL),
    (jobs.zero_tree_models, jobs.ZERO_TREE_MODELS_SQL),
    (jobs.retrain_policy, jobs.RETRAIN_POLICY_SQL),
    (jobs.model_lookahead_check, jobs.MODEL_LOOKAHEAD_CHECK_SQL),
    (jobs.score_saved_models, jobs.SCORE_SAVED_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_history_scores_match_sql(spark, sf_small):
    assert_same(jobs.saved_model_history_scores(spark, sf_small), duck(sf_small),
                jobs.SAVED_MODEL_HISTORY_SCORES_SQL)
