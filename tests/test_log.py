"""Forecast-log jobs and cross-input reports against SQL statements."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import duck
from tidecast.operators.forecast_log import write_text_logs
from tidecast.plans import log as jobs
from tidecast.sources import tables

CASES = [
    (jobs.forecast_log_compact, jobs.FORECAST_LOG_COMPACT_SQL),
    (jobs.forecast_log_rows, jobs.FORECAST_LOG_ROWS_SQL),
    (jobs.forecast_log_upsert, jobs.FORECAST_LOG_UPSERT_SQL),
    (jobs.forecast_log_export, jobs.FORECAST_LOG_EXPORT_SQL),
    (jobs.forecast_log_audit, jobs.FORECAST_LOG_AUDIT_SQL),
    (jobs.actuals_backfill, jobs.ACTUALS_BACKFILL_SQL),
    (jobs.forecast_accuracy, jobs.FORECAST_ACCURACY_SQL),
    (jobs.current_forecasts, jobs.CURRENT_FORECASTS_SQL),
    (jobs.revised_input_forecasts, jobs.REVISED_INPUT_FORECASTS_SQL),
    (jobs.earnings_reaction, jobs.EARNINGS_REACTION_SQL),
    (jobs.forecast_dashboard, jobs.FORECAST_DASHBOARD_SQL),
    (jobs.symbol_status, jobs.SYMBOL_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_text_logs_are_written_by_several_tasks(spark, odd_dir, tmp_path):
    log = tables.forecast_log(spark, odd_dir).limit(1)
    tickers = spark.range(40).select(F.concat(F.lit("T"), F.col("id")).alias("symbol"))
    write_text_logs(log.drop("symbol").crossJoin(tickers), str(tmp_path / "logs"))
    assert len({p.name[:10] for p in (tmp_path / "logs").glob("*/part-*")}) > 1
