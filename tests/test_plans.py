"""Physical-plan checks and invariants of the feature jobs."""

from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tidecast.operators import features as feat
from tidecast.plans import features as fjobs
from tidecast.plans import log, models


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_no_nested_loops(spark, odd_dir):
    text = plan_text(fjobs.features_of(spark, odd_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "SinglePartition" not in text


def test_scan_prunes_columns(spark, odd_dir):
    text = plan_text(fjobs.daily_range(spark, odd_dir))
    scans = [line for line in text.split("\n") if "bar_feed.parquet" in line]
    assert scans and all("open:" not in line and "volume:" not in line for line in scans)


def test_scoring_reads_the_bars_once(spark, odd_dir):
    text = plan_text(models.score_saved_models(spark, odd_dir))
    assert len([line for line in text.split("\n") if "FileScan" in line and "bar_feed" in line]) == 1


def test_feature_drift_makes_no_row_for_each_value(spark, odd_dir):
    assert "explode(array(" not in plan_text(models.feature_drift(spark, odd_dir))


def test_symbols_do_not_affect_each_other(spark, odd_dir):
    bars, ctx, events = fjobs.inputs(spark, odd_dir)
    some = [r.symbol for r in bars.select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    whole = feat.feature_matrix(bars, ctx, events).where(F.col("symbol").isin(some))
    alone = feat.feature_matrix(bars.where(F.col("symbol").isin(some)), ctx, events)
    assert sorted_rows([tuple(r) for r in whole.collect()], 12) == \
        sorted_rows([tuple(r) for r in alone.collect()], 12)


def test_later_bars_do_not_change_earlier_features(spark, odd_dir):
    bars, ctx, events = fjobs.inputs(spark, odd_dir)
    cut = "2024-01-01"
    early = feat.feature_matrix(bars, ctx, events, end=cut).drop("t1", "t5")
    full = (feat.feature_matrix(bars, ctx, events).drop("t1", "t5")
            .where(F.col("date") < F.lit(cut).cast("date")))
    # rows whose filled values could come from a later bar (leading gaps) are excluded
    base = feat.base_frame(bars, ctx, end=cut)
    clean = base.groupBy("symbol").agg(F.min("date").alias("first"))
    early = early.join(clean, "symbol").where(F.col("date") > F.date_add("first", 30)).drop("first")
    full = full.join(clean, "symbol").where(F.col("date") > F.date_add("first", 30)).drop("first")
    assert sorted_rows([tuple(r) for r in early.collect()], 12) == \
        sorted_rows([tuple(r) for r in full.collect()], 12)
