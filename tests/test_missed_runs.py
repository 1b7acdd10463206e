"""Filling days without a run, and continuing logs kept as text files."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tidecast.operators import features as feat
from tidecast.operators import forecast_log as fl
from tidecast.plans import features as fjobs
from tidecast.plans import log as ljobs
from tidecast.schemas import CLEAN_BARS
from tidecast.sources import tables


def rows(df):
    return sorted_rows([tuple(r) for r in df.collect()], 12)


def test_backfill_is_complete_and_adds_nothing_twice(spark, odd_dir, scratch):
    filled = ljobs.missed_run_backfill(spark, odd_dir, log_root=f"{scratch}/log")
    again = ljobs.missed_run_backfill(spark, odd_dir, log_root=f"{scratch}/log")
    old = ljobs.forecast_log_compact(spark, odd_dir)
    assert filled.count() > old.count() and rows(again) == rows(filled)
    key = ["symbol", "as_of_close_date"]
    assert rows(filled.join(old.select(*key), key, "left_semi").select(*old.columns)) == rows(old)
    new = filled.join(old.select(*key), key, "left_anti").select(*old.columns)
    latest = ljobs.forecast_log_rows(spark, odd_dir)
    same = new.join(latest.select(*key), key, "left_semi").select(*old.columns)
    assert rows(same) == rows(latest.join(same.select(*key), key, "left_semi").select(*old.columns))


def test_features_of_a_day_use_no_later_bar(spark, odd_dir):
    """A series whose volume and first closes arrive late, seen from two of its days."""
    bars, context, events = fjobs.inputs(spark, odd_dir)
    days = spark.sql("select explode(sequence(date'2021-03-01', date'2021-04-30')) date").where("weekday(date) < 5")
    n = F.dayofyear("date")
    own = days.select(*[{
        "symbol": F.lit("LATER"), "date": F.col("date"), "volume": F.when(F.col("date") >= "2021-04-12", n * 10),
        "close": F.when(F.col("date") >= "2021-03-04", 100.0 + n % 7), "fetched_at": F.lit(None),
    }.get(f.name, 100.0 + n % 5).cast(f.dataType).alias(f.name) for f in CLEAN_BARS.fields])
    seen = feat.as_of_each_day(feat.feature_matrix(own, context, events), own, context)
    columns = [c for c in seen.columns if c not in ("t1", "t5")]
    for day, after in (("2021-04-09", "2021-04-10"), ("2021-04-20", "2021-04-21"), ("2021-03-02", "2021-03-03")):
        cut = feat.feature_matrix(own, context, events, end=after).where(F.col("date") == day)
        assert rows(seen.where(F.col("date") == day).select(*columns)) == rows(cut.select(*columns))


def test_text_log_times_and_faults(spark, scratch):
    header = [fl.dotted_name(c) for c in tables.schemas.LOG_COLUMNS if c != "symbol"]
    values = {"date_generated": "2025-11-07 18:05:00", "as_of_close_date": "2025-11-06", "last_close": "445.9100036621094"}
    os.makedirs(f"{scratch}/logs/ABCDE")
    with open(f"{scratch}/logs/ABCDE/forecast_log.csv", "w") as f:
        f.write(",".join(header) + "\n" + ",".join(values.get(c, "") for c in header) + "\n")
    row = fl.read_text_logs(spark, f"{scratch}/logs").first()
    assert (row.symbol, str(row.date_generated), row.last_close, row.pred_ret_t1) == (
        "ABCDE", "2025-11-07 18:05:00", 445.9100036621094, None)
    with open(f"{scratch}/logs/ABCDE/other.csv", "w") as f:
        f.write("something,else\n1,2\n")
    with pytest.raises(Exception, match="(?i)header|malformed"):
        fl.read_text_logs(spark, f"{scratch}/logs").collect()
