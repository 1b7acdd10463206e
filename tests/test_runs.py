"""Daily runs: saved-model records, policies, idempotent merges and snapshots."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tidecast.operators import forecast_log as fl
from tidecast.plans import log as ljobs
from tidecast.sources import snapshots


def rows(df):
    return sorted_rows([tuple(r) for r in df.collect()], 9)


def test_upsert_replaces_whole_record(spark, odd_dir):
    log = ljobs.forecast_log_compact(spark, odd_dir)
    one = log.limit(1).withColumn("last_close", F.lit(1.0))
    merged = fl.upsert(log, one)
    assert merged.count() == log.count()
    key = one.select("symbol", "as_of_close_date").first()
    hit = merged.where((F.col("symbol") == key[0]) & (F.col("as_of_close_date") == key[1]))
    assert hit.first().last_close == 1.0
    assert rows(fl.upsert(merged, one)) == rows(merged)


def test_export_has_one_header_line(spark, odd_dir, scratch):
    import glob
    fl.write_csv(ljobs.forecast_log_compact(spark, odd_dir).repartition(3), f"{scratch}/csv")
    lines = [line for f in sorted(glob.glob(f"{scratch}/csv/*.csv")) for line in open(f)]
    assert lines[0].startswith("symbol,date_generated,") and sum("date_generated" in line for line in lines) == 1
    assert rows(fl.read_csv(spark, f"{scratch}/csv")) == rows(ljobs.forecast_log_compact(spark, odd_dir))
