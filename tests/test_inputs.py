"""Cleaning jobs against SQL statements of the same results."""

import pytest
from tidecast.operators.ingest import clean_bars
from tidecast.sources import tables


def test_bars_are_cleaned_with_one_shuffle(spark, odd_dir):
    bars = clean_bars(tables.bar_feed(spark, odd_dir))
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
