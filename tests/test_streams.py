"""Streaming jobs: the final tables equal the batch jobs, whatever the batches and restarts."""

import os

import pytest

from tests.compare import sorted_rows
from tidecast.plans import features as fjobs
from tidecast.plans import log, streams
from tidecast.sources import tables
from tidecast.streaming import tables as batches


def rows(df):
    return sorted_rows([tuple(r) for r in df.collect()], 9)


def split_feed(spark, data_dir, name, out, parts):
    df = spark.read.parquet(tables.table_path(data_dir, name))
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        piece.write.parquet(os.path.join(out, f"part{i}"))
    return [os.path.join(out, f"part{i}") for i in range(parts)]


def arrive(piece, feed):
    """A file of a feed's next part arrives in its folder."""
    os.makedirs(feed, exist_ok=True)
    for f in os.listdir(piece):
        if f.endswith(".parquet"):
            os.link(os.path.join(piece, f), os.path.join(feed, f"{os.path.basename(piece)}-{f}"))


def crash_once(monkeypatch, at):
    """Make the ``at``-th write of a batch's results fail after it has left rows behind."""
    write, calls = batches.write_batch, []

    def failing(rows, path, batch_id):
        calls.append(path)
        write(rows, path, batch_id)
        if len(calls) == at:
            raise RuntimeError("made-up crash after a write")

    monkeypatch.setattr(batches, "write_batch", failing)


def test_feature_stream_resumes_after_a_crash(spark, odd_dir, scratch, monkeypatch):
    feed = os.path.join(scratch, "feed")
    for piece in split_feed(spark, odd_dir, "bar_feed", os.path.join(scratch, "pieces"), 3):
        arrive(piece, feed)
    crash_once(monkeypatch, 3)
    with pytest.raises(Exception, match="made-up crash"):
        streams.stream_features(spark, odd_dir, feed, f"{scratch}/out", max_files=1)
    got = streams.stream_features(spark, odd_dir, feed, f"{scratch}/out", max_files=1)
    assert rows(got) == rows(fjobs.feature_matrix(spark, odd_dir))


def test_forecast_stream_of_several_batches_equals_upsert(spark, odd_dir, scratch, monkeypatch):
    """Each batch holds all bars of some tickers, so every ticker is forecast once from all its bars."""
    table = spark.read.parquet(tables.table_path(odd_dir, "bar_feed"))
    for k in range(3):
        part = table.where(f"pmod(crc32(upper(trim(symbol))), 3) = {k}").coalesce(1)
        part.write.parquet(f"{scratch}/pieces/part{k}")
        arrive(f"{scratch}/pieces/part{k}", f"{scratch}/feed")
    crash_once(monkeypatch, 4)
    with pytest.raises(Exception, match="made-up crash"):
        streams.stream_forecasts(spark, odd_dir, f"{scratch}/feed", f"{scratch}/out", max_files=1)
    got = streams.stream_forecasts(spark, odd_dir, f"{scratch}/feed", f"{scratch}/out", max_files=1)
    assert rows(got) == rows(log.forecast_log_upsert(spark, odd_dir))


def test_incremental_forecast_equals_upsert(spark, sf_small, scratch):
    got = streams.incremental_forecast(spark, sf_small, os.path.join(scratch, "i"))
    assert rows(got) == rows(log.forecast_log_upsert(spark, sf_small))
