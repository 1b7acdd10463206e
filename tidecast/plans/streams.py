"""Streaming jobs: clean bars, event dates, features and the forecast log kept current.

Each job reads a feed with ``readStream`` and a declared schema, runs
``foreachBatch`` with ``trigger(availableNow=True)`` (process what is there,
then stop), and keeps its progress in a checkpoint folder, so a restart
resumes after the last finished micro-batch.  A micro-batch writes a folder of its
own, which a replay after a failure overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast import schemas
from tidecast.config import DEFAULT_GENERATED_AT
from tidecast.operators import features as feat
from tidecast.operators import forecast_log as fl
from tidecast.operators import ingest, models, scoring
from tidecast.operators.joins import join_small
from tidecast.plans import features as fjobs
from tidecast.schemas import FORECAST_LOG
from tidecast.sources import snapshots, tables
from tidecast.streaming import tables as batches

EVENT_DATES = schemas._fields(("symbol", schemas.StringType()),
                              ("event_date", schemas.DateType()))


def _stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a table folder, or over a single-file table by its name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    p, fs = snapshots._fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        parent = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", parent[1]).parquet(parent[0])
    return reader.parquet(path)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_bars(spark: SparkSession, bars_path: str, symbols: DataFrame | None = None) -> DataFrame:
    """The clean bars so far, of all symbols or of those in ``symbols``: the newest delivery wins, ties merge by maximum."""
    rows = batches.read_batches(spark, bars_path, schemas.CLEAN_BARS).drop(batches.BATCH)
    if symbols is not None:
        rows = join_small(rows, symbols.select("symbol").distinct(), "symbol", "left_semi")
    return ingest.clean_bars(rows)


def stream_bars(spark: SparkSession, feed_path: str, bars_path: str, checkpoint: str,
                max_files: int | None = None, on_batch=None) -> None:
    """Keep the clean bars under ``bars_path`` current from the bar feed at ``feed_path``.

    ``on_batch(bars_path, bars, batch_id)`` runs after each batch's bars are stored.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bars = ingest.clean_bars(batch).persist()
        try:
            batches.write_batch(bars, bars_path, batch_id)
            if on_batch is not None:
                on_batch(bars_path, bars, batch_id)
        finally:
            bars.unpersist()

    _run(_stream(spark, feed_path, schemas.BAR_FEED, max_files), handle, checkpoint)


def read_event_dates(spark: SparkSession, events_path: str, limit: int = 60) -> DataFrame:
    """The ``limit`` latest distinct event dates of each symbol so far."""
    return ingest.latest_dates(batches.read_batches(spark, events_path, EVENT_DATES).drop(batches.BATCH).distinct(), limit)


def stream_event_dates(spark: SparkSession, calendar_path: str, events_path: str,
                       checkpoint: str, limit: int = 60, max_files: int | None = None) -> None:
    """Keep the event dates under ``events_path`` current from the calendar.

    Only a batch's ``limit`` latest dates of a symbol can be among its latest of all.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(ingest.event_dates(batch, limit), events_path, batch_id)

    _run(_stream(spark, calendar_path, schemas.EARNINGS_CALENDAR, max_files), handle, checkpoint)


def _folders(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or snapshots.new_folder(spark, name)


def bar_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the bar feed into a clean bars table; returns the final table."""
    root = _folders(spark, "bar-stream", out_dir)
    stream_bars(spark, tables.table_path(data_dir, "bar_feed"), f"{root}/bars", f"{root}/checkpoint")
    return read_bars(spark, f"{root}/bars")


def earnings_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the earnings calendar into the event-date table; returns the final table."""
    root = _folders(spark, "event-stream", out_dir)
    stream_event_dates(spark, tables.table_path(data_dir, "earnings_calendar"), f"{root}/events", f"{root}/checkpoint")
    return read_event_dates(spark, f"{root}/events")


def touched_features(spark: SparkSession, data_dir: str, bars_path: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The features of the symbols in a batch, from their whole history.  The first batch is all there is of it.

    Only symbols with new or revised bars can change; their rows are rebuilt whole,
    because forward filling and targets reach back and forward without a fixed bound.
    """
    _, ctx, events = fjobs.inputs(spark, data_dir)
    return feat.feature_matrix(read_bars(spark, bars_path, batch) if batch_id else batch, ctx, events)


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    """The current feature table: each symbol's rows of the last batch that touched it."""
    return batches.newest_of_few(batches.read_batches(spark, features_path, schemas.FEATURE_MATRIX), "symbol")


def stream_features(spark: SparkSession, data_dir: str, feed_path: str, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the bars and features under ``root`` current from the feed; returns the feature table."""
    def after(bars_path: str, batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(touched_features(spark, data_dir, bars_path, batch, batch_id), f"{root}/features", batch_id)

    stream_bars(spark, feed_path, f"{root}/bars", f"{root}/checkpoint", max_files, after)
    return read_features(spark, f"{root}/features")


def feature_refresh_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the feature table current as bars stream in; returns the final feature table."""
    return stream_features(spark, data_dir, tables.table_path(data_dir, "bar_feed"),
                           _folders(spark, "feature-stream", out_dir))


def stream_forecasts(spark: SparkSession, data_dir: str, feed_path: str, root: str, max_files: int | None = None,
                     generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Forecast the tickers that each batch of bars touches with their saved models; returns the merged log.

    A batch writes its own records alone.  Of several for one ticker and day the
    last batch's counts, and replaces the old log's.
    """
    def after(bars_path: str, batch: DataFrame, batch_id: int) -> None:
        latest = feat.latest_rows(touched_features(spark, data_dir, bars_path, batch, batch_id))
        forecasts = scoring.forecast(latest, models.load(tables.model_store(spark, data_dir)))
        batches.write_batch(fl.log_records(forecasts, generated_at), f"{root}/records", batch_id)

    stream_bars(spark, feed_path, f"{root}/bars", f"{root}/checkpoint", max_files, after)
    records = batches.newest(batches.read_batches(spark, f"{root}/records", FORECAST_LOG), *fl.LOG_KEY)
    return fl.upsert(tables.forecast_log(spark, data_dir), records)


def incremental_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Streaming daily run: re-forecast touched tickers per batch and merge into the log."""
    return stream_forecasts(spark, data_dir, tables.table_path(data_dir, "bar_feed"),
                            _folders(spark, "forecast-stream", out_dir), generated_at=generated_at)
