"""Table scans of the raw inputs.

Each reader takes the folder that holds the tables and reads one Parquet
table with its declared schema, so a drifting file never changes types
silently.  Filters and projections applied afterwards reach the scan
through Catalyst's pushdown and pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast import schemas
from tidecast.sources import snapshots


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_optional(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Table ``name``, empty if it does not exist yet; one that exists but can't be read raises."""
    p, fs = snapshots._fs(spark, table_path(data_dir, name))
    return read_table(spark, data_dir, name, schema) if fs.exists(p) else spark.createDataFrame([], schema)


def bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily bars as delivered: repeats, revisions and untidy tickers included."""
    return read_table(spark, data_dir, "bar_feed", schemas.BAR_FEED)


def context_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw context series (market index, volatility index, rates)."""
    return read_table(spark, data_dir, "context_feed", schemas.CONTEXT_FEED)


def earnings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw earnings announcements per ticker."""
    return read_table(spark, data_dir, "earnings_calendar", schemas.EARNINGS_CALENDAR)


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast log: one row per ticker per forecast run; empty before the first run."""
    return read_optional(spark, data_dir, "forecast_log", schemas.FORECAST_LOG)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved boosted-tree models, one row per model; empty before the first save."""
    return read_optional(spark, data_dir, "model_store", schemas.MODEL_STORE)
