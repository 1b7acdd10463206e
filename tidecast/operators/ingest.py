"""Cleaning of the raw feeds into one row per key.

Feeds deliver the same bar several times: preliminary bars later revised,
exact repeats, re-downloads of whole blocks.  The newest delivery is the
true one.  Each cleaner is one hash-partitioned aggregation on the row key,
so a ticker that holds a large share of the raw rows is spread over its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import MARKET_SERIES, VOL_INDEX_SERIES
from tidecast.functions.columns import nan_to_null, tidy_symbol

BAR_VALUES = ("open", "high", "low", "close", "volume")


def newest_delivery(rows: DataFrame, keys, values, stamp: str = "fetched_at") -> DataFrame:
    """Per key, each value from the newest delivery; ties merge by their largest non-null value.

    Two hash aggregations: first per (key, delivery) the largest value, which
    removes exact repeats and merges rows delivered together; then per key the
    value of the newest delivery, now unique.  The rows are shuffled by their key
    once, which serves both.
    """
    per_delivery = rows.repartition(*keys).groupBy(*keys, stamp).agg(*[F.max(c).alias(c) for c in values])
    return per_delivery.groupBy(*keys).agg(
        *[F.max_by(c, stamp).alias(c) for c in values], F.max(stamp).alias(stamp))


def tidy_bars(feed: DataFrame) -> DataFrame:
    """Trim and upper-case tickers and turn NaN prices into NULL."""
    return feed.select(
        tidy_symbol("symbol").alias("symbol"), "date",
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume", "fetched_at")


def clean_bars(feed: DataFrame, known_at=None) -> DataFrame:
    """One bar per (symbol, date): the newest delivery, field by field maximum among ties.

    With ``known_at`` (a UTC instant) only rows delivered by then take part,
    which gives the bars as they were known at that instant.
    """
    rows = tidy_bars(feed)
    if known_at is not None:
        rows = rows.where(F.col("fetched_at") <= F.lit(known_at).cast("timestamp"))
    return newest_delivery(rows, ["symbol", "date"], BAR_VALUES)


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Bars delivered at two or more distinct instants, with first and final close."""
    rows = tidy_bars(feed)
    per_delivery = rows.groupBy("symbol", "date", "fetched_at").agg(
        F.max("close").alias("close"))
    return (per_delivery.groupBy("symbol", "date")
            .agg(F.count("*").alias("deliveries"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("final_fetched"),
                 F.min_by("close", "fetched_at").alias("first_close"),
                 F.max_by("close", "fetched_at").alias("final_close"))
            .where(F.col("deliveries") >= 2)
            .select("symbol", "date", "deliveries", "first_fetched", "final_fetched",
                    "first_close", "final_close",
                    F.when(F.col("first_close") != 0,
                           F.try_divide(F.col("final_close"), F.col("first_close")) - 1)
                    .alias("change")))


def clean_context(feed: DataFrame, known_at=None) -> DataFrame:
    """One close per (series, date), from the newest delivery; weekends kept."""
    rows = feed.select("series", "date", nan_to_null("close").alias("close"), "fetched_at")
    if known_at is not None:
        rows = rows.where(F.col("fetched_at") <= F.lit(known_at).cast("timestamp"))
    return newest_delivery(rows, ["series", "date"], ["close"]).select("series", "date", "close")


def context_wide(context: DataFrame) -> DataFrame:
    """One row per day with the market close (spy) and volatility-index close (vix).

    ``context`` is the output of :func:`clean_context`.  Giving ``pivot`` its
    values avoids a job to discover them.
    """
    return (context.where(F.col("series").isin(MARKET_SERIES, VOL_INDEX_SERIES))
            .groupBy("date").pivot("series", [MARKET_SERIES, VOL_INDEX_SERIES])
            .agg(F.max("close"))
            .select("date", F.col(MARKET_SERIES).alias("spy"),
                    F.col(VOL_INDEX_SERIES).alias("vix")))


def all_event_dates(calendar: DataFrame, known_at=None) -> DataFrame:
    """Distinct (symbol, event_date): the wall-clock day of each announcement."""
    rows = calendar
    if known_at is not None:
        rows = rows.where(F.col("fetched_at") <= F.lit(known_at).cast("timestamp"))
    return rows.select(tidy_symbol("symbol").alias("symbol"),
                       F.to_date("earnings_at").alias("event_date")).distinct()


def latest_dates(dates: DataFrame, limit: int = 60) -> DataFrame:
    """The ``limit`` latest rows of each symbol; ``dates`` holds distinct ``(symbol, event_date)`` rows."""
    w = Window.partitionBy("symbol").orderBy(F.desc("event_date"))
    return dates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")


def event_dates(calendar: DataFrame, limit: int = 60, known_at=None) -> DataFrame:
    """The ``limit`` latest distinct event dates per symbol, future ones included."""
    return latest_dates(all_event_dates(calendar, known_at), limit)


def symbol_spellings(bar_feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each raw ticker spelling per feed, the tidy ticker it maps to, and its row count."""
    def one(df, source):
        return (df.groupBy(F.col("symbol").alias("raw")).agg(F.count("*").alias("rows"))
                .select(F.lit(source).alias("source"), "raw",
                        tidy_symbol("raw").alias("symbol"), "rows",
                        (F.col("raw") == tidy_symbol("raw")).alias("tidy")))
    return one(bar_feed, "bar_feed").unionByName(one(calendar, "earnings_calendar"))
