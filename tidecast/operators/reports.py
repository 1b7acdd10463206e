"""Cross-input reports: earnings reactions and one status line per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import log_ratio, tidy_symbol


def earnings_reaction(events: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Close-to-close log-return across each announcement, with its reported surprise.

    The bar before and after each event day are found by merging events into
    the symbol's bar sequence and carrying the nearest bar forward (newest
    earlier bar) and backward (oldest later bar) with running windows, an
    as-of lookup without a range join.
    """
    e = events.select("symbol", F.col("event_date").alias("date"), F.lit(1).alias("is_event"),
                      F.lit(None).cast("struct<date:date,close:double>").alias("bar"))
    b = bars.select("symbol", "date", F.lit(0).alias("is_event"),
                    F.struct("date", "close").alias("bar"))
    seq = e.unionByName(b)
    up = (Window.partitionBy("symbol").orderBy(F.col("date"), F.desc("is_event"))
          .rowsBetween(Window.unboundedPreceding, 0))
    down = (Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("is_event"))
            .rowsBetween(Window.unboundedPreceding, 0))
    marked = (seq.withColumn("pre", F.last("bar", ignorenulls=True).over(up))
              .withColumn("post", F.last("bar", ignorenulls=True).over(down))
              .where((F.col("is_event") == 1) & F.col("pre").isNotNull() & F.col("post").isNotNull()))
    surprise = (calendar.select(tidy_symbol("symbol").alias("symbol"),
                                F.to_date("earnings_at").alias("date"), "fetched_at", "surprise_pct")
                .groupBy("symbol", "date")
                .agg(F.max(F.struct("fetched_at", "surprise_pct"))["surprise_pct"]
                     .alias("surprise_pct")))
    return (marked.join(surprise, ["symbol", "date"], "left")
            .select("symbol", F.col("date").alias("event_date"),
                    F.col("pre.date").alias("pre_date"), F.col("post.date").alias("post_date"),
                    log_ratio("post.close", "pre.close").alias("reaction"), "surprise_pct"))


def symbol_status(bars: DataFrame, all_events: DataFrame, loaded_sets: DataFrame,
                  store: DataFrame, log: DataFrame, calendar: DataFrame) -> DataFrame:
    """One line per ticker found in any input: latest bar, event count, models, last forecast."""
    names = (bars.select("symbol")
             .unionByName(calendar.select(tidy_symbol("symbol").alias("symbol")))
             .unionByName(store.select(tidy_symbol("symbol").alias("symbol")))
             .unionByName(log.select(tidy_symbol("symbol").alias("symbol")))
             .distinct())
    last_bar = bars.groupBy("symbol").agg(F.max("date").alias("last_bar"))
    events = all_events.groupBy("symbol").agg(F.count("*").alias("events"))
    models = loaded_sets.select("symbol", F.lit(True).alias("_m"))
    last_fc = (log.select(tidy_symbol("symbol").alias("symbol"), "as_of_close_date")
               .groupBy("symbol").agg(F.max("as_of_close_date").alias("last_forecast")))
    return (names.join(last_bar, "symbol", "left").join(events, "symbol", "left")
            .join(models, "symbol", "left").join(last_fc, "symbol", "left")
            .select("symbol", "last_bar", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("_m", F.lit(False)).alias("has_models"), "last_forecast"))
