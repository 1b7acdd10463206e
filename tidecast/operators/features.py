"""Base frame and the 25 model features, built with window functions.

All per-series work uses one window specification, partitioned by symbol
and ordered by date, so the whole feature matrix is planned as one
exchange by symbol, one sort, and window operators.  Lags and trailing
windows count rows, not calendar days.  A daily series is small (about
252 rows a year); the parallelism comes from the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import FEATURES, HORIZONS
from tidecast.functions.columns import (
    forward_then_backward_fill, log_ratio, rolling, series_window, weekday,
)
from tidecast.operators.joins import join_small

FILLED = ("open", "high", "low", "close", "volume", "spy", "vix")


def date_limits(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= date < end``; either limit may be None."""
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end).cast("date"))
    return df


def base_frame(bars: DataFrame, context_wide: DataFrame, start=None, end=None,
               events: DataFrame | None = None) -> DataFrame:
    """Clean bars with the context closes aligned on each symbol's own days, gaps filled.

    The context is joined by date onto the bars' calendar, so context rows
    on other days play no part (this is not an as-of join).  Then each null
    in prices, volume and context takes the nearest earlier value of its
    symbol, and leading nulls the first later value (a small look-ahead at
    the start of a series, kept on purpose).  When ``events`` (``(symbol,
    date, er_flag)`` rows) is given it is joined here too, before the rows
    are shuffled by symbol.
    """
    rows = date_limits(bars, start, end).select(
        "symbol", "date", "open", "high", "low", "close", "volume")
    rows = join_small(rows, context_wide.select("date", "spy", "vix"), "date", "left")
    if events is not None:
        rows = rows.join(events, ["symbol", "date"], "left")
    w = series_window()
    whole = Window.partitionBy("symbol").orderBy("date")
    extra = ["er_flag"] if events is not None else []
    return rows.select(
        "symbol", "date",
        *[forward_then_backward_fill(c, w, whole).alias(c) for c in FILLED],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in extra])


def event_flags(events: DataFrame, radius: int = 3) -> DataFrame:
    """Days within ``radius`` calendar days of an event, as ``(symbol, date, er_flag=1)``.

    The band join becomes an equi-join: each event expands to its
    ``2 * radius + 1`` days, which are de-duplicated.
    """
    return (events.select("symbol", F.explode(F.sequence(
                F.date_sub("event_date", radius), F.date_add("event_date", radius)))
                .alias("date"))
            .distinct().withColumn("er_flag", F.lit(1)))


def add_features(base: DataFrame, with_targets: bool = True, keep=()) -> DataFrame:
    """Returns, trailing statistics, context and calendar features, and targets.

    ``base`` holds filled base rows and an ``er_flag`` column; its columns ``keep`` follow the others.
    """
    w = series_window()
    step1 = base.select(
        "*",
        log_ratio("close", F.lag("close").over(w)).alias("ret"),
        log_ratio("spy", F.lag("spy").over(w)).alias("spy_ret"),
        (F.try_divide(F.col("vix"), F.lag("vix").over(w)) - 1).alias("vix_chg"),
        *[log_ratio(F.lead("close", h).over(w), "close").alias(name)
          for name, h in HORIZONS],
    )
    wd = weekday("date")
    month = F.month("date")
    two_pi = 2 * F.pi()
    out = step1.select(
        "symbol", "date", "close",
        F.lag("ret", 1).over(w).alias("ret_l1"),
        F.lag("ret", 2).over(w).alias("ret_l2"),
        *[rolling(F.avg, "ret", n, w).alias(f"r{n}") for n in (3, 5, 10, 21)],
        *[rolling(F.stddev_samp, "ret", n, w).alias(f"vol{n}") for n in (5, 10, 21)],
        F.try_divide(F.col("volume"), rolling(F.avg, "volume", 10, w)).alias("vol_ratio"),
        F.try_divide(F.col("close"), rolling(F.avg, "close", 10, w)).alias("ma10_ratio"),
        F.try_divide(F.col("high") - F.col("low"), F.col("close")).alias("range"),
        "spy_ret",
        rolling(F.avg, "spy_ret", 5, w).alias("spy_r5"),
        rolling(F.avg, "spy_ret", 21, w).alias("spy_r21"),
        rolling(F.stddev_samp, "spy_ret", 10, w).alias("spy_vol10"),
        "vix", "vix_chg",
        rolling(F.stddev_samp, "vix_chg", 10, w).alias("vix_vol10"),
        F.sin(two_pi * wd / 7).alias("dow_sin"),
        F.cos(two_pi * wd / 7).alias("dow_cos"),
        F.sin(two_pi * (month - 1) / 12).alias("month_sin"),
        F.cos(two_pi * (month - 1) / 12).alias("month_cos"),
        (F.col("date") == F.last_day("date")).cast("int").alias("m_end"),
        F.col("er_flag").cast("int").alias("er_flag"),
        *[F.col(name) for name, _ in HORIZONS],
        *keep,
    )
    cols = ["symbol", "date", "close", *FEATURES]
    if with_targets:
        cols += [name for name, _ in HORIZONS]
    return out.select(*cols, *keep)


def feature_matrix(bars: DataFrame, context_wide: DataFrame, events: DataFrame,
                   start=None, end=None, radius: int = 3) -> DataFrame:
    """All 25 features and both targets per symbol and day.

    ``bars`` are clean bars, ``events`` the ``(symbol, event_date)`` table.
    """
    flags = event_flags(events, radius)
    base = base_frame(bars, context_wide, start, end, events=flags)
    return add_features(base)


#: The features that a gap in each filled column would empty.
DEPENDENT = {
    "high": ("range",), "low": ("range",), "volume": ("vol_ratio",),
    "close": ("close", "ret_l1", "ret_l2", "r3", "r5", "r10", "r21", "vol5", "vol10", "vol21", "ma10_ratio", "range"),
    "spy": ("spy_ret", "spy_r5", "spy_r21", "spy_vol10"), "vix": ("vix", "vix_chg", "vix_vol10"),
}


def as_of_each_day(features: DataFrame, bars: DataFrame, context_wide: DataFrame) -> DataFrame:
    """The features as a run on each row's own day would have seen them.

    Only the backward fill looks ahead: it gives the first days of a series a later
    value.  Up to the day of that value its column is empty for such a run, and so
    are the features that need it.  Targets are left as they are.
    """
    rows = join_small(bars.select("symbol", "date", "high", "low", "close", "volume"),
                      context_wide.select("date", "spy", "vix"), "date", "left")
    first = rows.groupBy("symbol").agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.col("date"))).alias(f"_{c}") for c in DEPENDENT])
    needs = {f: [c for c, dependent in DEPENDENT.items() if f in dependent] for f in ("close", *FEATURES)}
    known = lambda f: F.when(F.greatest(*[F.coalesce(f"_{c}", F.lit("9999-12-31").cast("date")) for c in needs[f]],
                                        F.lit("0001-01-01").cast("date")) <= F.col("date"), F.col(f)).alias(f)
    return features.join(first, "symbol", "left").select(
        *[known(c) if needs.get(c) else F.col(c) for c in features.columns])


def training_rows(features: DataFrame) -> DataFrame:
    """Rows that have every feature and both targets."""
    return features.dropna(subset=[*FEATURES, *[h for h, _ in HORIZONS]])


def training_window(training: DataFrame, years=3) -> DataFrame:
    """Training rows dated on or after each symbol's last labelled day minus the window.

    The window is ``floor(365.25 * years)`` calendar days; None, 0 or a
    negative value keeps everything.  Adds ``window_start``.
    """
    last = F.max("date").over(Window.partitionBy("symbol"))
    if not years or years <= 0:
        return training.withColumn("window_start", F.min("date").over(
            Window.partitionBy("symbol")))
    days = int(365.25 * years)
    return (training.withColumn("window_start", F.date_sub(last, days))
            .where(F.col("date") >= F.col("window_start")))


def latest_rows(features: DataFrame) -> DataFrame:
    """Per symbol the newest feature row, before any row is dropped for training.

    ``row_number() == 1`` over a descending window is planned as a window
    group limit, which keeps one row per symbol before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("date"))
    return (features.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("symbol", F.col("date").alias("as_of_date"),
                    F.col("close").alias("last_close"), *FEATURES))
