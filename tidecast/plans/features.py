"""Jobs that build the base frame, the feature matrix and the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.config import FEATURES, ForecastConfig
from tidecast.operators import features as feat
from tidecast.operators import folds, profiles, quality
from tidecast.operators.ingest import clean_bars, clean_context, context_wide, event_dates
from tidecast.plans.inputs import CLEAN_BARS_SQL, CONTEXT_WIDE_SQL, EVENT_DATES_SQL
from tidecast.sources import snapshots, tables

CONFIG = ForecastConfig()


def inputs(spark: SparkSession, data_dir: str, known_at=None, limit: int = 60):
    """Clean bars, the wide context table and the event dates, as known at ``known_at``."""
    bars = clean_bars(tables.bar_feed(spark, data_dir), known_at)
    ctx = context_wide(clean_context(tables.context_feed(spark, data_dir), known_at))
    events = event_dates(tables.earnings_calendar(spark, data_dir), limit, known_at)
    return bars, ctx, events


def features_of(spark: SparkSession, data_dir: str, start=None, end=None,
                known_at=None) -> DataFrame:
    bars, ctx, events = inputs(spark, data_dir, known_at)
    return feat.feature_matrix(bars, ctx, events, start, end, CONFIG.event_radius_days)


def base_frame(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Clean bars with market and volatility-index closes on each ticker's days, gaps filled."""
    bars, ctx, _ = inputs(spark, data_dir)
    return feat.base_frame(bars, ctx, start, end)


def _columns(*names):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return features_of(spark, data_dir).select("symbol", "date", *names)
    return job


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day log-return of each ticker's close and of the market close, on base rows."""
    bars, ctx, _ = inputs(spark, data_dir)
    w = feat.series_window()
    base = feat.base_frame(bars, ctx)
    return base.select("symbol", "date",
                       feat.log_ratio("close", F.lag("close").over(w)).alias("ret"),
                       feat.log_ratio("spy", F.lag("spy").over(w)).alias("spy_ret"))


lagged_returns = _columns("ret_l1", "ret_l2")
lagged_returns.__doc__ = "The ticker's log-return one and two rows back."
rolling_mean_returns = _columns("r3", "r5", "r10", "r21")
rolling_mean_returns.__doc__ = "Trailing means of the log-return over 3, 5, 10 and 21 rows."
rolling_volatility = _columns("vol5", "vol10", "vol21")
rolling_volatility.__doc__ = "Trailing sample deviation of the log-return over 5, 10 and 21 rows."
volume_ratio = _columns("vol_ratio")
volume_ratio.__doc__ = "Volume against its trailing 10-row mean."
moving_average_ratio = _columns("ma10_ratio")
moving_average_ratio.__doc__ = "Close against its trailing 10-row mean."
daily_range = _columns("range")
daily_range.__doc__ = "Intraday range relative to the close."
market_context_features = _columns("spy_ret", "spy_r5", "spy_r21", "spy_vol10")
market_context_features.__doc__ = "Market return, its 5- and 21-row means and 10-row deviation."
volatility_index_features = _columns("vix", "vix_chg", "vix_vol10")
volatility_index_features.__doc__ = "Volatility-index level, simple change and its deviation."
calendar_features = _columns("dow_sin", "dow_cos", "month_sin", "month_cos", "m_end")
calendar_features.__doc__ = "Weekday and month on a circle and the calendar month-end flag."
earnings_proximity_flag = _columns("er_flag")
earnings_proximity_flag.__doc__ = "1 within three calendar days of an earnings date, else 0."
forward_return_targets = _columns("t1", "t5")
forward_return_targets.__doc__ = "Log-return to the close one and five rows later."


def feature_matrix(spark: SparkSession, data_dir: str, start=None, end=None,
                   out_dir: str | None = None) -> DataFrame:
    """All 25 features and both targets per ticker and day, written as a table."""
    return snapshots.written(features_of(spark, data_dir, start, end), "features", out_dir)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every feature and both targets present."""
    return feat.training_rows(features_of(spark, data_dir))


def window_rows(spark: SparkSession, data_dir: str, years=3, end=None,
                known_at=None) -> DataFrame:
    """Training rows of the last ``years`` before each ticker's last labelled day."""
    return feat.training_window(feat.training_rows(
        features_of(spark, data_dir, end=end, known_at=known_at)), years)


def training_window(spark: SparkSession, data_dir: str, years=3) -> DataFrame:
    """Keys, targets and window start of the windowed training rows."""
    return window_rows(spark, data_dir, years).select("symbol", "date", "t1", "t5",
                                                      "window_start")


def latest_feature_row(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per ticker the newest feature row, with its as-of date and last close."""
    return feat.latest_rows(features_of(spark, data_dir, start, end))


def walk_forward_folds(spark: SparkSession, data_dir: str, splits: int = 5, embargo: int = 5,
                       years=3) -> DataFrame:
    """Expanding walk-forward folds per ticker with an embargo before each test block."""
    rows = folds.numbered(window_rows(spark, data_dir, years))
    return folds.fold_summary(folds.fold_bounds(rows, splits, embargo))


def cv_baseline_predictions(spark: SparkSession, data_dir: str, splits: int = 5,
                            embargo: int = 5, years=3) -> DataFrame:
    """Out-of-fold predictions of the zero-tree baseline (label mean and quantiles)."""
    rows = folds.numbered(window_rows(spark, data_dir, years))
    return folds.baseline_predictions(folds.fold_bounds(rows, splits, embargo))


def cv_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward metrics of the zero-tree baseline, pooled over folds."""
    return folds.pooled_metrics(cv_baseline_predictions(spark, data_dir))


def business_day_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates a forecast is for: the as-of date plus one and five weekdays."""
    return quality.forecast_dates(latest_feature_row(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and feature: null rows overall and whether the latest row is null."""
    return profiles.feature_null_profile(features_of(spark, data_dir))


def input_checks(spark: SparkSession, data_dir: str, start=None, end=None,
                 strict: bool = False) -> DataFrame:
    """Per ticker: bars present, no nulls left after alignment, training rows present."""
    bars, ctx, events = inputs(spark, data_dir)
    flags = feat.event_flags(events, CONFIG.event_radius_days)
    base = feat.base_frame(bars, ctx, start, end, events=flags)
    training = feat.training_rows(feat.add_features(base))
    checks = profiles.input_checks(bars, base, training)
    if strict:
        profiles.require_ok(checks)
    return checks


def _nz(expr: str) -> str:
    return f"NULLIF({expr}, 0)"


def _ln_ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({num}) / {_nz(den)} > 0 THEN ln(({num}) / {_nz(den)}) END"


def _fill(c: str) -> str:
    return (f"coalesce(last_value({c} IGNORE NULLS) OVER wf, "
            f"first_value({c} IGNORE NULLS) OVER wa) AS {c}")


def _roll(fn: str, c: str, n: int) -> str:
    return f"CASE WHEN count({c}) OVER w{n} = {n} THEN {fn}({c}) OVER w{n} END"


BASE_FRAME_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}), c AS ({CONTEXT_WIDE_SQL}),
j AS (SELECT b.symbol, b.date, b.open, b.high, b.low, b.close, b.volume, c.spy, c.vix
      FROM b LEFT JOIN c USING (date))
SELECT symbol, date, {_fill('open')}, {_fill('high')}, {_fill('low')}, {_fill('close')},
       {_fill('volume')}, {_fill('spy')}, {_fill('vix')}
FROM j
WINDOW wf AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wa AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

FEATURE_MATRIX_SQL = f"""
WITH base AS ({BASE_FRAME_SQL}), e AS ({EVENT_DATES_SQL}),
flags AS (SELECT DISTINCT base.symbol, base.date FROM base JOIN e
          ON e.symbol = base.symbol AND base.date BETWEEN e.event_date - 3 AND e.event_date + 3),
s1 AS (
  SELECT base.*,
         {_ln_ratio('close', 'lag(close) OVER w')} AS ret,
         {_ln_ratio('spy', 'lag(spy) OVER w')} AS spy_ret,
         vix / {_nz('lag(vix) OVER w')} - 1 AS vix_chg,
         {_ln_ratio('lead(close, 1) OVER w', 'close')} AS t1,
         {_ln_ratio('lead(close, 5) OVER w', 'close')} AS t5,
         CASE WHEN f.symbol IS NULL THEN 0 ELSE 1 END AS er_flag
  FROM base LEFT JOIN flags f USING (symbol, date)
  WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, close,
       lag(ret, 1) OVER w AS ret_l1, lag(ret, 2) OVER w AS ret_l2,
       {_roll('avg', 'ret', 3)} AS r3, {_roll('avg', 'ret', 5)} AS r5,
       {_roll('avg', 'ret', 10)} AS r10, {_roll('avg', 'ret', 21)} AS r21,
       {_roll('stddev_samp', 'ret', 5)} AS vol5, {_roll('stddev_samp', 'ret', 10)} AS vol10,
       {_roll('stddev_samp', 'ret', 21)} AS vol21,
       volume / {_nz(_roll('avg', 'volume', 10))} AS vol_ratio,
       close / {_nz(_roll('avg', 'close', 10))} AS ma10_ratio,
       (high - low) / {_nz('close')} AS range,
       spy_ret, {_roll('avg', 'spy_ret', 5)} AS spy_r5, {_roll('avg', 'spy_ret', 21)} AS spy_r21,
       {_roll('stddev_samp', 'spy_ret', 10)} AS spy_vol10,
       vix, vix_chg, {_roll('stddev_samp', 'vix_chg', 10)} AS vix_vol10,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * (month(date) - 1) / 12) AS month_sin,
       cos(2 * pi() * (month(date) - 1) / 12) AS month_cos,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS m_end,
       er_flag, t1, t5
FROM s1
WINDOW w AS (PARTITION BY symbol ORDER BY date),
       w3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w21 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

_ALL_FEATURES = " AND ".join(f"{c} IS NOT NULL" for c in (*FEATURES, "t1", "t5"))

TRAINING_ROWS_SQL = f"SELECT * FROM ({FEATURE_MATRIX_SQL}) fm WHERE {_ALL_FEATURES}"

TRAINING_WINDOW_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
l AS (SELECT symbol, max(date) - 1095 AS window_start FROM t GROUP BY symbol)
SELECT t.symbol, t.date, t.t1, t.t5, l.window_start FROM t JOIN l USING (symbol)
WHERE t.date >= l.window_start
"""

LATEST_FEATURE_ROW_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM fm)
SELECT symbol, date AS as_of_date, close AS last_close, {", ".join(FEATURES)} FROM r WHERE rn = 1
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH t AS ({TRAINING_WINDOW_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS pos,
             count(*) OVER (PARTITION BY symbol) AS n FROM t),
f AS (SELECT DISTINCT symbol, n, n // 6 AS size, unnest(range(0, 5)) AS fold FROM p),
b AS (SELECT symbol, CAST(fold AS INTEGER) AS fold, n - (5 - fold) * size AS s, size FROM f WHERE size > 0),
b2 AS (SELECT *, CASE WHEN s > 5 THEN s - 5 ELSE s END AS te FROM b)
SELECT b2.symbol, b2.fold,
       count(*) FILTER (WHERE p.pos < b2.te) AS train_rows,
       max(p.date) FILTER (WHERE p.pos < b2.te) AS train_last_date,
       min(p.date) FILTER (WHERE p.pos >= b2.s AND p.pos < b2.s + b2.size) AS test_first_date,
       max(p.date) FILTER (WHERE p.pos >= b2.s AND p.pos < b2.s + b2.size) AS test_last_date,
       count(*) FILTER (WHERE p.pos >= b2.s AND p.pos < b2.s + b2.size) AS test_rows
FROM b2 JOIN p USING (symbol) GROUP BY b2.symbol, b2.fold
"""

CV_BASELINE_PREDICTIONS_SQL = f"""
WITH t AS ({TRAINING_WINDOW_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS pos,
             count(*) OVER (PARTITION BY symbol) AS n FROM t),
f AS (SELECT DISTINCT symbol, n, n // 6 AS size, unnest(range(0, 5)) AS fold FROM p),
b AS (SELECT symbol, CAST(fold AS INTEGER) AS fold, n - (5 - fold) * size AS s, size FROM f WHERE size > 0),
b2 AS (SELECT *, CASE WHEN s > 5 THEN s - 5 ELSE s END AS te FROM b),
l AS (SELECT symbol, date, pos, 't1' AS horizon, t1 AS label FROM p
      UNION ALL SELECT symbol, date, pos, 't5', t5 FROM p),
st AS (SELECT b2.symbol, b2.fold, l.horizon, avg(l.label) AS pred,
              quantile_cont(l.label, 0.1) AS lo, quantile_cont(l.label, 0.9) AS hi
       FROM b2 JOIN l ON l.symbol = b2.symbol AND l.pos < b2.te GROUP BY ALL)
SELECT l.symbol, l.horizon, b2.fold, l.date, l.label AS actual, st.pred, st.lo, st.hi
FROM b2 JOIN l ON l.symbol = b2.symbol AND l.pos >= b2.s AND l.pos < b2.s + b2.size
JOIN st ON st.symbol = b2.symbol AND st.fold = b2.fold AND st.horizon = l.horizon
"""

CV_BASELINE_METRICS_SQL = f"""
SELECT symbol, horizon, count(*) AS n, sqrt(avg((actual - pred) ^ 2)) AS rmse,
       avg(abs(actual - pred)) AS mae,
       avg(CASE WHEN sign(pred) = sign(actual) THEN 1.0 ELSE 0.0 END) AS direction_acc,
       avg(CASE WHEN actual >= lo AND actual <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(hi - lo) AS int_width
FROM ({CV_BASELINE_PREDICTIONS_SQL}) p GROUP BY symbol, horizon
"""

BUSINESS_DAY_TARGETS_SQL = f"""
WITH l AS ({LATEST_FEATURE_ROW_SQL}),
w AS (SELECT symbol, as_of_date, isodow(as_of_date) - 1 AS wd FROM l)
SELECT symbol, as_of_date,
       CAST(as_of_date + CAST(1 + 2 * ((least(wd, 4) + 1) // 5) - greatest(wd - 4, 0) AS INTEGER) AS DATE) AS pred_for_t1,
       CAST(as_of_date + CAST(5 + 2 * ((least(wd, 4) + 5) // 5) - greatest(wd - 4, 0) AS INTEGER) AS DATE) AS pred_for_t5
FROM w
"""

INPUT_CHECKS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}), base AS ({BASE_FRAME_SQL}), t AS ({TRAINING_ROWS_SQL}),
s AS (SELECT DISTINCT symbol FROM b),
bb AS (SELECT symbol, count(*) AS bars,
              count(*) FILTER (WHERE close IS NULL OR spy IS NULL OR vix IS NULL) AS nf
       FROM base GROUP BY symbol),
tt AS (SELECT symbol, count(*) AS training FROM t GROUP BY symbol)
SELECT s.symbol, coalesce(bb.bars, 0) AS bars, coalesce(bb.nf, 0) AS null_after_fill,
       coalesce(tt.training, 0) AS training,
       coalesce(bb.bars, 0) > 0 AND coalesce(bb.nf, 0) = 0 AND coalesce(tt.training, 0) > 0 AS ok
FROM s LEFT JOIN bb USING (symbol) LEFT JOIN tt USING (symbol)
"""

FEATURE_NULL_PROFILE_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM fm),
u AS (UNPIVOT (SELECT symbol, rn, {", ".join(f"CASE WHEN {f} IS NULL THEN 1 ELSE 0 END AS {f}" for f in FEATURES)} FROM r)
      ON {", ".join(FEATURES)} INTO NAME feature VALUE nul)
SELECT symbol, feature, count(*) AS rows, sum(nul) AS nulls,
       max(CASE WHEN rn = 1 THEN nul END) = 1 AS latest_null
FROM u GROUP BY symbol, feature
"""


def _feature_columns_sql(*names: str) -> str:
    return f"SELECT symbol, date, {', '.join(names)} FROM ({FEATURE_MATRIX_SQL}) fm"


LOG_RETURNS_SQL = f"""
WITH base AS ({BASE_FRAME_SQL})
SELECT symbol, date, {_ln_ratio('close', 'lag(close) OVER w')} AS ret,
       {_ln_ratio('spy', 'lag(spy) OVER w')} AS spy_ret
FROM base WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""
LAGGED_RETURNS_SQL = _feature_columns_sql("ret_l1", "ret_l2")
ROLLING_MEAN_RETURNS_SQL = _feature_columns_sql("r3", "r5", "r10", "r21")
ROLLING_VOLATILITY_SQL = _feature_columns_sql("vol5", "vol10", "vol21")
VOLUME_RATIO_SQL = _feature_columns_sql("vol_ratio")
MOVING_AVERAGE_RATIO_SQL = _feature_columns_sql("ma10_ratio")
DAILY_RANGE_SQL = _feature_columns_sql("range")
MARKET_CONTEXT_FEATURES_SQL = _feature_columns_sql("spy_ret", "spy_r5", "spy_r21", "spy_vol10")
VOLATILITY_INDEX_FEATURES_SQL = _feature_columns_sql("vix", "vix_chg", "vix_vol10")
CALENDAR_FEATURES_SQL = _feature_columns_sql("dow_sin", "dow_cos", "month_sin", "month_cos",
                                             "m_end")
EARNINGS_PROXIMITY_FLAG_SQL = _feature_columns_sql("er_flag")
FORWARD_RETURN_TARGETS_SQL = _feature_columns_sql("t1", "t5")
