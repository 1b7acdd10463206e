"""Jobs over the forecast log: records, compaction, merge, export, audit, accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.config import DEFAULT_GENERATED_AT, FEATURES, HORIZONS, QUANTILES, QUANTILE_SUFFIX
from tidecast.operators import features as feat
from tidecast.operators import forecast_log as fl
from tidecast.operators import models, reports, scoring, skill
from tidecast.operators.ingest import all_event_dates, clean_bars
from tidecast.plans import features as fjobs
from tidecast.plans import models as mjobs
from tidecast.plans.inputs import CLEAN_BARS_SQL
from tidecast.plans.models import LOADED_SETS_SQL, SCORE_SAVED_MODELS_SQL
from tidecast.schemas import FORECAST_LOG, LOG_COLUMNS
from tidecast.sources import snapshots, tables


def forecast_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with one record per ticker and as-of date, the last run winning."""
    return fl.compact(tables.forecast_log(spark, data_dir))


def forecast_log_rows(spark: SparkSession, data_dir: str,
                      generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    """Each ticker's saved-model forecast flattened into one log record."""
    return fl.log_records(mjobs.score_saved_models(spark, data_dir), generated_at)


def forecast_log_upsert(spark: SparkSession, data_dir: str,
                        generated_at=DEFAULT_GENERATED_AT, log_root: str | None = None) -> DataFrame:
    """The log after merging the new records, written as a new snapshot.

    A new record replaces the whole old one.
    """
    merged = fl.upsert(tables.forecast_log(spark, data_dir), forecast_log_rows(spark, data_dir, generated_at))
    return snapshots.written(merged, "forecast-log", log_root)


def missed_run_backfill(spark: SparkSession, data_dir: str, generated_at=DEFAULT_GENERATED_AT,
                        log_root: str | None = None) -> DataFrame:
    """The log with a record for every trading day that had no run, written as a new snapshot.

    A ticker's missed days are those with a bar, after its loaded models were trained,
    that the log lacks.  Each is forecast from the bars up to that day alone.
    """
    old = tables.forecast_log(spark, data_dir) if log_root is None else snapshots.read_latest(
        spark, log_root, FORECAST_LOG, tables.forecast_log(spark, data_dir))
    loaded = mjobs.loaded_models(spark, data_dir)
    through = loaded.groupBy("symbol").agg(F.max("trained_through").alias("trained_through"))
    logged = old.select("symbol", F.col("as_of_close_date").alias("date")).distinct()
    bars, context, events = fjobs.inputs(spark, data_dir)
    days = (feat.as_of_each_day(feat.feature_matrix(bars, context, events), bars, context)
            .join(through, "symbol").where("date > trained_through").join(logged, ["symbol", "date"], "left_anti"))
    missed = days.select("symbol", F.col("date").alias("as_of_date"), F.col("close").alias("last_close"), *FEATURES)
    records = fl.log_records(scoring.forecast(missed, loaded), generated_at)
    return snapshots.written(fl.compact(old).unionByName(records), "forecast-log", log_root)


def forecast_log_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compacted log as CSV text with dotted quantile names and read it back.

    ``out_dir`` defaults to a new folder under the session's checkpoint
    directory.  The returned rows are the file read back with the log's schema.
    """
    path = out_dir or snapshots.new_folder(spark, "forecast-log-csv")
    fl.write_csv(forecast_log_compact(spark, data_dir), path)
    return fl.read_csv(spark, path)


def forecast_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, date and quantile consistency of every logged run."""
    return fl.audit(tables.forecast_log(spark, data_dir))


def backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.backfill_actuals(forecast_log_compact(spark, data_dir),
                               clean_bars(tables.bar_feed(spark, data_dir)))


def direction_alerts(spark: SparkSession, data_dir: str, alerts_root: str | None = None) -> DataFrame:
    """Each logged forecast's chance of a rise, with an alert when its whole band lies on one side of zero.

    The rows with an alert are also written as a table of their own.
    """
    judged = fl.direction_alerts(backfilled(spark, data_dir))
    snapshots.written(judged.where("alert IS NOT NULL"), "direction-alerts", alerts_root)
    return judged


def actuals_backfill(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Actual closes and returns of logged forecasts, from the clean bars.

    The whole filled log is written as a new snapshot.
    """
    cols = ["symbol", "as_of_close_date", "last_close"]
    for h, _ in HORIZONS:
        cols += [f"pred_for_{h}", f"actual_close_{h}", f"actual_ret_{h}"]
    return snapshots.written(backfilled(spark, data_dir), "forecast-log", log_root).select(*cols)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised error, direction, coverage and width of logged forecasts."""
    return fl.realised_accuracy(backfilled(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickers' logged forecasts beat a forecast of no change by more than luck."""
    return skill.forecast_skill(backfilled(spark, data_dir))


def forecast_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closes and the forecasts made for each day, written with one folder for each ticker.

    The folders are named by the column ``ticker``; a reader that filters on it opens
    that ticker's files alone.
    """
    rows = fl.dashboard(forecast_log_compact(spark, data_dir), clean_bars(tables.bar_feed(spark, data_dir)))
    path = out_dir or snapshots.new_folder(spark, "dashboard")
    (rows.withColumn("ticker", F.col("symbol")).repartition("ticker").sortWithinPartitions("ticker", "date")
     .write.partitionBy("ticker").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's newest forecast record."""
    return fl.current(forecast_log_compact(spark, data_dir))


def revised_input_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged forecasts whose as-of bar was revised after the run used it."""
    return fl.revised_inputs(forecast_log_compact(spark, data_dir),
                             clean_bars(tables.bar_feed(spark, data_dir)))


def earnings_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close log-return across each earnings day, with the reported surprise."""
    cal = tables.earnings_calendar(spark, data_dir)
    return reports.earnings_reaction(all_event_dates(cal),
                                     clean_bars(tables.bar_feed(spark, data_dir)), cal)


def symbol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status line per ticker across bars, calendar, models and log."""
    cal = tables.earnings_calendar(spark, data_dir)
    store = tables.model_store(spark, data_dir)
    return reports.symbol_status(clean_bars(tables.bar_feed(spark, data_dir)),
                                 all_event_dates(cal), models.loaded_sets(store), store,
                                 tables.forecast_log(spark, data_dir), cal)


_COLS = ", ".join(LOG_COLUMNS)

FORECAST_LOG_COMPACT_SQL = f"""
SELECT DISTINCT {_COLS} FROM (
  SELECT *, max(date_generated) OVER (PARTITION BY symbol, as_of_close_date) AS newest
  FROM forecast_log) WHERE date_generated = newest
"""


def _wd(expr: str, n: int) -> str:
    wd = f"(isodow({expr}) - 1)"
    return (f"CAST({expr} + CAST({n} + 2 * ((least({wd}, 4) + {n}) // 5) - greatest({wd} - 4, 0)"
            f" AS INTEGER) AS DATE)")


def _log_record_select() -> str:
    cols = ["f1.symbol", "TIMESTAMP '2025-11-10 23:00:00' AS date_generated",
            "f1.as_of_date AS as_of_close_date", "f1.last_close"]
    for h, n in HORIZONS:
        a = f"f{h}"
        cols += [f"{_wd('f1.as_of_date', n)} AS pred_for_{h}", f"{a}.pred_ret AS pred_ret_{h}",
                 f"{a}.pred_price AS pred_price_{h}"]
        for q in QUANTILES:
            t, s = str(q).replace(".", "_"), QUANTILE_SUFFIX[q]
            cols += [f"{a}.q_ret_{t} AS q_ret_{h}_{s}", f"{a}.q_price_{t} AS q_price_{h}_{s}"]
        cols += [f"CAST(NULL AS DOUBLE) AS actual_close_{h}", f"CAST(NULL AS DOUBLE) AS actual_ret_{h}"]
    return ", ".join(cols)


FORECAST_LOG_ROWS_SQL = f"""
WITH f AS ({SCORE_SAVED_MODELS_SQL})
SELECT {_log_record_select()}
FROM (SELECT * FROM f WHERE horizon = 't1') f1 JOIN (SELECT * FROM f WHERE horizon = 't1') ft1 USING (symbol)
JOIN (SELECT * FROM f WHERE horizon = 't5') ft5 USING (symbol)
"""

FORECAST_LOG_UPSERT_SQL = f"""
WITH n AS ({FORECAST_LOG_ROWS_SQL}), o AS ({FORECAST_LOG_COMPACT_SQL})
SELECT * FROM n
UNION ALL
SELECT o.* FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.symbol = o.symbol
                                    AND n.as_of_close_date = o.as_of_close_date)
"""

FORECAST_LOG_EXPORT_SQL = FORECAST_LOG_COMPACT_SQL


def _audit_sql() -> str:
    checks = []
    for h, _ in HORIZONS:
        pairs = [(f"pred_price_{h}", f"pred_ret_{h}")] + [
            (f"q_price_{h}_{QUANTILE_SUFFIX[q]}", f"q_ret_{h}_{QUANTILE_SUFFIX[q]}") for q in QUANTILES]
        for p, r in pairs:
            checks.append(f"coalesce(abs({p} - last_close * exp({r})) <= 1e-9 * abs(last_close * exp({r})), false)")
    dates = " AND ".join(f"coalesce(pred_for_{h} = {_wd('as_of_close_date', n)}, false)"
                         for h, n in HORIZONS)
    crossed = ", ".join(f"coalesce(q_ret_{h}_p10 > q_ret_{h}_p90, false) AS crossed_{h}"
                        for h, _ in HORIZONS)
    return f"""
SELECT symbol, date_generated, as_of_close_date, {" AND ".join(checks)} AS prices_ok,
       {dates} AS dates_ok, {crossed}
FROM (SELECT DISTINCT * FROM forecast_log)
"""


FORECAST_LOG_AUDIT_SQL = _audit_sql()

ACTUALS_BACKFILL_SQL = f"""
WITH c AS ({FORECAST_LOG_COMPACT_SQL}), b AS ({CLEAN_BARS_SQL})
SELECT c.symbol, c.as_of_close_date, c.last_close,
       c.pred_for_t1, b1.close AS actual_close_t1,
       CASE WHEN b1.close / NULLIF(c.last_close, 0) > 0 THEN ln(b1.close / NULLIF(c.last_close, 0)) END AS actual_ret_t1,
       c.pred_for_t5, b5.close AS actual_close_t5,
       CASE WHEN b5.close / NULLIF(c.last_close, 0) > 0 THEN ln(b5.close / NULLIF(c.last_close, 0)) END AS actual_ret_t5
FROM c LEFT JOIN b b1 ON b1.symbol = c.symbol AND b1.date = c.pred_for_t1
       LEFT JOIN b b5 ON b5.symbol = c.symbol AND b5.date = c.pred_for_t5
"""

FORECAST_ACCURACY_SQL = f"""
WITH c AS ({FORECAST_LOG_COMPACT_SQL}), a AS ({ACTUALS_BACKFILL_SQL}),
r AS (SELECT c.symbol, 't1' AS horizon, a.actual_ret_t1 AS actual, c.pred_ret_t1 AS pred,
             c.q_ret_t1_p10 AS lo, c.q_ret_t1_p90 AS hi
      FROM c JOIN a USING (symbol, as_of_close_date)
      UNION ALL
      SELECT c.symbol, 't5', a.actual_ret_t5, c.pred_ret_t5, c.q_ret_t5_p10, c.q_ret_t5_p90
      FROM c JOIN a USING (symbol, as_of_close_date))
SELECT symbol, horizon, count(*) AS n, sqrt(avg((actual - pred) ^ 2)) AS rmse,
       avg(abs(actual - pred)) AS mae,
       avg(CASE WHEN sign(pred) = sign(actual) THEN 1.0 ELSE 0.0 END) AS direction_acc,
       avg(CASE WHEN actual >= lo AND actual <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(hi - lo) AS int_width
FROM r WHERE actual IS NOT NULL GROUP BY symbol, horizon
"""

CURRENT_FORECASTS_SQL = f"""
WITH c AS ({FORECAST_LOG_COMPACT_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY as_of_close_date DESC) AS rn FROM c)
SELECT symbol, as_of_close_date, date_generated, last_close,
       pred_for_t1, pred_ret_t1, pred_price_t1, q_ret_t1_p10 AS q_ret_t1_0_1, q_ret_t1_p90 AS q_ret_t1_0_9,
       pred_for_t5, pred_ret_t5, pred_price_t5, q_ret_t5_p10 AS q_ret_t5_0_1, q_ret_t5_p90 AS q_ret_t5_0_9
FROM r WHERE rn = 1
"""

REVISED_INPUT_FORECASTS_SQL = f"""
WITH c AS ({FORECAST_LOG_COMPACT_SQL}), b AS ({CLEAN_BARS_SQL})
SELECT c.symbol, c.as_of_close_date, c.date_generated, c.last_close, b.close AS final_close,
       c.last_close / b.close - 1 AS change,
       timezone('UTC', b.fetched_at) > c.date_generated AS revised_after
FROM c JOIN b ON b.symbol = c.symbol AND b.date = c.as_of_close_date
WHERE b.close IS NOT NULL AND b.close <> 0 AND abs(c.last_close / b.close - 1) > 1e-9
"""

EARNINGS_REACTION_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
e AS (SELECT DISTINCT upper(trim(symbol)) AS symbol, CAST(earnings_at AS DATE) AS event_date
      FROM earnings_calendar),
s AS (SELECT symbol, CAST(earnings_at AS DATE) AS d, fetched_at, surprise_pct,
             max(fetched_at) OVER (PARTITION BY upper(trim(symbol)), CAST(earnings_at AS DATE)) AS newest
      FROM earnings_calendar),
sp AS (SELECT upper(trim(symbol)) AS symbol, d, max(surprise_pct) AS surprise_pct
       FROM s WHERE fetched_at = newest GROUP BY ALL),
pp AS (SELECT e.symbol, e.event_date,
              (SELECT max(date) FROM b WHERE b.symbol = e.symbol AND b.date < e.event_date) AS pre_date,
              (SELECT min(date) FROM b WHERE b.symbol = e.symbol AND b.date > e.event_date) AS post_date
       FROM e)
SELECT pp.symbol, pp.event_date, pp.pre_date, pp.post_date,
       CASE WHEN b2.close / NULLIF(b1.close, 0) > 0 THEN ln(b2.close / NULLIF(b1.close, 0)) END AS reaction,
       sp.surprise_pct
FROM pp JOIN b b1 ON b1.symbol = pp.symbol AND b1.date = pp.pre_date
        JOIN b b2 ON b2.symbol = pp.symbol AND b2.date = pp.post_date
LEFT JOIN sp ON sp.symbol = pp.symbol AND sp.d = pp.event_date
"""

SYMBOL_STATUS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}), {LOADED_SETS_SQL.strip()[5:]},
names AS (SELECT symbol FROM b UNION SELECT upper(trim(symbol)) FROM earnings_calendar
          UNION SELECT upper(trim(symbol)) FROM model_store UNION SELECT upper(trim(symbol)) FROM forecast_log),
ev AS (SELECT upper(trim(symbol)) AS symbol, count(DISTINCT CAST(earnings_at AS DATE)) AS events
       FROM earnings_calendar GROUP BY 1)
SELECT n.symbol, (SELECT max(date) FROM b WHERE b.symbol = n.symbol) AS last_bar,
       coalesce(ev.events, 0) AS events,
       EXISTS (SELECT 1 FROM s WHERE s.symbol = n.symbol AND s.rn = 1 AND s.complete) AS has_models,
       (SELECT max(as_of_close_date) FROM forecast_log f WHERE upper(trim(f.symbol)) = n.symbol) AS last_forecast
FROM names n LEFT JOIN ev USING (symbol)
"""

FORECAST_DASHBOARD_SQL = f"""
WITH l AS ({FORECAST_LOG_COMPACT_SQL}), b AS ({CLEAN_BARS_SQL}),
f1 AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY symbol, pred_for_t1 ORDER BY as_of_close_date DESC) = 1),
f5 AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY symbol, pred_for_t5 ORDER BY as_of_close_date DESC) = 1),
d AS (SELECT symbol, date FROM b WHERE symbol IN (SELECT symbol FROM l)
      UNION SELECT symbol, pred_for_t1 FROM l UNION SELECT symbol, pred_for_t5 FROM l)
SELECT d.symbol, d.date, b.close,
       f1.as_of_close_date AS made_t1, f1.pred_price_t1 AS price_t1, f1.q_price_t1_p10 AS lo_t1, f1.q_price_t1_p90 AS hi_t1,
       f5.as_of_close_date AS made_t5, f5.pred_price_t5 AS price_t5, f5.q_price_t5_p10 AS lo_t5, f5.q_price_t5_p90 AS hi_t5
FROM d LEFT JOIN b USING (symbol, date)
LEFT JOIN f1 ON f1.symbol = d.symbol AND f1.pred_for_t1 = d.date
LEFT JOIN f5 ON f5.symbol = d.symbol AND f5.pred_for_t5 = d.date
WHERE d.date IS NOT NULL
"""
