"""Jobs over the model store and the scoring of saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.config import DEFAULT_KNOWN_AT, DEFAULT_LOOKAHEAD_END, FEATURES, HORIZONS
from tidecast.operators import features as feat
from tidecast.operators import models, profiles, scoring
from tidecast.operators.explain import explain
from tidecast.operators.ingest import clean_bars
from tidecast.plans import features as fjobs
from tidecast.plans.features import LATEST_FEATURE_ROW_SQL, TRAINING_WINDOW_SQL, FEATURE_MATRIX_SQL
from tidecast.plans.inputs import CLEAN_BARS_SQL
from tidecast.sources import snapshots, tables


def store(spark: SparkSession, data_dir: str, known_at=None) -> DataFrame:
    s = tables.model_store(spark, data_dir)
    if known_at is not None:
        s = s.where(F.col("saved_at") <= F.lit(known_at).cast("timestamp"))
    return s


def loaded_models(spark: SparkSession, data_dir: str, known_at=None) -> DataFrame:
    """The full model rows of each ticker's loaded set."""
    return models.load(store(spark, data_dir, known_at))


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker the newest save, taken only when all eight models are present."""
    return models.model_load(store(spark, data_dir))


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker in the store: saves, newest save, completeness and staleness."""
    return models.model_inventory(store(spark, data_dir),
                                  clean_bars(tables.bar_feed(spark, data_dir)))


def model_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each feature is split on in the loaded sets, per model kind."""
    return models.split_counts(loaded_models(spark, data_dir))


def model_store_compact(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The store without saves older than each ticker's newest complete set, written as a new snapshot."""
    return snapshots.written(models.compact_store(store(spark, data_dir)), "model-store", store_root).select(
        "symbol", "horizon", "objective", "alpha", "saved_at", "trained_through")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and feature, how far recent inputs moved from those its loaded models were trained on."""
    trained = model_load(spark, data_dir).groupBy("symbol").agg(F.max("trained_through").alias("trained_through"))
    return profiles.feature_drift(fjobs.features_of(spark, data_dir), trained)


def zero_tree_models(spark: SparkSession, data_dir: str, years=3) -> DataFrame:
    """Baseline model set per ticker: label mean and label quantiles, no trees."""
    return models.zero_tree_models(fjobs.window_rows(spark, data_dir, years))


def label_quantiles_approx(spark: SparkSession, data_dir: str, years=3) -> DataFrame:
    """Approximate 0.1, 0.5 and 0.9 quantiles of each ticker's training labels."""
    return models.approx_label_quantiles(fjobs.window_rows(spark, data_dir, years))


def retrain_policy(spark: SparkSession, data_dir: str, policy: str = "never") -> DataFrame:
    """Per ticker whether the run trains new models or loads its saved set."""
    latest = fjobs.latest_feature_row(spark, data_dir)
    return models.retrain_decision(latest, models.loaded_sets(store(spark, data_dir)), policy)


def model_lookahead_check(spark: SparkSession, data_dir: str,
                          end=DEFAULT_LOOKAHEAD_END) -> DataFrame:
    """Loaded sets a back-dated run would use although trained past its as-of date."""
    latest = fjobs.latest_feature_row(spark, data_dir, end=end)
    return models.lookahead(latest, model_load(spark, data_dir))


def score_saved_models(spark: SparkSession, data_dir: str, end=None,
                       known_at=None) -> DataFrame:
    """Next 1- and 5-day log-return and price forecasts, with bands, from loaded sets."""
    latest = feat.latest_rows(fjobs.features_of(spark, data_dir, end=end, known_at=known_at))
    return scoring.forecast(latest, loaded_models(spark, data_dir, known_at))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable forecasts: returns to six decimals, prices to two (halves away from zero)."""
    f = score_saved_models(spark, data_dir)
    return f.select(*[
        F.round(c, 6).alias(c) if c.startswith(("pred_ret", "q_ret"))
        else F.round(c, 2).alias(c) if c.startswith(("pred_price", "q_price")) else F.col(c)
        for c in f.columns])


def backdated_forecast(spark: SparkSession, data_dir: str, known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """The saved-model forecast as it would have run at ``known_at``, from data known then."""
    return score_saved_models(spark, data_dir, known_at=known_at)


def saved_model_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded models applied to every historical feature row of their ticker."""
    s = scoring.score_rows(fjobs.features_of(spark, data_dir), loaded_models(spark, data_dir))
    cols = []
    for h, _ in HORIZONS:
        cols += [F.max(F.when(F.col("horizon") == h, F.col(c))).alias(f"{c}_{h}")
                 for c in ("pred", "q10", "q50", "q90")]
    return s.groupBy("symbol", "date").agg(*cols)


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the loaded models on days after their training data ends."""
    fm = fjobs.features_of(spark, data_dir)
    loaded = loaded_models(spark, data_dir)
    s = scoring.score_rows(fm, loaded)
    through = (loaded.where(F.col("objective") == "regression")
               .select("symbol", "horizon", "trained_through"))
    targets = fm.select("symbol", "date", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(h).alias("actual")) for h, _ in HORIZONS]))
        .alias("_t")).select("symbol", "date", "_t.horizon", "_t.actual")
    rows = (s.join(through, ["symbol", "horizon"], "inner")
            .where(F.col("date") > F.col("trained_through"))
            .join(targets, ["symbol", "date", "horizon"], "inner")
            .where(F.col("actual").isNotNull())
            .select("symbol", "horizon", "actual", "pred",
                    F.col("q10").alias("lo"), F.col("q90").alias("hi")))
    from tidecast.operators.folds import pooled_metrics
    return pooled_metrics(rows)


LOADED_SETS_SQL = """
WITH k AS (
  SELECT symbol, saved_at, count(*) AS models,
         count(*) FILTER (WHERE horizon = 't1' AND objective = 'regression' AND alpha IS NULL) AS k1,
         count(*) FILTER (WHERE horizon = 't5' AND objective = 'regression' AND alpha IS NULL) AS k2,
         count(*) FILTER (WHERE horizon = 't1' AND objective = 'quantile' AND alpha = 0.1) AS k3,
         count(*) FILTER (WHERE horizon = 't1' AND objective = 'quantile' AND alpha = 0.5) AS k4,
         count(*) FILTER (WHERE horizon = 't1' AND objective = 'quantile' AND alpha = 0.9) AS k5,
         count(*) FILTER (WHERE horizon = 't5' AND objective = 'quantile' AND alpha = 0.1) AS k6,
         count(*) FILTER (WHERE horizon = 't5' AND objective = 'quantile' AND alpha = 0.5) AS k7,
         count(*) FILTER (WHERE horizon = 't5' AND objective = 'quantile' AND alpha = 0.9) AS k8,
         max(trained_through) AS trained_through
  FROM model_store GROUP BY symbol, saved_at),
s AS (SELECT *, models = 8 AND k1 = 1 AND k2 = 1 AND k3 = 1 AND k4 = 1 AND k5 = 1 AND k6 = 1
                AND k7 = 1 AND k8 = 1 AS complete,
             row_number() OVER (PARTITION BY symbol ORDER BY saved_at DESC) AS rn FROM k)
"""

MODEL_LOAD_SQL = LOADED_SETS_SQL + """
SELECT m.symbol, m.horizon, m.objective, m.alpha, m.trained_through, m.saved_at
FROM model_store m JOIN s ON s.symbol = m.symbol AND s.saved_at = m.saved_at
WHERE s.rn = 1 AND s.complete
"""

MODEL_INVENTORY_SQL = LOADED_SETS_SQL + f""",
b AS (SELECT symbol, max(date) AS last_bar FROM ({CLEAN_BARS_SQL}) c GROUP BY symbol)
SELECT s.symbol, (SELECT count(*) FROM s s2 WHERE s2.symbol = s.symbol) AS saves,
       s.saved_at AS latest_saved_at, s.models AS models_latest, s.complete,
       s.trained_through, b.last_bar, CAST(b.last_bar - s.trained_through AS INTEGER) AS stale_days
FROM s LEFT JOIN b USING (symbol) WHERE s.rn = 1
"""

MODEL_STORE_COMPACT_SQL = LOADED_SETS_SQL + """,
c AS (SELECT symbol, max(saved_at) AS keep_from FROM s WHERE complete GROUP BY symbol)
SELECT m.symbol, m.horizon, m.objective, m.alpha, m.saved_at, m.trained_through
FROM model_store m LEFT JOIN c USING (symbol)
WHERE c.keep_from IS NULL OR m.saved_at >= c.keep_from
"""

MODEL_SPLIT_COUNTS_SQL = LOADED_SETS_SQL + """,
lm AS (SELECT m.* FROM model_store m JOIN s ON s.symbol = m.symbol AND s.saved_at = m.saved_at
       WHERE s.rn = 1 AND s.complete),
n AS (SELECT symbol, horizon, objective, alpha, feature_names, unnest(trees) AS t FROM lm)
SELECT horizon, objective, alpha, feature_names[t.feature + 1] AS feature, count(*) AS splits,
       count(DISTINCT symbol) AS models
FROM n WHERE t.value IS NULL GROUP BY ALL
"""

_FEATURE_NAMES_SQL = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

ZERO_TREE_MODELS_SQL = f"""
WITH w AS ({TRAINING_WINDOW_SQL}),
l AS (SELECT symbol, date, 't1' AS horizon, t1 AS label FROM w
      UNION ALL SELECT symbol, date, 't5', t5 FROM w),
g AS (SELECT symbol, horizon, max(date) AS trained_through, avg(label) AS mean,
             quantile_cont(label, 0.1) AS q1, quantile_cont(label, 0.5) AS q5,
             quantile_cont(label, 0.9) AS q9 FROM l GROUP BY symbol, horizon)
SELECT symbol, horizon, objective, alpha, trained_through, {_FEATURE_NAMES_SQL} AS feature_names,
       init, [] AS trees FROM (
  SELECT symbol, horizon, 'regression' AS objective, CAST(NULL AS DOUBLE) AS alpha,
         trained_through, mean AS init FROM g
  UNION ALL SELECT symbol, horizon, 'quantile', 0.1, trained_through, q1 FROM g
  UNION ALL SELECT symbol, horizon, 'quantile', 0.5, trained_through, q5 FROM g
  UNION ALL SELECT symbol, horizon, 'quantile', 0.9, trained_through, q9 FROM g)
"""

RETRAIN_POLICY_SQL = f"""
WITH l AS ({LATEST_FEATURE_ROW_SQL}), {LOADED_SETS_SQL.strip()[5:]},
ls AS (SELECT symbol FROM s WHERE rn = 1 AND complete)
SELECT l.symbol, l.as_of_date, ls.symbol IS NOT NULL AS has_set, ls.symbol IS NULL AS train
FROM l LEFT JOIN ls USING (symbol)
"""

MODEL_LOOKAHEAD_CHECK_SQL = f"""
WITH fm AS ({FEATURE_MATRIX_SQL}), {LOADED_SETS_SQL.strip()[5:]},
l AS (SELECT symbol, max(date) AS as_of_date FROM fm WHERE date < DATE '2025-06-30' GROUP BY symbol),
ls AS (SELECT symbol, trained_through FROM s WHERE rn = 1 AND complete)
SELECT l.symbol, l.as_of_date, ls.trained_through, ls.trained_through >= l.as_of_date AS lookahead
FROM l JOIN ls USING (symbol)
"""


def _scored_sql(rows_sql: str, date_col: str) -> str:
    """SQL walking every tree of every loaded model for each row of ``rows_sql``."""
    unpivot_cols = ", ".join(FEATURES)
    return f"""
WITH RECURSIVE r AS ({rows_sql}), {LOADED_SETS_SQL.strip()[5:]},
lm AS (SELECT m.* FROM model_store m JOIN s ON s.symbol = m.symbol AND s.saved_at = m.saved_at
       WHERE s.rn = 1 AND s.complete),
nd AS (SELECT symbol, horizon, objective, alpha, t.tree AS tree, t.node AS node,
              feature_names[t.feature + 1] AS fname, t.threshold AS thr, t.default_left AS dl,
              t."left" AS lt, t."right" AS rt, t.value AS value
       FROM (SELECT symbol, horizon, objective, alpha, feature_names, unnest(trees) AS t FROM lm)),
fx AS (SELECT symbol, {date_col} AS d, unnest({_FEATURE_NAMES_SQL}) AS fname,
              unnest([{unpivot_cols}]) AS x FROM r),
starts AS (SELECT DISTINCT r.symbol, r.{date_col} AS d, nd.horizon, nd.objective, nd.alpha, nd.tree
           FROM r JOIN nd ON nd.symbol = r.symbol AND nd.node = 0),
walk(symbol, d, horizon, objective, alpha, tree, node) AS (
  SELECT symbol, d, horizon, objective, alpha, tree, 0 FROM starts
  UNION ALL
  SELECT w.symbol, w.d, w.horizon, w.objective, w.alpha, w.tree,
         CASE WHEN fx.x <= n.thr OR (fx.x IS NULL AND n.dl) THEN n.lt ELSE n.rt END
  FROM walk w
  JOIN nd n ON n.symbol = w.symbol AND n.horizon = w.horizon AND n.objective = w.objective
           AND n.alpha IS NOT DISTINCT FROM w.alpha AND n.tree = w.tree AND n.node = w.node
  LEFT JOIN fx ON fx.symbol = w.symbol AND fx.d = w.d AND fx.fname = n.fname
  WHERE n.fname IS NOT NULL),
leafsum AS (SELECT w.symbol, w.d, w.horizon, w.objective, w.alpha, sum(n.value) AS v
            FROM walk w JOIN nd n ON n.symbol = w.symbol AND n.horizon = w.horizon
              AND n.objective = w.objective AND n.alpha IS NOT DISTINCT FROM w.alpha
              AND n.tree = w.tree AND n.node = w.node
            WHERE n.fname IS NULL GROUP BY ALL),
mv AS (SELECT r.symbol, r.{date_col} AS d, lm.horizon, lm.objective, lm.alpha,
              lm.init + coalesce(ls.v, 0) AS v
       FROM r JOIN lm USING (symbol)
       LEFT JOIN leafsum ls ON ls.symbol = r.symbol AND ls.d = r.{date_col}
         AND ls.horizon = lm.horizon AND ls.objective = lm.objective
         AND ls.alpha IS NOT DISTINCT FROM lm.alpha),
pv AS (SELECT symbol, d, horizon,
              max(v) FILTER (WHERE objective = 'regression') AS pred,
              max(v) FILTER (WHERE alpha = 0.1) AS q10,
              max(v) FILTER (WHERE alpha = 0.5) AS q50,
              max(v) FILTER (WHERE alpha = 0.9) AS q90
       FROM mv GROUP BY symbol, d, horizon)
"""


SCORE_SAVED_MODELS_SQL = _scored_sql(LATEST_FEATURE_ROW_SQL, "as_of_date") + """
SELECT pv.symbol, pv.horizon, pv.d AS as_of_date, r.last_close,
       pred AS pred_ret, r.last_close * exp(pred) AS pred_price,
       q10 AS q_ret_0_1, r.last_close * exp(q10) AS q_price_0_1,
       q50 AS q_ret_0_5, r.last_close * exp(q50) AS q_price_0_5,
       q90 AS q_ret_0_9, r.last_close * exp(q90) AS q_price_0_9
FROM pv JOIN r ON r.symbol = pv.symbol
"""

SAVED_MODEL_HISTORY_SCORES_SQL = _scored_sql(FEATURE_MATRIX_SQL, "date") + """
SELECT symbol, d AS date,
       max(pred) FILTER (WHERE horizon = 't1') AS pred_t1, max(q10) FILTER (WHERE horizon = 't1') AS q10_t1,
       max(q50) FILTER (WHERE horizon = 't1') AS q50_t1, max(q90) FILTER (WHERE horizon = 't1') AS q90_t1,
       max(pred) FILTER (WHERE horizon = 't5') AS pred_t5, max(q10) FILTER (WHERE horizon = 't5') AS q10_t5,
       max(q50) FILTER (WHERE horizon = 't5') AS q50_t5, max(q90) FILTER (WHERE horizon = 't5') AS q90_t5
FROM pv GROUP BY symbol, d
"""


def forecast_explanation(spark: SparkSession, data_dir: str, years=3) -> DataFrame:
    """How much each feature moves a ticker's point forecasts away from its average over the last ``years``."""
    fm = snapshots.written(fjobs.features_of(spark, data_dir), "features")
    window = feat.training_window(feat.training_rows(fm), years)
    return explain(feat.latest_rows(fm), window, loaded_models(spark, data_dir))
