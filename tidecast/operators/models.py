"""The model store: complete sets, inventory, compaction and baselines.

A complete set is the eight models of one save of a symbol: horizons t1
and t5 times one squared-error model and the 0.1, 0.5 and 0.9 quantile
models.  Set logic runs on the narrow key columns; the wide tree arrays are
only touched by a semi-join once the chosen saves are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import schemas
from tidecast.config import FEATURES, HORIZONS, MODEL_KEYS, QUANTILES
from tidecast.operators.joins import join_small

KEY_COLUMNS = ("symbol", "saved_at", "horizon", "objective", "alpha")


def _is_key(horizon, objective, alpha):
    c = (F.col("horizon") == horizon) & (F.col("objective") == objective)
    return c & (F.col("alpha").isNull() if alpha is None else F.col("alpha") == alpha)


def saves(store: DataFrame) -> DataFrame:
    """One row per (symbol, saved_at): its model count and whether it is complete."""
    counts = [F.count_if(_is_key(*k)).alias(f"_k{i}") for i, k in enumerate(MODEL_KEYS)]
    per_save = store.select(*KEY_COLUMNS, "trained_through").groupBy("symbol", "saved_at").agg(
        F.count("*").alias("models"), F.max("trained_through").alias("trained_through"),
        *counts)
    complete = (F.col("models") == len(MODEL_KEYS))
    for i in range(len(MODEL_KEYS)):
        complete = complete & (F.col(f"_k{i}") == 1)
    return per_save.select("symbol", "saved_at", "models", "trained_through",
                           complete.alias("complete"))


def loaded_sets(store: DataFrame) -> DataFrame:
    """Per symbol, its newest save if that save is complete: ``(symbol, saved_at)``.

    An older complete save does not stand in for an incomplete newest one.
    """
    newest = saves(store).groupBy("symbol").agg(
        F.max_by(F.struct("saved_at", "complete"), "saved_at").alias("_n"))
    return (newest.where(F.col("_n.complete"))
            .select("symbol", F.col("_n.saved_at").alias("saved_at")))


def load(store: DataFrame) -> DataFrame:
    """The model rows of each symbol's loaded set, all columns."""
    return store.join(loaded_sets(store), ["symbol", "saved_at"], "left_semi")


def model_load(store: DataFrame) -> DataFrame:
    """Keys and dates of the models in each loaded set."""
    return load(store.select(*KEY_COLUMNS, "trained_through")).select(
        "symbol", "horizon", "objective", "alpha", "trained_through", "saved_at")


def model_inventory(store: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol in the store: saves, newest save and its size, completeness, staleness."""
    s = saves(store)
    per_symbol = s.groupBy("symbol").agg(
        F.count("*").alias("saves"),
        F.max_by(F.struct("saved_at", "models", "trained_through"), "saved_at").alias("_n"))
    loaded = loaded_sets(store).select("symbol", F.lit(True).alias("_loaded"))
    last_bar = bars.groupBy("symbol").agg(F.max("date").alias("last_bar"))
    return (per_symbol.join(loaded, "symbol", "left").join(last_bar, "symbol", "left")
            .select("symbol", "saves", F.col("_n.saved_at").alias("latest_saved_at"),
                    F.col("_n.models").alias("models_latest"),
                    F.coalesce("_loaded", F.lit(False)).alias("complete"),
                    F.col("_n.trained_through").alias("trained_through"), "last_bar",
                    F.datediff("last_bar", "_n.trained_through").alias("stale_days")))


def compact_store(store: DataFrame) -> DataFrame:
    """Per symbol, the rows saved at or after its newest complete save, all columns.

    A symbol with no complete save keeps every row.
    """
    newest_complete = (saves(store).where("complete").groupBy("symbol")
                       .agg(F.max("saved_at").alias("_keep_from")))
    return (store.join(newest_complete, "symbol", "left")
            .where(F.col("_keep_from").isNull() | (F.col("saved_at") >= F.col("_keep_from")))
            .drop("_keep_from"))


def split_counts(models: DataFrame) -> DataFrame:
    """Per model kind and feature: internal nodes testing it, and models using it."""
    nodes = models.select("symbol", "horizon", "objective", "alpha", "feature_names",
                          F.explode("trees").alias("n"))
    internal = nodes.where(F.col("n.value").isNull()).select(
        "symbol", "horizon", "objective", "alpha",
        F.element_at("feature_names", F.col("n.feature") + 1).alias("feature"))
    per_model = internal.groupBy("horizon", "objective", "alpha", "feature", "symbol").agg(
        F.count("*").alias("splits"))
    return per_model.groupBy("horizon", "objective", "alpha", "feature").agg(
        F.sum("splits").cast("long").alias("splits"), F.count("*").alias("models"))


def zero_tree_models(window: DataFrame) -> DataFrame:
    """Baseline models with no trees: the label mean and the label quantiles.

    Quantiles interpolate linearly between sorted labels; each group is one
    series' window rows.
    """
    long = window.select("symbol", "date", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(h).alias("label")) for h, _ in HORIZONS]))
        .alias("_t")).select("symbol", "date", "_t.horizon", "_t.label")
    stats = long.groupBy("symbol", "horizon").agg(
        F.max("date").alias("trained_through"), F.avg("label").alias("mean"),
        F.percentile("label", list(QUANTILES)).alias("q"))
    kinds = F.array(F.struct(F.lit("regression").alias("objective"),
                             F.lit(None).cast("double").alias("alpha"),
                             F.col("mean").alias("init")),
                    *[F.struct(F.lit("quantile").alias("objective"), F.lit(q).alias("alpha"),
                               F.col("q")[i].alias("init")) for i, q in enumerate(QUANTILES)])
    empty = F.array().cast(schemas.MODEL["trees"].dataType)
    return (stats.select("symbol", "horizon", "trained_through", F.explode(kinds).alias("k"))
            .select("symbol", "horizon", "k.objective", "k.alpha", "trained_through",
                    F.array(*[F.lit(f) for f in FEATURES]).alias("feature_names"),
                    F.col("k.init").alias("init"), empty.alias("trees")))


def approx_label_quantiles(window: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.1, 0.5 and 0.9 label quantiles per symbol and horizon.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches before the shuffle, so it scales to groups of any
    size; each answer is one of the labels, with rank error about
    ``1 / accuracy`` of the group size.
    """
    long = window.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(h).alias("label")) for h, _ in HORIZONS]))
        .alias("_t")).select("symbol", "_t.horizon", "_t.label")
    return (long.groupBy("symbol", "horizon")
            .agg(F.count("label").alias("m"),
                 F.percentile_approx("label", list(QUANTILES), accuracy).alias("q"))
            .select("symbol", "horizon", "m", *[F.col("q")[i].alias(f"q{int(q * 100)}")
                                                for i, q in enumerate(QUANTILES)]))


def retrain_decision(latest: DataFrame, sets: DataFrame, policy: str = "never") -> DataFrame:
    """Per symbol whether the run trains: by policy, and always when no set loads.

    ``weekly`` trains when the as-of date is a Monday.
    """
    has = sets.select("symbol", F.lit(True).alias("_has"))
    rows = join_small(latest.select("symbol", "as_of_date"), has, "symbol", "left")
    has_set = F.coalesce("_has", F.lit(False))
    if policy == "always":
        by_policy = F.lit(True)
    elif policy == "weekly":
        by_policy = F.weekday("as_of_date") == 0
    elif policy == "never":
        by_policy = F.lit(False)
    else:
        raise ValueError(f"unknown retrain policy: {policy!r}")
    return rows.select("symbol", "as_of_date", has_set.alias("has_set"),
                       (by_policy | ~has_set).alias("train"))


def lookahead(latest: DataFrame, models: DataFrame) -> DataFrame:
    """Loaded sets trained on data at or after the as-of date of a back-dated run."""
    tt = models.groupBy("symbol").agg(F.max("trained_through").alias("trained_through"))
    return (latest.select("symbol", "as_of_date").join(tt, "symbol", "inner")
            .select("symbol", "as_of_date", "trained_through",
                    (F.col("trained_through") >= F.col("as_of_date")).alias("lookahead")))


def newest_rows(store: DataFrame, version: str) -> DataFrame:
    """The store without models that a later save at the same time replaced.

    ``version`` numbers the saves; it is dropped.
    """
    key = ["symbol", "saved_at", "horizon", "objective", F.coalesce("alpha", F.lit(-1.0)).alias("_alpha")]
    keyed = store.withColumn("_alpha", F.coalesce("alpha", F.lit(-1.0)))
    newest = store.groupBy(*key).agg(F.max(version).alias(version))
    names = ["symbol", "saved_at", "horizon", "objective", "_alpha", version]
    return keyed.join(newest, names, "left_semi").drop("_alpha", version)
