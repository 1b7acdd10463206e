"""Defaults of the forecasting pipeline, kept in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The 25 model features, in model column order.
FEATURES = (
    "ret_l1", "ret_l2", "r3", "r5", "r10", "r21",
    "vol5", "vol10", "vol21",
    "vol_ratio", "ma10_ratio", "range",
    "spy_ret", "spy_r5", "spy_r21", "spy_vol10",
    "vix", "vix_chg", "vix_vol10",
    "dow_sin", "dow_cos", "month_sin", "month_cos",
    "m_end", "er_flag",
)

# Forecast horizons: label name and number of trading rows ahead.
HORIZONS = (("t1", 1), ("t5", 5))

# Quantiles of the uncertainty band and their column suffixes in the log.
QUANTILES = (0.1, 0.5, 0.9)
QUANTILE_SUFFIX = {0.1: "p10", 0.5: "p50", 0.9: "p90"}

# Context series names in the feed and the base-frame columns they become.
MARKET_SERIES = "market"
VOL_INDEX_SERIES = "vol_index"

# The eight models of a complete set: (horizon, objective, alpha).
MODEL_KEYS = tuple(
    (h, "regression", None) for h, _ in HORIZONS
) + tuple((h, "quantile", q) for h, _ in HORIZONS for q in QUANTILES)

DEFAULT_TODAY = dt.date(2025, 11, 10)
DEFAULT_GENERATED_AT = dt.datetime(2025, 11, 10, 23, 0, 0)
DEFAULT_KNOWN_AT = dt.datetime(2025, 6, 30, 22, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_LOOKAHEAD_END = dt.date(2025, 6, 30)


@dataclass(frozen=True)
class ForecastConfig:
    """Settings of validation and of the boosted-tree learner.

    The learner defaults are 600 trees, learning rate 0.03, at most 31 leaves
    of at least 20 rows, an L2 penalty of 0.5 on leaf values, 90% of the
    features sampled per tree, no row sampling and seed 42.
    """

    splits: int = 5
    embargo: int = 5
    window_years: float | None = 3
    event_limit: int = 60
    event_radius_days: int = 3
    n_estimators: int = 600
    learning_rate: float = 0.03
    num_leaves: int = 31
    min_child_samples: int = 20
    reg_lambda: float = 0.5
    colsample_bytree: float = 0.9
    max_bins: int = 63
    seed: int = 42

    def with_trees(self, n: int) -> "ForecastConfig":
        """The same settings with another number of trees."""
        return ForecastConfig(**{**self.__dict__, "n_estimators": n})
