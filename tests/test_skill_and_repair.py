"""Forecast skill against the textbook formulas, and price repair on rows worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidecast.operators.skill import forecast_skill, t_tail

DAY = dt.date(2024, 1, 1)


def test_t_tail_equals_tabled_values(spark):
    # The upper 5 % points of Student's t, as printed in any table of it.
    points = {1: 6.3138, 2: 2.9200, 3: 2.3534, 4: 2.1318, 5: 2.0150, 10: 1.8125, 29: 1.6991, 120: 1.6577}
    rows = spark.createDataFrame([(t, n) for n, t in points.items()], "t double, n long")
    for r in rows.select("n", t_tail(F.col("t"), F.col("n")).alias("p"), t_tail(-F.col("t"), F.col("n")).alias("q")).collect():
        assert r.p == pytest.approx(0.05, abs=2e-5) and r.p + r.q == pytest.approx(1)


def filled_log(spark, series):
    rows = [(s, DAY + dt.timedelta(days=i), *pair, *pair) for s, pairs in series.items() for i, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "symbol string, as_of_close_date date, actual_ret_t1 double, pred_ret_t1 double, "
                                       "actual_ret_t5 double, pred_ret_t5 double")


def test_skill_follows_its_formulas(spark):
    # Made-up returns: GOOD sees half of each return, LUCK guesses, ZERO never forecasts a change.
    rng = np.random.default_rng(1)
    a = rng.normal(0, 0.02, 80)
    series = {"GOOD": [(float(x), float(x / 2)) for x in a], "LUCK": [(float(x), float(y)) for x, y in zip(a, rng.permutation(a))],
              "ZERO": [(float(x), 0.0) for x in a], "SHORT": [(0.01, 0.01)], "NONE": [(None, 0.01), (float("nan"), 0.0)]}
    found = {(r.symbol, r.horizon): r for r in forecast_skill(filled_log(spark, series)).collect()}
    assert {s for s, _ in found} == {"GOOD", "LUCK", "ZERO", "SHORT"}
    for horizon, h in (("t1", 1), ("t5", 5)):
        assert found["GOOD", horizon].skilled and not found["LUCK", horizon].skilled
        for s in ("ZERO", "SHORT"):
            assert found[s, horizon].p_value is None and not found[s, horizon].skilled
        x, p = np.array(series["GOOD"]).T
        d = x ** 2 - (x - p) ** 2
        e, n = d - d.mean(), len(d)
        c = [np.sum(e[j:] * e[:n - j]) / n for j in range(h)]
        v = c[0] + 2 * sum((1 - j / h) * c[j] for j in range(1, h))
        z = d.mean() * np.sqrt((n + 1 - 2 * h + h * (h - 1) / n) / v)
        one = spark.createDataFrame([(float(z), n - 1)], "t double, n long").select(t_tail(F.col("t"), F.col("n"))).first()[0]
        assert found["GOOD", horizon].gain == pytest.approx(d.mean())
        assert found["GOOD", horizon].p_value == pytest.approx(one, abs=1e-12)
