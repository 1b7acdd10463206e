"""Small hand-worked cases of the operators' semantics, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidecast.functions.columns import add_weekdays, rolling, series_window
from tidecast.operators import features as feat
from tidecast.operators import ingest, models
from tidecast.operators import forecast_log as fl
from tidecast.schemas import BAR_FEED, FORECAST_LOG, LOG_COLUMNS

D = dt.date


def bars_df(spark, days, closes=None, symbol="AAAAA"):
    rows = []
    for i, d in enumerate(days):
        c = 100.0 + i if closes is None else closes[i]
        rows.append((symbol, d, c, c + 1, c - 1, c, 1000 + i))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, "
                                       "low double, close double, volume long")


def test_alignment_is_not_as_of(spark):
    days = [D(2025, 11, 3), D(2025, 11, 4), D(2025, 11, 6), D(2025, 11, 7)]
    ctx = spark.createDataFrame([(D(2025, 11, 2), 1.0, 9.0), (D(2025, 11, 4), 1.0, 10.0),
                                 (D(2025, 11, 5), 1.0, 11.0), (D(2025, 11, 7), 1.0, 12.0)],
                                "date date, spy double, vix double")
    base = feat.base_frame(bars_df(spark, days), ctx).orderBy("date")
    assert [r.vix for r in base.collect()] == [10.0, 10.0, 10.0, 12.0]


def test_rolling_deviation_needs_full_frame(spark):
    vals = [None, 1.0, 2.0, 4.0, None, 3.0, 5.0, 9.0]
    df = spark.createDataFrame([("A", D(2025, 1, 1) + dt.timedelta(days=i), v)
                                for i, v in enumerate(vals)], "symbol string, date date, x double")
    out = df.select("date", rolling(F.stddev_samp, "x", 3, series_window()).alias("s"))
    got = [None if r.s is None else round(r.s, 6) for r in out.orderBy("date").collect()]
    assert got == [None, None, None, 1.527525, None, None, None, 3.05505]


def test_event_flag_uses_calendar_days(spark):
    ev = spark.createDataFrame([("AAAAA", D(2025, 10, 22))], "symbol string, event_date date")
    flags = {r.date for r in feat.event_flags(ev, 3).collect()}
    assert D(2025, 10, 20) in flags and D(2025, 10, 24) in flags
    assert D(2025, 10, 17) not in flags and D(2025, 10, 27) not in flags


def test_month_end_and_weekday_offsets(spark):
    df = spark.createDataFrame([(D(2025, 8, 29),), (D(2025, 10, 31),), (D(2025, 11, 7),),
                                (D(2025, 11, 8),), (D(2025, 10, 30),)], "d date")
    out = df.select("d", (F.col("d") == F.last_day("d")).cast("int").alias("m"),
                    add_weekdays("d", 1).alias("a1"), add_weekdays("d", 5).alias("a5")).collect()
    got = {r.d: (r.m, r.a1, r.a5) for r in out}
    assert got[D(2025, 8, 29)][0] == 0 and got[D(2025, 10, 31)][0] == 1
    assert got[D(2025, 11, 7)][1:] == (D(2025, 11, 10), D(2025, 11, 14))
    assert got[D(2025, 11, 8)][1:] == (D(2025, 11, 10), D(2025, 11, 14))
    assert got[D(2025, 10, 30)][1:] == (D(2025, 10, 31), D(2025, 11, 6))


def weekdays(n, start=D(2024, 1, 1)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("n,expected", [(26, 0), (27, 1)])
def test_training_rows_need_warm_up_and_targets(spark, n, expected):
    days = weekdays(n)
    closes = [100.0 * (1.01 if i % 2 else 0.99) ** i for i in range(n)]
    ctx = spark.createDataFrame([(d, 300.0 + i + (i % 3), 10.0 + (i % 4)) for i, d in enumerate(days)],
                                "date date, spy double, vix double")
    ev = spark.createDataFrame([], "symbol string, event_date date")
    fm = feat.feature_matrix(bars_df(spark, days, closes), ctx, ev)
    tr = feat.training_rows(fm).collect()
    assert len(tr) == expected
    if expected:
        assert tr[0].date == days[21]
    assert feat.latest_rows(fm).first().as_of_date == days[-1]


def test_training_window_days(spark):
    rows = spark.createDataFrame([("A", D(2022, 10, 30)), ("A", D(2022, 10, 31)),
                                  ("A", D(2025, 10, 30))], "symbol string, date date")
    kept = [r.date for r in feat.training_window(rows, 3).orderBy("date").collect()]
    assert kept == [D(2022, 10, 31), D(2025, 10, 30)]


def test_zero_tree_init_values(spark):
    rows = spark.createDataFrame([("A", D(2025, 1, i + 1), v, v) for i, v in enumerate([1., 2., 4., 8.])],
                                 "symbol string, date date, t1 double, t5 double")
    got = {(r.objective, r.alpha): round(r.init, 9)
           for r in models.zero_tree_models(rows).where("horizon = 't1'").collect()}
    assert got == {("regression", None): 3.75, ("quantile", 0.1): 1.3, ("quantile", 0.5): 3.0,
                   ("quantile", 0.9): 6.8}


def test_retrain_policy_cases(spark):
    latest = spark.createDataFrame([("MON", D(2025, 11, 10)), ("TUE", D(2025, 11, 11))],
                                   "symbol string, as_of_date date")
    sets = spark.createDataFrame([("MON",), ("TUE",)], "symbol string")
    weekly = {r.symbol: r.train for r in models.retrain_decision(latest, sets, "weekly").collect()}
    assert weekly == {"MON": True, "TUE": False}
    never = {r.symbol: r.train for r in models.retrain_decision(latest, sets.where("symbol = 'MON'"),
                                                                 "never").collect()}
    assert never == {"MON": False, "TUE": True}


def test_incomplete_newest_save_loads_nothing(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    keys = [("t1", "regression", None), ("t5", "regression", None)] + [
        (h, "quantile", q) for h in ("t1", "t5") for q in (0.1, 0.5, 0.9)]
    rows = [("A", h, o, a, D(2024, 12, 1), t0) for h, o, a in keys]
    rows += [("A", h, o, a, D(2025, 1, 20), t1) for h, o, a in keys[:-1]]
    rows += [("B", h, o, a, D(2024, 12, 1), t0) for h, o, a in keys]
    store = spark.createDataFrame(rows, "symbol string, horizon string, objective string, "
                                        "alpha double, trained_through date, saved_at timestamp")
    assert {r.symbol for r in models.loaded_sets(store).collect()} == {"B"}
    kept = models.compact_store(store).where("symbol = 'A'").count()
    assert kept == 15


def test_cleaning_keeps_newest_delivery_and_merges_ties(spark):
    t = [dt.datetime(2025, 1, 2, h, tzinfo=dt.timezone.utc) for h in (1, 2)]
    nan = float("nan")
    # made-up deliveries of one bar: a preliminary row, then two rows of the same revision
    feed = spark.createDataFrame([
        (" aaaaa", D(2025, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, t[0]),
        ("AAAAA", D(2025, 1, 2), nan, 3.0, 0.7, None, 11, t[1]),
        ("AAAAA ", D(2025, 1, 2), 1.2, 2.9, 0.8, 0.0, None, t[1]),
    ], BAR_FEED)
    r = ingest.clean_bars(feed).first()
    assert (r.symbol, r.open, r.high, r.low, r.close, r.volume) == ("AAAAA", 1.2, 3.0, 0.8, 0.0, 11)


def test_upsert_replaces_whole_row_and_is_idempotent(spark):
    def rec(day, gen, close):
        values = {c: None for c in LOG_COLUMNS}
        values.update(symbol="AAAAA", date_generated=gen, as_of_close_date=day, last_close=close)
        return tuple(values[c] for c in LOG_COLUMNS)
    a, b = D(2025, 1, 2), D(2025, 1, 3)
    g = dt.datetime(2025, 1, 4)
    old = spark.createDataFrame([rec(a, g, 1.0), rec(b, g, 2.0)], FORECAST_LOG)
    new = spark.createDataFrame([rec(a, dt.datetime(2025, 1, 1), 9.0)], FORECAST_LOG)
    merged = fl.upsert(old, new)
    got = {r.as_of_close_date: r.last_close for r in merged.collect()}
    assert got == {a: 9.0, b: 2.0}
    assert sorted(fl.upsert(merged, new).collect()) == sorted(merged.collect())


def test_csv_round_trip(spark, scratch):
    g = dt.datetime(2025, 1, 4, 3, 22, 15, 598745)
    values = {c: None for c in LOG_COLUMNS}
    values.update(symbol="AAAAA", date_generated=g, as_of_close_date=D(2025, 1, 2),
                  last_close=440.1000061035156, pred_ret_t1=0.0364081723367698)
    df = spark.createDataFrame([tuple(values[c] for c in LOG_COLUMNS)], FORECAST_LOG)
    fl.write_csv(df, f"{scratch}/csv")
    header = open(min(__import__("glob").glob(f"{scratch}/csv/*.csv"))).readline()
    assert "q_ret_t1_0.1" in header and "q_ret_t1_p10" not in header
    assert fl.read_csv(spark, f"{scratch}/csv").collect() == df.collect()


def test_direction_alerts(spark):
    # (quantiles, actual return) -> (chance of a rise, alert, correct)
    nan = float("nan")
    cases = [((-0.01, 0.01, 0.03), 0.5, (0.7, None, None)), ((0.03, 0.02, 0.01), 0.5, (0.9, "up", True)),
             ((-0.03, -0.02, -0.01), 0.5, (0.1, "down", False)), ((-0.1, 0.0, 0.1), None, (0.5, None, None)),
             ((-0.03, -0.01, 0.01), 0.0, (0.3, None, None)), ((0.01, 0.02, 0.03), None, (0.9, "up", None)),
             ((nan, 0.02, 0.03), 1.0, (None, None, None)), ((0.0, 0.0, 0.0), 1.0, (0.5, None, None))]
    rows = [{"symbol": "A", "as_of_close_date": D(2025, 1, 1) + dt.timedelta(days=i), "actual_ret_t1": actual,
             **dict(zip(("q_ret_t1_p10", "q_ret_t1_p50", "q_ret_t1_p90"), q))} for i, (q, actual, _) in enumerate(cases)]
    full = [tuple(r.get(c) for c in LOG_COLUMNS) for r in rows]
    got = (fl.direction_alerts(spark.createDataFrame(full, FORECAST_LOG)).where("horizon = 't1'")
           .orderBy("as_of_close_date").collect())
    for r, (_, _, (up, alert, correct)) in zip(got, cases, strict=True):
        assert r.up_prob == (None if up is None else pytest.approx(up))
        assert (r.alert, r.correct) == (alert, correct)
