"""Whether logged forecasts beat a forecast of no change by more than luck.

The gain of a forecast is how much smaller its squared error is than that of
forecasting zero.  Its mean is tested as Diebold and Mariano (1995) do, with the
small-sample correction of Harvey, Leybourne and Newbold (1997); forecasts over
several days overlap, so the variance includes the gains' autocovariances.  Since many
tickers are tested at once, Benjamini and Hochberg's (1995) rule decides who is skilled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import HORIZONS

#: The share of lucky tickers among those called skilled is at most this, on average.
FALSE_SHARE = 0.1


def t_tail(t: Column, freedom: Column) -> Column:
    """The chance that Student's t with a whole number of degrees of freedom exceeds ``t``.

    For whole numbers the distribution is a finite sum of powers of a cosine
    (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    angle, odd = F.atan(t / F.sqrt(freedom)), freedom % 2
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    steps = F.floor((freedom - 2 - odd) / 2).cast("int")

    def add(state, k):
        term = state["term"] * (2 * k - 1 + odd) / (2 * k + odd) * F.pow(F.cos(angle), 2)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    ks = F.when(steps >= 1, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(ks, start, add, lambda state: state["total"])
    within = (F.when(freedom == 1, 2 * angle / F.pi())
              .when(odd == 1, 2 / F.pi() * (angle + F.sin(angle) * F.cos(angle) * total))
              .otherwise(F.sin(angle) * total))
    return F.greatest((1 - within) / 2, F.lit(0.0))


def forecast_skill(filled: DataFrame) -> DataFrame:
    """Per ticker and horizon the mean gain, its p-value and whether the ticker is ``skilled``.

    ``filled`` is the log with actual returns, one record per ticker and as-of date.
    The last step ranks all p-values in one task: two short rows for each ticker.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    long = filled.select("symbol", F.col("as_of_close_date").alias("date"), F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(days).alias("h"), F.col(f"actual_ret_{h}").alias("a"),
                 F.col(f"pred_ret_{h}").alias("p")) for h, days in HORIZONS])).alias("x")).select("symbol", "date", "x.*")
    gains = long.where(finite(F.col("a")) & finite(F.col("p"))).withColumn("d", F.col("a") ** 2 - (F.col("a") - F.col("p")) ** 2)
    series = Window.partitionBy("symbol", "horizon")
    lags = range(1, max(days for _, days in HORIZONS))
    centred = gains.withColumn("gain", F.avg("d").over(series)).withColumn("e", F.col("d") - F.col("gain"))
    products = centred.select("*", *[(F.col("e") * F.lag("e", j).over(series.orderBy("date"))).alias(f"e{j}") for j in lags])
    sums = products.groupBy("symbol", "horizon", "h").agg(
        F.count("*").alias("n"), F.avg("d").alias("gain"), (F.min("d") == F.max("d")).alias("equal"),
        F.sum(F.col("e") ** 2).alias("e0"), *[F.coalesce(F.sum(f"e{j}"), F.lit(0.0)).alias(f"e{j}") for j in lags])
    n, h = F.col("n"), F.col("h")
    variance = (F.col("e0") + sum(F.when(h > j, 2 * (1 - j / h) * F.col(f"e{j}")).otherwise(0.0) for j in lags)) / n
    z = F.col("gain") * F.sqrt((n + 1 - 2 * h + h * (h - 1) / n) / variance)
    tested = sums.withColumn("p_value", F.when((n > h) & ~F.col("equal"), t_tail(z, n - 1)))

    by_value = Window.partitionBy(F.col("p_value").isNull()).orderBy("p_value")
    everyone = Window.partitionBy(F.col("p_value").isNull())
    rank = F.count("p_value").over(by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = tested.withColumn("passes", F.col("p_value") <= FALSE_SHARE * rank / F.count("p_value").over(everyone))
    limit = F.max(F.when(F.col("passes"), F.col("p_value"))).over(everyone)
    return ranked.select("symbol", "horizon", "n", "gain", "p_value",
                         F.coalesce(F.col("p_value") <= limit, F.lit(False)).alias("skilled"))
