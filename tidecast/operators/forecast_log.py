"""The forecast log: flattening forecasts into records, compaction, merge, audit.

The log holds one record per ticker per run; ``(symbol, as_of_close_date)``
identifies a forecast, and the last run wins.  "Latest per key" uses
``row_number() == 1``, which Spark plans as a window group limit that
already drops losing rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidecast.config import HORIZONS, QUANTILE_SUFFIX, QUANTILES
from tidecast.functions.columns import add_weekdays, log_ratio, utc_wall_clock
from tidecast.schemas import FORECAST_LOG, LOG_COLUMNS
from tidecast.sources import snapshots

LOG_KEY = ("symbol", "as_of_close_date")


def _q_tag(q: float) -> str:
    return str(q).replace(".", "_")


def ntz_literal(value) -> "F.Column":
    """A zone-less timestamp literal, built from text so no time zone can shift it."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def log_records(forecasts: DataFrame, generated_at) -> DataFrame:
    """One log record per symbol and as-of date from per-horizon forecasts.

    ``forecasts`` has the columns of a saved-model forecast (``symbol,
    horizon, as_of_date, last_close, pred_ret, pred_price, q_ret_0_1, ...``).
    Target dates add 1 and 5 weekdays; the actuals stay empty.
    """
    per_h = []
    for h, n in HORIZONS:
        is_h = F.col("horizon") == h
        per_h += [F.max(F.when(is_h, F.col("pred_ret"))).alias(f"pred_ret_{h}"),
                  F.max(F.when(is_h, F.col("pred_price"))).alias(f"pred_price_{h}")]
        for q in QUANTILES:
            s = QUANTILE_SUFFIX[q]
            per_h += [F.max(F.when(is_h, F.col(f"q_ret_{_q_tag(q)}"))).alias(f"q_ret_{h}_{s}"),
                      F.max(F.when(is_h, F.col(f"q_price_{_q_tag(q)}"))).alias(f"q_price_{h}_{s}")]
    wide = forecasts.groupBy("symbol", F.col("as_of_date").alias("as_of_close_date")).agg(
        F.max("last_close").alias("last_close"), *per_h)
    cols = {"symbol": F.col("symbol"),
            "date_generated": ntz_literal(generated_at),
            "as_of_close_date": F.col("as_of_close_date"), "last_close": F.col("last_close")}
    for h, n in HORIZONS:
        cols[f"pred_for_{h}"] = add_weekdays("as_of_close_date", n)
        cols[f"actual_close_{h}"] = F.lit(None).cast("double")
        cols[f"actual_ret_{h}"] = F.lit(None).cast("double")
    return wide.select(*[(cols[c] if c in cols else F.col(c)).alias(c) for c in LOG_COLUMNS])


def newest(df: DataFrame, keys, order) -> DataFrame:
    """Per key the row with the greatest ``order`` (ties only among copies)."""
    w = Window.partitionBy(*keys).orderBy(*[F.desc(o) for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def compact(log: DataFrame) -> DataFrame:
    """One record per (symbol, as_of_close_date): the last run's whole row."""
    return newest(log, LOG_KEY, ["date_generated"]).select(*LOG_COLUMNS)


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` records into ``old``: a new record replaces the whole old one.

    Columns are matched by name.  Keys without a new record keep their
    latest old record; merging the same new records twice changes nothing.
    """
    both = (old.select(*LOG_COLUMNS).withColumn("_new", F.lit(0))
            .unionByName(new.select(*LOG_COLUMNS).withColumn("_new", F.lit(1))))
    return newest(both, LOG_KEY, ["_new", "date_generated"]).select(*LOG_COLUMNS)


def audit(log: DataFrame) -> DataFrame:
    """Per logged run: prices match returns, target dates match, crossed quantiles.

    A NULL operand makes its check false.
    """
    runs = log.dropDuplicates(["symbol", "date_generated"])
    price_checks = []
    for h, _ in HORIZONS:
        pairs = [(f"pred_price_{h}", f"pred_ret_{h}")] + [
            (f"q_price_{h}_{QUANTILE_SUFFIX[q]}", f"q_ret_{h}_{QUANTILE_SUFFIX[q]}")
            for q in QUANTILES]
        for p, r in pairs:
            expect = F.col("last_close") * F.exp(F.col(r))
            price_checks.append(F.coalesce(
                F.abs(F.col(p) - expect) <= F.lit(1e-9) * F.abs(expect), F.lit(False)))
    prices_ok = price_checks[0]
    for c in price_checks[1:]:
        prices_ok = prices_ok & c
    dates_ok = F.lit(True)
    for h, n in HORIZONS:
        dates_ok = dates_ok & F.coalesce(
            F.col(f"pred_for_{h}") == add_weekdays("as_of_close_date", n), F.lit(False))
    lo, hi = QUANTILE_SUFFIX[min(QUANTILES)], QUANTILE_SUFFIX[max(QUANTILES)]
    crossed = [F.coalesce(F.col(f"q_ret_{h}_{lo}") > F.col(f"q_ret_{h}_{hi}"), F.lit(False))
               .alias(f"crossed_{h}") for h, _ in HORIZONS]
    return runs.select("symbol", "date_generated", "as_of_close_date",
                       prices_ok.alias("prices_ok"), dates_ok.alias("dates_ok"), *crossed)


def backfill_actuals(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Fill the actual close and return of each horizon from the clean bars.

    The log is unpivoted to one row per (record, horizon), joined once to
    the bars on (symbol, target date), and pivoted back; running it again
    changes nothing.
    """
    targets = log.select(*LOG_KEY, F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"pred_for_{h}").alias("date"))
        for h, _ in HORIZONS])).alias("_t")).select(*LOG_KEY, "_t.horizon", "_t.date")
    closes = (targets.join(bars.select("symbol", "date", "close"), ["symbol", "date"], "inner")
              .groupBy(*LOG_KEY).agg(*[
                  F.max(F.when(F.col("horizon") == h, F.col("close"))).alias(f"_c_{h}")
                  for h, _ in HORIZONS]))
    out = log.join(closes, list(LOG_KEY), "left")
    for h, _ in HORIZONS:
        out = (out.withColumn(f"actual_close_{h}", F.col(f"_c_{h}"))
               .withColumn(f"actual_ret_{h}", log_ratio(f"_c_{h}", "last_close")))
    return out.select(*LOG_COLUMNS)


def realised_accuracy(filled: DataFrame) -> DataFrame:
    """Error, direction, coverage and width of logged forecasts that have actuals."""
    from tidecast.operators.folds import pooled_metrics
    lo, hi = QUANTILE_SUFFIX[min(QUANTILES)], QUANTILE_SUFFIX[max(QUANTILES)]
    rows = filled.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"actual_ret_{h}").alias("actual"),
                 F.col(f"pred_ret_{h}").alias("pred"), F.col(f"q_ret_{h}_{lo}").alias("lo"),
                 F.col(f"q_ret_{h}_{hi}").alias("hi")) for h, _ in HORIZONS])).alias("_r"))
    rows = rows.select("symbol", "_r.*").where(F.col("actual").isNotNull())
    return pooled_metrics(rows)


def direction_alerts(filled: DataFrame) -> DataFrame:
    """Per record and horizon: the chance of a rise, an alert if the whole band agrees, and whether it was right.

    The quantiles are put in order first.  The chance of a return at or below
    zero is read off the straight lines that join them, and is that of the
    nearest quantile outside the band.  A missing or NaN quantile gives no
    chance and no alert.
    """
    low, mid, high = (F.lit(q) for q in QUANTILES)
    horizons = F.explode(F.array(*[F.struct(
        F.lit(h).alias("horizon"), F.col(f"actual_ret_{h}").alias("actual"),
        F.array_sort(F.array(*[F.nanvl(F.col(f"q_ret_{h}_{QUANTILE_SUFFIX[q]}"), F.lit(None).cast("double"))
                               for q in QUANTILES])).alias("band")) for h, _ in HORIZONS]))
    rows = filled.select(*LOG_KEY, horizons.alias("r")).select(
        *LOG_KEY, "r.horizon", "r.actual", *[F.when(F.col("r.band")[2].isNotNull(), F.col("r.band")[i]).alias(c)
                                             for i, c in enumerate("abc")])
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    below = (F.when(a > 0, low).when(c < 0, high).when(b == 0, mid)
             .when(b > 0, low + (mid - low) * F.try_divide(-a, b - a))
             .when(b < 0, mid + (high - mid) * F.try_divide(-b, c - b)))
    alert = F.when(a > 0, "up").when(c < 0, "down")
    right = F.when(alert == "up", F.col("actual") > 0).when(alert == "down", F.col("actual") < 0)
    return rows.select(*LOG_KEY, "horizon", (1 - below).alias("up_prob"), alert.alias("alert"), right.alias("correct"))


def current(compacted: DataFrame) -> DataFrame:
    """Each symbol's newest forecast record, with the columns readers need."""
    lo, hi = QUANTILE_SUFFIX[min(QUANTILES)], QUANTILE_SUFFIX[max(QUANTILES)]
    cols = ["symbol", "as_of_close_date", "date_generated", "last_close"]
    for h, _ in HORIZONS:
        cols += [f"pred_for_{h}", f"pred_ret_{h}", f"pred_price_{h}",
                 F.col(f"q_ret_{h}_{lo}").alias(f"q_ret_{h}_{_q_tag(min(QUANTILES))}"),
                 F.col(f"q_ret_{h}_{hi}").alias(f"q_ret_{h}_{_q_tag(max(QUANTILES))}")]
    return newest(compacted, ["symbol"], ["as_of_close_date"]).select(*cols)


def dashboard(compacted: DataFrame, bars: DataFrame) -> DataFrame:
    """Per logged ticker and day its close and, for each horizon, the newest forecast made for that day.

    Days without a bar appear if they were forecast.
    """
    def rows(df, date, **own):
        return df.select("symbol", F.col(date).alias("date"), *[
            own.get(c, F.lit(None).cast(t)).alias(c) for c, t in (("close", "double"), *((h, made) for h, _ in HORIZONS))])

    made = "struct<made: date, price: double, lo: double, hi: double>"
    parts = rows(bars.join(compacted.select("symbol").distinct(), "symbol", "left_semi"), "date", close=F.col("close"))
    for h, _ in HORIZONS:
        forecast = F.struct(F.col("as_of_close_date").alias("made"), F.col(f"pred_price_{h}").alias("price"),
                            F.col(f"q_price_{h}_p10").alias("lo"), F.col(f"q_price_{h}_p90").alias("hi"))
        parts = parts.unionByName(rows(compacted.where(F.col(f"pred_for_{h}").isNotNull()), f"pred_for_{h}", **{h: forecast}))
    days = parts.groupBy("symbol", "date").agg(F.max("close").alias("close"), *[F.max(h).alias(h) for h, _ in HORIZONS])
    return days.select("symbol", "date", "close", *[
        F.col(f"{h}.{c}").alias(f"{c}_{h}") for h, _ in HORIZONS for c in ("made", "price", "lo", "hi")])


def revised_inputs(compacted: DataFrame, bars: DataFrame) -> DataFrame:
    """Logged forecasts whose last close differs from the final clean close of their bar."""
    b = bars.select("symbol", F.col("date").alias("as_of_close_date"),
                    F.col("close").alias("final_close"), "fetched_at")
    j = compacted.select(*LOG_KEY, "date_generated", "last_close").join(b, list(LOG_KEY), "inner")
    change = F.try_divide(F.col("last_close"), F.col("final_close")) - 1
    return (j.where(F.col("final_close").isNotNull() & (F.col("final_close") != 0)
                    & (F.abs(change) > 1e-9))
            .select(*LOG_KEY, "date_generated", "last_close", "final_close",
                    change.alias("change"),
                    (utc_wall_clock("fetched_at") > F.col("date_generated")).alias("revised_after")))


def dotted_name(c: str) -> str:
    """The log file's column name: quantile suffixes p10, p50, p90 written 0.1, 0.5, 0.9."""
    for q, s in QUANTILE_SUFFIX.items():
        if c.endswith(f"_{s}"):
            return c[: -len(s)] + str(q)
    return c


TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


#: Holds the header line of a log folder; its name sorts before those of the parts with the rows.
HEADER_FILE = "header.csv"


def write_csv(log: DataFrame, path: str) -> None:
    """Write the log as CSV text: one header line with dotted column names, then the rows.

    ``path`` becomes a folder whose files, in order of their names, make up the
    text.  NULL is an empty field.
    """
    (log.select(*LOG_COLUMNS).write.mode("errorifexists").option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("nullValue", "").csv(path))
    file, fs = snapshots._fs(log.sparkSession, f"{path.rstrip('/')}/{HEADER_FILE}")
    out = fs.create(file, False)
    out.write(bytearray((",".join(map(dotted_name, LOG_COLUMNS)) + "\n").encode()))
    out.close()


def read_csv(spark, path: str) -> DataFrame:
    """Read a log CSV back with the log's declared schema.

    ``path`` is a folder written by :func:`write_csv`, or text with its header line in each file.
    """
    file_schema = StructType([StructField(dotted_name(f.name), f.dataType, True) for f in FORECAST_LOG.fields])
    header, fs = snapshots._fs(spark, f"{path.rstrip('/')}/{HEADER_FILE}")
    reader = (spark.read.schema(file_schema).option("timestampNTZFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST"))
    if fs.exists(header):
        return reader.csv(f"{path.rstrip('/')}/part-*").toDF(*LOG_COLUMNS)
    return reader.option("header", True).option("enforceSchema", False).csv(path).toDF(*LOG_COLUMNS)


def write_text_logs(log: DataFrame, path: str) -> None:
    """Write each ticker's log as one CSV file with a header, in a folder named after the ticker.

    Rows are in order of their run; the ticker is in no column; NULL is an empty field.
    """
    dotted = log.select(*[F.col(c).alias(dotted_name(c)) for c in LOG_COLUMNS])
    # Files are many and small: a count keeps them from being written by a few tasks.
    n_parts = 4 * log.sparkSession.sparkContext.defaultParallelism
    (dotted.repartition(n_parts, "symbol").sortWithinPartitions("symbol", "date_generated", "as_of_close_date")
     .write.mode("errorifexists").partitionBy("symbol").option("header", True).option("nullValue", "")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path))


def read_text_logs(spark, path: str) -> DataFrame:
    """The logs of all tickers under ``path``: CSV files with a header, each in a folder named after its ticker.

    The folder may also be called ``symbol=TICKER``.  A time without a fraction has
    zero microseconds.  A file that is no such log raises an error.
    """
    fields = [StructField(dotted_name(f.name), f.dataType, True) for f in FORECAST_LOG.fields if f.name != "symbol"]
    rows = (spark.read.schema(StructType(fields)).option("recursiveFileLookup", True).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("timestampNTZFormat", TIMESTAMP_FORMAT.replace(".SSSSSS", "[.SSSSSS]")).csv(path))
    folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
    ticker = F.upper(F.trim(F.url_decode(F.regexp_replace(folder, "^symbol=", ""))))
    return rows.select(ticker.alias("symbol"), *[F.col(f"`{f.name}`") for f in fields]).toDF(
        "symbol", *[f.name for f in FORECAST_LOG.fields if f.name != "symbol"]).select(*LOG_COLUMNS)
