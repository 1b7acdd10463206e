"""Tables that a stream adds to: one folder for each micro-batch, named by its number.

A micro-batch that is replayed after a failure has the same number and overwrites
its own folder, so nothing is counted twice.  What the rows of several batches amount
to is for the reader to say.  The numbers come from the stream's checkpoint: a stream
that starts afresh, without its old checkpoint, needs a new table folder too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidecast.operators.joins import join_small
from tidecast.sources import snapshots

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all batches with their number as ``batch``; empty if there are none yet."""
    numbered = StructType([*schema.fields]).add(BATCH, LongType())
    folder, fs = snapshots._fs(spark, path)
    return spark.read.schema(numbered).parquet(path) if fs.exists(folder) else spark.createDataFrame([], numbered)


def newest(rows: DataFrame, *key: str) -> DataFrame:
    """For each key, all its rows of the last batch that has any."""
    last = F.max(BATCH).over(Window.partitionBy(*key))
    return rows.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop("_last", BATCH)


def newest_of_few(rows: DataFrame, key: str) -> DataFrame:
    """:func:`newest` for a key with many rows each: only the keys and their last batches are shuffled."""
    last = rows.groupBy(F.struct(key).alias("_key")).agg(F.max(BATCH).alias(BATCH))
    return join_small(rows.withColumn("_key", F.struct(key)), last, ["_key", BATCH], "left_semi").drop("_key", BATCH)
