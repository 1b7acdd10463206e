"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidecast.session import ship_package
from tidecast.sources import snapshots


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    The rows survive the loss of any executor, and later stages neither
    recompute nor carry the plan that made them.
    """
    snapshots.work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet to a new shared folder, and read back."""
    path = snapshots.new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making sure that Python workers can import this package."""
    ship_package(df.sparkSession)
    return df


def unused(df: DataFrame, *stems: str) -> list[str]:
    """Column names that start with ``stems`` and clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for stem in stems:
        name = stem
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
