"""Snapshot tables: versions, newest-complete reads and no overwrite of a version."""

import pytest

from tidecast.schemas import FORECAST_LOG
from tidecast.sources import snapshots


def test_versions_and_latest(spark, scratch):
    root = f"{scratch}/t"
    assert snapshots.versions(spark, root) == []
    empty = snapshots.read_latest(spark, root, FORECAST_LOG)
    assert empty.count() == 0 and empty.schema == FORECAST_LOG
    a = spark.range(3).toDF("x")
    b = spark.range(5).toDF("x")
    snapshots.write_snapshot(a, root)
    snapshots.write_snapshot(b, root)
    assert snapshots.versions(spark, root) == [1, 2]
    assert spark.read.parquet(snapshots.latest_path(spark, root)).count() == 5


def test_existing_version_is_never_overwritten(spark, scratch):
    root = f"{scratch}/t"
    snapshots.write_snapshot(spark.range(2).toDF("x"), root)
    with pytest.raises(Exception):
        snapshots.write_snapshot(spark.range(9).toDF("x"), root, version=1)
    assert spark.read.parquet(snapshots.snapshot_path(root, 1)).count() == 2


def test_unfinished_version_is_ignored(spark, scratch):
    import os
    root = f"{scratch}/t"
    snapshots.write_snapshot(spark.range(2).toDF("x"), root)
    os.makedirs(os.path.join(root, "v=0000000002"))
    assert snapshots.versions(spark, root) == [1]


def test_killed_write_blocks_no_later_one(spark, scratch):
    import os
    root = f"{scratch}/t"
    snapshots.write_snapshot(spark.range(2).toDF("x"), root)
    os.makedirs(os.path.join(root, "v=0000000002"))
    os.makedirs(os.path.join(root, "_attempt-made-up", "_temporary"))
    snapshots.write_snapshot(spark.range(7).toDF("x"), root)
    assert snapshots.versions(spark, root) == [1, 3]
    assert spark.read.parquet(snapshots.latest_path(spark, root)).count() == 7


def test_two_writers_get_two_versions(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor
    root = f"{scratch}/t"
    with ThreadPoolExecutor(4) as pool:
        paths = list(pool.map(lambda n: snapshots.write_snapshot(spark.range(n).toDF("x"), root), range(1, 5)))
    assert snapshots.versions(spark, root) == [1, 2, 3, 4] and len(set(paths)) == 4
    assert sorted(spark.read.parquet(p).count() for p in paths) == [1, 2, 3, 4]
