"""Making the package importable in Spark's Python workers.

The grouped fit and scoring functions run in Python worker processes on the
executors, which import this package.  When it is not installed there,
:func:`ship_package` adds a zip of it to the Spark context (as
``--py-files`` would), once per application.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    path = os.path.join(tempfile.mkdtemp(prefix="tidecast-code-"), "tidecast.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
