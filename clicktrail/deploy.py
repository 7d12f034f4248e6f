"""Making the library importable in executors' Python workers.

Steps that run Python on executors (payload codecs, the per-device stream
state) pickle functions that refer to this package. When the package is not
installed on the cluster's nodes, ``ship_package`` zips it once per Spark
context on the driver's own disk and hands that file to ``addPyFile``, which
serves it to the executors; the shared folder, often a URI that only Spark can
open, is not involved.
"""

from __future__ import annotations

import importlib.util
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Adds this package to the executors' Python path, once per Spark application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(importlib.util.find_spec("clicktrail").origin)
    folder = os.path.realpath(tempfile.mkdtemp(prefix="clicktrail-package-"))
    archive = os.path.join(folder, "clicktrail.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
