"""Where jobs put the tables, sinks and stream checkpoints they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor and a restarted driver can reach). Each run
takes a fresh subfolder, so a job never overwrites or removes another run's
output. Only a local session with no setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="clicktrail-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in a new shared folder, read back: later steps start from its files."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
