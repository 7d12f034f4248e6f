"""Intermediate results on the cluster's shared storage.

Long jobs keep results in the folder of ``spark.checkpoint.dir``, so that a
lost executor costs the running stage and not the whole job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktrail.sources.workspace import run_folder, shared_folder


def ensure_checkpoints(spark: SparkSession) -> None:
    """Lets ``checkpoint()`` write to the folder that the session names."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(spark))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new shared folder, read back: later plans start from its files."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``size``.

    Spark's own limit counts rows, so long texts make batches of many megabytes,
    which the executor and its Python workers each hold once or twice.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
