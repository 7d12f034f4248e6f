"""Readers for the landed tables, each with its fixed schema.

Reading with a declared schema (instead of inferring one) keeps every job's
input stable when new files land, and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schema import BLOCKED_DEVICES_TYPE, ENVELOPE_TYPE, PAGE_VIEWS_TYPE


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_page_views(spark: SparkSession, path: str) -> DataFrame:
    """Landed page views: envelope (src_partition, src_offset, ingest_time) plus the record."""
    return spark.read.schema(PAGE_VIEWS_TYPE).parquet(path)


def read_view_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic messages: partition, offset, timestamp and the binary value."""
    return spark.read.schema(ENVELOPE_TYPE).parquet(path)


def read_blocked_devices(spark: SparkSession, path: str) -> DataFrame:
    """Device blocklist: mid (matched exactly), reason, listed_at."""
    return spark.read.schema(BLOCKED_DEVICES_TYPE).parquet(path)


def read_activities(spark: SparkSession, path: str) -> DataFrame:
    """Names of topic and activity pages: wap_id (matched exactly) and activity_name."""
    return spark.read.schema("wap_id string, activity_name string").parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path``, which may be a plain path or a URI of any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _file_system(spark, path)
    return files.exists(found)


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    files, found = _file_system(spark, path)
    if not files.exists(found):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(found) if status.isDirectory())


def _is_finished(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """The subfolders of ``path`` that Spark has finished writing, by name."""
    folders = [os.path.join(path, name) for name in _subfolders(spark, path)]
    return [f for f in folders if _is_finished(spark, f)]


def last_finished_folder(spark: SparkSession, path: str, before: str) -> str | None:
    """Of the finished subfolders of ``path`` whose names sort before ``before``, the last."""
    folders = (os.path.join(path, name) for name in reversed(_subfolders(spark, path)) if name < before)
    return next((f for f in folders if _is_finished(spark, f)), None)


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, dict]:
    """Path and options for reading table ``name`` under ``root`` as a file stream.

    A file stream watches a folder. A table stored as a folder of files is
    watched directly; a table stored as one file is read by watching its
    folder with a file-name filter.
    """
    path = table_path(root, name)
    files, found = _file_system(spark, path)
    if files.exists(found) and files.getFileStatus(found).isFile():
        return root, {"pathGlobFilter": os.path.basename(path)}
    return path, {}
