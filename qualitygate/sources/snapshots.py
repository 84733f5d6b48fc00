"""Numbered tables in one folder, each visible once Spark has written it whole."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _files(spark: SparkSession, path: str):
    """The path as Hadoop's class, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, table: str) -> bool:
    """Whether Spark has finished writing the table."""
    marker, files = _files(spark, f"{table}/_SUCCESS")
    return files.exists(marker)


def complete_versions(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of every finished table ``<folder>/<prefix>=<number>``, in order."""
    root, files = _files(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    found = [(int(name.split("=")[1]), f"{folder}/{name}") for name in names if re.fullmatch(rf"{prefix}=\d+", name)]
    return sorted((number, path) for number, path in found if is_complete(spark, path))


def next_version(spark: SparkSession, folder: str, prefix: str) -> str:
    """The path of the table after the last finished one; what a stopped run left there is to be overwritten."""
    found = complete_versions(spark, folder, prefix)
    return f"{folder}/{prefix}={(found[-1][0] if found else 0) + 1:08d}"
