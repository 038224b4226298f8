"""Folders of written batches and versions on any Hadoop-compatible file system."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_children(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``base`` starting with ``prefix`` that hold a ``_SUCCESS`` marker, sorted."""
    jvm, path, fs = _fs(spark, base)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        child = status.getPath()
        if child.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            names.append(child.getName())
    return sorted(names)


def latest_complete(spark: SparkSession, base: str, prefix: str) -> str | None:
    """Path of the newest completely written sub-folder, or None."""
    names = complete_children(spark, base, prefix)
    return os.path.join(base, names[-1]) if names else None


def numbered(prefix: str, number: int) -> str:
    """Sub-folder name for a batch or version number; names sort in number order."""
    return f"{prefix}{number:09d}"
