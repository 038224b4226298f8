"""Delivered text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """Read text files into one ``value`` row per line, led by ``file_name`` if asked for.

    A line ends at a line feed and nowhere else. Empty and white-space-only
    lines are kept and values are unchanged apart from the terminator. Files are
    split across tasks by Spark, so a large delivery is read in parallel.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    return lines.select(*([F.col("_metadata.file_name").alias("file_name")] if with_file else []), "value")
