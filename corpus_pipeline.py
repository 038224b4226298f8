"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the documents table.
Every stage is a function of (spark, docs, tables_dir) and works on all that the
one before it kept; its result is written as Parquet and read again, so a lost
executor never repeats an earlier stage. All stages but the last return the
columns of the documents; the last returns the mixed text by output shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm import decontamination, exact, mixing, quality, simhash
from podium.session import work_dir
from podium.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Text of all sources in the wanted proportions, by output shard."""
    return mixing.mixed_text(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus; what each stage kept stays in a new folder under the checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
