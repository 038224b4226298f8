"""A medal archive in buckets, of which a correction feed rewrites only those that it touches.

Records are dealt to buckets by their id. A version of the archive is a small
table that names, for every bucket, the versions that hold its records:

    parts/version=N/bucket=K/    records that version N wrote to a bucket
    changes/version=N/           what version N changed: each record before and after
    versions/version=N/          the parts of version N, written last

A version counts once its own table is complete, so an interrupted write leaves
the archive as it was. Every record carries the time and number of the correction
that shaped it. An older one that arrives later can't win, and applying a feed
again changes nothing. Deleted records stay, marked, so that a newer update can bring
them back and loads don't add them again.

Totals by country and games follow from the changes of each version, so the
records are counted once only, for the first one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.grouping import bounded_side, global_rank, join_side
from podium.plans.archive import ARCHIVE_COLUMNS, COUNT_FIELDS, VERSION_PREFIX, new_records, present_records, winning_corrections
from podium.schema import ARCHIVE_SCHEMA
from podium.session import checkpoint_dir
from podium.storage import complete_children, numbered

BUCKETS = 64
_STATE = T.StructType([
    *ARCHIVE_SCHEMA.fields, T.StructField("deleted", T.BooleanType()), T.StructField("changed_at", T.TimestampType()), T.StructField("correction_id", T.LongType())])
_COUNTS = "struct<present: boolean, gold: int, silver: int, bronze: int, total: int>"
_CHANGES = f"record_id bigint, country string, year int, before {_COUNTS}, after {_COUNTS}"


def _folder(archive_dir: str, kind: str, version: int) -> str:
    return os.path.join(archive_dir, kind, numbered(VERSION_PREFIX, version))


def _newest(spark: SparkSession, archive_dir: str, kind: str) -> int:
    complete = complete_children(spark, os.path.join(archive_dir, kind), VERSION_PREFIX)
    return int(complete[-1][len(VERSION_PREFIX) :]) if complete else 0


def newest_version(spark: SparkSession, archive_dir: str) -> int:
    """Number of the newest complete version; 0 for none."""
    return _newest(spark, archive_dir, "versions")


def _parts(spark: SparkSession, archive_dir: str, version: int) -> tuple[int, set[tuple[int, int]]]:
    """Number of buckets, and the (bucket, version that wrote it) pairs of a version: a few for each bucket."""
    rows = spark.read.parquet(_folder(archive_dir, "versions", version)).collect()
    return rows[0].buckets, {(r.bucket, r.part) for r in rows if r.bucket is not None}


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, archive_dir: str, parts: set[tuple[int, int]]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], _STATE)
    return spark.read.schema(_STATE).parquet(*(f"{_folder(archive_dir, 'parts', part)}/bucket={bucket}" for bucket, part in sorted(parts)))


def _write_version(spark: SparkSession, archive_dir: str, version: int, buckets: int, records: DataFrame, kept: set[tuple[int, int]], changes: DataFrame | None = None, in_order: bool = False) -> None:
    """Write ``records`` as parts of a new version, beside the parts that it keeps.

    ``in_order`` tells that they lie bucket by bucket already, as stored parts do, and needn't be moved.
    """
    dealt = records.withColumn("bucket", _bucket(buckets))
    folder = _folder(archive_dir, "parts", version)
    (dealt if in_order else dealt.repartition("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(folder)
    written = {r.bucket for r in spark.read.parquet(folder).select("bucket").distinct().collect()} if not dealt.isEmpty() else set()
    if changes is not None:
        changes.write.mode("overwrite").parquet(_folder(archive_dir, "changes", version))
    rows = [(buckets, b, p) for b, p in sorted(kept | {(b, version) for b in written})] or [(buckets, None, None)]
    spark.createDataFrame(rows, "buckets int, bucket int, part int").coalesce(1).write.mode("overwrite").parquet(_folder(archive_dir, "versions", version))


def create_archive(spark: SparkSession, records: DataFrame, archive_dir: str, buckets: int = BUCKETS) -> None:
    """Write ``records`` as the first version of a new archive.

    A bucket is written by one task, so choose as many as give buckets of a few hundred megabytes.
    """
    stamp = {"deleted": F.lit(False), "changed_at": F.lit(None).cast("timestamp"), "correction_id": F.lit(None).cast("bigint")}
    _write_version(spark, archive_dir, 1, buckets, records.select(*ARCHIVE_COLUMNS).withColumns(stamp), set())


def read_archive(spark: SparkSession, archive_dir: str, version: int | None = None, with_deleted: bool = False) -> DataFrame:
    """The records of a version, by default the newest one."""
    _, parts = _parts(spark, archive_dir, version or newest_version(spark, archive_dir))
    records = _read(spark, archive_dir, parts)
    return records if with_deleted else present_records(records).select(*ARCHIVE_COLUMNS)


def read_changes(spark: SparkSession, archive_dir: str, version: int) -> DataFrame:
    """(record_id, country, year, before, after) for every record that a version changed; the first one has none."""
    return spark.read.schema(_CHANGES).parquet(_folder(archive_dir, "changes", version))


def apply_feed(spark: SparkSession, archive_dir: str, corrections: DataFrame) -> int:
    """Apply corrections to the newest version and write the next one; returns the number of the version that holds them.

    Of the stored records only the buckets that the feed names are read, and only
    those with a record that it changes are written. A feed that brings nothing
    new writes no version. Corrections of unknown records are ignored.
    """
    checkpoint_dir(spark)
    version = newest_version(spark, archive_dir)
    buckets, parts = _parts(spark, archive_dir, version)
    winners = winning_corrections(corrections).withColumn("bucket", _bucket(buckets)).checkpoint()
    named = {r.bucket for r in winners.select("bucket").distinct().collect()}
    winner = F.struct("changed_at", "correction_id", "action", *COUNT_FIELDS).alias("w")
    state = _read(spark, archive_dir, {(b, p) for b, p in parts if b in named})
    met = state.join(join_side(winners.select("record_id", winner)), "record_id")
    stamp = lambda changed_at, correction_id: F.struct(changed_at, correction_id)
    news = met.where(F.col("changed_at").isNull() | (stamp(F.col("w.changed_at"), F.col("w.correction_id")) > stamp(F.col("changed_at"), F.col("correction_id"))))
    updated = F.col("w.action") == "update"
    counts = lambda present, of: F.struct(present.alias("present"), *(of(c).alias(c) for c in COUNT_FIELDS))
    gone = F.when(F.col("w.action") == "delete", True).when(updated, False).otherwise(F.col("deleted"))
    changed = news.select(
        "record_id", "country", "year", counts(~F.col("deleted"), F.col).alias("before"),
        counts(~gone, lambda c: F.when(updated, F.col(f"w.{c}")).otherwise(F.col(c))).alias("after"),
        F.col("w.changed_at").alias("new_changed_at"), F.col("w.correction_id").alias("new_correction_id")).checkpoint()
    touched = {r.bucket for r in changed.select(_bucket(buckets).alias("bucket")).distinct().collect()}
    if not touched:
        return version
    rewritten = {(b, p) for b, p in parts if b in touched}
    new, small = bounded_side(changed.select("record_id", "after", "new_changed_at", "new_correction_id"))
    now = _read(spark, archive_dir, rewritten).join(F.broadcast(new) if small else new, "record_id", "left")
    value = {c: F.col(f"after.{c}") for c in COUNT_FIELDS} | {
        "deleted": ~F.col("after.present"), "changed_at": F.col("new_changed_at"), "correction_id": F.col("new_correction_id")}
    now = now.select(*(F.when(F.col("after").isNotNull(), value[c]).otherwise(F.col(c)).alias(c) if c in value else F.col(c) for c in _STATE.names))
    _write_version(spark, archive_dir, version + 1, buckets, now, parts - rewritten, changed.select("record_id", "country", "year", "before", "after"), in_order=small)
    return version + 1


def load_lines(spark: SparkSession, archive_dir: str, clean: DataFrame) -> int:
    """Add the delivered records that the archive lacks, deleted ones included, as parts of their own; returns the version.

    See ``archive.new_records`` for what counts as new. No stored part is rewritten, and loading the same
    lines again writes no version.
    """
    version = newest_version(spark, archive_dir)
    buckets, parts = _parts(spark, archive_dir, version)
    held = _read(spark, archive_dir, parts)
    largest = held.agg(F.coalesce(F.max("record_id"), F.lit(0))).first()[0]
    order = [F.col("athlete"), F.col("year"), F.lower("sport")]
    added = global_rank(new_records(held, clean), order, "record_id").withColumn("record_id", F.col("record_id").cast("bigint") + largest)
    added = added.select(*(F.current_timestamp().alias(c) if c == "loaded_at" else F.col(c) for c in ARCHIVE_COLUMNS)).checkpoint()
    if added.isEmpty():
        return version
    none = F.struct(F.lit(False).alias("present"), *(F.lit(None).cast("int").alias(c) for c in COUNT_FIELDS))
    changes = added.select("record_id", "country", "year", none.alias("before"), F.struct(F.lit(True).alias("present"), *COUNT_FIELDS).alias("after"))
    state = added.select("*", F.lit(False).alias("deleted"), F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("correction_id"))
    _write_version(spark, archive_dir, version + 1, buckets, state, parts, changes)
    return version + 1


def monthly_changes(spark: SparkSession, records: DataFrame, corrections: DataFrame, archive_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Build an archive from ``records``, apply the corrections of one UTC month after the other, and list what each month changed.

    One row (feed, record_id, change, gold, silver, bronze, total) for each month and record that
    differs before and after it: ``deleted``, ``restored`` or ``updated``.
    """
    create_archive(spark, records, archive_dir, buckets)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86_400).cast("int"))
    dated = corrections.withColumn("feed", F.trunc(day, "month"))
    version, changes = 1, []
    for month in sorted(r.feed for r in dated.where("record_id is not null").select("feed").distinct().collect() if r.feed):
        before, version = version, apply_feed(spark, archive_dir, dated.where(F.col("feed") == month).drop("feed"))
        if version != before:
            changes.append(read_changes(spark, archive_dir, version).select(F.lit(month).alias("feed"), "record_id", "before", "after"))
    every = spark.createDataFrame([], f"feed date, record_id bigint, before {_COUNTS}, after {_COUNTS}")
    for change in changes:
        every = every.union(change)
    was, now = F.col("before.present"), F.col("after.present")
    kind = F.when(was & ~now, "deleted").when(~was & now, "restored").when(was & now & (F.col("before") != F.col("after")), "updated")
    return every.withColumn("change", kind).where("change is not null").select(
        "feed", "record_id", "change", *(F.when(now, F.col(f"after.{c}")).alias(c) for c in COUNT_FIELDS))


def _summed(rows: DataFrame) -> DataFrame:
    """Sums over (country, year, sign, counts): the records, and of each count the sum and the number of known ones."""
    sums = [F.sum("sign").alias("records")]
    for c in COUNT_FIELDS:
        known = F.when(F.col(f"counts.{c}").isNotNull(), F.col("sign")).otherwise(0)
        sums += F.sum(known * F.coalesce(f"counts.{c}", F.lit(0)).cast("bigint")).alias(c), F.sum(known).alias(f"known_{c}")
    return rows.groupBy("country", "year").agg(*sums)


def refresh_totals(spark: SparkSession, archive_dir: str) -> int:
    """Bring the stored totals by country and games up to the newest version; returns its number.

    New totals are the last stored ones plus the changes since. The records
    themselves are counted only where no totals are stored yet.
    """
    version, stored = newest_version(spark, archive_dir), _newest(spark, archive_dir, "totals")
    one = F.lit(1).cast("bigint")
    if not stored:
        records = read_archive(spark, archive_dir, version)
        totals = _summed(records.select("country", "year", one.alias("sign"), F.struct(*COUNT_FIELDS).alias("counts")))
    elif stored < version:
        changes = spark.read.schema(_CHANGES).parquet(*(_folder(archive_dir, "changes", n) for n in range(stored + 1, version + 1)))
        sides = F.array(F.struct((-one).alias("sign"), F.col("before").alias("counts")), F.struct(one.alias("sign"), F.col("after").alias("counts")))
        moved = _summed(changes.select("country", "year", F.inline(sides)).where("counts.present"))
        totals = spark.read.parquet(_folder(archive_dir, "totals", stored)).unionByName(moved)
        totals = totals.groupBy("country", "year").agg(*(F.sum(c).alias(c) for c in totals.columns[2:])).where("records > 0")
    else:
        return version
    totals.write.mode("overwrite").parquet(_folder(archive_dir, "totals", version))
    return version


def country_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """(country, year, records, total_gold, total_silver, total_bronze, total_medals) as last refreshed; a sum is null if no count is known."""
    totals = spark.read.parquet(_folder(archive_dir, "totals", _newest(spark, archive_dir, "totals")))
    name = lambda c: "total_medals" if c == "total" else f"total_{c}"
    return totals.select("country", "year", "records", *(F.when(F.col(f"known_{c}") > 0, F.col(c)).alias(name(c)) for c in COUNT_FIELDS))
