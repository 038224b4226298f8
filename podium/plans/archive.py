"""Plans over the typed medal archive and its correction feed.

The archive may hold NULLs in any column but ``record_id`` and
``loaded_at``. Corrections arrive as updates or deletes per record; the
latest one (by ``changed_at``, then ``correction_id``) wins.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.grouping import first_per_group_with_ties, global_rank, join_side, top_k
from podium.schema import ARCHIVE_SCHEMA, FIELDS
from podium.storage import complete_children, latest_complete, numbered

COUNT_FIELDS = ("gold", "silver", "bronze", "total")
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE_SCHEMA.fields)

# Largest number of winning corrections joined to the archive by broadcast;
# beyond it the join shuffles both sides by record_id.
CORRECTIONS_BROADCAST_ROWS = 2_000_000

VERSION_PREFIX = "version="


def records_medals_per_country_year(records: DataFrame) -> DataFrame:
    """Sum of non-null ``total`` per (country, year); NULL keys form their own groups."""
    sums = records.groupBy("country", "year").agg(F.sum("total").alias("total_medals"))
    return sums.orderBy(F.asc_nulls_first("total_medals"), "country", "year")


def records_top_gold_athletes(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named athletes with the most golds; NULL golds count as none."""
    named = records.where(F.col("athlete").isNotNull())
    sums = named.groupBy("athlete").agg(F.coalesce(F.sum("gold"), F.lit(0).cast("long")).alias("total_gold"))
    return top_k(sums, [F.desc("total_gold"), F.asc("athlete")], k)


def records_young_gold_athletes(records: DataFrame, under: int = 20) -> DataFrame:
    """Distinct named athletes with a gold below age ``under``; NULL age or gold never qualifies."""
    young = records.where(F.col("athlete").isNotNull() & (F.col("age") < under) & (F.col("gold") >= 1))
    return young.agg(F.count_distinct("athlete").alias("athlete_count"))


def records_youngest_gold_per_year(records: DataFrame) -> DataFrame:
    """Every gold record whose age is the smallest of its year's gold records; ties kept, rank 1."""
    gold = records.where((F.col("gold") >= 1) & F.col("age").isNotNull() & F.col("year").isNotNull())
    cols = ["record_id", "athlete", "age", "year", "sport", "gold"]
    youngest = first_per_group_with_ties(gold.select(*cols), ["year"], "age")
    return youngest.select(*cols, F.lit(1).alias("rank"))


def repeated_records(records: DataFrame) -> DataFrame:
    """Every record whose exact (athlete, year, sport) another record has too, one row each.

    ``records`` is the size of its group. ``same_counts`` is true when all
    records of the group carry the same gold, silver, bronze and total, NULLs
    counting as equal: the smallest and largest count tuple of the group are
    then equal. Groups are joined back to their records, never gathered.
    """
    keys = ["athlete", "year", "sport"]
    counts = F.struct(*COUNT_FIELDS)
    groups = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.min(counts).eqNullSafe(F.max(counts)).alias("same_counts"))
    repeated = join_side(groups.where(F.col("records") >= 2))
    return records.select("record_id", *keys).join(repeated, keys).select(*keys, "record_id", "records", "same_counts")


def archive_reconciliation(records: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare delivered clean records with the archive per exact (athlete, year, sport).

    Each side is aggregated to one row per key before the full outer join,
    so a key carried by a large share of the rows is reduced map-side and
    the join sees one row per key and side. ``status`` says where a key
    occurs (``both``, ``lines_only``, ``archive_only``); ``totals_match``
    compares the summed recorded totals, NULLs counting as equal.
    Archive records with a NULL athlete, year or sport are left out.
    """
    keys = ["athlete", "year", "sport"]
    delivered = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum("total").alias("line_total")
    )
    keyed = records.where(F.col("athlete").isNotNull() & F.col("year").isNotNull() & F.col("sport").isNotNull())
    archived = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_rows"), F.sum("total").alias("record_total")
    )
    joined = delivered.join(archived, keys, "full_outer")
    status = (
        F.when(F.col("line_rows").isNull(), F.lit("archive_only"))
        .when(F.col("record_rows").isNull(), F.lit("lines_only"))
        .otherwise(F.lit("both"))
    )
    return joined.select(
        *keys,
        F.coalesce("line_rows", F.lit(0).cast("long")).alias("line_rows"),
        F.coalesce("record_rows", F.lit(0).cast("long")).alias("record_rows"),
        "line_total",
        "record_total",
        status.alias("status"),
        F.col("line_total").eqNullSafe(F.col("record_total")).alias("totals_match"),
    )


def latest_correction() -> Column:
    """Aggregate picking the winning correction of a group as struct ``w``.

    A struct's ordering compares its fields in order, so the maximum of
    (changed_at, correction_id, ...) is the correction with the latest
    ``changed_at``, ties to the larger ``correction_id``. Taking a maximum
    also makes repeated identical corrections harmless, and a correction
    older than the current winner can never replace it.
    """
    return F.max(
        F.struct(
            "changed_at",
            "correction_id",
            F.lower(F.trim("action")).alias("action"),
            *COUNT_FIELDS,
        )
    ).alias("w")


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """The winning correction per record, one row per corrected record_id."""
    return corrections.groupBy("record_id").agg(latest_correction()).select("record_id", "w.*")


def mark_winners(records: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply one winning correction per record: an update replaces the counts, a delete sets ``deleted``.

    Deleted records stay, so that a newer update can still bring one back.
    """
    w = winners.select(
        "record_id",
        F.col("action").alias("_action"),
        *(F.col(c).alias(f"_new_{c}") for c in COUNT_FIELDS),
    )
    updated = F.col("_action") == "update"
    before = F.col("deleted") if "deleted" in records.columns else F.lit(False)
    return records.join(w, "record_id", "left").select(
        *(
            F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in COUNT_FIELDS else F.col(c)
            for c in ARCHIVE_COLUMNS
        ),
        F.coalesce(F.col("_action") == "delete", before).alias("deleted"),
    )


def present_records(records: DataFrame) -> DataFrame:
    """The records that are not marked as deleted."""
    return records.where(~F.col("deleted")).drop("deleted") if "deleted" in records.columns else records


def apply_medal_corrections(
    records: DataFrame, corrections: DataFrame, max_broadcast_rows: int = CORRECTIONS_BROADCAST_ROWS
) -> DataFrame:
    """The archive with its correction feed applied; one row per surviving record.

    Corrections for unknown records are ignored (the join starts from the
    archive). The per-record winners are broadcast when their checked size
    allows; otherwise both sides are shuffled by ``record_id``.
    """
    winners = join_side(winning_corrections(corrections), max_broadcast_rows)
    return present_records(mark_winners(records, winners))


def medal_record_history(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every state that each record has had: its counts with the span of time in which they stood.

    The first state has no ``valid_from`` and the archive's counts. A correction
    ends the state before it; an update begins another, a delete none. Of
    corrections made at the same time the one with the largest id counts. States
    are laid out from the corrections alone, so the archive meets them in one join.
    """
    what = F.struct("correction_id", F.lower(F.trim("action")).alias("action"), *COUNT_FIELDS)
    changes = corrections.groupBy("record_id", "changed_at").agg(F.max(what).alias("w"))
    in_time = Window.partitionBy("record_id").orderBy("changed_at")
    updated = F.col("w.action") == "update"
    changes = changes.select(
        "record_id", "changed_at", "w", F.lead("changed_at").over(in_time).alias("next"), F.row_number().over(in_time).alias("place"),
        F.count_if(updated).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("updates"))
    none = F.lit(None)
    first = F.struct(F.lit(1).alias("version"), none.cast("timestamp").alias("valid_from"), F.col("changed_at").alias("valid_to"),
                     *(none.cast("int").alias(f"_new_{c}") for c in COUNT_FIELDS))
    later = F.struct((F.col("updates") + 1).cast("int").alias("version"), F.col("changed_at").alias("valid_from"), F.col("next").alias("valid_to"),
                     *(F.col(f"w.{c}").alias(f"_new_{c}") for c in COUNT_FIELDS))
    begun = F.array_compact(F.array(F.when(F.col("place") == 1, first), F.when(updated, later)))
    states = changes.select("record_id", F.inline(begun))
    version = F.coalesce("version", F.lit(1))
    return records.join(states, "record_id", "left").select(
        "record_id", version.alias("version"), "valid_from", "valid_to", "athlete", "country", "year", "sport",
        *(F.when(version == 1, F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c) for c in COUNT_FIELDS))


def new_records(records: DataFrame, clean: DataFrame) -> DataFrame:
    """The delivered records whose athlete, year and sport (in any case) the archive does not hold, one for each.

    The line received last stands for its key; ties go to the last file by name,
    then to the last line. ``clean`` needs file_name, line_no and received_at.

    Known records are dropped before lines are compared. Comparing first would
    sort every line in the tasks that read them, which hold much more than a task after a shuffle.
    """
    known = records.select("athlete", "year", F.lower("sport").alias("_sport"))
    unknown = clean.withColumn("_sport", F.lower("sport")).join(known, ["athlete", "year", "_sport"], "left_anti")
    line = F.struct("received_at", "file_name", "line_no", *FIELDS)
    last = unknown.groupBy("athlete", "year", F.lower("sport")).agg(F.max(line).alias("line"))
    return last.select("line.file_name", "line.line_no", *(f"line.{c}" for c in FIELDS))


def load_new_records(spark: SparkSession, records: DataFrame, clean: DataFrame, archive_dir: str, added_dir: str) -> DataFrame:
    """Write the archive and the new delivered records as its next version; return what was added.

    ``records`` is what an archive without a version begins with; otherwise its
    newest version counts, with the records marked as deleted, which are known and keep their mark. Added records get the ids that follow the largest one. They are written to
    ``added_dir`` too, with the lines they came from. Loading the same lines
    into the new version adds nothing.
    """
    if newest_version(spark, archive_dir):
        records = current_archive(spark, archive_dir, with_deleted=True)
    largest = records.agg(F.coalesce(F.max("record_id"), F.lit(0))).first()[0]
    order = [F.col("athlete"), F.col("year"), F.lower("sport")]
    ranked = global_rank(new_records(records, clean), order, "record_id", ties=False)
    ranked.withColumn("record_id", F.col("record_id") + largest).withColumn("loaded_at", F.current_timestamp()).write.parquet(added_dir)
    added = spark.read.parquet(added_dir)
    new = added.drop("file_name", "line_no")
    new = new.withColumn("deleted", F.lit(False)) if "deleted" in records.columns else new
    write_archive_version(spark, records.unionByName(new), archive_dir)
    return added


def orphan_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections naming a record that the archive does not hold."""
    ids = records.select("record_id")
    return corrections.dropDuplicates().join(ids, "record_id", "left_anti")


def corrected_medals_per_country_year(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """KPI 2 over the archive after its corrections are applied."""
    return records_medals_per_country_year(apply_medal_corrections(records, corrections))


def current_archive(spark: SparkSession, archive_dir: str, with_deleted: bool = False) -> DataFrame:
    """The newest completely written version of an archive folder, without the records marked as deleted."""
    path = latest_complete(spark, archive_dir, VERSION_PREFIX)
    if path is None:
        raise FileNotFoundError(f"no complete archive version under {archive_dir}")
    records = spark.read.parquet(path)
    return records if with_deleted else present_records(records)


def newest_version(spark: SparkSession, archive_dir: str) -> int:
    """Number of the newest complete version of an archive folder; 0 for none."""
    versions = complete_children(spark, archive_dir, VERSION_PREFIX)
    return int(versions[-1][len(VERSION_PREFIX) :]) if versions else 0


def write_archive_version(spark: SparkSession, archive: DataFrame, archive_dir: str, number: int | None = None) -> str:
    """Write ``archive`` as version ``number`` of ``archive_dir``, by default the next, and return its path.

    Readers use the newest version with a success marker, so a new version
    replaces the old one only once it is completely written; an interrupted
    write leaves the previous version current.
    """
    number = newest_version(spark, archive_dir) + 1 if number is None else number
    target = os.path.join(archive_dir, numbered(VERSION_PREFIX, number))
    archive.write.mode("overwrite").parquet(target)
    return target


def correct_archive(spark: SparkSession, archive_dir: str, corrections: DataFrame, report_dir: str) -> dict:
    """Apply a correction feed to the current archive version and write the next version.

    Corrections naming unknown records are written to ``report_dir``.
    Applying the same feed again yields an archive with the same rows.
    """
    current = current_archive(spark, archive_dir)
    orphan_corrections(current, corrections).write.mode("overwrite").parquet(report_dir)
    target = write_archive_version(spark, apply_medal_corrections(current, corrections), archive_dir)
    return {"archive": target, "orphans": report_dir}
