"""Structured Streaming jobs over delivered medal files and the correction feed.

Delivered files land in an incoming folder as Parquet files with the
columns of ``medal_lines`` (file_name, line_no, received_at, value), one
landing file per delivered file. The file source takes the oldest files
first, at most ``max_files_per_trigger`` at a time if that is given, and never splits a file across
micro-batches, so per-file results are final once the file is processed.

Exactly-once output: every job keeps its progress and state in a checkpoint
folder, and each micro-batch writes to its own ``batch=N`` sub-folder with
overwrite. A batch replayed after a failure rewrites the same folder, so a
stop and restart neither loses nor repeats a line.

Readers of the outputs are the ``read_*`` functions below.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.fields import lower_equals
from podium.operators import cleaning
from podium.plans import archive, buckets, kpis, lines, reports
from podium.schema import CORRECTIONS_SCHEMA, FIELDS, MEDAL_LINES_SCHEMA
from podium.storage import complete_children, latest_complete, numbered

BATCH_PREFIX = "batch="


def _file_stream(spark: SparkSession, schema, incoming_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(incoming_dir)


def delivered_lines_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered lines, oldest landing files first.

    ``incoming_dir`` is a folder of landing files or a glob such as
    ``/landing/*`` when each delivery lands in its own folder.
    """
    return _file_stream(spark, MEDAL_LINES_SCHEMA, incoming_dir, max_files_per_trigger)


def corrections_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of corrections, in whatever order their files land."""
    return _file_stream(spark, CORRECTIONS_SCHEMA, incoming_dir, max_files_per_trigger)


def _batch_writer(out_dir: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function writing each named output of a batch to ``<out>/<name>/batch=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, df in build(batch).items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name, numbered(BATCH_PREFIX, batch_id)))

    return write


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on local disk besides memory; for state that grows with the data.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows of the state looks every key up once more when it is written.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _start(
    stream: DataFrame,
    writer,
    checkpoint: str,
    output_mode: str,
    available_now: bool,
    state_partitions: int | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a foreachBatch query; ``available_now`` processes what has landed and stops.

    A stateful query keeps its number of state partitions for its whole
    life (it is recorded in the checkpoint on the first run), and adaptive
    execution cannot coalesce them. ``state_partitions`` sets that number, and
    ``large_state`` a state store that spills to disk, for this query only: the
    stream copies the session settings when it starts, so the session's own
    settings are restored right after.
    """
    w = stream.writeStream.foreachBatch(writer).outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    conf = stream.sparkSession.conf
    own = {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
    own |= {STATE_STORE: ROCKSDB, COUNT_STATE_ROWS: "false"} if large_state else {}
    previous = {name: conf.get(name, None) for name in own}
    try:
        for name, value in own.items():
            conf.set(name, value)
        return w.start()
    finally:
        for name, value in previous.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _read_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """All completely written batch folders of one output, without the batch column."""
    names = complete_children(spark, base, BATCH_PREFIX)
    if not names:
        return None
    return spark.read.parquet(*(os.path.join(base, n) for n in names))


def _read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_complete(spark, base, BATCH_PREFIX)
    return spark.read.parquet(path) if path else None


# Continuous ingest: clean records appended, rejected lines quarantined.

CHECKED = "checked"


def _write_checked(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    target = os.path.join(out_dir, CHECKED, numbered(BATCH_PREFIX, batch_id))
    reports.write_checked(reports.checked_lines(batch), target)


def start_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the clean records of each arriving file and quarantine its rejected lines.

    Each micro-batch is parsed once and written once, as checked lines
    partitioned by outcome (clean or rejected) and year, into its own
    ``checked/batch=N`` folder.
    """
    writer = lambda batch, batch_id: _write_checked(batch, batch_id, out_dir)
    return _start(stream, writer, checkpoint, "append", available_now)


def read_ingested(spark: SparkSession, out_dir: str, output: str = "clean_records") -> DataFrame:
    """Clean records (``output="clean_records"``) or quarantined lines (``"quarantine"``) ingested so far."""
    base = os.path.join(out_dir, CHECKED)
    names = complete_children(spark, base, BATCH_PREFIX)
    schema = reports.checked_schema(spark).add("batch", "long")
    if not names:
        checked = spark.createDataFrame([], schema)
    else:
        paths = [os.path.join(base, n) for n in names]
        checked = spark.read.schema(schema).option("basePath", base).parquet(*paths)
    if output == "clean_records":
        return checked.where(F.col("outcome") == reports.CLEAN).select("file_name", "line_no", *FIELDS)
    if output == "quarantine":
        return checked.where(F.col("outcome") == reports.REJECTED).select("file_name", "line_no", "value", "reason")
    raise ValueError(f"unknown ingest output {output!r}")


# Per-file audit, final once the file is processed.


def start_file_audit(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One audit row per arriving file: lines read, kept and rejected, and the header flag."""
    writer = _batch_writer(out_dir, lambda batch: {"audit": lines.audit_by_file(batch)})
    return _start(stream, writer, checkpoint, "append", available_now)


AUDIT_SCHEMA = (
    "file_name string, received_at timestamp, lines bigint, clean_rows bigint, rejected_rows bigint, has_header boolean"
)


def read_file_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit rows of every file processed so far; empty before the first batch."""
    audits = _read_batches(spark, os.path.join(out_dir, "audit"))
    return audits if audits is not None else spark.createDataFrame([], AUDIT_SCHEMA)


# Running KPIs: the state store keeps the aggregates, each batch writes a snapshot.

KPI_STATE_PARTITIONS = 2


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _top_country(df: DataFrame) -> DataFrame:
    """The single country with the largest total, ties to the smallest country."""
    return df.orderBy(F.desc("total_medals"), F.asc("country")).limit(1)


def _snapshot_writer(out_dir: str, finish: Callable[[DataFrame], DataFrame] = _as_is):
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(os.path.join(out_dir, numbered(BATCH_PREFIX, batch_id)))

    return write


def _clean_stream(stream: DataFrame) -> DataFrame:
    return cleaning.clean_records(stream, keep=[])


def start_running_kpi(
    stream: DataFrame,
    kpi: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    sport: str = "wrestling",
    year: int = 2012,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep one KPI current as files arrive.

    ``kpi`` is one of ``athletes_per_sport``, ``medals_per_country_year``,
    ``medalists_per_sport`` or ``top_country_in_sport_year``. The aggregate
    is kept in the streaming state (complete output mode); each batch writes
    the whole, small result table as a new snapshot. The state holds one row
    per sport or per (country, year), so by default it has few partitions: each
    of them writes files of its own in every batch.
    """
    m = _clean_stream(stream)
    finish = _as_is
    if kpi == "athletes_per_sport":
        agg = m.groupBy("sport").agg(kpis.row_count().alias("athlete_count"))
    elif kpi == "medalists_per_sport":
        agg = m.where(F.col("total") >= 1).groupBy("sport").agg(kpis.row_count().alias("athlete_count"))
    elif kpi == "medals_per_country_year":
        agg = m.groupBy("country", "year").agg(F.sum("total").alias("total_medals"))
    elif kpi == "top_country_in_sport_year":
        picked = m.where(lower_equals(F.col("sport"), sport) & (F.col("year") == year))
        agg = picked.groupBy("country").agg(F.sum("total").alias("total_medals"))
        finish = _top_country
    else:
        raise ValueError(f"unknown running KPI {kpi!r}")
    partitions = state_partitions or KPI_STATE_PARTITIONS
    return _start(agg, _snapshot_writer(out_dir, finish), checkpoint, "complete", available_now, partitions)


def read_running_kpi(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest snapshot of a running KPI; an empty frame of ``schema`` before the first batch."""
    latest = _read_latest(spark, out_dir)
    return latest if latest is not None else spark.createDataFrame([], schema)


# Dedup of repeated lines: the state keeps each value's first occurrence.


def start_dedup(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Remember the first occurrence (received_at, file_name, line_no) of every exact value.

    A streaming aggregation keeps, per value, the smallest (received_at,
    file_name, line_no) seen so far; each batch writes the values it touched
    with their current first occurrence. The state survives restarts in the
    checkpoint, so a value received again later is never taken as new. The
    state grows with the distinct lines, so ``state_partitions`` defaults to
    the session's shuffle partitions.
    """
    first = F.min(F.struct("received_at", "file_name", "line_no")).alias("first")
    agg = stream.groupBy("value").agg(first)
    return _start(agg, _snapshot_writer(out_dir), checkpoint, "update", available_now, state_partitions, large_state=True)


DEDUP_SCHEMA = "file_name string, line_no int, received_at timestamp, value string"


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per distinct value, taken from its first occurrence; empty before the first batch."""
    touched = _read_batches(spark, out_dir)
    if touched is None:
        return spark.createDataFrame([], DEDUP_SCHEMA)
    firsts = touched.groupBy("value").agg(F.min("first").alias("first"))
    return firsts.select("first.file_name", "first.line_no", "first.received_at", "value")


# Corrections applied continuously: the state keeps each record's winning correction.


def start_corrections(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep the winning correction per record as corrections arrive in any order, possibly twice.

    The winner is the largest (changed_at, correction_id, ...) struct, so a
    correction older than the current winner never overrides it, and a
    repeated correction changes nothing.
    """
    winners = stream.groupBy("record_id").agg(archive.latest_correction())
    return _start(winners, _snapshot_writer(out_dir), checkpoint, "update", available_now, state_partitions, large_state=True)


def read_corrected_archive(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """The archive with every correction received so far applied."""
    touched = _read_batches(spark, out_dir)
    if touched is None:
        return records.select(*archive.ARCHIVE_COLUMNS)
    winners = touched.groupBy("record_id").agg(F.max("w").alias("w")).select("record_id", "w.*")
    return archive.present_records(archive.mark_winners(records, winners))


def fold_corrections(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Write the corrections received since the last fold into a new archive version; returns the current archive.

    The number of the last batch that was folded is stored beside the versions once its
    version is complete, so other jobs may write versions too. A fold that is
    repeated after a failure writes the same records again. The stream's state
    remembers each record's winning correction, so an older one that arrives
    after a fold writes the same winner once more and changes nothing.
    """
    marks = os.path.join(archive_dir, "folded")
    folded = complete_children(spark, marks, BATCH_PREFIX)
    new = [b for b in complete_children(spark, out_dir, BATCH_PREFIX) if not folded or b > folded[-1]]
    if new:
        touched = spark.read.parquet(*(os.path.join(out_dir, b) for b in new))
        winners = touched.groupBy("record_id").agg(F.max("w").alias("w")).select("record_id", "w.*")
        current = archive.mark_winners(archive.current_archive(spark, archive_dir, with_deleted=True), winners)
        archive.write_archive_version(spark, current, archive_dir)
        spark.range(0).write.mode("overwrite").parquet(os.path.join(marks, new[-1]))
    return archive.current_archive(spark, archive_dir)


def start_country_totals(stream: DataFrame, archive_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply arriving corrections to an archive in buckets and keep its totals by country and games current.

    The archive remembers which correction shaped each record, so the stream
    needs no state: a correction that comes late, twice or once more after a
    restart changes nothing. Totals are read with ``buckets.country_totals``.
    """
    spark = stream.sparkSession
    buckets.refresh_totals(spark, archive_dir)

    def write(batch: DataFrame, _: int) -> None:
        buckets.apply_feed(batch.sparkSession, archive_dir, batch)
        buckets.refresh_totals(batch.sparkSession, archive_dir)

    return _start(stream, write, checkpoint, "append", available_now)
