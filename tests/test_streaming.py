"""Streaming jobs over small landing files written by the tests: restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from podium.operators import cleaning
from podium.plans import archive, kpis
from podium.streaming import jobs
from tests.frames import GOLDEN_LINES, archive_frame, corrections_frame, lines_frame


def glob(incoming):
    """Landing files are written as one folder each; the stream reads them through a glob."""
    return os.path.join(incoming, "*")


def land(spark, df, incoming, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(incoming, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_resumes_without_loss_or_repeats(spark, scratch):
    incoming, out, chk = (os.path.join(scratch, d) for d in ("in", "out", "chk"))
    first = lines_frame(spark, GOLDEN_LINES[:8], "a.csv")
    second = lines_frame(spark, GOLDEN_LINES[8:], "b.csv")
    land(spark, first, incoming, "a")
    run(jobs.start_ingest(jobs.delivered_lines_stream(spark, glob(incoming)), out, chk))
    land(spark, second, incoming, "b")
    run(jobs.start_ingest(jobs.delivered_lines_stream(spark, glob(incoming)), out, chk))
    run(jobs.start_ingest(jobs.delivered_lines_stream(spark, glob(incoming)), out, chk))
    got = jobs.read_ingested(spark, out)
    expected = cleaning.clean_records(first.unionByName(second), keep=["file_name", "line_no"])
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert jobs.read_ingested(spark, out, "quarantine").count() == 2


def test_replayed_batch_overwrites_its_output(spark, scratch):
    batch = lines_frame(spark, GOLDEN_LINES)
    jobs._write_checked(batch, 0, scratch)
    jobs._write_checked(batch, 0, scratch)
    assert jobs.read_ingested(spark, scratch).count() == 14
    assert jobs.read_ingested(spark, scratch, "quarantine").count() == 2


def test_running_kpi_and_dedup_match_batch(spark, scratch):
    incoming = os.path.join(scratch, "in")
    files = [lines_frame(spark, GOLDEN_LINES[:10], "a.csv"), lines_frame(spark, GOLDEN_LINES[4:], "b.csv")]
    for i, df in enumerate(files):
        land(spark, df, incoming, f"f{i}")
        run(jobs.start_running_kpi(jobs.delivered_lines_stream(spark, glob(incoming)), "athletes_per_sport", f"{scratch}/kpi", f"{scratch}/kchk"))
        run(jobs.start_dedup(jobs.delivered_lines_stream(spark, glob(incoming)), f"{scratch}/dedup", f"{scratch}/dchk"))
    all_lines = files[0].unionByName(files[1])
    expected = kpis.athletes_per_sport(cleaning.clean_records(all_lines, keep=[]))
    got = jobs.read_running_kpi(spark, f"{scratch}/kpi", "sport string, athlete_count bigint")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    dedup = jobs.read_dedup(spark, f"{scratch}/dedup")
    assert dedup.count() == all_lines.select("value").distinct().count()
    kit = dedup.where(F.col("value").startswith("Kit")).collect()
    assert [(r.file_name, r.line_no) for r in kit] == [("b.csv", 9)]
    cy = dedup.where(F.col("value").startswith("Cy")).collect()
    assert [(r.file_name, r.line_no) for r in cy] == [("a.csv", 5)]


def test_corrections_in_any_order(spark, scratch):
    records = archive_frame(spark, [(1, "Ana", 15, "A", 2008, "Swimming", 2, 0, 0, 2), (2, "Bo", 24, "B", 2008, "Swimming", 4, 0, 0, 4)])
    newer = corrections_frame(spark, [(11, 1, 9, "update", 4, 0, 0, 4), (12, 2, 7, "delete", None, None, None, None)])
    older = corrections_frame(spark, [(10, 1, 5, "update", 3, 0, 0, 3), (13, 2, 3, "update", 9, 9, 9, 27)])
    incoming = os.path.join(scratch, "in")
    for i, df in enumerate([newer, older, newer]):
        land(spark, df, incoming, f"c{i}")
        run(jobs.start_corrections(jobs.corrections_stream(spark, glob(incoming)), f"{scratch}/out", f"{scratch}/chk"))
    got = jobs.read_corrected_archive(spark, records, f"{scratch}/out")
    expected = archive.apply_medal_corrections(records, newer.unionByName(older))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert [(r.record_id, r.gold) for r in got.collect()] == [(1, 4)]


def test_readers_before_the_first_batch(spark, scratch):
    assert jobs.read_ingested(spark, scratch).count() == 0
    assert jobs.read_file_audit(spark, scratch).columns == [
        "file_name", "received_at", "lines", "clean_rows", "rejected_rows", "has_header"
    ]
    assert jobs.read_dedup(spark, scratch).count() == 0
    assert jobs.read_running_kpi(spark, scratch, "sport string, athlete_count bigint").count() == 0


def test_corrections_fold_into_the_archive(spark, scratch):
    """A fold writes a new version; a correction that arrives afterwards wins only if it is newer."""
    records = archive_frame(spark, [(i, "Ana", 20, "A", 2008, "Rowing", 1, 0, 0, 1) for i in (1, 2, 3, 4)])
    archive_dir, incoming = f"{scratch}/archive", os.path.join(scratch, "in")
    archive.write_archive_version(spark, records, archive_dir)
    newer = corrections_frame(spark, [(11, 1, 9, "update", 4, 0, 0, 4), (12, 2, 7, "delete", None, None, None, None), (16, 4, 2, "delete", None, None, None, None)])
    later = corrections_frame(spark, [(10, 1, 5, "update", 3, 0, 0, 3), (13, 2, 3, "update", 9, 9, 9, 27), (17, 4, 8, "update", 5, 0, 0, 5), (14, 3, 1, "update", 2, 0, 0, 2)])
    for i, feed in enumerate((newer, later)):
        land(spark, feed, incoming, f"c{i}")
        run(jobs.start_corrections(jobs.corrections_stream(spark, glob(incoming)), f"{scratch}/out", f"{scratch}/chk"))
        current = jobs.fold_corrections(spark, archive_dir, f"{scratch}/out")
        assert archive.newest_version(spark, archive_dir) == i + 2
    assert sorted((r.record_id, r.gold) for r in current.collect()) == [(1, 4), (3, 2), (4, 5)]
    assert sorted(jobs.fold_corrections(spark, archive_dir, f"{scratch}/out").collect()) == sorted(current.collect())


def test_file_audit_and_every_running_kpi_resume(spark, scratch):
    incoming = os.path.join(scratch, "in")
    files = [lines_frame(spark, GOLDEN_LINES[:10], "a.csv"), lines_frame(spark, GOLDEN_LINES[4:], "b.csv")]
    names = ("medalists_per_sport", "medals_per_country_year", "top_country_in_sport_year")
    for i, df in enumerate(files):
        land(spark, df, incoming, f"f{i}")
        stream = lambda: jobs.delivered_lines_stream(spark, glob(incoming))
        run(jobs.start_file_audit(stream(), f"{scratch}/audit", f"{scratch}/achk"))
        for name in names:
            run(jobs.start_running_kpi(stream(), name, f"{scratch}/{name}", f"{scratch}/{name}-chk"))
    assert {r.file_name: r.lines for r in jobs.read_file_audit(spark, f"{scratch}/audit").collect()} == {"a.csv": 10, "b.csv": 12}
    m = cleaning.clean_records(files[0].unionByName(files[1]), keep=[])
    for name in names:
        expected = getattr(kpis, name)(m)
        got = jobs.read_running_kpi(spark, f"{scratch}/{name}", expected.schema.simpleString()[7:-1])
        assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_large_state_does_not_count_its_rows(spark, scratch):
    """Counting would look every key up once more; the session's own settings stay as they were."""
    land(spark, lines_frame(spark, GOLDEN_LINES), os.path.join(scratch, "in"), "a")
    query = jobs.start_dedup(jobs.delivered_lines_stream(spark, glob(os.path.join(scratch, "in"))), f"{scratch}/out", f"{scratch}/chk")
    assert spark.conf.get(jobs.COUNT_STATE_ROWS, None) is None
    run(query)
    [state] = query.recentProgress[0].stateOperators
    assert state.numRowsUpdated == len(set(GOLDEN_LINES)) and state.numRowsTotal <= 0


def test_small_state_has_few_partitions(spark, scratch):
    """Each partition of the state writes files in every batch, however few rows it holds."""
    land(spark, lines_frame(spark, GOLDEN_LINES), os.path.join(scratch, "in"), "a")
    stream = jobs.delivered_lines_stream(spark, glob(os.path.join(scratch, "in")))
    query = jobs.start_running_kpi(stream, "medals_per_country_year", f"{scratch}/out", f"{scratch}/chk")
    run(query)
    [state] = query.recentProgress[0].stateOperators
    assert state.numShufflePartitions == 2
