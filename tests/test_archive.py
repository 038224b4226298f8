"""Corrections applied to a small hand-made archive, in batch and as written versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from podium.operators import cleaning
from podium.plans import archive
from podium.schema import MEDAL_LINES_SCHEMA
from tests.frames import RECEIVED, archive_frame, corrections_frame, lines_frame

# Archive rows and corrections made up for the test.
RECORDS = [
    (1, "Ana", 15, "Arland", 2008, "Swimming", 2, 0, 0, 2),
    (2, "Bo", 24, "Borvia", 2008, "Swimming", 4, 0, 0, 4),
    (3, "Cy", None, "Corland", 2012, "Diving", 1, 0, 0, 1),
    (4, "Di", 19, "Arland", 2012, "Diving", None, None, None, None),
    (5, None, 18, None, None, "Rowing", 1, 0, 0, 1),
]

# (correction_id, record_id, minutes, action, gold, silver, bronze, total)
CORRECTIONS = [
    (10, 1, 5, "update", 3, 0, 0, 3),
    (11, 1, 9, " Update ", 4, 0, 0, 4),  # latest for record 1
    (12, 2, 7, "DELETE", None, None, None, None),  # latest for record 2
    (13, 2, 3, "update", 9, 9, 9, 27),  # older, must not win
    (14, 3, 4, "update", 0, 1, 0, 1),
    (15, 3, 4, "update", 0, 0, 1, 1),  # same time, larger id wins
    (15, 3, 4, "update", 0, 0, 1, 1),  # delivered twice
    (16, 99, 1, "delete", None, None, None, None),  # unknown record
]


@pytest.fixture(scope="module")
def records(spark):
    return archive_frame(spark, RECORDS)


@pytest.fixture(scope="module")
def corrections(spark):
    return corrections_frame(spark, CORRECTIONS)


def counts(df):
    return {r.record_id: (r.gold, r.silver, r.bronze, r.total) for r in df.collect()}


def test_latest_correction_wins(records, corrections):
    out = archive.apply_medal_corrections(records, corrections)
    assert out.columns == list(archive.ARCHIVE_COLUMNS)
    assert counts(out) == {1: (4, 0, 0, 4), 3: (0, 0, 1, 1), 4: (None, None, None, None), 5: (1, 0, 0, 1)}


def test_unbroadcast_join_gives_the_same_rows(records, corrections):
    shuffled = archive.apply_medal_corrections(records, corrections, max_broadcast_rows=0)
    assert counts(shuffled) == counts(archive.apply_medal_corrections(records, corrections))


def test_orphans_are_reported_once(records, corrections):
    assert [r.correction_id for r in archive.orphan_corrections(records, corrections).collect()] == [16]


def test_versions_and_rerun(spark, records, corrections, scratch):
    archive_dir = os.path.join(scratch, "archive")
    archive.write_archive_version(spark, records, archive_dir)
    first = archive.correct_archive(spark, archive_dir, corrections, os.path.join(scratch, "orphans1"))
    second = archive.correct_archive(spark, archive_dir, corrections, os.path.join(scratch, "orphans2"))
    assert first["archive"] != second["archive"]
    assert counts(spark.read.parquet(first["archive"])) == counts(spark.read.parquet(second["archive"]))
    assert counts(archive.current_archive(spark, archive_dir)) == counts(archive.apply_medal_corrections(records, corrections))


def test_records_queries_handle_nulls(records):
    assert archive.records_young_gold_athletes(records).collect()[0][0] == 1
    youngest = [(r.record_id, r.age) for r in archive.records_youngest_gold_per_year(records).collect()]
    assert youngest == [(1, 15)]
    per_country = {(r.country, r.year): r.total_medals for r in archive.records_medals_per_country_year(records).collect()}
    assert per_country[("Arland", 2012)] is None
    assert per_country[(None, None)] == 1


def test_duplicate_keys_compare_counts_with_nulls_equal(spark):
    rows = [
        (1, "Ana", 15, "A", 2008, "Swimming", None, 0, 0, 1),
        (2, "Ana", 16, "A", 2008, "Swimming", None, 0, 0, 1),
        (3, "Bo", 20, "B", 2012, "Diving", 1, 0, 0, 1),
        (4, "Bo", 20, "B", 2012, "Diving", 2, 0, 0, 2),
        (5, "Cy", 20, "C", 2012, "Diving", 1, 0, 0, 1),
    ]
    got = {(r.athlete, r.record_id, r.records, r.same_counts) for r in archive.repeated_records(archive_frame(spark, rows)).collect()}
    assert got == {("Ana", 1, 2, True), ("Ana", 2, 2, True), ("Bo", 3, 2, False), ("Bo", 4, 2, False)}


def test_loading_lines_twice_adds_them_once(spark, records, scratch):
    lines = lines_frame(spark, ["Ana,15,Arland,2008,d08,SWIMMING,2,0,0,2", "Mo,30,Arland,2008,d08,Diving,0,1,0,1", "Mo,31,Arland,2008,d08,diving,0,1,0,1", "Ny,20,Borvia,2012,d12,Rowing,1,0,0,1"])
    clean = cleaning.clean_records(lines, keep=["file_name", "line_no", "received_at"])
    archive_dir = os.path.join(scratch, "archive")
    added = archive.load_new_records(spark, records, clean, archive_dir, os.path.join(scratch, "added1"))
    assert sorted((r.record_id, r.athlete, r.age, r.line_no) for r in added.collect()) == [(6, "Mo", 31, 3), (7, "Ny", 20, 4)]
    current = archive.current_archive(spark, archive_dir)
    assert current.columns == records.columns and current.count() == 7 and current.exceptAll(records).count() == 2
    assert archive.load_new_records(spark, current, clean, archive_dir, os.path.join(scratch, "added2")).count() == 0
    assert archive.newest_version(spark, archive_dir) == 2 and archive.current_archive(spark, archive_dir).count() == 7


def test_one_new_record_per_key_is_the_last_line_received(spark):
    # Lines made up for the test: repeats over files and times, a sport in two cases, nulls in the archive.
    later = RECEIVED + dt.timedelta(minutes=1)
    value = "Mo,{},Arland,2008,d08,{},0,1,0,1"
    rows = [
        ("b.csv", 1, RECEIVED, value.format(21, "Diving")), ("a.csv", 7, later, value.format(22, "DIVING")), ("a.csv", 9, later, value.format(23, "diving")),
        ("c.csv", 1, RECEIVED, value.format(24, "Diving")), ("a.csv", 1, RECEIVED, "Ana,30,Borvia,2008,d08,swimming,1,0,0,1"), ("a.csv", 2, RECEIVED, "")]
    clean = cleaning.clean_records(spark.createDataFrame(rows, MEDAL_LINES_SCHEMA), keep=["file_name", "line_no", "received_at"])
    held = [(1, "Ana", 15, "Arland", 2008, "Swimming", 2, 0, 0, 2), (2, "Ana", 15, "Arland", 2008, "Swimming", 2, 0, 0, 2), (3, "Mo", 20, None, None, "Diving", 1, 0, 0, 1), (4, None, 1, None, 2008, None, 1, 0, 0, 1)]
    got = archive.new_records(archive_frame(spark, held), clean).collect()
    assert [(r.file_name, r.line_no, r.age, r.sport) for r in got] == [("a.csv", 9, 23, "diving")]
    assert archive.new_records(archive_frame(spark, held), clean.where("false")).count() == 0


def test_open_states_are_the_corrected_archive(records, corrections):
    history = archive.medal_record_history(records, corrections)
    assert counts(history.where("valid_to is null")) == counts(archive.apply_medal_corrections(records, corrections))
    minutes = lambda t: None if t is None else (t - RECEIVED).seconds // 60
    spans = sorted((r.record_id, r.version, minutes(r.valid_from), minutes(r.valid_to), r.total) for r in history.where("record_id < 3").collect())
    assert spans == [(1, 1, None, 5, 2), (1, 2, 5, 9, 3), (1, 3, 9, None, 4), (2, 1, None, 3, 4), (2, 2, 3, 7, 27)]
