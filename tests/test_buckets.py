"""An archive in buckets under corrections and loads: equal to the plain archive, and rewritten only where it changes."""

from __future__ import annotations

import os

import pytest

from podium.operators import cleaning
from podium.plans import archive, buckets
from podium.streaming import jobs
from tests.frames import archive_frame, corrections_frame, lines_frame
from tests.helpers import spark_rows

# Records and corrections made up for the tests.
RECORDS = [(i, f"Ana {i}", 20, "AB"[i % 2], 2008, "Rowing", 1, 0, None if i % 3 else 1, i) for i in range(1, 61)]


def same(a, b):
    assert a.columns == b.columns and sorted(spark_rows(a)[1], key=repr) == sorted(spark_rows(b)[1], key=repr)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_feed_rewrites_only_its_buckets(spark, scratch):
    records = archive_frame(spark, RECORDS)
    buckets.create_archive(spark, records, scratch, 8)
    before = files(f"{scratch}/parts")
    feed = corrections_frame(spark, [(1, 7, 5, "update", 3, 0, 0, 3), (2, 99, 5, "delete", None, None, None, None)])
    assert buckets.apply_feed(spark, scratch, feed) == 2
    after = files(f"{scratch}/parts")
    assert before.items() <= after.items()
    assert len({os.path.dirname(f) for f in set(after) - set(before) if "bucket=" in f}) == 1
    same(buckets.read_archive(spark, scratch), archive.apply_medal_corrections(records, feed))
    same(buckets.read_archive(spark, scratch, 1), records)
    assert buckets.apply_feed(spark, scratch, feed) == 2  # nothing new


def test_feeds_in_any_order(spark, scratch):
    """The feeds overlap in time; records 3 and 5 are deleted and come back, or stay deleted."""
    records = archive_frame(spark, RECORDS)
    feeds = [
        [(10, 3, 9, "DELETE ", None, None, None, None), (11, 5, 9, "delete", None, None, None, None), (12, 6, 9, "update", 2, 2, 2, 6)],
        [(13, 3, 20, "update", 5, None, 0, 5), (14, 5, 1, "update", 8, 8, 8, 24), (15, 6, 9, "update", 4, 0, 0, 4)],
        [(12, 6, 9, "update", 2, 2, 2, 6), (16, 8, 1, "delete", None, None, None, None)],
    ]
    buckets.create_archive(spark, records, scratch, 4)
    buckets.refresh_totals(spark, scratch)
    for feed in feeds:
        buckets.apply_feed(spark, scratch, corrections_frame(spark, feed))
        buckets.refresh_totals(spark, scratch)
    expected = archive.apply_medal_corrections(records, corrections_frame(spark, sum(feeds, [])))
    same(buckets.read_archive(spark, scratch), expected)
    current = spark_rows(buckets.country_totals(spark, scratch))
    recounted = os.path.join(scratch, "recounted")
    buckets.create_archive(spark, expected, recounted, 4)
    buckets.refresh_totals(spark, recounted)
    assert sorted(current[1]) == sorted(spark_rows(buckets.country_totals(spark, recounted))[1]) and len(current[1]) == 2


LINES = ["Ana 1,20,B,2008,d,rowing,1,0,0,1", "Mo,30,A,2008,d,Diving,0,1,0,1", "Ny,20,B,2012,d,Rowing,1,0,0,1"]


def test_deletes_loads_and_corrections_in_turn(spark, scratch):
    clean = cleaning.clean_records(lines_frame(spark, LINES), keep=["file_name", "line_no", "received_at"])
    buckets.create_archive(spark, archive_frame(spark, RECORDS), scratch, 4)
    buckets.refresh_totals(spark, scratch)
    buckets.apply_feed(spark, scratch, corrections_frame(spark, [(1, 1, 5, "delete", None, None, None, None)]))
    assert buckets.load_lines(spark, scratch, clean) == 3 == buckets.load_lines(spark, scratch, clean)
    buckets.apply_feed(spark, scratch, corrections_frame(spark, [(2, 2, 6, "update", 9, 0, 0, 9), (3, 61, 6, "update", 7, 0, 0, 7)]))
    buckets.refresh_totals(spark, scratch)
    got = {r.athlete: (r.record_id, r.gold) for r in buckets.read_archive(spark, scratch).collect()}
    assert len(got) == 61 and "Ana 1" not in got
    assert (got["Mo"], got["Ny"], got["Ana 2"]) == ((61, 7), (62, 1), (2, 9))
    totals = {(r.country, r.year): (r.records, r.total_gold) for r in buckets.country_totals(spark, scratch).collect()}
    assert totals == {("A", 2008): (31, 29 + 9 + 7), ("B", 2008): (29, 29), ("B", 2012): (1, 1)}


def test_whole_versions_under_deletes_loads_and_corrections(spark, scratch):
    """The same with an archive that is written whole and corrected by a stream."""
    clean = cleaning.clean_records(lines_frame(spark, LINES), keep=["file_name", "line_no", "received_at"])
    archive_dir, incoming = f"{scratch}/archive", f"{scratch}/in"
    archive.write_archive_version(spark, archive_frame(spark, RECORDS), archive_dir)
    feeds = [[(1, 1, 5, "delete", None, None, None, None)], [(2, 2, 6, "update", 9, 0, 0, 9), (3, 61, 6, "update", 7, 0, 0, 7)], [(4, 3, 7, "update", 6, 0, 0, 6)]]
    for i, feed in enumerate(feeds):
        corrections_frame(spark, feed).coalesce(1).write.parquet(f"{incoming}/{i}")
        query = jobs.start_corrections(jobs.corrections_stream(spark, f"{incoming}/*"), f"{scratch}/out", f"{scratch}/chk")
        query.awaitTermination()
        jobs.fold_corrections(spark, archive_dir, f"{scratch}/out")
        added = archive.load_new_records(spark, archive_frame(spark, []), clean, archive_dir, f"{scratch}/added{i}")
        assert added.count() == (2 if i == 0 else 0)
    got = {r.athlete: (r.record_id, r.gold) for r in archive.current_archive(spark, archive_dir).collect()}
    assert len(got) == 61 and "Ana 1" not in got
    assert (got["Mo"], got["Ny"], got["Ana 2"], got["Ana 3"]) == ((61, 7), (62, 1), (2, 9), (3, 6))


@pytest.mark.parametrize("rows", [[], RECORDS[:1]])
def test_small_archives(spark, scratch, rows):
    buckets.create_archive(spark, archive_frame(spark, rows), scratch)
    feed = corrections_frame(spark, [(1, 1, 5, "delete", None, None, None, None)])
    assert buckets.apply_feed(spark, scratch, feed) == 1 + len(rows)
    buckets.refresh_totals(spark, scratch)
    assert buckets.read_archive(spark, scratch).collect() == [] == buckets.country_totals(spark, scratch).collect()


def test_a_small_feed_moves_no_stored_record(spark, scratch, monkeypatch):
    """Stored parts lie bucket by bucket already; only a new archive deals its records."""
    records = archive_frame(spark, RECORDS)
    buckets.create_archive(spark, records, scratch, 4)
    moved = []
    dealt = type(records).repartition
    monkeypatch.setattr(type(records), "repartition", lambda df, *by: moved.append(by) or dealt(df, *by))
    feed = corrections_frame(spark, [(i, i, 5, "update", 3, 0, 0, 3) for i in range(1, 30)])
    assert buckets.apply_feed(spark, scratch, feed) == 2 and not moved
    same(buckets.read_archive(spark, scratch), archive.apply_medal_corrections(records, feed))
