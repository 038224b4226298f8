"""How single delivered lines are split, trimmed, typed or rejected."""

from __future__ import annotations

import pytest

from podium.operators import cleaning
from podium.plans.precleaned import load_precleaned
from tests.frames import lines_frame

# Delivered lines made up for the test: (line, reason it is rejected or None when clean).
CASES = [
    (" A , 20 ,X,2012,d,\tS\t,1,0,0,1", None),
    ("A,,X,2012,d,S,1,0,0,1", "blank"),
    ("A,20,X,2012,d,S,1,0,0, ", "blank"),
    ("A,20,X,2012,d,S,1,0,0,", "blank"),
    ("A,20,X", "short"),
    ("", "short"),
    ("   ", "short"),
    ("A,20,X,2012,d,S,1,0,0,1,z", None),
    ("A,+20,X,2012,d,S,001,0,0,1", None),
    ("A,-0,X,2012,d,S,0,0,0,0", None),
    ("A,20.0,X,2012,d,S,1,0,0,1", "bad_integer"),
    ("A,20,X,2012,d,S,1,0,0,2147483648", "bad_integer"),
    ("A,20,X,2012,d,S,1,0,0,-2147483648", None),
    ("A,20,X,2012,d,S,1,x,0,1", "bad_integer"),
    ("A,20,X,2012,d,S,1,n/a,0,1", "bad_integer"),
    ('"A, Jr",20,X,2012,d,S,1,0,0,1', "bad_integer"),
    ("Athlete,Age,Country,Year,Date,Sport,Gold,Silver,Bronze,Total", "bad_integer"),
    ("A,20, X,2012,d,S,1,0,0,1", None),
    ("A, 20,X,2012,d,S,1,0,0,1", "bad_integer"),
    ("A,1e2,X,2012,d,S,1,0,0,1", "bad_integer"),
]


@pytest.mark.parametrize("line,reason", CASES, ids=[repr(c[0]) for c in CASES])
def test_reason(spark, line, reason):
    out = cleaning.line_outcomes(lines_frame(spark, [line]), keep=[]).collect()
    assert len(out) == 1
    assert out[0]["reason"] == reason
    clean = cleaning.clean_records(lines_frame(spark, [line]), keep=[]).count()
    assert clean == (1 if reason is None else 0)


def test_trimmed_and_typed_values(spark):
    lines = [" A , 20 ,X,2012,d,\tS\t,1,0,0,1", "A,+20,X,2012,d,S,001,0,0,1", "A,20, X,2012,d,S,1,0,0,1,extra"]
    got = [tuple(r) for r in cleaning.clean_records(lines_frame(spark, lines), keep=[]).collect()]
    assert got == [
        ("A", 20, "X", 2012, "d", "S", 1, 0, 0, 1),
        ("A", 20, "X", 2012, "d", "S", 1, 0, 0, 1),
        ("A", 20, " X", 2012, "d", "S", 1, 0, 0, 1),
    ]


def test_split_keeps_empty_pieces_and_nulls_missing_fields(spark):
    got = cleaning.split_records(lines_frame(spark, ["a,,b,", "x"]), keep=[]).collect()
    assert tuple(got[0])[:5] == ("a", "", "b", "", None)
    assert tuple(got[1]) == ("x",) + (None,) * 9


def test_blank_and_incomplete_partition_every_line(spark):
    values = [c[0] for c in CASES]
    split = cleaning.split_records(lines_frame(spark, values), keep=["line_no"])
    kept = {r.line_no for r in cleaning.drop_blank_rows(split).collect()}
    dropped = {r.line_no for r in cleaning.incomplete_rows(split).collect()}
    assert kept.isdisjoint(dropped)
    assert kept | dropped == set(range(1, len(values) + 1))


def test_precleaned_types_directly(spark):
    df = lines_frame(spark, ["A,20,X,2012,d,S,1,0,0,1"]).select("line_no", "value")
    assert [tuple(r) for r in load_precleaned(df).collect()] == [(1, "A", 20, "X", 2012, "d", "S", 1, 0, 0, 1)]


@pytest.mark.parametrize("line", ["A,20,X", "A,20,X,2012,d,S,1,0,0,1,z", "A,20.0,X,2012,d,S,1,0,0,1"])
def test_precleaned_fails_on_malformed_line(spark, line):
    df = lines_frame(spark, [line]).select("line_no", "value")
    with pytest.raises(Exception, match="malformed pre-cleaned line"):
        load_precleaned(df).select("sport").collect()


# Lines that fail the job under the "fail" policy; blank lines are still dropped.
FAILS = {"short", "bad_integer"}


@pytest.mark.parametrize("line,reason", CASES, ids=[repr(c[0]) for c in CASES])
def test_fail_policy(spark, line, reason):
    df = cleaning.clean_records(lines_frame(spark, [line]), keep=[], on_malformed="fail")
    if reason in FAILS:
        with pytest.raises(Exception, match="malformed medal line"):
            df.select("sport").collect()
    else:
        assert df.count() == (1 if reason is None else 0)
