"""Lines read from text files, and reports started from them."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from podium.__main__ import main
from podium.functions.fields import strip_edges
from podium.operators import cleaning
from podium.plans import kpis, reports
from podium.plans.precleaned import load_precleaned
from podium.sources import scan_lines
from tests.frames import GOLDEN_LINES, lines_frame


def write(folder, name, content):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(content)


def test_lines_end_at_line_feeds_only(spark, scratch):
    write(scratch, "a.csv", "a,1\r\nb\rc\n\n \n")
    write(scratch, "b.csv", "last")
    got = sorted(map(tuple, scan_lines(spark, scratch, with_file=True).collect()))
    assert got == [("a.csv", ""), ("a.csv", " "), ("a.csv", "a,1\r"), ("a.csv", "b\rc"), ("b.csv", "last")]
    assert scan_lines(spark, scratch).columns == ["value"]


def test_reports_from_text(spark, scratch):
    """Each report starts from a folder of text files, in Python and on the command line."""
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    write(landing, "a.csv", "\n".join(GOLDEN_LINES) + "\n")
    m = cleaning.clean_records(lines_frame(spark, GOLDEN_LINES), keep=[])
    expected = kpis.medals_per_country_year(m).collect()
    for command in ("report-dataframe", "report-sql"):
        main([command, "--text", landing, "--out", f"{scratch}/{command}"])
        assert sorted(spark.read.parquet(f"{scratch}/{command}/kpis/medals_per_country_year").collect()) == sorted(expected)
    rejected = reports.read_quarantine(spark, f"{scratch}/report-sql/ingest/checked").collect()
    assert {(r.file_name, r.line_no) for r in rejected} == {("a.csv", None)}
    write(scratch, "clean.txt", "Ana,20,A,2008,d,Rowing,1,0,0,1\n")
    main(["report-precleaned", "--text", f"{scratch}/clean.txt", "--out", f"{scratch}/pre"])
    assert spark.read.parquet(f"{scratch}/pre/precleaned_records").count() == 1


def test_integers_are_digits_only(spark):
    """The delete character is no padding, and the pre-cleaned extract has none at all."""
    line = "Ana,{},A,2008,d,Rowing,1,0,0,1"
    rejected = cleaning.rejected_lines(lines_frame(spark, [line.format("19\x7f"), line.format("\x7f19"), line.format(" +19 ")]))
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(1, "bad_integer"), (2, "bad_integer")]
    assert load_precleaned(lines_frame(spark, [line.format("20")])).count() == 1
    for age in (" 20", "20 ", "20\x7f", "x"):
        with pytest.raises(PySparkException):
            load_precleaned(lines_frame(spark, [line.format(age)])).collect()


def test_padding_is_found_without_counting_characters(spark):
    """Texts made up for the test; the last ones start or end with bytes near those of padding."""
    texts = ["", " ", "a", "!", " a", "a\t", "\x00a b\x1f", "\u00e9 ", "\u00a0a\u00a0", "a\u0120", "\u2020", "a\x7f", None]
    edges = "".join(map(chr, range(0x21)))
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_edges(F.col("t")).alias("s"))
    assert [(r.t, r.s) for r in got.collect()] == [(t, t and t.strip(edges)) for t in texts]
    plan = got._jdf.queryExecution().analyzed().toString()
    assert set(re.findall(r"substring\((\w+)", plan)) == {"cast"}
