"""The command line writes the same rows the query functions return."""

from __future__ import annotations

import os

import pytest

from podium import queries as q
from podium.__main__ import main


def test_query_command(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "q")
    main(["query", "top_country_in_sport_year", "--tables", tables, "--out", out])
    assert spark.read.parquet(out).collect() == q.top_country_in_sport_year(spark, tables).collect()


def test_ingest_command(spark, data_root, scratch, capsys):
    tables = os.path.join(data_root, "sf0.001")
    main(["ingest", "--tables", tables, "--out", scratch])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"checked", "counts"}
    counts = spark.read.parquet(printed["counts"]).collect()[0]
    audit = q.row_count_audit(spark, tables).collect()[0]
    assert (counts.lines_read, counts.nonblank_rows, counts.lines_kept) == tuple(audit)


def test_unknown_query_is_refused(data_root, scratch):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", os.path.join(data_root, "sf0.001"), "--out", scratch])
