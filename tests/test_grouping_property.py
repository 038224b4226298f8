"""Grouping operators agree with plain-Python versions on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.operators.grouping import first_per_group_with_ties, top_n_per_group

# Rows made up for the test: (id, group, age) with small ranges so ties and NULLs are common.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(10, 14))),
    min_size=0,
    max_size=40,
).map(lambda rs: [(i, g, a) for i, (g, a) in enumerate(rs)])

SLOW = dict(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def youngest_by_hand(rows):
    lows = {}
    for _, g, a in rows:
        if g is not None and a is not None:
            lows[g] = min(a, lows.get(g, a))
    return sorted(i for i, g, a in rows if g is not None and a is not None and a == lows[g])


@settings(**SLOW)
@given(rows_strategy)
def test_first_per_group_keeps_every_tie(spark, rows):
    df = spark.createDataFrame(rows, "id int, g string, age int")
    for parts in (1, 16):
        got = sorted(r.id for r in first_per_group_with_ties(df, ["g"], "age", parts).collect())
        assert got == youngest_by_hand(rows)


@settings(**SLOW)
@given(rows_strategy)
def test_top_n_per_group_by_hand(spark, rows):
    df = spark.createDataFrame(rows, "id int, g string, age int").where(F.col("age").isNotNull())
    got = [(r.g, r.pos, r.id) for r in top_n_per_group(df, ["g"], [F.desc("age"), F.asc("id")], 2, "pos").collect()]
    expected = []
    for g in {g for _, g, a in rows if a is not None}:
        members = sorted(((-a, i) for i, gg, a in rows if gg == g and a is not None))
        expected += [(g, pos + 1, i) for pos, (_, i) in enumerate(members[:2])]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
