"""The Spark line parser agrees with a plain-Python statement of the same rules on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.operators import cleaning
from podium.schema import FIELDS, INT_FIELDS
from tests.frames import lines_frame

EDGE = "".join(chr(c) for c in range(0x21))
INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_outcome(line: str):
    """(reason, typed fields) by the written rules, computed without Spark."""
    pieces = line.split(",")
    fields = [p.strip(EDGE) for p in pieces[:10]]
    if len(pieces) < 10:
        return "short", None
    if any(f == "" for f in fields):
        return "blank", None
    typed = []
    for name, value in zip(FIELDS, fields, strict=True):
        if name in INT_FIELDS:
            if not INTEGER.fullmatch(value) or not -(2**31) <= int(value) <= 2**31 - 1:
                return "bad_integer", None
            typed.append(int(value))
        else:
            typed.append(value)
    return None, tuple(typed)


# Field text made up for the test: names with padding, control characters,
# U+00A0 and accents; numbers with signs, zeros, decimals and overflow.
pad = st.sampled_from(["", " ", "\t", "  ", "\x01", " ", "\x0b "])
word = st.text(alphabet="AbcÉé xyz-' ", min_size=0, max_size=6)
number = st.one_of(
    st.integers(-(2**31), 2**31 - 1).map(str),
    st.integers(0, 99).map(lambda n: f"+{n}"),
    st.integers(0, 99).map(lambda n: f"00{n}"),
    st.sampled_from(["2147483648", "-2147483649", "22.0", "x", "-", "n/a", "1e2", "", "+", "٣"]),
)
field = st.one_of(word, number)
padded = st.tuples(pad, field, pad).map("".join)
line = st.lists(padded, min_size=0, max_size=12).map(",".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(line, min_size=1, max_size=60))
def test_parser_matches_plain_python(spark, lines):
    got = cleaning.line_outcomes(lines_frame(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert len(got) == len(lines)
    for row, text in zip(got, lines, strict=True):
        reason, typed = expected_outcome(text)
        assert row["reason"] == reason, text
        if reason is None:
            assert tuple(row[c] for c in FIELDS) == typed, text
    clean = cleaning.clean_records(lines_frame(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in clean] == [i + 1 for i, t in enumerate(lines) if expected_outcome(t)[0] is None]
