"""Splitting, validating and typing delivered medal lines.

Every delivered line goes through :func:`split_records` once. The split runs
inside a one-element ``explode`` so that the optimizer cannot copy it into
each of the later filter predicates: filters on the generated column stay
above the generator, and every row is split exactly once. The ten trimmed
fields come from a second one-row generator and, in :func:`line_outcomes`,
the six parsed integers from a third, for the same reason: each field is
trimmed and parsed once however many predicates and projections read it.

From the split rows the other operators derive, without another split:

* :func:`drop_blank_rows` / :func:`incomplete_rows` partition the lines by
  whether all ten fields are present and non-empty;
* :func:`cast_integers` types the six numeric fields and drops rows whose
  numbers do not parse;
* :func:`line_outcomes` attaches the first reason a line is rejected, which
  backs the clean records, the quarantine and the audits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.fields import parse_int32, piece, split_commas, strip_edges
from podium.schema import (
    FIELDS,
    INT_FIELDS,
    REASON_BAD_INTEGER,
    REASON_BLANK,
    REASON_SHORT,
)

PIECES = "_pieces"
PIECE_COUNT = "field_count"


def _passthrough(df: DataFrame, exclude: tuple[str, ...] = ("value",)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def split_pieces(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split ``value`` at every comma once per row, into the ``_pieces`` array."""
    keep = _passthrough(lines) if keep is None else keep
    return lines.select(*keep, F.explode(F.array(split_commas(F.col("value")))).alias(PIECES))


def split_records(lines: DataFrame, keep: list[str] | None = None, with_count: bool = False) -> DataFrame:
    """The ten trimmed text fields of each line, with no filtering or typing.

    Field ``i`` is the ``i``-th comma-separated piece with characters
    U+0000..U+0020 removed from both ends; it is NULL when the line has fewer
    pieces. Pieces after the tenth are dropped. ``keep`` names the input
    columns carried along (by default all but ``value``).

    The trimmed fields are produced by a second one-row generator, so each
    field is trimmed once per row even when later filters and projections
    read it several times.
    """
    keep = _passthrough(lines) if keep is None else keep
    pieces = split_pieces(lines, keep)
    trimmed = [strip_edges(piece(F.col(PIECES), i)).alias(name) for i, name in enumerate(FIELDS)]
    if with_count:
        trimmed.append(F.size(PIECES).alias(PIECE_COUNT))
    return pieces.select(*keep, F.inline(F.array(F.struct(*trimmed))))


def all_present(fields: tuple[str, ...] = FIELDS) -> Column:
    """True when every field is non-null and non-empty."""
    return reduce(and_, [F.col(c).isNotNull() & (F.col(c) != "") for c in fields])


def any_missing(fields: tuple[str, ...] = FIELDS) -> Column:
    """True when any field is null or empty: the exact complement of :func:`all_present`."""
    return reduce(or_, [F.col(c).isNull() | (F.col(c) == "") for c in fields])


def drop_blank_rows(records: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Keep rows whose fields are all present and non-empty; repeats stay."""
    return records.where(all_present(fields))


def incomplete_rows(records: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Rows where any field is missing or empty; the rows :func:`drop_blank_rows` leaves out."""
    return records.where(any_missing(fields))


def all_integers_parse(fields: tuple[str, ...] = INT_FIELDS) -> Column:
    return reduce(and_, [parse_int32(F.col(c)).isNotNull() for c in fields])


def typed_fields(columns: list[str]) -> list[Column]:
    """Columns with the integer fields typed as 32-bit ints, in the given order."""
    return [parse_int32(F.col(c)).alias(c) if c in INT_FIELDS else F.col(c) for c in columns]


def cast_integers(nonblank: DataFrame) -> DataFrame:
    """Type the six numeric fields as 32-bit ints, dropping rows where one does not parse."""
    return nonblank.where(all_integers_parse()).select(*typed_fields(nonblank.columns))


def reject_reason(ints_parse: Column | None = None) -> Column:
    """The first reason a split line is not a clean record, or NULL for a clean one.

    Needs the ten fields and ``field_count`` from :func:`split_records`.
    ``ints_parse`` tells whether the six integer fields parse; by default it
    is computed from the text fields.
    """
    ints_parse = all_integers_parse() if ints_parse is None else ints_parse
    return (
        F.when(F.col(PIECE_COUNT) < len(FIELDS), F.lit(REASON_SHORT))
        .when(any_missing(), F.lit(REASON_BLANK))
        .when(~ints_parse, F.lit(REASON_BAD_INTEGER))
    )


def _int_name(c: str) -> str:
    return f"_{c}_int"


def line_outcomes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split lines with the typed fields and a ``reason`` column (NULL when clean).

    One row per input line. Integer fields are NULL where they do not parse.
    Each field is parsed once per row: the typed values come from a one-row
    generator and the reason reads them.
    """
    split = split_records(lines, keep, with_count=True)
    carried = [c for c in split.columns if c not in FIELDS and c != PIECE_COUNT]
    parsed = F.struct(*(parse_int32(F.col(c)).alias(_int_name(c)) for c in INT_FIELDS))
    typed = split.select(*split.columns, F.inline(F.array(parsed)))
    ints_parse = reduce(and_, [F.col(_int_name(c)).isNotNull() for c in INT_FIELDS])
    fields = [F.col(_int_name(c)).alias(c) if c in INT_FIELDS else F.col(c) for c in FIELDS]
    return typed.select(*carried, *fields, reject_reason(ints_parse).alias("reason"))


MALFORMED_POLICIES = ("drop", "fail")


def clean_records(lines: DataFrame, keep: list[str] | None = None, on_malformed: str = "drop") -> DataFrame:
    """Typed clean records: lines with at least ten fields, none empty, all numbers valid.

    One row per clean line; repeated lines give one row each. Lines with a
    blank field are always dropped. ``on_malformed`` decides what happens to
    lines that are short or carry a number that does not parse: ``"drop"``
    leaves them out (:func:`rejected_lines` lists them with their reason),
    ``"fail"`` fails the job on the first one, for deliveries that must be
    complete.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    split = split_records(lines, keep, with_count=on_malformed == "fail")
    carried = [c for c in split.columns if c not in FIELDS and c != PIECE_COUNT]
    if on_malformed == "drop":
        return cast_integers(drop_blank_rows(split)).select(*carried, *FIELDS)
    # One CASE expression, so the malformed test runs before any other
    # condition could drop the row; Catalyst cannot split or reorder it.
    short = F.col(PIECE_COUNT) < len(FIELDS)
    bad = short | (all_present() & ~all_integers_parse())
    failure = F.raise_error(F.lit("malformed medal line: short or with a number that does not parse"))
    keep_row = F.when(bad, failure.cast("boolean")).otherwise(all_present())
    return split.where(keep_row).select(*carried, *typed_fields(list(FIELDS)))


def rejected_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that yield no clean record, with the first reason they fail."""
    outcomes = line_outcomes(lines, keep)
    carried = [c for c in outcomes.columns if c not in FIELDS and c != "reason"]
    return outcomes.where(F.col("reason").isNotNull()).select(*carried, "reason")


def distinct_complete_tuples(records: DataFrame) -> DataFrame:
    """Clean by set difference: distinct ten-field tuples minus the incomplete ones.

    A complete tuple never equals an incomplete one, so the difference is the
    set of distinct complete tuples. It is computed as one filtered,
    partially pre-aggregated distinct rather than an anti-join plus a distinct.

    Fields come from lines split at commas, so none holds one. Joined by commas
    again, a tuple is one text, which takes half the memory of ten to compare.
    """
    joined = drop_blank_rows(records.select(*FIELDS)).select(F.concat_ws(",", *FIELDS).alias("value"))
    pieces = split_pieces(joined.distinct(), keep=[])
    return pieces.select(*(piece(F.col(PIECES), i).alias(name) for i, name in enumerate(FIELDS)))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no NULL in any column; empty strings are not NULL and stay."""
    return df.na.drop(how="any")
