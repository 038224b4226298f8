"""Typing the pre-cleaned extract.

The extract promises exactly ten plain fields per line, so it is typed
directly: no trimming and no blank filter. A line that breaks the promise
fails the job instead of being skipped, because silently dropping it would
hide an upstream cleaning fault.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.fields import parse_int32, piece, split_commas, strip_edges
from podium.schema import FIELDS, INT_FIELDS

PIECES = "_pieces"


def _malformed(pieces) -> F.Column:
    bad_count = F.size(pieces) != len(FIELDS)
    numbers = [piece(pieces, FIELDS.index(c)) for c in INT_FIELDS]
    bad_ints = [parse_int32(n).isNull() | (strip_edges(n) != n) for n in numbers]
    return reduce(or_, [bad_count, *bad_ints])


def load_precleaned(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """Type the extract's ten comma-separated fields; raise on a malformed line.

    ``key`` is carried along where the extract has it; lines read from a text
    file have no numbers. A padded number is malformed.

    The check is a filter, which column pruning never removes, so every job
    over the typed rows fails on a malformed line even when it reads only
    some of the columns.
    """
    keys = [key] if key in lines.columns else []
    pieces = lines.select(*keys, F.explode(F.array(split_commas(F.col("value")))).alias(PIECES))
    p = F.col(PIECES)
    failure = F.raise_error(F.concat(F.lit("malformed pre-cleaned line "), F.col(key).cast("string") if keys else F.array_join(PIECES, ",")))
    checked = pieces.where(F.when(_malformed(p), failure.cast("boolean")).otherwise(F.lit(True)))
    typed = [
        (parse_int32(piece(p, i)) if name in INT_FIELDS else piece(p, i)).alias(name)
        for i, name in enumerate(FIELDS)
    ]
    return checked.select(*keys, *typed)


def extract_lines(clean: DataFrame) -> DataFrame:
    """Clean records as lines of the extract: ten fields joined by commas, plain integers, ISO dates.

    A date of the form DD/MM/YYYY is rearranged without a calendar check; other
    date texts stay. ``load_precleaned`` reads every line back.
    """
    date = F.regexp_replace("date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return clean.select(F.concat_ws(",", *(date if c == "date" else F.col(c).cast("string") for c in FIELDS)).alias("value"))
