"""Column expressions for splitting, trimming and typing delivered fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: U+0000 through U+0020
# (control characters and the ASCII space). U+00A0 is not among them.
EDGE_CHARS = "".join(chr(c) for c in range(0x21))


def strip_edges(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string.

    Most fields carry no padding, so the trim runs only when the first or
    last character is at most U+0020. Both are found without counting
    characters: a string sorts before ``!`` exactly when it is empty or starts
    with one of them, and its last byte is at most 0x20 exactly when it ends
    with one (all bytes of longer UTF-8 characters are above 0x7F).
    """
    last_byte = F.substring(col.cast("binary"), -1, 1)
    padded = (col < F.lit("!")) | (last_byte <= F.lit(b" "))
    return F.when(padded, F.btrim(col, F.lit(EDGE_CHARS))).otherwise(col)


def split_commas(col: Column) -> Column:
    """Split at every comma with no quoting, keeping empty pieces (a trailing one too)."""
    return F.split(col, ",", -1)


def piece(pieces: Column, index: int) -> Column:
    """Zero-based piece of a split line; NULL when the line has fewer pieces."""
    return F.get(pieces, index)


def parse_int32(col: Column) -> Column:
    """An optional sign and decimal digits within the 32-bit range, else NULL.

    The input is expected to be stripped already. ``try_cast`` accepts exactly
    that form (leading zeros allowed) and yields NULL for decimals, exponents,
    out-of-range values and any other text. It would also strip the delete
    character U+007F, which is not among the edge characters.
    """
    return F.when(~F.contains(col, F.lit("\x7f")), col.try_cast("int"))


def lower_equals(col: Column, value: str) -> Column:
    """Case-insensitive equality against a literal; other characters compare exactly."""
    return F.lower(col) == F.lower(F.lit(value))
