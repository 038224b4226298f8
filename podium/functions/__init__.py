"""Column expressions used across the plans."""

from podium.functions.fields import (
    EDGE_CHARS,
    lower_equals,
    parse_int32,
    piece,
    split_commas,
    strip_edges,
)

__all__ = ["EDGE_CHARS", "lower_equals", "parse_int32", "piece", "split_commas", "strip_edges"]
