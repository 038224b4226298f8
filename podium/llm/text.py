"""Arrow text columns as bytes, in slices of bounded size, and whole words as 64-bit hashes.

The operators work on UTF-8 bytes with numpy. Every array they build is a small
multiple of one slice, so a task's memory follows the slice size (or one
document, where a single text is larger), not the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def utf8_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in order as (bytes, offsets): text i of a slice is ``bytes[offsets[i]:offsets[i + 1]]``.

    A null text counts as empty. A slice holds whole texts of ``max_bytes``
    together at most, or a single longer one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield content[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and high bits look random."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


class WordTable:
    """Which bytes belong to words, and the value each adds to its word's hash.

    ``classes[b]`` is 0 for a byte outside words. Bytes of one class hash
    alike, which folds letter case.
    """

    def __init__(self, classes: np.ndarray) -> None:
        self.inside = classes > 0
        self.values = mix(classes.astype(np.uint64) + np.uint64(0x5851F42D))
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("_powers", _MULTIPLIER), ("_inverses", pow(_MULTIPLIER, -1, _MASK + 1))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def words(self, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, hash) of each word in order, and the index of each text's first word.

        Equal words have equal hashes wherever they stand: the hash is a
        polynomial modulo 2**64, read off running sums.
        """
        inside = self.inside[content]
        cut = np.zeros(len(content) + 1, bool)
        cut[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(content) else inside
        starts = np.flatnonzero(inside & (~before | cut[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(content) else inside
        ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self._grow(len(content) + 1)
        sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(self.values[content] * self._powers[: len(content)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._inverses[starts])
        return starts, ends, hashes, np.searchsorted(starts, offsets)


def ascii_word_table() -> WordTable:
    """Words of ASCII letters (A-Z as a-z), digits and every character beyond ASCII."""
    classes = np.arange(256)
    keep = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        keep[first : last + 1] = True
    classes[0x41:0x5B] += 0x20
    return WordTable(np.where(keep, classes, 0))
