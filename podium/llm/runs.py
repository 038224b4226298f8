"""Periodic runs: stretches of text in which a group of words repeats over and over.

A run is a longest possible stretch whose words equal those ``period`` places
further on. The search names all factors (runs of words) whose length is a power
of two: a factor of twice the length is the pair of its halves' names, so a
factor keeps one number per place and no text is compared twice. Where a factor
begins again within its own length, its places form arithmetic progressions,
and the distance is the period. A factor as long as the period cannot begin
again any sooner inside a run, so every run shows up at one length, as one
unbroken progression from its first word on. The progression gives the whole
run: nothing is left to extend or to remove as a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POWER = 4
LEAST_WORDS = 6
SLICE_WORDS = 1 << 16
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())])


def periodic_runs(words: np.ndarray, power: int = POWER, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, length, period) of every run of ``least`` words and ``power`` periods or more, by start, then period.

    ``words`` holds one number per word. The method needs ``power`` to be 3 at least.
    """
    if power < 3:
        raise ValueError("power must be 3 or more")
    names, at, length = np.asarray(words, np.int64), np.arange(len(words)), 1
    found = [np.empty((0, 3), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        again = name[1:] == name[:-1]
        gap = np.where(again, place[1:] - place[:-1], 0)
        near = (gap <= length) & (2 * gap > length)
        found.append(_progressions(place[:-1][near], gap[near], length, power, least))
        # A longer factor that repeats is made of halves that repeat.
        repeats = np.concatenate((again, [False])) | np.concatenate(([False], again))
        number = np.full(len(words) + length, -1)
        number[place[repeats]] = np.cumsum(np.concatenate(([True], ~again)))[repeats]
        at = np.flatnonzero((number[: len(words)] >= 0) & (number[length : length + len(words)] >= 0))
        names = number[at] * (len(words) + 1) + number[at + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(place: np.ndarray, gap: np.ndarray, length: int, power: int, least: int) -> np.ndarray:
    """Runs from the places where a factor of ``length`` words begins again ``gap`` words later."""
    order = np.argsort(place)
    place, gap = place[order], gap[order]
    breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(gap) != 0))
    first = np.concatenate(([0], breaks + 1))[: len(place)]
    last = np.concatenate((breaks, [len(place) - 1]))[: len(place)]
    start, period = place[first], gap[first]
    size = place[last] - start + length + period
    whole = size >= np.maximum(least, power * period)
    return np.stack((start, size, period), 1)[whole]


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time: ``SLICE_WORDS`` together, or one text with more."""
    held, total = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        if held and total + len(words) > SLICE_WORDS:
            yield held
            held, total = [], 0
        held.append(words)
        total += len(words)
    if held:
        yield held


def _find(texts: list[list[bytes]], power: int, least: int) -> Iterator[dict]:
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    words = [w for text in texts for w in text]
    numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Equal words of different texts get different numbers, so no run joins two texts.
    numbers += np.repeat(np.arange(len(texts)), sizes) * (len(words) + 1)
    runs = periodic_runs(numbers, power, least)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change) > 0
    first = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    for i, text in enumerate(texts):
        begin, own = ends[i] - sizes[i], runs[first[i] : first[i + 1]]
        gone = dropped[begin : ends[i]]
        kept = [w for w, g in zip(text, gone.tolist(), strict=True) if not g] if len(own) else text
        rows = [{"start": s - int(begin), "length": n, "period": p} for s, n, p in own.tolist()]
        yield {"n_words": len(text), "runs": rows, "text": b" ".join(kept).decode()}


def with_runs(docs: DataFrame, name: str = "repeats", text_col: str = "text", power: int = POWER, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with a struct ``name``: the number of words, the runs, and the text with each run cut to its first period.

    Words are separated by ASCII white space, counted from 0, and compared as they
    are. ``runs`` is an array of (start, length, period) by start, then period.
    ``text`` joins the words that are left by one blank, whether or not there are
    runs. A null or blank text has no words. A column of this name is replaced.
    Every row is worked on by itself, so repeated rows get equal results.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [pa.array(list(_find(part, power, least)), _FOUND) for part in _slices(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], _FOUND)

    kind = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"
    return docs.withColumn(name, F.arrow_udf(find, kind).asNondeterministic()(F.col(text_col)))
