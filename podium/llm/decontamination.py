"""Benchmark decontamination by winnowing.

A document is contaminated by a benchmark item when it repeats a window of the
item: ``WINDOW`` consecutive words, or the whole item where it is shorter.
Hashes of ``GRAM`` words are winnowed on both sides: of every ``WINDOW - GRAM + 1``
consecutive ones the smallest is a fingerprint. Two texts that share a whole
window therefore share a fingerprint, so joining fingerprints misses none. Each
hit is then extended to the windows around it, which are compared word by word.

The benchmark is indexed in blocks of bounded size. A block is broadcast and
all documents pass by it; no document text is shuffled. A benchmark of any
size is handled by as many passes as it has blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import ascii_word_table, mix, utf8_slices

WINDOW = 13
GRAM = 5
BLOCK_WORDS = 1_000_000
CONTAMINATED_SHARE = 20  # a document is contaminated when one word in this many is hit

RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])
RESULT_DDL = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def gram_hashes(words: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``length`` words from each position of ``at``, or from every position that has them."""
    at = np.arange(max(0, len(words) - length + 1)) if at is None else at
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[at + i]
    return mix(total)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def fingerprints(words: np.ndarray, firsts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed grams; texts begin at the word indexes ``firsts``.

    A gram is kept when it is the smallest of some ``window - gram + 1``
    consecutive grams of one text (all of equal smallest ones are).
    """
    width = window - gram + 1
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(words, gram)
    least = _sliding(hashes, width, np.minimum)
    # A window that runs from one text into the next belongs to neither.
    for back in range(1, window):
        across = firsts - back
        least[across[(across >= 0) & (across < len(least))]] = 0
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    kept = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
    return kept, hashes[kept]


class BenchmarkBlock:
    """Fingerprints and distinct windows of some benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[str, str]], window: int, gram: int) -> None:
        self.window, self.gram = window, gram
        table = ascii_word_table()
        texts = pa.array([text for _, text in items], pa.string())
        parts, firsts, at = [], [0], 0
        for content, offsets in utf8_slices(texts):
            _, _, words, first = table.words(content, offsets)
            parts.append(words)
            firsts.extend((at + first[1:]).tolist())
            at += len(words)
        self.words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        firsts = np.array(firsts)
        sizes = np.diff(firsts)
        self.grams = np.unique(fingerprints(self.words, firsts[:-1], window, gram)[1])
        self.names = np.array([name for name, _ in items], object)
        #: length of a window -> (hashes, where each is first found, its items from, to) and the items
        self.windows = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            owners = np.flatnonzero(sizes >= window if length == window else sizes == length)
            counts = sizes[owners] - length + 1
            owner = np.repeat(owners, counts)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[owner]
            hashes = gram_hashes(self.words, length, at)
            order = np.lexsort((owner, hashes))
            distinct, first, number = np.unique(hashes[order], return_index=True, return_counts=True)
            self.windows[length] = (distinct, at[order][first], first, first + number, owner[order])

    def find(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, starts, windows) of every window of ``length`` words that the texts repeat."""
        ends = firsts[1:]
        for length, (distinct, sample, *_) in self.windows.items():
            if len(words) < length:
                continue
            if length == self.window:
                at, hashes = fingerprints(words, firsts[:-1], self.window, self.gram)
                hits = at[_contained(hashes, self.grams)]
                starts = np.unique(hits[:, None] - np.arange(self.window - self.gram + 1))
                starts = starts[starts >= 0]
            else:  # for an item shorter than a window every gram of its length is a fingerprint
                starts = np.flatnonzero(_contained(gram_hashes(words, length), distinct))
            starts = starts[starts + length <= ends[np.searchsorted(firsts, starts, side="right") - 1]]
            hashes = gram_hashes(words, length, starts)
            known = _contained(hashes, distinct)
            starts, found = starts[known], np.searchsorted(distinct, hashes[known])
            same = np.ones(len(starts), bool)
            for i in range(length):
                same &= words[starts + i] == self.words[sample[found] + i]
            yield length, starts[same], found[same]


def _contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Union of word spans, in order."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _matcher(block, earlier: bool):
    """Arrow function that looks a block up in texts and adds to what earlier blocks found."""

    def match(batches: Iterator) -> Iterator[pa.Array]:
        table, index = ascii_word_table(), block.value
        for batch in batches:
            texts, before = batch if earlier else (batch, None)
            counts, found = [], {}
            at = 0
            for content, offsets in utf8_slices(texts):
                _, _, words, firsts = table.words(content, offsets)
                counts.append(np.diff(firsts))
                for length, starts, windows in index.find(words, firsts):
                    _, _, lo, hi, owners = index.windows[length]
                    text = np.searchsorted(firsts, starts, side="right") - 1
                    for t in np.unique(text).tolist():
                        own = text == t
                        spans, items = found.setdefault(at + t, ([], set()))
                        first = starts[own] - firsts[t]
                        breaks = np.flatnonzero(np.diff(first) > length) + 1
                        runs = np.split(first, breaks)
                        spans.extend((int(r[0]), int(r[-1]) + length) for r in runs)
                        for w in np.unique(windows[own]).tolist():
                            items.update(owners[lo[w] : hi[w]].tolist())
                at += len(offsets) - 1
            rows = [{"n_words": n, "spans": [], "items": []} for n in np.concatenate(counts or [[]]).astype(int).tolist()]
            for t, (spans, items) in found.items():
                rows[t]["spans"] = _merged(spans)
                rows[t]["items"] = sorted({index.names[i] for i in items if index.names[i] is not None})
            if earlier:
                for row, old in zip(rows, before.to_pylist(), strict=True):
                    if old["spans"]:
                        row["spans"] = _merged([(s["start"], s["end"]) for s in old["spans"] + row["spans"]])
                        row["items"] = sorted({*old["items"], *row["items"]})
            yield pa.array(rows, RESULT)

    return match


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of about ``block_words`` words, read one partition at a time."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.coalesce(F.col(text_col), F.lit("")))
    held, size = [], 0
    for name, text in rows.toLocalIterator():
        held.append((name, text))
        size += len(text) // 4 + 1
        if size >= block_words:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "contamination",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with a column ``name``: struct of n_words, spans (hit words, end exclusive) and items.

    ``items`` are the ids, as strings in order, of the benchmark items of which
    the text repeats a window. A null text has no words; an item without words
    matches nothing; an item without an id still marks its words. Repeated
    documents are judged row by row, and a column that is already called
    ``name`` is replaced.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    result: Column | None = None
    for items in _blocks(benchmark, item_col, item_text_col, block_words):
        block = spark.sparkContext.broadcast(BenchmarkBlock(items, window, gram))
        if result is None:
            udf = F.arrow_udf(_one(_matcher(block, False)), RESULT_DDL).asNondeterministic()
            docs = docs.withColumn(name, udf(text))
        else:
            udf = F.arrow_udf(_two(_matcher(block, True)), RESULT_DDL).asNondeterministic()
            docs = docs.withColumn(name, udf(text, F.col(name)))
        result = F.col(name)
    if result is None:
        block = spark.sparkContext.broadcast(BenchmarkBlock([], window, gram))
        udf = F.arrow_udf(_one(_matcher(block, False)), RESULT_DDL).asNondeterministic()
        docs = docs.withColumn(name, udf(text))
    return docs


def _one(match):
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return match(batches)

    return texts


def _two(match):
    def texts_and_earlier(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return match(batches)

    return texts_and_earlier


def hit_words(found: Column) -> Column:
    """Number of words in the spans of a contamination column."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column, share: int = CONTAMINATED_SHARE) -> Column:
    """True when any word is hit and hit words make at least one in ``share`` of the text."""
    hit = hit_words(found)
    return (hit > 0) & (hit * share >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that no benchmark item contaminates, with their own columns."""
    name = "_contamination"
    return find_contamination(docs, benchmark, name, **options).where(~is_contaminated(F.col(name))).drop(name)
