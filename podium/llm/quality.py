"""Document quality by naive Bayes support vectors over n-grams of word shapes.

A word's shape tells which kinds of characters it has and whether it repeats
the word before it. Indicators of the runs of one, two and three shapes in a
text show the marks of poor text (symbols stuck to words, table debris, capitals,
loops) in any language and without a vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import linear
from podium.llm.text import WordTable, utf8_slices

SHAPES = 128
FEATURES = SHAPES + SHAPES**2 + SHAPES**3
ACCEPT = 0.3
_REPEATED = 64


def _kinds() -> np.ndarray:
    """Bit of each byte's kind: 1 a-z, 2 A-Z, 4 digit, 8 punctuation of prose, 16 other ASCII, 32 beyond; 0 white space."""
    kinds = np.full(256, 16, np.uint8)
    kinds[0x61:0x7B], kinds[0x41:0x5B], kinds[0x30:0x3A], kinds[0x80:] = 1, 2, 4, 32
    kinds[list(b".,;:?'\"()-")] = 8
    kinds[list(b" \t\n\r\x0b\x0c")] = 0
    return kinds


def shape_features(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The distinct feature numbers of each text, ascending, in lists that follow the order of the texts."""
    kinds = _kinds()
    table = WordTable(np.where(kinds > 0, np.arange(256) + 1, 0))
    for content, offsets in utf8_slices(texts):
        starts, _, hashes, firsts = table.words(content, offsets)
        counts = np.diff(firsts)
        if not len(starts):
            yield [np.empty(0, np.int64)] * len(counts)
            continue
        shape = np.bitwise_or.reduceat(kinds[content], starts).astype(np.int64)
        text = np.repeat(np.arange(len(counts)), counts)
        joined = text[1:] == text[:-1]
        shape[1:] += _REPEATED * (joined & (hashes[1:] == hashes[:-1]))
        pair = shape[:-1] * SHAPES + shape[1:]
        triple = pair[:-1] * SHAPES + shape[2:]
        whole = joined[1:] & joined[:-1]
        key = np.concatenate((
            text * FEATURES + shape,
            (text[1:] * FEATURES + SHAPES + pair)[joined],
            (text[2:] * FEATURES + SHAPES + SHAPES**2 + triple)[whole],
        ))
        key = np.unique(key)
        yield np.split(key % FEATURES, np.searchsorted(key, np.arange(1, len(counts)) * FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", rows: int = linear.SAMPLE_ROWS) -> linear.LinearModel:
    """The model fitted on about ``rows`` labelled documents, all of whose words count."""

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in shape_features(texts) for x in part], pa.list_(pa.int32()))

    sample = linear.labelled_sample(docs.select(id_col, text_col), labels, label_col, id_col, rows, text_col)
    table = sample.select(F.arrow_udf(features, "array<int>")(F.col(text_col)).alias("x"), "_label", id_col).toArrow().sort_by(id_col)
    return linear.fit([np.asarray(x.values) for x in table["x"]], table["_label"].to_numpy() > 0)


def with_quality(docs: DataFrame, model: linear.LinearModel, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the probability that a text is good; a text without words gets that of no marks at all."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value.dense(FEATURES)
        for texts in batches:
            margins = [float(weights[x].sum()) for part in shape_features(texts) for x in part]
            yield pa.array(shared.value.probability(np.array(margins, np.float64)), pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double").asNondeterministic()(F.col(text_col)))


def keep_good(docs: DataFrame, model: linear.LinearModel, text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """The documents that score ``accept`` or more, with their own columns."""
    return with_quality(docs, model, "_quality", text_col).where(F.col("_quality") >= accept).drop("_quality")
