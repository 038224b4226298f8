"""Toxicity of texts whose words may be disguised.

Disguised words are read as the output of a noisy channel: letters were replaced
by look-alike digits and symbols, repeated, or set apart by blanks. Each such
word is a lattice of the letters that every character may stand for, digits also for themselves, and the
most probable path under a letter trigram model of the whole corpus restores
it. A linear model over runs of four and eight letters then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import linear
from podium.llm.text import utf8_slices

ACCEPT = 0.3
RUNS = (4, 8)  # bytes; the longer ones tell words apart that share common syllables
FEATURE_BITS = 22
PIECE_BYTES = 1 << 20
# What each look-alike character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "li",
}
# Log probabilities of the channel: a letter replaced, a letter repeated, a digit
# that is meant as one, and such a digit between letters. Names with digits are
# short (mp3, A55); in words of more than ``SHORT`` letters a digit is likelier a disguise.
REPLACED, REPEATED, KEPT, KEPT_IN_LONG, BETWEEN = -1.5, -2.5, -1.0, -3.0, -4.0
SHORT = 5

_BLANK = 0x20
# Folded bytes by number: 0 the blank, then a-z, then every byte beyond ASCII.
KINDS = 1 + 26 + 128
_LETTER = np.zeros(256, np.int64)
_LETTER[0x61:0x7B], _LETTER[0x80:] = np.arange(1, 27), np.arange(27, KINDS)
_SPACE = rb"[ \t-\r]"
_SET_APART = re.compile(rb"(?<![^ \t-\r\"'(\[])(?:[a-z01345789@$!|][ .*_-]){2,}[a-z01345789@$](?=[.,;:?!\"')\]]*(?:[ \t-\r]|\Z))")
_MARKS = re.compile(rb"[01345789@$!|]|([a-z])\1\1")
_LETTERS = re.compile(rb"[a-z\x80-\xff]")
_AFTER_WORDS = b"!.,;:?\"')]"
_WORD_END = re.compile(_SPACE)


def _folded() -> np.ndarray:
    """Letters (A-Z as a-z, and every byte beyond ASCII) as they are, all else as a blank."""
    table = np.full(256, _BLANK, np.uint8)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


def learn_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of each letter after two others, counted over all documents.

    Row ``KINDS * a + b`` holds the letters that follow a and b, smoothed with
    their own frequency. There are 155 folded bytes, so the table has the same
    size (15 MB) whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _LETTER[_folded()]
        total = np.zeros(KINDS**3, np.int64)
        for batch in batches:
            for content, _ in utf8_slices(batch.column(0)):
                c = np.concatenate(([0, 0], number[content], [0]))
                total += np.bincount((c[:-2] * KINDS + c[1:-1]) * KINDS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["gram", "n"])

    counted = docs.select(text_col).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(KINDS**3, np.float32)
    table[counted["gram"].to_numpy()] = counted["n"].to_numpy()
    table = table.reshape(-1, KINDS)
    single = table.sum(axis=0, dtype=np.float64)
    before = table.sum(axis=1, dtype=np.float64)
    table += (5 * (single + 1) / (single.sum() + 257)).astype(np.float32)
    table /= (before + 5).astype(np.float32)[:, None]
    return np.log(table, out=table)


class Restorer:
    """Restores disguised words under the letter model of ``learn_letters``."""

    def __init__(self, letters: np.ndarray) -> None:
        self.likely = letters.item
        self.number = _LETTER.tolist()
        self.options = {ord(c): meant.encode() for c, meant in LOOK_ALIKES.items()}
        self.restore_word = lru_cache(100_000)(self._restore_word)

    def _restore_word(self, seen: bytes) -> bytes:
        """The best path through the word's lattice.

        A state is the last two letters of a path, where the letter model knows a
        digit as a blank, and whether there was any letter yet.
        """
        paths = {(0, False): (0.0, None)}  # after two blanks
        last = None
        kept = KEPT if len(_LETTERS.findall(seen)) <= SHORT else KEPT_IN_LONG
        for c in seen:
            digit = 0x30 <= c <= 0x39
            if c in self.options:
                letters, cost = self.options[c], REPLACED
            elif c >= 0x80 or 0x61 <= c <= 0x7A:
                letters, cost = (c,), 0.0
            elif digit:
                letters, cost = (), 0.0
            else:
                continue  # a separator or other mark within the word
            following: dict[tuple, tuple] = {}

            def reach(state: tuple, value: float, back: tuple | None, following: dict = following) -> None:
                if value > following.get(state, (-1e300,))[0]:
                    following[state] = value, back

            for (context, begun), (score, back) in paths.items():
                before = context % KINDS
                if c == last and before:
                    reach((context, begun), score + REPEATED, back)
                if digit:
                    reach((before * KINDS, begun), score + kept + self.likely(context, 0), (c, back))
                between = BETWEEN if begun and not before else 0.0
                for letter in letters:
                    number = self.number[letter]
                    reach((before * KINDS + number, True), score + cost + between + self.likely(context, number), (letter, back))
            paths, last = following, c
        _, (_, back) = max(paths.items(), key=lambda p: p[1][0] + self.likely(p[0][0], 0))
        found = bytearray()
        while back:
            found.append(back[0])
            back = back[1]
        return bytes(found[::-1])

    def restore(self, text: str | None) -> bytes:
        """The text with A-Z as a-z and its disguised words restored."""
        content = (text or "").encode().lower()
        content = _SET_APART.sub(lambda m: self.restore_word(m[0]) if _LETTERS.search(m[0]) else m[0], content)
        parts, done, mark = [], 0, _MARKS.search(content)
        while mark:
            start = mark.start()
            while start > done and content[start - 1] not in b" \t\n\r\x0b\x0c":
                start -= 1
            stop = _WORD_END.search(content, mark.end())
            end = stop.start() if stop else len(content)
            word = content[start:end].rstrip(_AFTER_WORDS)
            after = content[start + len(word) : end]
            if _LETTERS.search(word) and _MARKS.search(word):
                word = self.restore_word(word)
            parts += content[done:start], word, after
            done, mark = end, _MARKS.search(content, end)
        return b"".join((*parts, content[done:]))


def letter_runs(content: bytes) -> np.ndarray:
    """Hashed numbers of the distinct runs of ``RUNS`` letters; a run may begin or end with the blank beside a word."""
    table, found = _folded(), []
    for at in range(0, max(1, len(content)), PIECE_BYTES):
        piece = table[np.frombuffer(content[max(0, at - max(RUNS)) : at + PIECE_BYTES], np.uint8)]
        c = np.concatenate(([_BLANK], piece, [_BLANK])).astype(np.uint64)
        for length in RUNS:
            n = len(c) - length + 1
            if n > 0:
                runs, inner = np.zeros(n, np.uint64), np.ones(n, bool)
                for i in range(length):
                    runs = runs << np.uint64(8) | c[i : n + i]
                    if 0 < i < length - 1:
                        inner &= c[i : n + i] != _BLANK
                found.append(np.unique(runs[inner] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.empty(0, np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, letters: np.ndarray, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", rows: int = linear.SAMPLE_ROWS) -> linear.LinearModel:
    """The model fitted on about ``rows`` labelled documents, restored first."""
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(shared.value)
        for texts in batches:
            yield pa.array([letter_runs(restorer.restore(t.as_py())) for t in texts], pa.list_(pa.int32()))

    sample = linear.labelled_sample(docs.select(id_col, text_col), labels, label_col, id_col, rows, text_col)
    table = sample.select(F.arrow_udf(features, "array<int>")(F.col(text_col)).alias("x"), "_label", id_col).toArrow().sort_by(id_col)
    return linear.fit([np.asarray(x.values) for x in table["x"]], table["_label"].to_numpy() > 0)


def with_toxicity(docs: DataFrame, model: linear.LinearModel, letters: np.ndarray, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the probability that a text is toxic; null and empty texts get that of no letters at all."""
    shared = docs.sparkSession.sparkContext.broadcast((model, letters))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, letters = shared.value
        weights, restorer = model.dense(1 << FEATURE_BITS), Restorer(letters)
        for texts in batches:
            margins = np.array([weights[letter_runs(restorer.restore(t.as_py()))].sum() for t in texts], np.float64)
            yield pa.array(model.probability(margins), pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double").asNondeterministic()(F.col(text_col)))
