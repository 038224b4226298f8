"""Personal data in texts: fixed patterns, and a skip-chain conditional random field that adds to them.

The patterns find e-mail and IP addresses, card and phone numbers. What they
find is certain. Other tokens with a digit or an at sign may be further mentions
of the same things (a card number cut short, a phone number without its prefix).
A conditional random field labels them: neighbours in the text are linked, and
so are distant tokens that repeat or resemble one another. Loopy message
passing carries a label along those links, so one entity gets one label in the
whole document. The field's weights are learned from what the patterns find. How
sure it must be without such a link is measured on documents whose pattern
matches are hidden from it.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

KINDS = ("email", "ip", "card", "phone")
CERTAIN = 0.8  # least probability of an added span
FALSE_ALARMS = 0.05  # most wrong ones among the spans found where pattern matches are hidden
ALIKE = 3.0  # least weight of equal labels for tokens alike
ROUNDS = 12
SIMILAR_DIGITS = 6  # digits at the end that make two numbers alike
_SPANS = "array<struct<kind: string, start: int, end: int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Groups that repeat never need to give anything back, which keeps memory small on long matches.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_DIGITS = re.compile(r"[0-9]+")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of the address pattern, from one at sign to the next."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start, in code points."""
    if not _MARK.search(text):
        return []
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(m[0]) - sum(map(m[0].count, "+ ().-")) <= 15:
            found.append(("phone", *m.span()))
    return found


def _tokens(text: str) -> np.ndarray:
    """(start, end) of the words with a digit or an at sign, without punctuation at their ends."""
    found, done, mark = array("q"), 0, _MARK.search(text)
    while mark:
        start = mark.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        stop = _SPACE.search(text, mark.end())
        done = stop.start() if stop else len(text)
        word = text[start:done]
        left, right = start + len(word) - len(word.lstrip("([{<\"',;:")), start + len(word.rstrip(")]}>\"'.,;:!?"))
        if left < right:
            found.extend((left, right))
        mark = _MARK.search(text, done)
    return np.array(found, np.int64).reshape(-1, 2)


FEATURES = 32
_PART = 1 << 14


def _features(word: str) -> np.ndarray:
    """What a word looks like: how many digits and groups of them, and which other characters."""
    groups = _DIGITS.findall(word)
    digits = sum(map(len, groups))
    rest = len(word) - digits
    x = np.zeros(FEATURES)
    x[0] = 1
    x[1 + min(digits, 20) // 2] = 1
    x[12 + min(len(groups), 5)] = 1
    x[18:24] = "@" in word, "." in word, "-" in word, "(" in word, word[0] == "+", any(c.isalpha() for c in word)
    x[24 + min(rest, 15) // 3] = 1
    return x


def _alike(word: str) -> str:
    """Words with the same key resemble one another: the same last digits, or the same letters without case."""
    digits = "".join(_DIGITS.findall(word))
    return digits[-SIMILAR_DIGITS:] if len(digits) >= SIMILAR_DIGITS else word.lower()


def _graph(text: str, base: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, their known labels (0 for none) and the links: to the next token nearby, to the last one alike."""
    tokens = _tokens(text)
    known = np.zeros(len(tokens), np.int64)
    if base:
        spans = np.array(sorted((a, b, KINDS.index(k) + 1) for k, a, b in base), np.int64)
        # The first span that doesn't end before the token, if it reaches into it.
        at = np.searchsorted(np.maximum.accumulate(spans[:, 1]), tokens[:, 0], side="right")
        some = np.flatnonzero(at < len(spans))
        some = some[spans[at[some], 0] < tokens[some, 1]]
        known[some] = spans[at[some], 2]
    near = np.flatnonzero(tokens[1:, 0] - tokens[:-1, 1] <= 2)
    keys = np.fromiter((xxh64_intdigest(_alike(text[a:b])) for a, b in tokens), np.uint64, len(tokens))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    skip = np.stack((order[again], order[again + 1]), 1)
    return tokens, known, np.stack((near, near + 1), 1), skip[np.argsort(skip[:, 1])]


class Field:
    """Weights of the random field: by a token's looks, by neighbouring labels and by labels of tokens alike."""

    def __init__(self, looks: np.ndarray, near: np.ndarray, skip: np.ndarray) -> None:
        self.looks, self.near, self.skip = looks, near, skip
        self.certain = 1.0  # least probability of a span that no pattern match supports

    def label(self, text: str, tokens: np.ndarray, known: np.ndarray, near: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Probabilities of each token's labels after loopy message passing; known labels stay fixed.

        Both messages of a link are renewed together, so links are worked on in
        parts, and memory is some 200 bytes for a token however many there are.
        """
        alone = np.empty((len(tokens), self.looks.shape[1]))
        for at in range(0, len(tokens), _PART):
            some = tokens[at : at + _PART].tolist()
            alone[at : at + _PART] = np.stack([_features(text[a:b]) for a, b in some]) @ self.looks
        fixed = known > 0
        alone[fixed] = -50
        alone[fixed, known[fixed]] = 0
        groups = [(links, pair, np.zeros((2, len(links), alone.shape[1]), np.float32)) for links, pair in ((near, self.near), (skip, self.skip))]

        def beliefs() -> np.ndarray:
            belief = alone.copy()
            for links, _, (there, back) in groups:
                for at in range(0, len(links), _PART):
                    part = slice(at, at + _PART)
                    np.add.at(belief, links[part, 1], there[part])
                    np.add.at(belief, links[part, 0], back[part])
            return belief

        for _ in range(ROUNDS):
            belief, moved = beliefs(), 0.0
            for links, pair, (there, back) in groups:
                for at in range(0, len(links), _PART):
                    part = slice(at, at + _PART)
                    new_there = _passed(belief[links[part, 0]] - back[part], pair)
                    new_back = _passed(belief[links[part, 1]] - there[part], pair.T)
                    moved = max(moved, abs(new_there - there[part]).max(), abs(new_back - back[part]).max())
                    there[part] = 0.5 * there[part] + 0.5 * new_there
                    back[part] = 0.5 * back[part] + 0.5 * new_back
            if moved < 1e-3:
                break
        belief = beliefs()
        belief -= belief.max(axis=1, keepdims=True)
        np.exp(belief, out=belief)
        return belief / belief.sum(axis=1, keepdims=True)


def _passed(out: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """What a token tells its neighbour about the neighbour's labels, the best one at 0."""
    top = out.max(axis=1, keepdims=True)
    new = np.log(np.exp(out - top) @ np.exp(pair))
    return new - new.max(axis=1, keepdims=True)


def _count_training_rows(text: str, counts: Counter[bytes]) -> None:
    """Count each token's row: its label, the number of neighbours and of tokens alike with each label, and its looks.

    Each comes a second time without the labels around it, so that a token's
    looks are learned for texts where nothing is known. All are small numbers, a byte each.
    """
    tokens, known, near, skip = _graph(text, pattern_spans(text))
    labels = len(KINDS) + 1
    around = np.zeros((len(tokens), 2 * labels), np.uint8)
    for offset, links in ((0, near), (labels, skip)):
        np.add.at(around, (links[:, 0], offset + known[links[:, 1]]), 1)
        np.add.at(around, (links[:, 1], offset + known[links[:, 0]]), 1)
    for at in range(0, len(tokens), _PART):
        part = slice(at, at + _PART)
        looks = np.stack([_features(text[a:b]) for a, b in tokens[part].tolist()])
        rows = np.hstack((known[part, None], around[part], looks)).astype(np.uint8)
        counts.update(map(bytes, rows))
        rows[:, 1 : 1 + 2 * labels] = 0
        counts.update(map(bytes, rows))


def _count_hidden_matches(text: str, field: Field, counts: Counter[tuple[int, int]]) -> None:
    """Count the tokens that the field labels without knowing the pattern matches, by probability in percent and whether they agree."""
    tokens, truth, near, skip = _graph(text, pattern_spans(text))
    if not len(tokens):
        return
    chance = field.label(text, tokens, np.zeros_like(truth), near, skip)
    label = chance.argmax(axis=1)
    percent = np.floor(100 * chance.max(axis=1)).astype(int)
    some = label > 0
    counts.update(zip(percent[some].tolist(), (label == truth)[some].astype(int).tolist(), strict=True))


def _least_certain(found: list[tuple[int, int, int]]) -> float:
    """The least probability, a half or more, above which ``FALSE_ALARMS`` of the found tokens are wrong at most."""
    for percent in range(50, 100):
        above = [(right, n) for p, right, n in found if p >= percent]
        every = sum(n for _, n in above)
        if every and sum(n for right, n in above if not right) <= FALSE_ALARMS * every:
            return percent / 100
    return 1.0


def learn_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Fit the field by pseudo-likelihood on all documents, labelled by the patterns.

    Given the labels around it, a token's label follows a softmax regression;
    its weights for those labels are the potentials of the links. They are made
    symmetric, and never let a link speak against equal labels.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column(0):
                _count_training_rows(text.as_py(), counts)
            yield pa.record_batch({"x": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    # Equal rows are counted, so what reaches the driver is bounded by the kinds of rows.
    table = texts.mapInArrow(gather, "x binary, n bigint").groupBy("x").agg(F.sum("n").alias("n")).orderBy("x").collect()
    labels = len(KINDS) + 1
    weights = np.zeros((2 * labels + FEATURES, labels))
    if table:
        rows = np.array([list(r.x) for r in table], float)
        number = np.array([r.n for r in table], float)
        number /= number.sum()
        truth, x = np.eye(labels)[rows[:, 0].astype(int)], rows[:, 1:]
        step = 4.0 / max(1.0, float((number @ (x**2)).sum()))
        for _ in range(600):
            score = x @ weights
            p = np.exp(score - score.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            weights -= step * (x.T @ ((p - truth) * number[:, None]) + 1e-4 * weights)
    near, skip = ((w + w.T) / 2 for w in (weights[:labels], weights[labels : 2 * labels]))
    agree = np.eye(labels, dtype=bool)
    skip[agree] = np.maximum(skip[agree], ALIKE)
    field = Field(weights[2 * labels :], near, skip)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[int, int]] = Counter()
            for text in batch.column(0):
                _count_hidden_matches(text.as_py(), field, counts)
            rows = [(*key, n) for key, n in counts.items()]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["percent", "agrees", "n"])

    found = texts.mapInArrow(measure, "percent bigint, agrees bigint, n bigint").groupBy("percent", "agrees").agg(F.sum("n").alias("n")).collect()
    field.certain = _least_certain([tuple(r) for r in found])
    return field


def find_spans(text: str | None, field: Field) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Pattern matches, and the spans that the field adds outside them."""
    text = text or ""
    base = pattern_spans(text)
    tokens, known, near, skip = _graph(text, base)
    if (known > 0).all():
        return base, []
    chance = field.label(text, tokens, known, near, skip)
    least = np.full(len(tokens), field.certain)
    if base:  # tokens alike may be further mentions of what is certain
        least[skip.ravel()] = CERTAIN
    label = np.where((known == 0) & (chance.max(axis=1) >= least), chance.argmax(axis=1), 0)
    return base, [(KINDS[label[t] - 1], *tokens[t].tolist()) for t in np.flatnonzero(label).tolist()]


def with_personal_data(docs: DataFrame, field: Field, text_col: str = "text", base: str = "pattern_spans", added: str = "added_spans") -> DataFrame:
    """``docs`` with two arrays of (kind, start, end): what the patterns find and what the field adds.

    Positions count code points, the end is exclusive, and spans are ordered by
    kind and start. A null text has none. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.struct([(n, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))) for n in ("base", "added")])

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        for texts in batches:
            yield pa.array([dict(zip(("base", "added"), map(named, find_spans(t.as_py(), shared.value)), strict=True)) for t in texts], kind)

    found = F.arrow_udf(find, f"struct<base: {_SPANS}, added: {_SPANS}>").asNondeterministic()(F.col(text_col))
    return docs.withColumn("_found", found).withColumns({base: F.col("_found.base"), added: F.col("_found.added")}).drop("_found")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
