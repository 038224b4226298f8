"""Runs equal those of a plain search through all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from podium.llm import runs
from tests.llm.made_up import documents, frame


def plain_runs(words, power=4, least=6):
    """Every longest stretch for each period, kept if no smaller period fits it."""
    found = []
    for q in range(1, len(words) // power + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            if not s and start is not None:
                stretch = words[start : i + q]
                smaller = any(all(a == b for a, b in zip(stretch, stretch[p:], strict=False)) for p in range(1, q))
                if len(stretch) >= max(least, power * q) and not smaller:
                    found.append((start, len(stretch), q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped(rng):
    """Words over a small alphabet, with loops put in."""
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice("ab") if rng.random() < 0.5 else rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))]
        words += part * rng.choice([1, 1, 3, 4, 7]) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("power,least", [(4, 6), (3, 1)])
def test_equal_all_periods(power, least):
    rng, found = random.Random(70), 0
    for _ in range(1500):
        words = looped(rng)
        numbers = np.array([ord(w) for w in words], np.int64)
        expected = plain_runs(words, power, least)
        assert list(map(tuple, runs.periodic_runs(numbers, power, least).tolist())) == expected
        found += len(expected)
    assert found > 500


def collapsed(words, found):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found))


def test_texts(spark, monkeypatch):
    rng = random.Random(71)
    rows = [(10_000 + i, rng.choice([" ", "\n", "\t "]).join(looped(rng)), "a") for i in range(150)]
    rows += documents(72, 60) + [rows[0], (None, "é É é É é É é É", "a")]
    docs = frame(spark, rows)
    got = runs.with_runs(docs, "kept").collect()
    expected = []
    for i, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        # The one very long text repeats a single word, which the plain search is too slow for.
        found = [(0, len(words), 1)] if len(words) > 10_000 else plain_runs(words)
        expected.append((repr(i), len(words), found, collapsed(words, found) if len(words) < 10_000 else words[0]))
    rows_of = lambda r: (repr(r.doc_id), r.kept.n_words, [tuple(x) for x in r.kept.runs], r.kept.text)
    assert sorted(map(rows_of, got)) == sorted(expected)


def test_empty_table(spark):
    assert runs.with_runs(frame(spark, [])).collect() == []
