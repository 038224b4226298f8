"""The mix meets its targets exactly, takes nothing too often and is the same each time."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.llm import mixing
from tests.llm.made_up import documents, frame

WORD = re.compile("[^ \t-\r]+")


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Share by weight; what is above a source's limit is shared out again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in [s for s in open_ if target[s] >= repeats * sizes[s]]:
            left += target[s] - repeats * sizes[s]
            target[s] = repeats * sizes[s]
            open_.discard(s)
    return target


@pytest.mark.parametrize("block_words", [1, 7, 512])
def test_targets_are_met(spark, block_words):
    rows = documents(11) + [(5002, "a b c", "B"), (5002, "a b c", "B"), (None, "a b", "B")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    target = plain_targets(sizes)
    docs = frame(spark, rows)
    got = mixing.words_taken(docs, (3, 1, 2), block_words=block_words).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.words_taken(docs, (3, 1, 2), block_words=block_words).collect()), key=repr)
    assert sorted((repr(r.doc_id), r.size) for r in got) == sorted((repr(i), len(WORD.findall(t or ""))) for i, t, _ in rows)
    source_of = {i: s for i, _, s in rows}
    taken = defaultdict(int)
    for r in got:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in sizes)


def test_a_source_above_its_target_gives_its_target_only(spark):
    """The largest source weighs least, so most of its blocks stay out of the mix."""
    rows = [(i, "fog " * (40 + i), "b") for i in range(200)] + [(1000 + i, "oak " * 30, "a") for i in range(40)]
    docs = frame(spark, rows)
    taken = defaultdict(int)
    for r in mixing.words_taken(docs, (3, 1), share=0.5, block_words=64).collect():
        taken[r.source_size] += r.taken
        assert r.taken <= 2 * r.size
        assert r.source_size != 27900 or r.target < r.source_size / 2
    target = plain_targets({"b": 27900, "a": 1200}, (3, 1), 0.5)
    assert all(abs(taken[n] - target[s]) <= 0.5 + 1e-6 for s, n in (("b", 27900), ("a", 1200)))
    mixed = mixing.mixed_text(docs, (3, 1), share=0.5, block_words=64).collect()
    assert all(r.shard is not None for r in mixed)
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(taken.values())


def test_mixed_text_is_what_was_taken(spark):
    docs = frame(spark, documents(12))
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs, (3, 1, 2), block_words=50).collect()}
    text = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    found = defaultdict(int)
    for r in mixing.mixed_text(docs, (3, 1, 2), block_words=50).collect():
        words = WORD.findall(r.text)
        assert words == text[r.doc_id][r.first_word : r.first_word + len(words)]
        found[r.doc_id] += len(words)
    assert found == {i: n for i, n in taken.items() if n}


def test_a_whole_pass_gives_back_the_text(spark):
    odd = [(2001, "  def f(x):\r\n\treturn  x\n\n", "a"), (2002, "\n\none", "B")]
    docs = frame(spark, documents(13) + odd)
    pieces = defaultdict(list)
    for r in mixing.mixed_text(docs, (1,), share=1.0, repeats=1.0, block_words=7).collect():
        pieces[r.doc_id].append((r.first_word, r.text))
    text = {r.doc_id: r.text for r in docs.collect() if WORD.search(r.text or "")}
    assert {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()} == text


def test_repeated_and_missing_ids_are_mixed_as_planned(spark):
    docs = frame(spark, documents(14) + 2 * [(5002, "a b c", "B")] + [(5002, "d e f", "B"), (None, "x y", "B"), (None, "z", "a")])
    planned, found = defaultdict(int), defaultdict(int)
    for r in mixing.words_taken(docs, (3, 1, 2), share=1.0, repeats=1.0, block_words=50).collect():
        planned[r.doc_id] += r.taken
    for r in mixing.mixed_text(docs, (3, 1, 2), share=1.0, repeats=1.0, block_words=50).collect():
        found[r.doc_id] += len(WORD.findall(r.text))
    assert found == {i: n for i, n in planned.items() if n}
    assert found[5002] == 9 and found[None] == 3


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 97, 1000):
        rows = spark.range(n).select(mixing._permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))
    assert sum(r.p == i for i, r in enumerate(rows)) < 20


def test_empty_table(spark):
    assert mixing.words_taken(frame(spark, []), (3, 1, 2)).collect() == []
    assert mixing.mixed_text(frame(spark, []), (3, 1, 2)).collect() == []
