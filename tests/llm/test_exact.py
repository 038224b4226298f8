"""Exact duplicates equal a plain grouping by text."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from podium.llm import exact
from tests.llm.made_up import documents, frame


def fold(text):
    return (text or "").encode().lower()


def test_equals_plain_grouping(spark):
    rows = documents(8) + [(5000, None, None), (5001, "Fog", None), (5002, "fOG", None), (5002, "fOG", None)]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[fold(text)].append(i)
    for keep, pick in (("largest", max), ("smallest", min)):
        expected = sorted(
            (i, pick(groups[fold(t)]), len(groups[fold(t)]), i == pick(groups[fold(t)]), hashlib.sha256(fold(t)).hexdigest()) for i, t, _ in rows)
        got = exact.with_owner(frame(spark, rows), keep=keep).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        assert sorted(map(tuple, got.collect())) == expected


def test_drop_copies_keeps_columns(spark):
    rows = documents(9)
    left = exact.drop_copies(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "source", "kept", "size"]
    texts = [fold(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {fold(t) for _, t, _ in rows}
    assert exact.drop_copies(frame(spark, [])).collect() == []


def test_rows_without_id(spark):
    rows = [(None, "fog", None), (4, "fog", None), (None, "oak", None)]
    got = exact.with_owner(frame(spark, rows)).select("doc_id", "text", "keep_id", "kept").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, "fog", 4, False), (4, "fog", 4, True), (None, "oak", None, True)], key=repr)


def test_drop_copies_keeps_one_row_of_each_text(spark):
    rows = [(7, "fog", "a"), (7, "fog", "a"), (7, "Fog", "B"), (None, "oak", "a"), (None, "oak", "a"), (None, "mill", "a"), (8, "salt", "a")]
    left = exact.drop_copies(frame(spark, rows)).collect()
    assert sorted((repr(r.doc_id), fold(r.text)) for r in left) == [("7", b"fog"), ("8", b"salt"), ("None", b"mill"), ("None", b"oak")]


def test_trie_holds_prefixes_and_branches():
    rng = random.Random(10)
    trie, plain = exact.RadixTrie(min), defaultdict(list)
    for i in range(3000):
        content = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9)))
        trie.insert(content, i)
        plain[content].append(i)
    assert sorted(trie.terminals()) == sorted((t, min(ids), len(ids)) for t, ids in plain.items())


def test_trie_gives_up_subtrees():
    """What was cut out and what is left are all strings, and memory stays bounded, also when all strings begin alike."""
    rng = random.Random(11)
    for start in (b"", b"<html>" * 50):
        trie, plain, found, cuts = exact.RadixTrie(max), defaultdict(list), defaultdict(list), 0
        for i in range(3000):
            content = start + bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 7)))
            trie.insert(content, i)
            plain[content].append(i)
            if trie.held > 40_000:
                for text, owner, n in trie.cut(20_000):
                    found[text].append((owner, n))
                cuts += 1
                assert trie.held <= 20_000
        for text, owner, n in trie.terminals():
            found[text].append((owner, n))
        assert cuts > 1 and {t: (max(o for o, _ in parts), sum(n for _, n in parts)) for t, parts in found.items()} == {
            t: (max(ids), len(ids)) for t, ids in plain.items()}


def test_little_memory_gives_the_same_owners(spark):
    docs = frame(spark, documents(12) + [(6000, "a" * 5000, None), (6001, "A" * 5000, None)])
    for least in (1, 2):
        owners = lambda **how: sorted(map(tuple, exact.text_owners(docs, least_copies=least, **how).collect()))
        assert owners(trie_bytes=1000) == owners()
