"""SimHash groups equal a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from podium.llm import simhash
from podium.llm.components import connected_components
from tests.llm.made_up import documents, frame


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable, by merging labels over all close pairs."""
    label = {i: i for i in prints}
    changed = True
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_all_pairs(spark):
    rows = documents(4)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(frame(spark, rows)).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 2)


def test_long_text_in_pieces(monkeypatch):
    text = documents(5)[7][1] * 3
    whole = simhash.fingerprint_of(text) % 2**64
    monkeypatch.setattr(simhash, "PIECE_BYTES", 50)
    assert simhash.fingerprint_of(text) % 2**64 == whole == plain_fingerprint(text)


def test_close_pairs_and_chains(spark, monkeypatch):
    """Chains of small steps, in crowded tiles that are cut into parts."""
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(simhash, "TILES_TOGETHER", 2)
    rng = random.Random(6)
    values = {}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(40):
            values[value] = None
            for _ in range(rng.choice([1, 2, 2, 3])):
                value ^= 1 << rng.randrange(64)
    prints = dict(zip(rng.sample(range(10_000), len(values)), values, strict=True))
    rows = [(int(np.uint64(v).view(np.int64)), n) for n, v in prints.items()]
    stored = spark.createDataFrame(rows, "p bigint, n bigint")
    found = connected_components(simhash.close_pairs(stored, "p", "n", 2), "a", "b")
    label = {n: n for n in prints} | {r.node: r.component for r in found.collect()}
    assert label == plain_groups(prints, 2)


def test_tiles_of_one_bit_count_are_dealt_to_several_tasks(spark, monkeypatch):
    """All values have one bit set in each quarter, so all tiles have equal counts."""
    monkeypatch.setattr(simhash, "TILE_ROWS", 64)
    monkeypatch.setattr(simhash, "TILES_TOGETHER", 4)
    values = [sum(1 << (16 * q + b) for q, b in enumerate((a, b, c, 0))) for a in range(16) for b in range(16) for c in range(16)]
    stored = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "p bigint, n bigint")
    pairs = simhash.tile_pairs(stored, "p", "n", 2).withColumn("task", F.spark_partition_id())
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # or else Spark joins tasks as small as these
    spark.conf.set(small, "false")
    try:
        seen = pairs.groupBy("task").count().collect()
    finally:
        spark.conf.unset(small)
    assert sum(r["count"] for r in seen) == 64 * 65 // 2 and len(seen) > 3


def test_one_stays_of_each_group(spark):
    rows = documents(7)
    label = plain_groups({i: plain_fingerprint(t) for i, t, _ in rows}, 2)
    left = simhash.one_of_each_group(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "source", "kept", "size"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(label.values()))


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    """Two documents have id 5; one is a near copy of document 1. Some rows have no id or come twice."""
    long = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"stone{i}" for i in range(50))
    rows = [(1, long, "a"), (5, long + " ", "a"), (5, other, "a"), (None, other, "a"), (None, "oak mill", "a"), (None, "oak  mill", "a"), (8, "salt", "a"), (8, "salt", "a")]
    left = simhash.one_of_each_group(frame(spark, rows)).collect()
    assert sorted((repr(r.doc_id), r.text.split()[0]) for r in left) == [("1", "word0"), ("5", "stone0"), ("8", "salt"), ("None", "oak")]
    groups = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    assert sorted((repr(r.doc_id), repr(r.component_id)) for r in groups) == [
        ("1", "1"), ("5", "1"), ("5", "5"), ("8", "8"), ("8", "8"), ("None", "5"), ("None", "None"), ("None", "None")]


def test_empty_table(spark):
    assert simhash.one_of_each_group(frame(spark, [])).collect() == []
    assert simhash.near_duplicate_groups(frame(spark, [])).collect() == []
