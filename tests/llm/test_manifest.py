"""Digests and proofs equal those of trees built one level at a time in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.llm import manifest
from tests.llm.made_up import documents, frame

FIELDS = ("doc_id", "source", "text", "size")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def grow(nodes, fanout):
    """The root, and for every leaf the (before, after) of each level."""
    proofs, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_held = [], []
        for i in range(0, len(nodes), fanout):
            family = nodes[i : i + fanout]
            for j in range(len(family)):
                for n in held[i + j]:
                    proofs[n].append(("".join(family[:j]), "".join(family[j + 1 :])))
            above.append(digest("".join(family)))
            above_held.append(sum(held[i : i + fanout], []))
        nodes, held = above, above_held
    return nodes[0], proofs


def plain(rows, fanout):
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append(((r.doc_id is not None, r.doc_id or 0), leaf(r)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grow([h for _, h in sorted(groups[s])], fanout) for s in order}
    root, tops = grow([trees[s][0] for s in order], fanout)
    out = []
    for s, top in zip(order, tops, strict=True):
        for (i, h), proof in zip(sorted(groups[s]), trees[s][1], strict=True):
            out.append((i[1] if i[0] else None, h, trees[s][0], root, proof + top))
    return out


@pytest.mark.parametrize("fanout,levels", [(2, 6), (2, 2), (3, 1)])
def test_equals_plain_trees(spark, fanout, levels):
    rows = documents(80, 150) + [(None, "fog", "a"), (None, None, None), (9, "again", "a"), (9, "again", "a"), (9, "other", "a")]
    docs = frame(spark, rows)
    got = manifest.manifest(docs, FIELDS, group_col="source", keep=("kept",), fanout=fanout, levels=levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof", "kept"]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(plain(docs.collect(), fanout), key=repr)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = frame(spark, documents(81))
    changed = manifest.leaf_hash(FIELDS).alias("now")
    now = docs.withColumn("size", F.when(F.col("doc_id") % 7 == 0, F.lit(5)).otherwise(F.col("size"))).select("doc_id", changed)
    got = manifest.manifest(docs, FIELDS, group_col="source").join(now, "doc_id")
    for r in got.select("doc_id", (manifest.folded_root("now", "proof") == F.col("root")).alias("holds")).collect():
        assert r.holds == (r.doc_id % 7 != 0)


def test_one_row_and_no_row(spark):
    row = manifest.manifest(frame(spark, [(1, "fog", "a")]), FIELDS, group_col="source").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest.manifest(frame(spark, []), FIELDS, group_col="source").collect() == []
