"""Contamination found by winnowing equals a plain scan for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from podium.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    """Every window of every item, looked for at every place."""
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            w = words_of(item)
            n = min(window, len(w))
            wanted = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in wanted:
                    hit.update(range(i, i + n))
                    if item_id is not None:
                        found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


def made_up(seed):
    """Random words from a tiny vocabulary, so that windows repeat by chance and by copying."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c9", "Été", "d_e", "ß", "漢字", "the"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", ", ", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 12, 13, 14, 30, 60]))) for i in range(12)]
    items += [(3, items[5][1]), (90, None), (91, " .. "), (None, text(20))]
    docs = []
    for i in range(60):
        item = rng.choice(items)[1] or ""
        docs.append((i, text(rng.randint(0, 60)) + item[rng.randint(0, 9) :] + " " + text(rng.randint(0, 60))))
    return docs + [(60, None), (61, ""), (62, "?!"), (63, "the " * 5000), (1, docs[1][1])], items


def found(spark, docs, items, **options):
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("n_words", F.lit("own"))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    c = F.col("contamination")
    rows = dc.find_contamination(frame, bench, **options).select(
        "doc_id", c["n_words"], dc.hit_words(c), c["items"], "n_words").collect()
    assert {r[4] for r in rows} <= {"own"}
    return sorted((tuple(r)[:4] for r in rows), key=repr)


def test_equals_plain_scan(spark):
    docs, items = made_up(1)
    assert found(spark, docs, items) == plain(docs, items, 13)


def test_blocks_add_up(spark):
    docs, items = made_up(2)
    assert found(spark, docs, items, window=7, gram=3, block_words=40) == plain(docs, items, 7)


def test_empty_tables(spark):
    docs, items = made_up(3)
    assert found(spark, [], items) == []
    assert all(r[2] == 0 and r[3] == [] for r in found(spark, docs, []))


def test_removal_keeps_clean_documents(spark):
    item = " ".join(f"w{i}" for i in range(20))  # made-up benchmark item
    clean = " ".join(f"v{i}" for i in range(300))
    docs = spark.createDataFrame([(1, item), (2, clean), (3, clean + " " + item + " " + clean), (4, None)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert {r.doc_id for r in dc.remove_contaminated(docs, bench).collect()} == {2, 3, 4}
