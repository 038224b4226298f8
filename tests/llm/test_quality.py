"""The quality model tells marked-up or looping text from prose it has not seen."""

from __future__ import annotations

import random

from podium.llm import quality
from tests.llm.made_up import frame, sentence


def labelled(seed, n=300):
    """Made-up prose, and the same with symbols on every word, in capitals or looping."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        text, good = sentence(rng, rng.randint(5, 120)), rng.random() < 0.7
        if not good:
            text = rng.choice([lambda t: " ".join(w + "$$" for w in t.split()), lambda t: t.replace(" ", " | "), lambda t: (t.split()[0] + " ") * 50])(text)
        rows.append((i, text, "a"))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = labelled(13)
    docs, truth = frame(spark, rows), spark.createDataFrame(labels, "doc_id bigint, quality int")
    model = quality.fit_quality(docs, truth)
    unseen, expected = labelled(14)
    got = quality.with_quality(frame(spark, unseen), model, "score").collect()
    right = sum((r.score >= quality.ACCEPT) == bool(expected[r.doc_id][1]) for r in got)
    assert right >= 0.97 * len(got) and all(0 <= r.score <= 1 for r in got)


def test_odd_rows_and_labels(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "fog " * 50_000, "a"), (3, "fog", "a"), (None, "?", None)]
    schema = "doc_id bigint, quality int"
    for labels in ([], [(1, 1), (2, None), (None, 0)], [(3, 0), (1, 1), (1, 0)]):
        model = quality.fit_quality(frame(spark, rows), spark.createDataFrame(labels, schema))
        assert len(quality.with_quality(frame(spark, rows), model, "score").collect()) == 5
    assert quality.keep_good(frame(spark, []), model).columns == ["doc_id", "text", "source", "kept", "size"]
