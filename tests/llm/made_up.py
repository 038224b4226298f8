"""Made-up documents for the tests: random words with copies, near copies, odd rows and clashing columns."""

from __future__ import annotations

import random

WORDS = ["the", "And", "été", "straße", "x1", "river", "stone", "b", "漢字", "mill", "fog", "Oak", "rain", "salt", "wind"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "\n"]) for _ in range(n))


def documents(seed: int, n: int = 120) -> list[tuple]:
    """(doc_id, text, source): a third are copies of one text, others copy or change another text."""
    rng = random.Random(seed)
    hot = sentence(rng, 40)
    rows = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.33:
            text = hot if rng.random() < 0.5 else hot.upper().replace("É", "é").replace("SS", "ß")
        elif kind < 0.5 and rows:
            text = (rng.choice(rows)[1] or "") + rng.choice(["", " ", " fog", " stone x1"])
        else:
            text = sentence(rng, rng.choice([1, 2, 5, 60, 200]))
        rows.append((i * 3, text, rng.choice(["a", "a", "a", "B", "é", None])))
    rows += [(1001, None, "a"), (1002, "", None), (1003, " \n\t", "void"), (1004, "fog " * 30_000, "a"), (1005, " ", "a")]
    return rows


def frame(spark, rows: list[tuple]):
    """The rows with columns whose names clash with those the operators make."""
    wide = [(*r, "own", -1) for r in rows]
    return spark.createDataFrame(wide, "doc_id bigint, text string, source string, kept string, size int")
