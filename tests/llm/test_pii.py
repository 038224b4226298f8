"""Pattern matches equal plain regular expressions; the random field adds further mentions. All data is made up."""

from __future__ import annotations

import random
import re
import subprocess
import sys
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from podium.llm import pii
from tests.llm.made_up import frame


def plain(text):
    """The four patterns as they stand, then their conditions."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(d):
        doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))]
        return sum(doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(kind, *m.span()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m[0])]


def test_patterns_equal_plain_expressions():
    rng = random.Random(60)
    pieces = ["a.b@c.de", "x@y", "@", "_d@e.f-g.h", "1.2.3.4", "300.1.2.3", ".5.6", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-2030", "+", "é", " ", " ", ".", "-", "7", "00", "(", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        assert pii.pattern_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for run in ("1", "a", "+1", "1.", "a@", "a.", "(+"):
        pii.pattern_spans(run * 200_000 + "@")


def test_a_million_numbers_fit_into_500_megabytes():
    """In a process of its own, whose peak memory is that of the one text."""
    run = """if True:
        import random, resource
        import numpy as np
        from podium.llm import pii
        rng, near, skip = random.Random(1), np.eye(5), 3 * np.eye(5)
        looks = np.zeros((pii.FEATURES, 5))
        looks[0, 0] = 2
        text = " ".join(str(rng.randint(0, 10**6)) for _ in range(10**6))
        base, added = pii.find_spans(text, pii.Field(looks, near, skip))
        print(len(base), len(added), resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 10)
    """
    out = subprocess.run([sys.executable, "-c", run], capture_output=True, text=True, check=True).stdout.split()
    assert out[:2] == ["0", "0"] and int(out[2]) < 500


def test_labels_equal_exact_probabilities():
    """All labellings of a few tokens, weighed one by one; links without a loop, for which messages are exact."""
    rng = np.random.default_rng(62)
    text = "call 12 34-5 a@b 678 and 12"
    tokens, _, near, skip = pii._graph(text, [])
    assert len(near) == 3 and len(skip) == 1
    symmetric = lambda m: (m + m.T) / 2
    field = pii.Field(rng.normal(0, 0.5, (pii.FEATURES, 5)), symmetric(rng.normal(0, 0.5, (5, 5))), symmetric(rng.normal(0, 0.5, (5, 5))))
    for known in ([0, 0, 0, 0, 0], [0, 0, 3, 0, 0]):
        alone = np.stack([pii._features(text[a:b]) for a, b in tokens]) @ field.looks
        expected = np.zeros_like(alone)
        for labels in product(range(5), repeat=len(tokens)):
            if all(k in (0, y) for k, y in zip(known, labels, strict=True)):
                score = sum(alone[t, y] for t, y in enumerate(labels) if not known[t])
                score += sum(field.near[labels[a], labels[b]] for a, b in near) + sum(field.skip[labels[a], labels[b]] for a, b in skip)
                for t, y in enumerate(labels):
                    expected[t, y] += np.exp(score)
        expected /= expected.sum(axis=1, keepdims=True)
        assert abs(field.label(text, tokens, np.array(known), near, skip) - expected).max() < 0.01


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "mail a@b.example", "a"), (1, "mail a@b.example", "a"), (None, "ip 1.2.3.4", None), (2, None, "a")]
    docs = frame(spark, rows).withColumnRenamed("kept", "added_spans")
    got = pii.with_personal_data(docs, pii.learn_field(docs))
    assert got.columns == ["doc_id", "text", "source", "added_spans", "size", "pattern_spans"]
    assert sorted((repr(r.doc_id), [s.kind for s in r.pattern_spans]) for r in got.collect()) == [("1", ["email"]), ("1", ["email"]), ("2", []), ("None", ["ip"])]


def test_field_adds_further_mentions(spark):
    rng = random.Random(61)
    rows = []
    for i in range(300):
        number = f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        rows.append((i, f"call +1 ({rng.randint(200, 999)}) {number} by {rng.randint(1, 12)} or room {rng.randint(10, 99)} and mail a{i}@b.example in {rng.randint(1990, 2020)}"))
    told = "call +1 (555) 010-2030 before 9, page 12. Later the same line 010-2030 was busy"
    rows += [(900, told), (901, "section 12 of 2020, then 12 again"), (902, None), (903, "")]
    alone = "call (555) 010-2030 in 2001, again (555) 010-2030"
    rows += [(904, alone), (905, "call 010-2031 in 2001")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in pii.with_personal_data(docs, pii.learn_field(docs)).collect()}
    assert all([tuple(s) for s in got[i].pattern_spans] == plain(t or "") for i, t in rows)
    assert [(s.kind, told[s.start : s.end]) for s in got[900].added_spans] == [("phone", "010-2030")]
    # Where the patterns find nothing, the field still does.
    assert {("phone", "010-2030")} <= {(s.kind, alone[s.start : s.end]) for s in got[904].added_spans}
    assert [s.kind for s in got[905].added_spans] == ["phone"]
    assert sum(len(r.added_spans) for i, r in got.items() if i not in (904, 905)) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pii.with_personal_data(docs, pii.learn_field(docs)).collect() == []


def test_every_document_is_learned_from(spark):
    """Far more documents than a few thousand; a single one, made up, shows a further kind of mention."""
    plain_texts = spark.range(0, 6000, 1, 4).select(F.col("id").alias("doc_id"), F.lit("page 12 of 2020").alias("text"))
    one = spark.createDataFrame([(6000, "call +1 (555) 010-2030")], "doc_id bigint, text string")
    none, some = (pii.learn_field(docs).looks for docs in (plain_texts, plain_texts.union(one)))
    phone = 1 + pii.KINDS.index("phone")
    assert abs(some - none)[:, phone].max() > 1e-6
