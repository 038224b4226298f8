"""The lines that go equal those of a comparison of all pairs, settled one line after the other."""

from __future__ import annotations

import random
import re

from podium.llm import lines
from tests.llm.made_up import WORDS, frame


def made_up(seed, n=60):
    """Documents of made-up lines that copy or change earlier ones by words, letters, digits or years."""
    rng = random.Random(seed)
    known, rows = [], []
    more = [*WORDS, "1999", "(2003)", "7", "12%", "internationalisation", "a", "of"]
    for i in range(n):
        text = []
        for _ in range(rng.randint(0, 8)):
            words = list(rng.choice(known)) if known and rng.random() < 0.75 else [rng.choice(more) for _ in range(rng.choice([1, 1, 2, 3, 7, 8, 9, 20, 130]))]
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                if rng.random() < 0.5:
                    words[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(more)]])
                else:
                    j = rng.randrange(len(words[at]))
                    words[at] = words[at][:j] + rng.choice(["", "q", "8"]) + words[at][j + rng.randint(0, 1) :]
                words = [w for w in words if w] or ["one"]
            known.append(words)
            text.append(rng.choice(["", " "]) + "  ".join(words))
        rows.append((i, "\n".join(text + [""] * rng.randint(0, 2)), "a"))
    return rows + [(900, None, None), (901, "", "a"), (902, "\n \n", "a")]


def may_change(word, line):
    if re.search("^[^0-9]?(1[0-9]|20)[0-9]{2}[^0-9]?$", word):
        return True
    return 8 * len(word) <= len(" ".join(line)) and not re.search("[0-9]", word)


def edited(a, b):
    """What is left of two lists without their common start and end."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return a, b


def alike(a, b):
    x, y = edited(a, b)
    if max(len(x), len(y)) != 1:
        return False
    if max(len(a), len(b)) > 1 and all(may_change(w, line) for w, line in zip((*x, *y), [line for part, line in ((x, a), (y, b)) if part], strict=True)):
        return True
    if not (x and y and len(" ".join(a)) >= 8 and len(" ".join(b)) >= 8):
        return False
    p, q = edited(x[0], y[0])
    return max(len(p), len(q)) == 1 and not re.search("[0-9]", p + q)


def plain(rows):
    """Line by line: (earliest copy, earliest line that stays and resembles it)."""
    places, staying, similar = {}, [], {}
    out = {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        for n, line in enumerate((text or "").split("\n")):
            words = tuple(line.lower().split())
            if not words:
                continue
            if words not in places:
                places[words] = (doc, n)
                similar[words] = next((places[w] for w in staying if alike(list(w), list(words))), None)
                if similar[words] is None:
                    staying.append(words)
            out[doc, n] = (places[words] if places[words] != (doc, n) else None, similar[words])
    return out


def found(spark, rows):
    short = lambda place: place and (place.doc, place.line)
    return {(r.doc, r.line): (short(r.copy_of), short(r.similar_to)) for r in lines.line_origins(frame(spark, rows)).collect()}


def test_equals_all_pairs(spark):
    rows = made_up(20, 150)
    expected = plain(rows)
    assert found(spark, rows) == expected
    assert sum(s is not None for _, s in expected.values()) > 40


def test_text_without_repeated_lines(spark):
    rows = made_up(21)
    gone = {place for place, origins in plain(rows).items() if any(origins)}
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, rows)).collect()}
    assert left == {i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone) for i, t, _ in rows}
    assert {r.doc_id: r.dropped for r in lines.dropped_lines(frame(spark, rows)).collect()} == {i: sorted(n for d, n in gone if d == i) for i, _, _ in rows}


def test_case_and_white_space_do_not_tell_lines_apart(spark):
    rows = [(1, "All rights reserved\n \n\tx = 1", "a"), (2, "\n ALL  rights\treserved \r\nX = 1\r\n", "a")]
    assert found(spark, rows) == {(1, 0): (None, None), (1, 2): (None, None), (2, 1): ((1, 0), None), (2, 2): ((1, 2), None)}


def test_only_small_changes_count(spark):
    text = ["Table of contents", "Copyright 1999 Fog Mill", "was.", "Chapter 1", "Total: 100", "the river runs by the old mill today",
            "Table of contnts", "Copyright 2003 Fog Mill", "as.", "Chapter 2", "Total: 900", "the river runs by the old mill", "Table of contnt"]
    got = found(spark, [(1, "\n".join(text), "a")])
    assert {n: s[1] for (_, n), (_, s) in got.items() if s} == {6: 0, 7: 1}
    long = "the river runs by the old mill and then it runs past"
    got = found(spark, [(1, f"{long} us\n{long}\n{long} me", "a")])
    assert [s for _, s in got.values()].count((1, 0)) == 2


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "fog\noak", "a"), (2, "salt\nfog", "a"), (2, "rain\nwind\nstone", "a"), (None, "mill", "a"), (3, "mill\nsnow", "a")]
    left = lines.without_repeated_lines(frame(spark, rows))
    assert left.columns == ["doc_id", "text", "source", "kept", "size"]
    assert sorted((repr(r.doc_id), r.text) for r in left.collect()) == [("1", "fog\noak"), ("2", "rain\nwind\nstone"), ("2", "salt"), ("3", "snow"), ("None", "mill")]


def test_very_long_lines(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}" for i in range(30_000)]
    rows = [(1, " ".join(words), "a"), (2, " ".join(words[:7000] + ["new"] + words[7001:]), "a"), (3, "x" * 20_000 + "y" * 20_000, "a"), (4, "x" * 20_000 + "y" * 19_999, "a")]
    assert found(spark, rows) == {(1, 0): (None, None), (2, 0): (None, (1, 0)), (3, 0): (None, None), (4, 0): (None, (3, 0))}


def test_empty_table(spark):
    assert lines.dropped_lines(frame(spark, [])).collect() == []
    assert lines.without_repeated_lines(frame(spark, [])).collect() == []
