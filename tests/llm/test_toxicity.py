"""Disguised words are restored, and the model finds them in texts it has not seen."""

from __future__ import annotations

import random

import numpy as np

from podium.llm import toxicity
from tests.llm.made_up import frame

MILD = "river stone mill fog rain salt wind harbour table window letter morning".split()
RUDE = ["blockhead", "nitwit", "dimwit"]  # stand for toxic words in these made-up texts


def disguise(word, rng):
    return rng.choice([
        lambda w: w.replace("i", "1").replace("o", "0").replace("e", "3"), lambda w: " ".join(w),
        lambda w: "".join(c * (3 if c in "io" else 1) for c in w)])(word)


def made_up(seed, n=400, disguised=False):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words, toxic = [rng.choice(MILD) for _ in range(rng.randint(10, 80))], rng.random() < 0.3
        for _ in range(2 * toxic):
            word = rng.choice(RUDE)
            words[rng.randrange(len(words))] = disguise(word, rng) if disguised else word
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_accuracy_on_disguised_words(spark):
    schema = "doc_id bigint, text string"
    rows, labels = made_up(50)
    docs = spark.createDataFrame(rows, schema)
    letters = toxicity.learn_letters(docs)
    restorer = toxicity.Restorer(letters)
    for seen, word in (("d1mw1t", b"dimwit"), ("N i t w i t", b"nitwit"), ("bl0000ckhead", b"blockhead"), ("dimwiiiit!", b"dimwit!"), ("fog, r4in", b"fog, rain")):
        assert restorer.restore(seen) == word
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), letters)
    unseen, truth = made_up(51, disguised=True)
    odd = [(1000, None), (1001, ""), (1002, "$$$ 111"), (1003, "fog " * 100_000)]
    got = toxicity.with_toxicity(spark.createDataFrame(unseen + odd, schema), model, letters, "score").collect()
    found = {r.doc_id: r.score >= toxicity.ACCEPT for r in got}
    assert len(found) == len(unseen) + 4 and not any(found[i] for i, _ in odd)
    assert sum(found[i] == bool(t) for i, t in truth) >= 0.97 * len(truth)


def test_disguises_at_any_place_of_a_word(spark):
    # Made-up text that holds the words to be restored.
    text = "disgusting worthless ass scum moron and plain words in 2019, at 10 3 5 9 o'clock! "
    restorer = toxicity.Restorer(toxicity.learn_letters(spark.createDataFrame([(1, text * 50)], "doc_id bigint, text string")))
    for seen, word in (
        ("disgustin9", b"disgusting"), ("worthle$$", b"worthless"), ("a55", b"ass"), ("s c u m.", b"scum."), ("m o r o n.", b"moron."),
        ("(s c u m)", b"(scum)"), ("a s s", b"ass")):
        assert restorer.restore(seen) == word
    assert restorer.restore(text) == text.encode()


def test_digits_may_be_digits(spark):
    text = "the road is closed from ten in the morning, a song on the radio is about a dimwit or so "
    restorer = toxicity.Restorer(toxicity.learn_letters(spark.createDataFrame([(1, text * 50)], "doc_id bigint, text string")))
    for seen in ("10am to 5pm", "an mp3", "the a55 road"):
        assert restorer.restore(seen).decode() == seen
    assert restorer.restore("a d1mw1t") == b"a dimwit"


def test_best_path_of_all():
    """Every way to read a short word, weighed one by one."""
    rng = np.random.default_rng(63)
    table = np.log(rng.dirichlet(np.full(toxicity.KINDS, 0.3), toxicity.KINDS**2) + 1e-9)
    restorer = toxicity.Restorer(table)

    def readings(seen, context=0, begun=False, last=None):
        if not seen:
            yield table[context, 0], b""
            return
        c, before = seen[0], context % toxicity.KINDS
        steps = []
        if c == last and before:
            steps.append((toxicity.REPEATED, context, begun, b""))
        if chr(c).isdigit():
            steps.append((toxicity.KEPT + table[context, 0], before * toxicity.KINDS, begun, bytes([c])))
        for letter in toxicity.LOOK_ALIKES.get(chr(c), "" if chr(c).isdigit() else chr(c)):
            number = ord(letter) - 96
            cost = toxicity.REPLACED * (chr(c) in toxicity.LOOK_ALIKES) + toxicity.BETWEEN * (begun and not before)
            steps.append((cost + table[context, number], before * toxicity.KINDS + number, True, letter.encode()))
        for score, state, begins, out in steps:
            for rest, word in readings(seen[1:], state, begins, c):
                yield score + rest, out + word

    for word in (b"a55", b"d1m", b"l|0l", b"110", b"ooo1", b"2$a4"):
        assert restorer.restore_word(word) == max(readings(word))[1]


def test_repeated_rows_and_clashing_columns(spark):
    docs = frame(spark, [(1, "fog 1", "a"), (1, "fog 1", "a"), (None, "oak", None)])
    letters = toxicity.learn_letters(docs)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 1), (1, 0)], "doc_id bigint, toxic int"), letters)
    got = toxicity.with_toxicity(docs, model, letters, "kept")
    assert got.columns == docs.columns and got.where("kept between 0 and 1").count() == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    letters = toxicity.learn_letters(docs)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"), letters)
    assert toxicity.with_toxicity(docs, model, letters, "score").collect() == []
