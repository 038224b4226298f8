"""Languages are told apart on texts that the dictionaries have not seen."""

from __future__ import annotations

import random

from podium.llm import language

SYLLABLES = {"aa": "the ing tion er on st ed", "bb": "der sch ung ein keit ö ver", "cc": "eau que ment é ou ai ç"}


def made_up(seed, n=240):
    """Made-up words of three invented languages."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        word = lambda lang=lang: "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randint(8, 900))).capitalize(), lang))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id bigint, text string, lang string"
    known = made_up(30) + [(900, None, "aa"), (901, "ing ing", None)]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(known, schema))
    assert set(dictionaries) == set(SYLLABLES) and all(len(d) <= language.DICTIONARY_BYTES for d in dictionaries.values())
    unseen = made_up(31) + [(902, None, "und"), (903, "12 %!", "und"), (904, "", "und"), (904, "", "und")]
    got = language.with_language(spark.createDataFrame(unseen, schema), dictionaries, "found").collect()
    assert len(got) == len(unseen) and all(0 <= r.found.score <= 1 for r in got)
    assert sum(r.found.lang == r.lang for r in got) >= 0.98 * len(got)
    assert all(r.found.lang == "und" for r in got if r.lang == "und")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    dictionaries = language.learn_dictionaries(docs)
    assert dictionaries == {}
    assert language.with_language(docs, dictionaries, "found").first().found.lang == "und"
