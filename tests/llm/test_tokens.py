"""The length table answers what a plain count over all documents does."""

from __future__ import annotations

import os

import pytest

from podium.llm import tokens
from tests.llm.made_up import documents, frame


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_table_equals_plain_count(spark, ranks, monkeypatch):
    monkeypatch.setattr(tokens, "_BLOCK", 16)
    rows = documents(40)
    encoder = tokens.encoding(ranks)
    sizes = [len(encoder.encode_ordinary(t or "")) for _, t, _ in rows]
    got = {r.n_tokens: r for r in tokens.length_table(frame(spark, rows), ranks).collect()}
    assert set(got) == set(sizes)
    for limit, r in got.items():
        assert r.n_docs == sizes.count(limit)
        assert r.docs_longer == sum(s > limit for s in sizes)
        assert r.tokens_longer == sum(s for s in sizes if s > limit)
        assert r.share_fitting == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))
        assert r.total_tokens == sum(sizes) and r.truncated_tokens == sum(min(s, limit) for s in sizes)


def test_pieces_count_like_the_whole(ranks, monkeypatch):
    text = " ".join(t or "" for _, t, _ in documents(41)) + "  \n\n word's  1234567 "
    encoder = tokens.encoding(ranks)
    whole = len(encoder.encode_ordinary(text))
    for size in (1, 13, 200):
        monkeypatch.setattr(tokens, "PIECE_CHARS", size)
        assert tokens.count_tokens(text, encoder) == whole


def test_empty_table(spark, ranks):
    assert tokens.length_table(frame(spark, []), ranks).collect() == []
