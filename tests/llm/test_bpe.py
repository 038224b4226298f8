"""Token ids equal those of the encoding's own library, whatever the chunks, and decode to the text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from podium.llm import bpe
from podium.llm.tokens import encoding
from tests.llm.made_up import documents, frame


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


PIECES = ["the", "'re", "'", "re", "'s", " ", "  ", "\n", " \n", "\t", "é", "漢字", "。", "12", "3", "!?", "...", "x" * 30, " " * 30, " ", "😀", "\x00", "á", "<|endoftext|>"]


@pytest.mark.parametrize("chunk_chars,overlap", [(40, 12), (64, 32), (bpe.CHUNK_CHARS, bpe.OVERLAP_CHARS)])
def test_equals_the_library(spark, ranks, chunk_chars, overlap):
    rng = random.Random(90)
    rows = [(10_000 + i, "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 90))), "a") for i in range(250)]
    rows += documents(91, 40)[:-2] + [rows[0], rows[0], (None, "fog " * 40, None)]
    docs = frame(spark, rows).withColumnRenamed("size", "row")
    encoded = bpe.with_tokens(docs, "kept", ranks, chunk_chars=chunk_chars, overlap=overlap)
    got = encoded.withColumn("bytes", bpe.decoded(docs, ranks, "kept"))
    assert got.columns == ["doc_id", "text", "source", "row", "kept", "bytes"]
    found = [(r.doc_id, r.text, r.kept, bytes(r.bytes)) for r in got.collect()]
    library = encoding(ranks)
    expected = [(i, t, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_very_long_white_space(ranks):
    """Compared with shorter white space, which the library can encode."""
    encoder, library = bpe.Encoder(ranks), encoding(ranks)
    for blanks in (" " * 60_000, "\n" * 60_000, " \n" * 30_000):
        for text in (f"fog{blanks}oak{blanks}1", f"{blanks}!", f"fog{blanks}"):
            assert encoder.encode(text).tolist() == library.encode_ordinary(text)
    assert encoder.by_pattern.decode_bytes(encoder.encode("fog" + " " * 2_000_000 + "oak").tolist()).decode() == "fog" + " " * 2_000_000 + "oak"


def test_digests_of_short_and_long_texts(spark, ranks):
    rows = [*documents(92, 40), (20_000, None, None), (20_001, "", "a"), (20_002, "Fog, oak; " * 300, "a")]
    digests = bpe.with_token_digests(frame(spark, rows), "tokens", ranks, chunk_chars=64, overlap=32)
    library, digest = encoding(ranks), lambda content: hashlib.sha256(content).hexdigest()
    expected = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), digest(np.array(ids, "<u4").tobytes()), digest((text or "").encode())))
    assert sorted(map(tuple, digests.select("doc_id", "tokens.*").collect()), key=repr) == sorted(expected, key=repr)


def test_packed_ids(spark):
    rows = spark.createDataFrame([([1, 50_000],), ([],), (None,)], "ids array<int>")
    assert [bytes(r[0]) for r in rows.select(bpe.packed("ids")).collect()] == [np.array([1, 50_000], "<u4").tobytes(), b"", b""]


def test_empty_table(spark, ranks):
    assert bpe.with_tokens(frame(spark, []), "tokens", ranks).collect() == []
