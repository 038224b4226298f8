"""Byte-pair encoding of whole texts, long ones in overlapping chunks, and decoding.

A text is split into pre-tokens by a pattern, and each is encoded by itself, so
a text may be cut wherever a pre-token ends. A long text is cut into chunks that
overlap. All chunks are pre-tokenised at the same time, each from its first
character on, where it may begin within a pre-token. Where the pre-tokens of two
chunks end at the same place of their overlap, both go on alike from there, and
that place is the seam. The pieces between seams are encoded at the same time too.
Where an overlap has no seam, because one pre-token is longer, its chunks are joined.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tokens import PATTERN, encoding
from podium.session import work_dir

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
# A match depends on so many characters after its own at most, and on so many after its first.
LOOK_AHEAD = 3
_ROWS = 256  # texts that are worked on at a time, which keeps a worker's memory small
_BLANKS = regex.compile(r"\s{50000,}")
_SEAMS = "array<struct<unsure: boolean, at: bigint>>"


# Kept by each worker process, which runs many tasks.
_encoding = lru_cache(4)(encoding)


@lru_cache(2)
def _vocabulary(ranks: bytes) -> pa.Array:
    """The bytes of every token, at its id."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


class Encoder:
    """Token ids of a text, as the encoding's own library gives them."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN) -> None:
        self.by_pattern = _encoding(ranks, pattern)
        self.as_one = lambda blanks: _encoding(ranks, r"(?s:.+)").encode_to_numpy(blanks)

    def encode(self, text: str) -> np.ndarray:
        """The ids. Very long white space is taken out first, as the pattern would run out of stack on it.

        All of it but the last character is one pre-token, or all at the end of the text.
        """
        if len(text) < 50_000 or not _BLANKS.search(text):
            return self.by_pattern.encode_to_numpy(text)
        ids, done = [], 0
        for blanks in _BLANKS.finditer(text):
            end = blanks.end() - (blanks.end() < len(text))
            ids += self.by_pattern.encode_to_numpy(text[done : blanks.start()]), self.as_one(text[blanks.start() : end])
            done = end
        return np.concatenate((*ids, self.by_pattern.encode_to_numpy(text[done:])))


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate((np.empty(0, np.uint32), *ids)).astype(np.int32)))


def _by_part(values: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """What ``work`` makes of the values, given a few rows at a time."""
    return pa.concat_arrays([work(values.slice(at, _ROWS)) for at in range(0, max(1, len(values)), _ROWS)])


def _in_parts(work: Callable[[pa.Array], pa.Array]):
    """Arrow function that gives ``work`` a few rows at a time."""

    def run(values: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return _by_part(values, work)

    return run


def _cut(chunk_chars: int, overlap: int):
    """Arrow function from (row, text) to chunks; each has ``overlap`` characters of the next one at its end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py()
                starts = range(0, len(text), chunk_chars)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row.as_py()] * len(starts), pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([text[s : s + chunk_chars + overlap] for s in starts], pa.string()),
                ], ["row", "start", "chunk"])

    return cut


def seams_of(chunk: str, start: int, pattern: regex.Pattern, chunk_chars: int, overlap: int) -> tuple[list, list]:
    """Where pre-tokens of a chunk end in its first and in its last ``overlap`` characters.

    White space before a seam would be split otherwise if the text ended there,
    so only ends after other characters count. A seam is ``unsure`` unless white
    space follows: there, any version of Unicode ends a pre-token.
    """
    head, tail = [], []
    for found in pattern.finditer(chunk):
        at = found.end()
        if (at > overlap and at < chunk_chars) or chunk[at - 1].isspace():
            continue
        if max(at, found.start() + LOOK_AHEAD) + LOOK_AHEAD > len(chunk):
            break
        (head if at <= overlap else tail).append({"unsure": not chunk[at].isspace(), "at": start + at})
    return head, tail


def _long_texts(rows: DataFrame, encode, pattern: str, chunk_chars: int, overlap: int, folder: str) -> DataFrame:
    """(row, ids) for the texts of (row, text)."""
    spark = rows.sparkSession
    chunks = rows.mapInArrow(_cut(chunk_chars, overlap), "row bigint, start bigint, chunk string")
    chunks.repartition("row", "start").write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")

    def ends(texts: pa.Array, starts: pa.Array) -> pa.Array:
        compiled = regex.compile(pattern)
        kind = pa.list_(pa.struct([("unsure", pa.bool_()), ("at", pa.int64())]))
        found = [seams_of(t.as_py(), s.as_py(), compiled, chunk_chars, overlap) for t, s in zip(texts, starts, strict=True)]
        return pa.array([{"head": h, "tail": t} for h, t in found], pa.struct([("head", kind), ("tail", kind)]))

    seams = chunks.select("row", "start", F.arrow_udf(ends, f"struct<head: {_SEAMS}, tail: {_SEAMS}>").asNondeterministic()("chunk", "start").alias("ends"))
    # One small row for each chunk.
    in_order = Window.partitionBy("row").orderBy("start")
    seams = seams.withColumn("seam", F.array_min(F.array_intersect(F.lag("ends.tail").over(in_order), "ends.head"))["at"]).drop("ends")
    begin = F.coalesce("seam", "start")
    plan = seams.select(
        "row", "start", begin.alias("begin"), F.lead(begin).over(in_order).alias("end"), F.count("seam").over(in_order).alias("piece"))
    part = F.substring("chunk", (F.col("begin") - F.col("start") + 1).cast("int"), F.coalesce(F.col("end") - F.col("begin"), F.length("chunk")).cast("int"))
    parts = chunks.join(plan, ["row", "start"]).groupBy("row", "piece").agg(F.sort_array(F.collect_list(F.struct("start", part.alias("part")))).alias("parts"))
    pieces = parts.select("row", F.struct("piece", encode(F.array_join("parts.part", "")).alias("ids")).alias("piece"))
    return pieces.groupBy("row").agg(F.flatten(F.sort_array(F.collect_list("piece"))["ids"]).alias("ids"))


def with_tokens(
    docs: DataFrame, name: str, ranks: bytes, text_col: str = "text", pattern: str = PATTERN, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
    each: Callable[[pa.Array], pa.Array] | None = None, kind: str = "array<int>",
) -> DataFrame:
    """``docs`` with the token ids of each text as an array; none for a null or empty text.

    ``ranks`` is the content of a rank file: a base64 token and its rank on
    every line. Texts of up to ``chunk_chars`` characters are one chunk and stay
    where they are; longer ones, which must be more than twice the
    ``overlap``, are stored and encoded in pieces. Rows may repeat, and a
    column of this name is replaced.

    ``each`` turns id arrays into what the column shall hold instead, of the SQL
    type ``kind``. It runs where a text was encoded, a few hundred texts at a
    time, so ids that nobody needs afterwards take little memory and aren't sent on.
    """
    if chunk_chars < 2 * overlap:
        raise ValueError("chunks must be twice as long as their overlap")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def encoding_then(finish: Callable[[pa.Array], pa.Array]):
        def encode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(shared.value, pattern)
            for texts in batches:
                yield _by_part(texts, lambda part: finish(_id_lists([encoder.encode(t.as_py() or "") for t in part])))
                pa.default_memory_pool().release_unused()

        return encode_all

    encode = F.arrow_udf(encoding_then(lambda ids: ids), "array<int>").asNondeterministic()
    of_text = F.arrow_udf(encoding_then(each), kind).asNondeterministic() if each else encode
    docs = docs.drop(name)
    long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    # Stored, because the number of a row holds for one reading of the table only.
    folder = work_dir(spark, "tokens")
    docs.where(long).select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    ids = _long_texts(rows.select("row", F.col("doc")[text_col].alias("text")), encode, pattern, chunk_chars, overlap, folder)
    column = F.arrow_udf(_in_parts(each), kind).asNondeterministic()("ids") if each else F.col("ids")
    encoded = rows.join(ids, "row").select("doc.*", column.alias(name))
    return docs.where(~long).withColumn(name, of_text(F.col(text_col))).union(encoded)


def _bytes_of(ids: pa.Array, ranks: bytes) -> pa.Array:
    """The joined bytes of the tokens of every list."""
    tokens = _vocabulary(ranks).cast(pa.large_binary()).take(ids.flatten())
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False))))
    rows = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(rows.astype(np.int64)), tokens.buffers()[2]]).cast(pa.binary())


def _packed(ids: pa.Array) -> pa.Array:
    return pa.array([b"" if x.values is None else np.asarray(x.values).astype("<u4").tobytes() for x in ids], pa.binary())


def decoded(docs: DataFrame, ranks: bytes, tokens_col: str) -> Column:
    """The bytes that the tokens of a row of ``docs`` stand for, joined; they are UTF-8 if the tokens are those of a whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return F.arrow_udf(_in_parts(lambda ids: _bytes_of(ids, shared.value)), "binary").asNondeterministic()(F.col(tokens_col))


def packed(tokens_col: str) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the usual form of token files."""
    return F.arrow_udf(_in_parts(_packed), "binary").asNondeterministic()(F.col(tokens_col))


def with_token_digests(docs: DataFrame, name: str, ranks: bytes, text_col: str = "text", **how) -> DataFrame:
    """``docs`` with a struct of the number of tokens, the SHA-256 of their packed form, and that of the bytes they decode to.

    Two stores of token files can be compared by it, and ``decoded`` equals the
    digest of the text if encoding lost nothing. ``how`` is passed to ``with_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(ids: pa.Array) -> pa.Array:
        of = lambda contents: pa.array([hashlib.sha256(c.as_buffer()).hexdigest() for c in contents], pa.string())
        counts = pc.list_value_length(ids).cast(pa.int64())
        return pa.StructArray.from_arrays([counts, of(_packed(ids)), of(_bytes_of(ids, shared.value))], ["n_tokens", "ids", "decoded"])

    return with_tokens(docs, name, ranks, text_col, each=digests, kind="struct<n_tokens: bigint, ids: string, decoded: string>", **how)
