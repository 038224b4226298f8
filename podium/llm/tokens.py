"""Token counts as one exact histogram of encoded lengths.

Documents are encoded once and counted by length. Suffix sums over the
histogram then answer, for every context limit: how many documents and tokens
there are, which share of documents fits, and how many tokens remain when longer
documents are cut off at the limit.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 20
_BLOCK = 1024


def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file: a base64 token and its rank on every line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def count_tokens(text: str | None, encoder: tiktoken.Encoding) -> int:
    """Tokens of a whole text. Long ones are encoded in pieces cut before a blank that follows a letter, where no token joins."""
    total, at = 0, 0
    text = text or ""
    while at < len(text):
        end = at + PIECE_CHARS
        while end < len(text) and not (text[end] == " " and text[end - 1].isalpha()):
            end += 1
        total += len(encoder.encode_ordinary(text[at:end]))
        at = end
    return total


def with_token_count(docs: DataFrame, name: str, ranks: bytes, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the number of tokens of each text; 0 for null. ``ranks`` is the content of a rank file."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(shared.value, pattern)
        for texts in batches:
            yield pa.array([count_tokens(t.as_py(), encoder) for t in texts], pa.int64())

    return docs.withColumn(name, F.arrow_udf(count, "bigint").asNondeterministic()(F.col(text_col)))


def length_table(docs: DataFrame, ranks: bytes, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """One row for each encoded length that occurs, as a context limit of that many tokens.

    Columns: ``n_tokens`` (the length), ``n_docs`` of it, ``docs_longer`` and
    ``tokens_longer`` (documents above the limit and their tokens),
    ``share_fitting`` (of all documents, so the smallest limit with a share of q
    or more is the q-quantile), ``total_tokens`` and ``truncated_tokens`` (all
    tokens when every document is cut off at the limit). No rows for no
    documents.

    Sums run within blocks of 1,024 lengths and over the blocks, so that no
    task orders the whole histogram.
    """
    lengths = with_token_count(docs.select(text_col), "n_tokens", ranks, text_col, pattern)
    table = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")).withColumn("block", F.expr(f"n_tokens div {_BLOCK}"))
    table = table.checkpoint()
    tokens = F.sum(F.col("n_docs") * F.col("n_tokens"))
    blocks = table.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), tokens.alias("block_tokens"))
    after = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sums = blocks.select(
        "block", *(F.coalesce(F.sum(f"block_{x}").over(after), F.lit(0)).alias(f"{x}_after") for x in ("docs", "tokens")),
        *(F.sum(f"block_{x}").over(every).alias(f"total_{x}") for x in ("docs", "tokens")))
    inside = Window.partitionBy("block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = table.withColumn("docs_in", F.coalesce(F.sum("n_docs").over(inside), F.lit(0)))
    rows = rows.withColumn("tokens_in", F.coalesce(tokens.over(inside), F.lit(0))).join(sums, "block")
    longer, more = F.col("docs_in") + F.col("docs_after"), F.col("tokens_in") + F.col("tokens_after")
    return rows.select(
        "n_tokens", "n_docs", longer.alias("docs_longer"), more.alias("tokens_longer"),
        (1 - longer / F.col("total_docs")).alias("share_fitting"), "total_tokens",
        (F.col("total_tokens") - more + longer * F.col("n_tokens")).alias("truncated_tokens"))
