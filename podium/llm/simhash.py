"""Near-duplicate documents by SimHash, with an exact search for close fingerprints.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles. Documents link when their fingerprints
differ in at most ``MAX_BITS`` bits, and linked documents form groups.

The search compares fingerprints tile by tile with exclusive-or and bit counts.
Tiles hold the distinct fingerprints with equal population counts in each
quarter of their bits. Those counts together change by one at most for every
bit that differs, so tile pairs whose counts are further apart than the radius
are never formed: about one pair in sixty remains. A tile pair returns a
spanning forest of its links, not all of its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from podium.llm.components import connected_components
from podium.llm.rows import one_row_of_each
from podium.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TILE_ROWS = 2048
TILES_TOGETHER = 32  # tiles of equal counts that one task compares with all others near
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``shingle_words`` words, in pieces; of all words where there are fewer."""
    at, tail, any_yet = 0, [], False
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        words = tail + text[at:end].split()
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - shingle_words + 1)
            any_yet = True
        tail, at = words[max(0, len(words) - shingle_words + 1) :], end
    if tail and not any_yet:
        yield np.array([xxh64_intdigest(b" ".join(tail), HASH_SEED)], np.uint64)


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words."""
    votes, count = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes((text or "").encode().lower(), shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
        count += len(hashes)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, name: str, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text as a bigint column."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn(name, F.arrow_udf(fingerprints, "bigint").asNondeterministic()(F.col(text_col)))


def _half_ball(radius: int) -> list[list[int]]:
    """Differences of four counts that add up to the radius at most; one of each opposite pair."""
    steps = range(-radius, radius + 1)
    return [list(d) for d in product(steps, repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]


def _forest(near: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> list[tuple[int, int]]:
    """Links (node, smallest node it reaches) for the connected nodes of a block of the link matrix."""
    row_at, col_at = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(row_at, col_at)]
    row_node, col_node = rows[row_at], cols[col_at]
    top = np.iinfo(np.int64).max
    row_label, col_label = row_node.copy(), col_node.copy()
    while True:
        by_row = np.minimum(row_label, np.where(near, col_label, top).min(axis=1))
        by_col = np.minimum(col_label, np.where(near, by_row[:, None], top).min(axis=0))
        if (by_row == row_label).all() and (by_col == col_label).all():
            break
        row_label, col_label = by_row, by_col
    nodes, labels = np.concatenate((row_node, col_node)), np.concatenate((row_label, col_label))
    return list(zip(nodes[nodes != labels].tolist(), labels[nodes != labels].tolist(), strict=True))


def _compare(max_bits: int):
    """Arrow function from tile pairs to links."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = []
            for name in ("prints", "nodes", "other_prints", "other_nodes"):
                column = batch.column(name)
                tiles.append((column.offsets.to_numpy(), column.values.to_numpy()))
            links: list[tuple[int, int]] = []
            for i in range(batch.num_rows):
                a, a_node, b, b_node = (values[offsets[i] : offsets[i + 1]] for offsets, values in tiles)
                near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= max_bits
                if near.any():
                    links += _forest(near, a_node, b_node)
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def close_pairs(prints: DataFrame, print_col: str, node_col: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all nodes whose distinct fingerprints differ in ``max_bits`` bits at most."""
    return tile_pairs(prints, print_col, node_col, max_bits).mapInArrow(_compare(max_bits), "a bigint, b bigint")


def tile_pairs(prints: DataFrame, print_col: str, node_col: str, max_bits: int) -> DataFrame:
    """(prints, nodes, other_prints, other_nodes): the pairs of tiles that may hold close fingerprints.

    ``prints`` is read twice and should be stored. Its fingerprints are
    distinct, so no tile grows with the copies of one text; a crowded tile is
    cut into several of about ``TILE_ROWS`` rows, which all meet.
    """
    value = F.col(print_col)
    quarter = lambda i: F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(0xFFFF)))
    rows = prints.where(F.col(node_col).isNotNull()).select(
        F.array(*(quarter(i) for i in range(4))).alias("counts"), value.alias("p"), F.col(node_col).cast("bigint").alias("n"))
    # One row per combination of four counts: 17 ** 4 at most.
    sizes = rows.groupBy("counts").agg(F.ceil(F.count("p") / TILE_ROWS).alias("parts"))
    tiles = (
        rows.join(F.broadcast(sizes), "counts")
        .withColumn("part", F.pmod(F.xxhash64("p"), "parts"))
        .groupBy("counts", "part")
        .agg(F.collect_list(F.struct("p", "n")).alias("rows"))
        .select("counts", "part", F.col("rows.p").alias("prints"), F.col("rows.n").alias("nodes"))
        .checkpoint()
    )
    offsets = F.array(*(F.array(*map(F.lit, d)) for d in _half_ball(max_bits)))
    near = tiles.withColumn("step", F.explode(offsets)).select(
        F.transform("counts", lambda x, i: x + F.get("step", i)).alias("counts"), F.col("part").alias("other_part"),
        (F.array_max("step") == 0).alias("same") & (F.array_min("step") == 0),
        F.col("prints").alias("other_prints"), F.col("nodes").alias("other_nodes"))
    near = near.toDF("counts", "other_part", "same", "other_prints", "other_nodes")
    # The tiles of common counts are dealt out too; those they meet come once for every deal.
    deal = lambda part: F.floor(part / TILES_TOGETHER)
    near = near.join(F.broadcast(sizes), "counts").withColumn("deal", F.explode(F.sequence(F.lit(0).cast("bigint"), deal(F.col("parts") - 1)))).drop("parts")
    pairs = tiles.withColumn("deal", deal(F.col("part"))).join(near.hint("merge"), ["counts", "deal"]).where("not same or part <= other_part")
    return pairs.select("prints", "nodes", "other_prints", "other_nodes")


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(id, text_key, fingerprint, group) for every row; a group is named by its smallest fingerprint."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    rows = with_fingerprint(rows, "fingerprint", "text", shingle_words).drop("text").checkpoint()
    prints = rows.select("fingerprint", F.col("fingerprint").alias("node")).distinct().checkpoint()
    found = connected_components(close_pairs(prints, "fingerprint", "node", max_bits), "a", "b")
    groups = prints.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"))
    return rows.join(groups.checkpoint(), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id of all rows that can be reached over
    links, the own one included; null where none of them has an id. Null and blank
    texts have fingerprint 0 and link like any other. Ids are integers. Rows that
    share an id are judged by their own text each.
    """
    rows = _grouped_rows(docs, id_col, text_col, shingle_words, max_bits)
    # By fingerprint first, so that few rows of a large group meet.
    least = rows.groupBy("group", "fingerprint").agg(F.min("id").alias("id"))
    smallest = least.groupBy("group").agg(F.min("id").alias("component_id"))
    prints = least.select("group", "fingerprint").join(smallest, "group").select("fingerprint", "component_id").checkpoint()
    return rows.select("id", "fingerprint").join(prints, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of each group, with its own columns: the one with the smallest id.

    Rows are told apart by id and text, so rows of other groups that share an id
    stay. A row without an id stays only if no row of its group has one.
    """
    rows = _grouped_rows(docs, id_col, text_col, shingle_words, max_bits)
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first")
    kept = rows.groupBy("group", "fingerprint").agg(first).groupBy("group").agg(F.min("first").alias("first"))
    return one_row_of_each(docs, [F.col(id_col), F.xxhash64(text_col)], kept.select("first.id", "first.text_key"))
