"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Texts are equal when their bytes are, after A-Z became a-z. Each task first
merges the equal texts of a batch, so a text that fills a third of the corpus
crosses the network once per batch. The rest is dealt out by length and content
hash, and each partition inserts its whole texts into one trie, whose terminal
nodes hold the owner of each text. When a trie outgrows its share of memory, its
largest subtrees are written out as digests with their owners so far. A text may
come again after that, so in the end the owners of each digest are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from podium.llm.rows import one_row_of_each
from podium.session import checkpoint_dir

TRIE_BYTES = 1 << 26  # what a partition's trie may hold before subtrees are written out
_NODE_BYTES = 400  # of Python objects for each node, beside its label
_TEXTS = "length bigint, hash bigint, owner bigint, copies bigint, content binary"
_OWNERS = "digest string, owner bigint, copies bigint"


class RadixTrie:
    """Byte strings with their owner and number of copies; edges carry as many bytes as they can.

    A node is a list: [label, children by first byte, owner, copies]; copies is
    0 for a node where no string ends. ``held`` is about how many bytes all nodes take.
    """

    def __init__(self, pick) -> None:
        self.pick = pick
        self.root = [b"", {}, None, 0]
        self.held = 0

    def insert(self, content: bytes, owner: int | None, copies: int = 1) -> None:
        """Add ``copies`` of a string; its terminal node keeps the picked owner of all."""
        node, at = self.root, 0
        while at < len(content):
            child = node[1].get(content[at])
            if child is None:
                child = node[1][content[at]] = [content[at:], {}, None, 0]
                self.held += len(content) - at + _NODE_BYTES
                at = len(content)
            else:
                label = child[0]
                if content[at : at + len(label)] != label:
                    shared = _shared_prefix(label, content, at)
                    upper = [label[:shared], {label[shared]: child}, None, 0]
                    child[0] = label[shared:]
                    node[1][content[at]] = child = upper
                    self.held += _NODE_BYTES
                at += len(child[0])
            node = child
        owners = [x for x in (node[2], owner) if x is not None]
        node[2], node[3] = self.pick(owners) if owners else None, node[3] + copies

    def terminals(self) -> Iterator[tuple[bytes, int | None, int]]:
        """(string, owner, copies) of every distinct string."""
        return _terminals(b"", self.root)

    def cut(self, most: int) -> Iterator[tuple[bytes, int | None, int]]:
        """Take out the largest subtrees until ``most`` bytes are held at most; gives their terminals.

        Where one subtree has nearly everything, as when all strings begin alike, its own subtrees are taken.
        """
        before, node = b"", self.root
        while len(node[1]) == 1:
            (node,) = node[1].values()
            before += node[0]
        sizes = {first: sum(len(n[0]) + _NODE_BYTES for n in _nodes(child)) for first, child in node[1].items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= most:
                return
            self.held -= sizes[first]
            yield from _terminals(before, node[1].pop(first))
        if self.held > most:  # What is left is one long string.
            left, self.root, self.held = self.root, [b"", {}, None, 0], 0
            yield from _terminals(b"", left)


def _nodes(node: list) -> Iterator[list]:
    stack = [node]
    while stack:
        node = stack.pop()
        yield node
        stack.extend(node[1].values())


def _terminals(before: bytes, node: list) -> Iterator[tuple[bytes, int | None, int]]:
    stack = [(before, node)]
    while stack:
        before, node = stack.pop()
        content = before + node[0]
        if node[3]:
            yield content, node[2], node[3]
        stack.extend((content, child) for child in node[1].values())


def _shared_prefix(label: bytes, content: bytes, at: int) -> int:
    """Length of the common start of ``label`` and ``content[at:]``, by halving."""
    low, high = 0, min(len(label), len(content) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == content[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _merge_batches(pick):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                content = (text.as_py() or "").encode().lower()
                held = trie.setdefault(content, [None, 0])
                owners = [x for x in (held[0], doc_id) if x is not None]
                held[0], held[1] = pick(owners) if owners else None, held[1] + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([len(t) for t in trie], pa.int64()),
                pa.array([xxh64_intdigest(t) - (1 << 63) for t in trie], pa.int64()),
                pa.array([owner for owner, _ in trie.values()], pa.int64()),
                pa.array([copies for _, copies in trie.values()], pa.int64()),
                pa.array(list(trie), pa.binary()),
            ], ["length", "hash", "owner", "copies", "content"])

    return merge


def _own_trie(pick, least_copies: int, trie_bytes: int):
    """Arrow function over the texts of a partition: digests with their owners.

    A digest comes once and with ``least_copies`` at least, unless subtrees had to be written out.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, least = RadixTrie(pick), least_copies
        for batch in batches:
            for owner, n, content in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), strict=True):
                trie.insert(content.as_py(), owner, n)
                if trie.held > trie_bytes:
                    least = 1
                    yield _owner_batch(trie.cut(trie_bytes // 2), least)
        yield _owner_batch(trie.terminals(), least)

    return own


def _owner_batch(terminals: Iterator[tuple[bytes, int | None, int]], least: int) -> pa.RecordBatch:
    rows = [(hashlib.sha256(content).hexdigest(), owner, n) for content, owner, n in terminals if n >= least]
    digests, owners, copies = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(digests, pa.string()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())], ["digest", "owner", "copies"])


def text_owners(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", least_copies: int = 1, trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """(digest, owner, copies) of every text that so many rows have; the owner is its smallest or largest id.

    ``trie_bytes`` bounds the memory of a task and has no effect on the result.
    """
    pick = {"smallest": min, "largest": max}[keep]
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(_merge_batches(pick), _TEXTS)
    owners = texts.repartition("length", "hash").mapInArrow(_own_trie(pick, least_copies, trie_bytes), _OWNERS)
    chosen = {"smallest": F.min, "largest": F.max}[keep]("owner")
    return owners.groupBy("digest").agg(chosen.alias("owner"), F.sum("copies").alias("copies")).where(F.col("copies") >= least_copies)


def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256((t.as_py() or "").encode().lower()).hexdigest() for t in texts], pa.string())


def with_owner(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", prefix: str = "") -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``, each name led by ``prefix``.

    A null text counts as empty. Rows that repeat both id and text count in
    ``group_size`` and are kept together; a row without an id is kept only when
    no copy has one. Columns of these names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    names = [prefix + x for x in ("text_sha256", "keep_id", "group_size", "kept")]
    digest, keep_id, size, kept = names
    owners = text_owners(docs, id_col, text_col, keep, 2).toDF(digest, keep_id, size).checkpoint()
    rows = docs.drop(keep_id, size, kept).withColumn(digest, F.arrow_udf(_digest, "string").asNondeterministic()(F.col(text_col)))
    return (
        rows.join(owners, digest, "left")
        .withColumn(keep_id, F.coalesce(keep_id, id_col))
        .withColumn(size, F.coalesce(size, F.lit(1).cast("bigint")))
        .withColumn(kept, F.col(keep_id).eqNullSafe(F.col(id_col)))
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One document of each text, with its own columns.

    It is the one with the smallest or largest id; a row without an id stays only if
    no copy has one. Where several rows have the id that stays, or no copy has an
    id, a hash of the whole row picks one, so the same row stays each time. Rows
    are looked up by digest and id, so copies of one text are spread over tasks.
    """
    checkpoint_dir(docs.sparkSession)
    owners = text_owners(docs, id_col, text_col, keep).select("digest", "owner").checkpoint()
    rows = docs.withColumn("_copy_digest", F.arrow_udf(_digest, "string").asNondeterministic()(F.col(text_col)))
    return one_row_of_each(rows, [F.col("_copy_digest"), F.col(id_col).cast("bigint")], owners).drop("_copy_digest")
