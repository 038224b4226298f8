"""Merkle manifest of a dataset: one digest for all rows, and a short proof for every row.

Every row is a leaf. The rows of a group (a language, say), in the order of
their ids, are the leaves of a tree in which ``FANOUT`` neighbours at a time are
digested together until one digest is left; the groups' digests are the leaves of
a last tree, whose root stands for the whole dataset. A row's proof holds
the digests beside its path to the root. Whoever has the root can check a row
with its proof alone, by ``folded_root``.

Nodes are labelled with the interval of leaf ranks that they cover. A node's
siblings are what is left of its parent's interval without its own, and a leaf's
ancestors are the nodes whose interval holds its rank. To find those, nodes are
put in buckets of ``LEVELS`` levels, each with the whole subtree under one node,
and each bucket is joined with the one above that contains it; the leaves come
last. So proofs grow by a few joins, in which every key has 64 rows at most, also
when one group holds most of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
LEVELS = 6
_PROOF = "array<struct<before: string, after: string>>"
_NODES = "array<struct<lo: bigint, hi: bigint, hash: string, before: string, after: string>>"


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or a dash for null."""
    text = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text(f)).cast("string"), F.lit(":"), text(f)), F.lit("-")) for f in fields)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a row's digest and its proof; it is the dataset's root if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place ``lo`` in the order of id, then leaf, of their tree.

    Rows are dealt out by ranges of that order, so a large tree is ranked in many tasks.
    """
    ranged = rows.repartitionByRange("tree", F.col("id").asc_nulls_first(), "leaf").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(F.col("id").asc_nulls_first(), "leaf")) - 1
    return ranged.withColumn("lo", place).join(sizes, ["tree", "part"]).withColumn("lo", F.col("lo") + F.col("before")).drop("part", "before")


def _grown(leaves: Column, steps: Column, fanout: int) -> Column:
    """A bucket's nodes below its root, from the lowest level up, each with the digests beside it; and the root."""
    joined = lambda nodes: F.array_join(F.transform(nodes, lambda n: n["hash"]), "")

    def labelled(family: Column) -> Column:
        return F.transform(family, lambda n, i: F.struct(
            n["lo"].alias("lo"), n["hi"].alias("hi"), n["hash"].alias("hash"),
            joined(F.slice(family, F.lit(1), i)).alias("before"), joined(F.slice(family, i + 2, F.lit(fanout))).alias("after")))

    def rise(grown: Column, _: Column) -> Column:
        level = grown["level"]
        first = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / fanout).cast("int"))
        families = F.transform(first, lambda i: F.slice(level, i * fanout + 1, F.lit(fanout)))
        parents = F.transform(families, lambda f: F.struct(
            f[0]["lo"].alias("lo"), F.element_at(f, -1)["hi"].alias("hi"), F.sha2(joined(f), 256).alias("hash")))
        return F.struct(F.concat(grown["nodes"], F.flatten(F.transform(families, labelled))).alias("nodes"), parents.alias("level"))

    return F.aggregate(steps, F.struct(F.array().cast(_NODES).alias("nodes"), leaves.alias("level")), rise)


def _buckets(nodes: DataFrame, width: int, fanout: int, levels: int) -> DataFrame:
    """(tree, bucket, nodes, lo, hi, hash): subtrees over ``nodes``, which cover ``width`` leaves each.

    A tree's last bucket rises as far as the others. A tree with one bucket ends where one node is left.
    """
    size = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    grouped = nodes.groupBy("tree", F.expr(f"lo div {width * fanout**levels}").alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "hash"))).alias("leaves"))
    needed = F.filter(F.array(*(F.lit(fanout**i) for i in range(levels))), lambda reached: reached < F.col("size"))
    grown = grouped.join(size, "tree").select("tree", "bucket", _grown(F.col("leaves"), needed, fanout).alias("grown"))
    root = F.col("grown.level")[0]
    return grown.select("tree", "bucket", "grown.nodes", root["lo"].alias("lo"), root["hi"].alias("hi"), root["hash"].alias("hash")).checkpoint()


def _path(nodes: str) -> Column:
    """The digests beside the ancestors of place ``lo`` in a bucket."""
    held = F.filter(nodes, lambda n: (n["lo"] <= F.col("lo")) & (F.col("lo") < n["hi"]))
    return F.transform(held, lambda n: F.struct(n["before"].alias("before"), n["after"].alias("after")))


def _forest(leaves: DataFrame, fanout: int, levels: int) -> list[DataFrame]:
    """Buckets of all trees over (tree, lo, hi, hash), from the lowest up to one for each tree."""
    width, found = 1, [_buckets(leaves, 1, fanout, levels)]
    while not found[-1].where("bucket > 0").isEmpty():
        width *= fanout**levels
        found.append(_buckets(found[-1].drop("bucket", "nodes"), width, fanout, levels))
    return found


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "lang", keep: Sequence[str] = (), fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, proof) for every row of ``docs``, and the columns named in ``keep``.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its group
    and ``root`` that of the dataset. ``proof`` has one entry for each level: the
    digests ``before`` and ``after`` the row's own. Groups are ordered as
    text, null first. Rows without an id come first in their group; rows
    that share an id are ordered by their digest, so equal rows are leaves of their
    own beside each other. Texts may be of any length. An empty table has no root.
    """
    checkpoint_dir(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf_hash(fields).alias("leaf"), F.struct(F.lit(0), *keep).alias("kept")).checkpoint()
    rows = _ranked(rows).checkpoint()
    bands = _forest(rows.select("tree", "lo", (F.col("lo") + 1).alias("hi"), F.col("leaf").alias("hash")), fanout, levels)

    # One row for each group from here on: their digests are the leaves of the last tree.
    groups = bands[-1].select(F.col("tree").alias("group"), F.col("hash").alias("subroot"))
    groups = groups.withColumn("lo", (F.row_number().over(Window.orderBy("group")) - 1).cast("bigint")).withColumn("tree", F.lit("")).checkpoint()
    top = _forest(groups.select("tree", "lo", (F.col("lo") + 1).alias("hi"), F.col("subroot").alias("hash")), fanout, levels)
    root = top[-1].select("tree", F.col("hash").alias("root"), F.array().cast(_PROOF).alias("above"), F.lit(0).cast("bigint").alias("bucket"))
    groups = _joined_down(groups.withColumnRenamed("subroot", "own"), top, root, fanout, levels)
    start = groups.select(F.col("group").alias("tree"), "root", "above", F.lit(0).cast("bigint").alias("bucket"), F.col("own").alias("subroot"))

    found = _joined_down(rows, bands, start, fanout, levels)
    return found.select(F.col("id").alias(id_col), "leaf", "subroot", "root", F.col("above").alias("proof"), *(F.col("kept")[k].alias(k) for k in keep))


def _joined_down(leaves: DataFrame, bands: list[DataFrame], start: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``leaves`` with what ``start`` says of their tree, and the digests beside their path put before ``above``."""
    above = start
    for number, band in reversed(list(enumerate(bands))):
        holders = band.select("tree", "bucket", "nodes").join(above, ["tree", "bucket"])
        inner = leaves if number == 0 else bands[number - 1].select("tree", F.col("bucket").alias("own_bucket"), "lo")
        bucket = F.expr(f"lo div {fanout ** (levels * (number + 1))}")
        met = inner.withColumn("bucket", bucket).join(holders, ["tree", "bucket"]).withColumn("above", F.concat(_path("nodes"), "above"))
        above = met.drop("nodes", "bucket") if number == 0 else met.drop("nodes", "bucket", "lo").withColumnRenamed("own_bucket", "bucket")
    return above
