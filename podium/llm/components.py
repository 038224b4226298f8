"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; component is the smallest node that can be reached.

    Alternating star contraction: each round points the larger neighbours of a
    node, then the node itself, to the smallest neighbour, until every
    component is one star. Rounds grow with the logarithm of the component
    size. Every round is cut by a checkpoint, and the per-node minima are
    stored too, so that a node with very many neighbours is a skewed join that
    adaptive execution splits. Self-links and nulls are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    links = edges.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct().checkpoint()
    state = None
    while (now := _digest(links)) != state:
        state = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        stars = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stars.distinct().checkpoint()
        least = links.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        shorter = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = least.select("u", F.col("m").alias("v")).union(shorter).distinct().checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
