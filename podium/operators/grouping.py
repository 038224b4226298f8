"""Grouping, ranking and top-k operators shared by the plans.

None of them gathers a group into one task: the first rows of a group are found
part by part, ranking windows run only over
pre-aggregated tables, and top-k uses Spark's ordered take.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import checkpoint_dir

# Largest computed side table that is broadcast: at most this many rows and
# about this many bytes (rows times the schema's default row width).
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def top_k(df: DataFrame, order: list[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition ordered take."""
    return df.orderBy(*order).limit(k)


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the schema (Spark's default size of each column type)."""
    return max(1, int(df._jdf.schema().defaultSize()))


def bounded_side(
    side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Materialize a computed side table and tell whether it is small enough to broadcast.

    The table is checkpointed to the shared checkpoint folder (so it is
    computed once and survives executor loss), then its rows are compared with
    the bound: ``max_rows``, lowered so that rows times the schema's row width
    stays within ``max_bytes``.
    """
    checkpoint_dir(side.sparkSession)
    stored = side.checkpoint(eager=True)
    limit = min(max_rows, max_bytes // row_width(side))
    return stored, stored.count() <= limit


def join_side(
    side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``side`` marked for broadcast when its checked size allows, else as is (shuffle join)."""
    stored, small = bounded_side(side, max_rows, max_bytes)
    return F.broadcast(stored) if small else stored


def first_per_group_with_ties(df: DataFrame, keys: list[str], order_col: str, parts: int = 16) -> DataFrame:
    """Every row whose ``order_col`` equals the smallest value in its group; ties kept.

    Each group is dealt into ``parts`` by a hash of its rows, so one that holds
    most rows is ranked in several tasks, and Spark drops all but the first rows
    of each part before the shuffle too. The few rows that are left are stored
    and compared with their group's smallest value, so the input is read once.
    Rows with a NULL key or ``order_col`` never match.
    """
    checkpoint_dir(df.sparkSession)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    known = df.where(reduce(and_, [F.col(c).isNotNull() for c in [*keys, order_col]])).withColumn("_part", part)
    place = F.rank().over(Window.partitionBy(*keys, "_part").orderBy(order_col))
    first = known.withColumn("_place", place).where(F.col("_place") == 1).drop("_part", "_place").checkpoint()
    lows = first.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return first.join(lows, [*keys, order_col], "left_semi")


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, position: str) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``position``.

    Meant for pre-aggregated tables. ``row_number() <= n`` lets Spark cut each
    group to ``n`` rows before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def global_rank(df: DataFrame, order: list[Column], name: str, partitions: int | None = None, ties: bool = True) -> DataFrame:
    """``rank()`` over the whole frame in ``order`` (ties share a rank), without a one-partition window.

    The rows are range-partitioned by ``order``, so equal keys land in the
    same partition and ties never straddle a boundary. Each partition ranks
    its own rows; the global rank adds the number of rows in all earlier
    partitions. That offset table has one row per partition, so
    broadcasting it is bounded by the partition count, not by the data.

    ``ties=False`` says that no two rows are equal in ``order``. A row's rank is
    then its place in its sorted partition, which needs neither a window, whose
    buffer holds a whole partition, nor a shuffle to it.
    """
    part, row = "_range_part", "_row"
    checkpoint_dir(df.sparkSession)
    # Without a number the partitions follow the session's settings and the size of the data.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order)
    ranged = ranged if ties else ranged.sortWithinPartitions(*order)
    # Stored, because a second run of the range partitioning may draw other bounds.
    ranged = ranged.select("*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().alias(row)).checkpoint()
    sizes = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_first"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.rank().over(Window.partitionBy(part).orderBy(*order)) if ties else F.col(row) - F.col("_first") + 1
    ranked = ranged.join(F.broadcast(offsets), part)
    return ranked.withColumn(name, place + F.col("_offset")).drop(part, row, "_first", "_offset")
