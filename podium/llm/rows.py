"""Choosing rows of a table by their content, for tables whose ids may repeat or be missing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import checkpoint_dir


def one_row_of_each(rows: DataFrame, key: list[Column], wanted: DataFrame) -> DataFrame:
    """One of the ``rows`` for every row of ``wanted``, whose columns are values of ``key``; nulls are equal.

    ``wanted`` has no repeated rows. Where several rows have a wanted key, a hash of
    the whole row picks one, so the same one is found each time.
    """
    checkpoint_dir(rows.sparkSession)
    names = [f"_key{i}" for i in range(len(key))]
    marked, wanted = rows.select("*", *(k.alias(n) for k, n in zip(key, names, strict=True))), wanted.toDF(*names)

    def among(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.toDF(*(f"{n}_" for n in names))
        return marked.join(keys, reduce(and_, (F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names)), how)

    found = marked.select(*names).groupBy(*names).count().where("count > 1").drop("count")
    tied = found.join(wanted.withColumnsRenamed({n: f"{n}_" for n in names}), reduce(and_, (F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names)), "left_semi").checkpoint()
    if tied.isEmpty():
        return among(wanted, "left_semi").select(*rows.columns)
    row = F.struct(*rows.columns)
    picked = among(tied, "left_semi").groupBy(*names).agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row"))
    return among(wanted.exceptAll(tied), "left_semi").select(*rows.columns).union(picked.select("row.*"))
