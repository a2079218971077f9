"""Set operations on key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    return union_all(frames).distinct()


def symmetric_difference(a: DataFrame, b: DataFrame, key: str, a_side: str, b_side: str, name: str = "side") -> DataFrame:
    """Keys present on exactly one side, tagged with that side.

    Both sides are tagged and unioned, then grouped by key once; a key is
    kept when its minimum and maximum side tag agree.  Repeats on a side are
    absorbed by the grouping, and NULL keys are ignored.
    """
    tagged = a.select(F.col(key), F.lit(a_side).alias(name)).unionByName(
        b.select(F.col(key), F.lit(b_side).alias(name))
    ).where(F.col(key).isNotNull())
    grouped = tagged.groupBy(key).agg(F.min(name).alias("__lo"), F.max(name).alias("__hi"))
    return grouped.where(F.col("__lo") == F.col("__hi")).select(key, F.col("__lo").alias(name))


def difference(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``a`` that ``b`` lacks."""
    bk = b.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    return a.select(key).distinct().join(bk, F.col(key) == F.col("__k"), "left_anti")
