"""Grouped aggregates.

Every aggregate here is algebraic (count, min, max, max_by, sum), so Spark
computes partial results before the shuffle: a hot key costs one partial row
per map task, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.config import MILESTONES


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_at_least(df: DataFrame, keys: Sequence[str], threshold: int | Column, name: str = "count") -> DataFrame:
    """``GROUP BY keys HAVING count(*) >= threshold``."""
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return count_by(df, keys, name).where(F.col(name) >= thr)


def latest_row(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the greatest ``order`` per key.

    Uses ``max_by(struct(row), struct(order))``: a partial aggregate, so no
    per-key sort and no skew on hot keys.  ``order`` should end in a unique
    column to make the choice deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def earliest_row(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the least ``order`` per key (see :func:`latest_row`)."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def distinct_ignore_case(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows equal but for letter case to the one that sorts first in
    binary order (comparing the whole row as a struct)."""
    columns = list(columns or df.columns)
    lowered = [F.lower(F.col(c).cast("string")).alias(f"__l{i}") for i, c in enumerate(columns)]
    picked = df.select(*lowered, F.struct(*[F.col(c) for c in columns]).alias("__row")).groupBy(
        *[f"__l{i}" for i in range(len(columns))]
    ).agg(F.min("__row").alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in columns])


def milestone_columns(status: str = "status", time: str = "time") -> list[Column]:
    """Earliest non-NULL ``time`` of each milestone status (exact match)."""
    return [F.min(F.when(F.col(status) == s, F.col(time))).alias(name) for name, s in MILESTONES]


def milestone_times(events: DataFrame, key: str = "shard_key") -> DataFrame:
    """One row per key with the earliest time of each milestone scan.

    Repeated rows and row order cannot change a minimum, so no de-duplication
    is needed.
    """
    return events.groupBy(key).agg(*milestone_columns())


def count_distinct_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``column`` values per group, in two steps.

    ``count(DISTINCT x) GROUP BY k`` shuffles on ``k`` alone, so every distinct
    value of a hot group lands in one task.  De-duplicating (k, x) pairs
    first shuffles on both columns, which spreads a hot group over all
    tasks; the count that follows is a partial aggregate.
    """
    pairs = df.select(*keys, column).where(F.col(column).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """``(keys, median)``: the exact median of a whole-number column per group, the mean
    of the two middle values if their number is even.

    A histogram with bins of ``width`` tells in which bins the middle values lie.  Only
    those bins' rows are ranked, each bin by itself, so no task holds all values of a
    group.  ``keys`` must not be NULL.
    """
    bin_ = F.floor(F.col(value) / F.lit(width))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, bin_.alias("_bin")).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = counts.select(
        "*",
        (F.sum("_n").over(group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_below"),
        F.sum("_n").over(group).alias("_all"),
    )
    # The ranks of the two middle values; the same one if the number is odd.
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = ranked.where((F.col("_below") < high) & (F.col("_below") + F.col("_n") >= low)).select(
        *keys, "_bin", (low - F.col("_below")).alias("_low"), (high - F.col("_below")).alias("_high")
    )
    values = df.select(*keys, value, bin_.alias("_bin")).join(middle, [*keys, "_bin"])
    rank = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy(value))
    chosen = values.withColumn("_rank", rank).where("_rank IN (_low, _high)")
    return chosen.groupBy(*keys).agg(F.avg(value).alias("median"))
