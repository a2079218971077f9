"""Equi-joins and the lookups built from them.

Key-list restrictions use semi and anti joins, so Spark can broadcast a small
key list (AQE converts the join at runtime when the list is measured to be
small) and falls back to a shuffle join when it is not.  Nothing is
broadcast by hint unless its size is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def semi_join(df: DataFrame, keys: DataFrame, left_on: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` occurs in ``keys`` (exact match)."""
    right_on = right_on or left_on
    k = keys.select(F.col(right_on).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(k, df[left_on] == k["__k"], "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, left_on: str, right_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` occurs nowhere in ``keys``.

    NULL keys on the right are dropped first, so one NULL cannot empty the
    result the way SQL ``NOT IN`` would.
    """
    right_on = right_on or left_on
    k = keys.select(F.col(right_on).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(k, df[left_on] == k["__k"], "left_anti")


def exists_flag(df: DataFrame, keys: DataFrame, left_on: str, right_on: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the row's key occurs in ``keys``.

    The key side is first reduced to distinct keys so the left join cannot
    fan out.
    """
    k = (
        keys.select(F.col(right_on).alias("__k"))
        .where(F.col("__k").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    return (
        df.join(k, df[left_on] == k["__k"], "left")
        .withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False)))
        .drop("__k", "__hit")
    )


def left_join_where(left: DataFrame, right: DataFrame, on: Sequence[str] | str, predicate: Column | None = None) -> DataFrame:
    """Left join with an optional predicate applied to the right side in ``ON``."""
    r = right.where(predicate) if predicate is not None else right
    return left.join(r, on, "left")


def latest_matching(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    specs: dict[str, tuple[Column, Sequence[str]]],
    extra: Sequence[Column] = (),
    pick: str = "latest",
) -> DataFrame:
    """Per key, values of the latest (or, with ``pick="first"``, the earliest)
    event that satisfies each spec's predicate.

    ``extra`` aggregates (already aliased) are computed in the same pass.

    ``specs`` maps an output prefix to ``(predicate, value_columns)``.  All
    lookups run in one grouped aggregation: each uses ``max_by`` over
    ``when(predicate, struct(order...))``, so non-matching events order as
    NULL and are ignored.  ``max_by`` aggregates partially before the
    shuffle, so a key holding a large share of the events is reduced on the
    map side instead of landing whole in one task.
    """
    if pick not in ("latest", "first"):
        raise ValueError("pick must be 'latest' or 'first'")
    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = []
    for prefix, (predicate, value_columns) in specs.items():
        ordering = F.when(predicate, order_struct)
        values = F.struct(*[F.col(c) for c in value_columns])
        chooser = F.max_by if pick == "latest" else F.min_by
        aggs.append(chooser(F.when(predicate, values), ordering).alias(prefix))
    grouped = events.groupBy(key).agg(*aggs, *extra)
    out = [F.col(key)]
    for prefix, (_, value_columns) in specs.items():
        out += [F.col(f"{prefix}.{c}").alias(f"{prefix}_{c}") for c in value_columns]
    extra_names = [c for c in grouped.columns if c != key and c not in specs]
    return grouped.select(*out, *extra_names)


def apply_updates(base: DataFrame, updates: DataFrame, key: str, column: str, new_column: str) -> DataFrame:
    """Keyed update returned as a new snapshot: ``column`` takes ``new_column``
    from ``updates`` where the key matches (``updates`` must be unique by key)."""
    u = updates.select(F.col(key).alias("__k"), F.col(new_column).alias("__new"))
    joined = base.join(u, base[key] == u["__k"], "left")
    cols = [F.coalesce(F.col("__new"), base[column]).alias(column) if c == column else base[c] for c in base.columns]
    return joined.select(*cols)


def delete_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keyed delete: drop rows of ``df`` whose ``on`` values occur in ``keys``."""
    return df.join(keys.select(*on).distinct(), list(on), "left_anti")
