"""Position of each row within its key, without sorting a hot key in one task.

``row_number().over(partitionBy(key).orderBy(...))`` sends every row of a key
to one task and sorts it there; a key holding a third of a 100 TB history
would make that task the whole job.  Instead the rows are cut into buckets
that respect the order (for example the hour of the ingest time):

1. ``row_number`` within each (key, bucket);
2. the rows of each (key, bucket) are counted, and a running sum of the counts
   per key gives each bucket's offset; that window sees one row per bucket, so
   even a hot key has few rows;
3. offset plus ``row_number`` is the exact position.

Step 1 partitions by (key, bucket), so the hot key's rows spread over as
many tasks as it has buckets.  The join of step 3 uses the same partitioning:
only the counts are shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    name: str = "seq",
) -> DataFrame:
    """Add the 1-based position of each row among its key's rows by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (e.g. ``date_trunc('hour',
    created_at)`` when ordering by ``created_at, id``); NULL buckets sort
    first, matching ascending NULL ordering.
    """
    # Structs are equal if their fields are, NULLs included.
    tagged = df.withColumn("_slot", F.struct(F.col(key).alias("key"), bucket.alias("bucket")))
    counts = tagged.groupBy("_slot").agg(F.count("*").alias("_n"))
    running = Window.partitionBy("_slot.key").orderBy(F.col("_slot.bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_slot").alias("_at"), F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slot").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    joined = tagged.withColumn("_pos", F.row_number().over(within)).join(offsets, F.col("_slot") == F.col("_at"))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_pos")).cast("int").alias(name))


def running_totals(df: DataFrame, key: str, order: Sequence[str], bucket: str, totals: dict[str, Column]) -> DataFrame:
    """Add each of ``totals`` summed over the key's rows up to and including this one, by
    ``order``.  ``bucket`` names a column as for :func:`position_within_key`."""
    tagged = _slotted(df, key, F.col(bucket))
    sums = tagged.groupBy("_slot").agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    across = Window.partitionBy("_slot.key").orderBy(F.col("_slot.bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(F.col("_slot").alias("_at"), *[F.sum(name).over(across).alias(f"_before_{name}") for name in totals])
    within = Window.partitionBy("_slot").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.select("*", *[F.sum(value).over(within).alias(f"_own_{name}") for name, value in totals.items()])
    whole = [(F.col(f"_own_{name}") + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in totals]
    return summed.join(earlier, F.col("_slot") == F.col("_at")).select(*df.columns, *whole)


def _slotted(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """``df`` with the struct ``_slot`` of key and bucket; structs are equal if their
    fields are, NULLs included."""
    return df.withColumn("_slot", F.struct(F.col(key).alias("key"), bucket.alias("bucket")))


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column, columns: Sequence[str], name: str = "previous") -> DataFrame:
    """Add ``columns`` of the row before each row of its key by ``order``, as a
    struct; NULL for a key's first row.

    Rows are compared within their (key, bucket); a bucket's first row gets the last
    row of the key's bucket before it, found among one row per bucket.  ``bucket``
    is as for :func:`position_within_key`.
    """
    within = Window.partitionBy("_slot").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    carried = F.struct(*columns)
    ordered = _slotted(df, key, bucket).select(
        "*", F.lag(carried).over(within).alias("_before"), F.lead("_slot").over(within).isNull().alias("_is_last")
    )
    last = ordered.where("_is_last").select("_slot", F.col("_slot.key").alias("_key"), F.col("_slot.bucket").alias("_bucket"), carried.alias("_last"))
    across = Window.partitionBy("_key").orderBy(F.col("_bucket").asc_nulls_first())
    carried_over = last.select(F.col("_slot").alias("_at"), F.lag("_last").over(across).alias("_carried"))
    return ordered.join(carried_over, F.col("_slot") == F.col("_at")).select(*df.columns, F.coalesce("_before", "_carried").alias(name))


def with_latest_value(df: DataFrame, key: str, order: Sequence[str], bucket: Column, value: Column, name: str) -> DataFrame:
    """Add the newest non-NULL ``value`` among the key's rows up to and including this one.

    As in :func:`with_previous`, each (key, bucket) is ordered by itself and one row per
    bucket carries the value over to the next."""
    sorting = [F.col(c).asc_nulls_first() for c in order]
    within = Window.partitionBy("_slot").orderBy(*sorting).rowsBetween(Window.unboundedPreceding, 0)
    filled = _slotted(df, key, bucket).withColumn("_value", value).withColumn("_own", F.last("_value", ignorenulls=True).over(within))
    closing = filled.groupBy("_slot").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_closing"))
    across = Window.partitionBy("_slot.key").orderBy(F.col("_slot.bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = closing.select(F.col("_slot").alias("_at"), F.last("_closing", ignorenulls=True).over(across).alias("_earlier"))
    return filled.join(earlier, F.col("_slot") == F.col("_at")).select(*df.columns, F.coalesce("_own", "_earlier").alias(name))


def runs_within_key(df: DataFrame, key: str, order: Sequence[str], bucket: Column, value: Column) -> DataFrame:
    """The first row of each longest run of consecutive rows with equal ``value``, by key and
    ``order``, with ``run`` (its number within the key, from 1), ``rows`` (the run's length)
    and ``next`` (the first row of the run after it as a struct, NULL for the last).

    Each (key, bucket) is cut into runs of its own.  One row per bucket then tells whether its
    first run goes on from the bucket before, how many runs and rows came earlier, and where the
    next run begins.  A hot key is spread by bucket, even if every row of it begins a run.
    ``bucket`` is as for :func:`position_within_key`.
    """
    within = Window.partitionBy("_slot").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    slot = Window.partitionBy("_slot")
    row = F.struct(*df.columns)
    before = F.lag("_value").over(within)
    starts = _slotted(df, key, bucket).withColumn("_value", F.struct(value.alias("value"))).select(
        "*",
        (before.isNull() | (before != F.col("_value"))).alias("_starts"),
        F.row_number().over(within).alias("_at_row"),
        F.count("*").over(slot).alias("_slot_rows"),
    ).where("_starts")
    starts = starts.select(
        "*", F.row_number().over(within).alias("_part"), F.lead(F.struct("_at_row", row.alias("row"))).over(within).alias("_next"),
        F.count("*").over(slot).alias("_parts"), F.last("_value").over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_closing"),
    )

    # One row per bucket: what came before it, and the first run that begins after it.
    across = Window.partitionBy("_key").orderBy(F.col("_bucket").asc_nulls_first())
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    # From the end: a frame up to the following rows would be read anew for each row.
    later = Window.partitionBy("_key").orderBy(F.col("_bucket").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    slots = starts.where("_part = 1").select(
        F.col("_slot").alias("_of"), F.col("_slot.key").alias("_key"), F.col("_slot.bucket").alias("_bucket"), "_slot_rows", "_parts", "_next",
        F.struct("_at_row", row.alias("row")).alias("_opening"), "_value", "_closing",
    ).select(
        "*", F.coalesce(F.lag("_closing").over(across) == F.col("_value"), F.lit(False)).alias("_goes_on"),
        F.coalesce(F.sum("_slot_rows").over(earlier), F.lit(0)).alias("_rows_before"),
    )
    begins = F.when(F.col("_goes_on"), F.col("_next")).otherwise(F.col("_opening"))
    placed = F.when(begins.isNotNull(), F.struct((begins["_at_row"] + F.col("_rows_before")).alias("at"), begins["row"].alias("row")))
    slots = slots.select(
        "_of", "_goes_on", "_rows_before",
        F.coalesce(F.sum(F.col("_parts") - F.col("_goes_on").cast("int")).over(earlier), F.lit(0)).alias("_runs_before"),
        F.last(placed, ignorenulls=True).over(later).alias("_later"),
        F.sum("_slot_rows").over(Window.partitionBy("_key")).alias("_all"),
    )
    joined = starts.join(slots, F.col("_slot") == F.col("_of")).where("_part > 1 OR NOT _goes_on")
    at = F.col("_rows_before") + F.col("_at_row")
    end = F.coalesce(F.col("_rows_before") + F.col("_next._at_row"), F.col("_later.at"), F.col("_all") + 1)
    return joined.select(
        *df.columns, (F.col("_runs_before") + F.col("_part") - F.col("_goes_on").cast("int")).alias("run"), (end - at).alias("rows"),
        F.coalesce("_next.row", "_later.row").alias("next"),
    )
