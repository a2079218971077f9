"""The central copy of all bookings, brought up to date from every shard.

Each shard is a source of its own.  Only its rows created or updated since its last load are
fetched: the filter compares raw columns, so the source applies it.  A booking may be stamped as updated
before it was created, as the services' clocks differ; either time makes it new.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.time import ntz
from waybill.sources.sinks import write_table_version
from waybill.sources.tables import scan_shards

LOADS = "shard STRING, loaded_at TIMESTAMP_NTZ"


def changed_since(bookings: DataFrame, loaded_at: _dt.datetime | None) -> DataFrame:
    """The rows of one shard created or updated at or after its last load; all if it had none."""
    if loaded_at is None:
        return bookings
    return bookings.where((F.col("created_at") >= ntz(loaded_at)) | (F.col("updated_at") >= ntz(loaded_at)))


def sync_bookings(copy: DataFrame, shards: Mapping[str, DataFrame], loads: Mapping[str, _dt.datetime]) -> DataFrame:
    """``copy`` with the fetched rows put in, and ``change``: ``inserted``, ``updated`` or ``unchanged``.

    A fetched row that the copy already holds as it is counts as unchanged, so fetching a
    row twice does no harm."""
    columns = copy.columns
    fetched = scan_shards({name: changed_since(df, loads.get(name)) for name, df in shards.items()})
    row = F.struct(*columns)
    old, new = copy.select("sr_id", row.alias("old")), fetched.select("sr_id", row.alias("new"))
    merged = old.join(new, "sr_id", "full")
    change = (
        F.when(F.col("old").isNull(), F.lit("inserted"))
        .when(F.col("new").isNotNull() & (F.col("new") != F.col("old")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return merged.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")


def run_shard_sync(copy: DataFrame, shards: Mapping[str, DataFrame], loads: DataFrame, out: str, as_of: _dt.datetime, version: str) -> DataFrame:
    """Write the updated copy and each shard's new load time as a new ``version``; returns
    the copy with its changes.  ``loads`` has one row per shard (``shard``, ``loaded_at``).

    ``as_of`` is the time at which the shards were read."""
    spark = copy.sparkSession
    last = {row["shard"]: row["loaded_at"] for row in loads.collect()}
    synced = sync_bookings(copy, shards, last)
    path = write_table_version(synced, f"{out}/bookings", version)
    times = {**last, **dict.fromkeys(shards, as_of)}
    write_table_version(spark.createDataFrame(sorted(times.items()), LOADS), f"{out}/loads", version)
    return spark.read.schema(synced.schema).parquet(path)
