"""Readers for the input tables.

Tables are parquet, either one file per table (``<root>/<name>.parquet``) or a
folder of parts, possibly partitioned by ``day``.  Every read declares its
schema, so parquet footers are the only metadata touched and column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.schemas import table_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema, optionally projected."""
    df = spark.read.schema(table_schema(name)).parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_day(df: DataFrame, day: _dt.date | str | Column, column: str = "day") -> DataFrame:
    """Restrict a daily table to one day.

    On a ``day``-partitioned layout this is a partition filter (only that
    folder is listed and read); on a flat file it is pushed to the parquet
    reader, which skips row groups by their statistics.
    """
    value = day if isinstance(day, Column) else F.lit(day).cast("date")
    return df.where(F.col(column) == value)


def scan_shards(frames: dict[str, DataFrame], shard_column: str = "shard") -> DataFrame:
    """Union the same query run on several shards, tagging each row with its shard.

    Frames that already carry the shard column keep their own value.
    """
    tagged = [
        df if shard_column in df.columns else df.withColumn(shard_column, F.lit(name))
        for name, df in frames.items()
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Iterable[str],
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC in ``num_partitions`` parallel range
    queries on a numeric ``partition_column``; filters written on the result
    are pushed into each query's WHERE clause."""
    df = spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
    return df.select(*columns)


def read_json_lines(spark: SparkSession, path: str, schema: str, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """One JSON document per line, read with a declared schema; lines that do
    not parse keep their raw text in ``corrupt_column`` (other fields NULL)."""
    return (
        spark.read.schema(f"{schema}, {corrupt_column} STRING")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
    )


def key_list(spark: SparkSession, values: Iterable[str], name: str = "key") -> DataFrame:
    """A literal list of keys as a one-column relation, ready for a semi join."""
    return spark.createDataFrame([(v,) for v in values], f"{name} STRING")


class Tables:
    """Lazy handles on the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]
