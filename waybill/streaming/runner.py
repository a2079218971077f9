"""Structured Streaming plumbing shared by the streaming jobs.

Every streaming job reads files as they land (parquet, declared schema), processes what
is available in micro-batches and stops.  Progress and state are kept in the checkpoint
folder: a later run with the same folder resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.operators.aggregates import latest_row
from waybill.schemas import table_schema

# State on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_pattern(root: str, name: str) -> str:
    """A path that matches one table stored as a single parquet file; the
    one-character class makes it a glob, which the file stream source accepts
    for a file (a directory of parts can be passed as is)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of an input table with its declared schema."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_available(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append what is available now to a parquet table, which is returned.

    The file sink commits each batch exactly once through its own log, so a restart
    with the same checkpoint neither repeats nor loses rows."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.partitionBy(*partition_by).trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path).select(*stream.columns)


def update_available(groups: DataFrame, keys: Sequence[str], path: str, checkpoint: str) -> DataFrame:
    """Bring a table of streamed aggregates up to date with what is available now.

    Each batch writes the groups that it changed under its own number, which a replay
    overwrites.  The table returned has the newest row of each group."""
    spark = groups.sparkSession
    schema = StructType([*groups.schema.fields]).add("batch", "long")
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(path)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = groups.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    return latest_row(spark.read.schema(schema).parquet(path), keys, ["batch"], groups.columns).select(*groups.columns)
