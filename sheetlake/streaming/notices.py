"""The notice stream and the per-batch ledgers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetlake.plans.lake import numbered


def table_glob(folder: str, name: str) -> str:
    """A stream source path for a table stored as ``<name>.parquet`` (file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def notice_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process every notice available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def read_before(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame | None:
    """What whole batches before ``batch_id`` wrote, or all whole batches; None without any."""
    batches = [b for b in numbered(spark, base, "batch_id") if batch_id is None or b < batch_id]
    if not batches:
        return None
    return spark.read.option("basePath", base).parquet(*[batch_path(base, b) for b in batches]).drop("batch_id")


def latest_version(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame | None:
    """The table version written by the latest whole batch before ``batch_id``, or by the last one."""
    batches = [b for b in numbered(spark, base, "batch_id") if batch_id is None or b < batch_id]
    return spark.read.parquet(batch_path(base, batches[-1])) if batches else None
