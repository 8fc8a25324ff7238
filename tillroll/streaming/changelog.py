"""Change-log sinks for streaming upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.dedupe import keep_first
from tillroll.sources.tables import table_exists


def batch_path(log_dir: str, batch_id: int) -> str:
    return f"{log_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(batch: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changes, replacing a previous attempt."""
    batch.write.mode("overwrite").parquet(batch_path(log_dir, batch_id))


def read_changes(spark: SparkSession, log_dir: str, before: int | None = None) -> DataFrame | None:
    if not table_exists(spark, log_dir):
        return None
    changes = spark.read.option("basePath", log_dir).parquet(f"{log_dir.rstrip('/')}/batch_id=*")
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    return changes


def read_current(spark: SparkSession, log_dir: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """Newest change per key (optionally only batches before ``before``)."""
    changes = read_changes(spark, log_dir, before)
    if changes is None:
        return None
    return keep_first(changes, list(keys), [F.col("batch_id").desc()]).drop("batch_id")


def start_upsert(
    updates: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, handing each batch of
    changed rows to ``on_batch``."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_append_files(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder through the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
