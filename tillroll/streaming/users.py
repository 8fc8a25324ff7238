"""The deduplicated users table, kept current from the users export stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans import ingest
from tillroll.schemas import USER_COLUMNS
from tillroll.streaming import changelog as log


def best_user_rows(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: per user id the row that wins deduplication so
    far.  Struct order compares field by field with NULL lowest, so the
    greatest struct is the latest login, then latest creation, then the
    greatest sign-up source, role and state, then active before inactive."""
    typed = ingest.typed_users(lines).where(F.col("user_id").isNotNull())
    rank = F.struct("last_login", "created_date", "sign_up_source", "role", "state", "active")
    return typed.groupBy("user_id").agg(F.max(rank).alias("best")).select("user_id", "best.*")


def start_user_dedupe(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, table_dir, batch_id)

    return log.start_upsert(best_user_rows(lines), checkpoint, on_batch, trigger)


def deduplicated_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return log.read_current(spark, table_dir, ["user_id"]).select(*USER_COLUMNS)
