"""Validation of export lines as they land, per file, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import json as J
from tillroll.plans.validation import LINE, classified, summarise_lines
from tillroll.streaming import changelog as log


def line_records(stacked: dict[str, DataFrame]) -> DataFrame:
    """Streaming aggregation: per landed line, copies seen, kind and whether
    a valid document lacks its id."""
    return classified(stacked).groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("line_kind").alias("line_kind"),
        F.max("missing_id").alias("missing_id"),
    )


def start_line_validation(tables: dict[str, DataFrame], root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-line records to a change log, malformed lines to the quarantine."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, f"{root}/lines", batch_id)

    records = log.start_upsert(line_records(tables), f"{root}/_checkpoints/lines", on_batch, trigger)
    bad = classified(tables).where(F.col("line_kind") == J.MALFORMED).select(
        *LINE, "doc", F.length("doc").alias("doc_length")
    ).dropDuplicates(LINE)
    quarantine = log.start_append_files(bad, f"{root}/quarantine", f"{root}/_checkpoints/quarantine", trigger)
    return [records, quarantine]


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-file report from the current line records."""
    return summarise_lines(log.read_current(spark, f"{root}/lines", LINE))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")
