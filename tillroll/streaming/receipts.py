"""Streaming receipt loads: the current receipts table and the monthly
barcode counts, kept up to date as receipt lines land."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import json as J
from tillroll.functions.dates import month_start
from tillroll.plans import ingest
from tillroll.plans.brands import monthly_counts
from tillroll.schemas import RECEIPT_COLUMNS
from tillroll.streaming import changelog as log


@dataclass(frozen=True)
class ReceiptStreamPaths:
    """Where one receipt stream keeps its state and tables."""

    root: str

    @property
    def receipts(self) -> str:
        return f"{self.root}/receipts_changes"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly_changes"

    @property
    def monthly_receipts(self) -> str:
        return f"{self.root}/monthly_receipts_changes"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def newest_versions(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: per receipt id, the newest version seen so far
    (modifyDate, then landing time, then file and line), with its items."""
    parsed = ingest.parse_receipt_lines(lines).where(F.col("receipt_id").isNotNull())
    version = F.struct("modify_ms", "loaded_at", "src_file", "line_no")
    payload = F.struct(*[c for c in RECEIPT_COLUMNS if c != "receipt_id"], ingest.ITEMS)
    agg = parsed.groupBy("receipt_id").agg(F.max_by(payload, version).alias("v"), F.max(version).alias("version"))
    return agg.select("receipt_id", "v.*", "version.*")


def malformed_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Malformed lines, each (file, line) once across the whole stream."""
    c = ingest.classify_lines(lines).where(F.col("line_kind") == J.MALFORMED)
    return c.select(
        F.lit(table_name).alias("table_name"), "src_file", "line_no", "doc", F.length("doc").alias("doc_length")
    ).dropDuplicates(["table_name", "src_file", "line_no"])


def start_receipt_upsert(lines: DataFrame, paths: ReceiptStreamPaths, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the current receipts table upserted and quarantine malformed lines."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, paths.receipts, batch_id)

    upsert = log.start_upsert(newest_versions(lines), paths.checkpoint("receipts"), on_batch, trigger)
    quarantine = log.start_append_files(
        malformed_lines(lines, "receipt_docs"), paths.quarantine, paths.checkpoint("quarantine"), trigger
    )
    return [upsert, quarantine]


def current_receipts(spark: SparkSession, paths: ReceiptStreamPaths) -> DataFrame:
    current = log.read_current(spark, paths.receipts, ["receipt_id"])
    return current.select(*RECEIPT_COLUMNS)


def scanned_in(receipts: DataFrame, months: DataFrame) -> DataFrame:
    """The receipts scanned in one of ``months``.  These are few and go to every
    task; a shuffle by month would bring all receipts of a month together."""
    return receipts.join(F.broadcast(months), month_start(F.col("date_scanned")) == months["scan_month"], "left_semi")


def start_monthly_brand_receipts(lines: DataFrame, paths: ReceiptStreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Keep monthly distinct-receipt counts per barcode current.

    Each batch records the receipts it changed, then recomputes only the
    scan months those receipts were in before or are in now, from the
    current receipts, and logs those months' rows together with the list of
    months it recomputed (so a month left empty is recorded as empty).
    """
    spark = lines.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("receipt_id", month_start(F.col("date_scanned")).alias("scan_month"))
        prior = log.read_current(spark, paths.monthly_receipts, ["receipt_id"], before=batch_id)
        months = changed.select("scan_month")
        if prior is not None:
            old = prior.join(changed.select("receipt_id"), "receipt_id", "left_semi")
            months = months.unionByName(old.select(month_start(F.col("date_scanned")).alias("scan_month")))
        months = months.where(F.col("scan_month").isNotNull()).distinct()
        log.write_batch(batch, paths.monthly_receipts, batch_id)
        current = log.read_current(spark, paths.monthly_receipts, ["receipt_id"])
        items = ingest.flatten_items(scanned_in(current, months), "date_scanned")
        rows = monthly_counts(items).withColumn("_month_marker", F.lit(False))
        markers = months.select(
            "scan_month", F.lit(None).cast("string").alias("barcode"), F.lit(None).cast("bigint").alias("receipts_scanned"),
            F.lit(None).cast("bigint").alias("items"), F.lit(None).cast(rows.schema["spend"].dataType).alias("spend"),
            F.lit(True).alias("_month_marker"),
        )
        log.write_batch(rows.unionByName(markers), paths.monthly, batch_id)

    return log.start_upsert(newest_versions(lines), paths.checkpoint("monthly"), on_batch, trigger)


def monthly_brand_receipts(spark: SparkSession, paths: ReceiptStreamPaths) -> DataFrame:
    """The monthly table: for each month, the rows of the latest batch that
    recomputed it."""
    changes = log.read_changes(spark, paths.monthly)
    latest = changes.groupBy("scan_month").agg(F.max("batch_id").alias("batch_id"))
    rows = changes.join(F.broadcast(latest), ["scan_month", "batch_id"], "left_semi").where(~F.col("_month_marker"))
    return rows.select("scan_month", "barcode", "receipts_scanned", "items", "spend")

