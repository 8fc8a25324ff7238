"""Every version of every receipt with the period it was valid.

The history is partitioned by scan month.  Later lines are merged into it by
rewriting the months that hold versions of the receipts they change, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import from_epoch_ms
from tillroll.plans.data import SCAN_MONTH, ReceiptData
from tillroll.plans.ingest import VERSION_KEY, oldest_first
from tillroll.schemas import LINE_KEY, RECEIPT_COLUMNS
from tillroll.sources.tables import checkpointed, partition_folders, replace_partitions

PERIOD_COLUMNS = ["version_no", "valid_from", "valid_to", "is_current"]


def scan_month_name() -> Column:
    return F.coalesce(F.date_format("date_scanned", "yyyy-MM"), F.lit("none"))


def with_periods(versions: DataFrame) -> DataFrame:
    """Numbers each receipt's versions, oldest first.  A version is valid from
    its change until the next one's; equal times leave an empty period."""
    w = Window.partitionBy("receipt_id").orderBy(*oldest_first())
    start = from_epoch_ms(F.col("modify_ms"))
    return versions.select(
        *VERSION_KEY, *RECEIPT_COLUMNS,
        F.row_number().over(w).cast("int").alias("version_no"),
        start.alias("valid_from"),
        F.lead(start).over(w).alias("valid_to"),
        F.lead(F.lit(True)).over(w).isNull().alias("is_current"),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: one row per version."""
    return spark.read.parquet(*partition_folders(spark, path).values())


def merge_history(data: ReceiptData, path: str) -> DataFrame:
    """Merges the landed receipt lines into the history at ``path`` and returns it.

    Lines may come late, in any order and split into any batches: a line takes
    its place among its receipt's versions, and lines already stored change
    nothing.  Lines without a receipt id are left out.
    """
    spark = data.receipt_docs.sparkSession
    lines = data.header_lines.where("receipt_id is not null").groupBy(*LINE_KEY, "modify_ms", *RECEIPT_COLUMNS)
    lines = lines.agg(F.min("loaded_at").alias("loaded_at")).select(*VERSION_KEY, *RECEIPT_COLUMNS)
    folders = partition_folders(spark, path)
    if not folders:
        replace_partitions(with_periods(lines).withColumn(SCAN_MONTH, scan_month_name()), path, SCAN_MONTH)
        return _history_or_empty(spark, path, with_periods(lines))
    new = checkpointed(lines.join(read_history(spark, path).select(*LINE_KEY), LINE_KEY, "left_anti"))
    changed = checkpointed(new.select("receipt_id").distinct())
    # A few names: one for each calendar month that is rewritten.
    held = read_history(spark, path).join(changed, "receipt_id", "left_semi").select(scan_month_name().alias(SCAN_MONTH))
    months = {row[0] for row in held.union(new.select(scan_month_name())).distinct().collect()}
    if months:
        stored = [folders[month] for month in sorted(months) if month in folders]
        old = spark.read.parquet(*stored) if stored else read_history(spark, path).limit(0)
        versions = old.join(changed, "receipt_id", "left_semi").select(*new.columns).unionByName(new)
        rows = old.join(changed, "receipt_id", "left_anti").unionByName(with_periods(versions))
        replace_partitions(rows.withColumn(SCAN_MONTH, scan_month_name()), path, SCAN_MONTH)
    return read_history(spark, path).select(*RECEIPT_COLUMNS, *PERIOD_COLUMNS)


def _history_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The history, or no rows of its shape where nothing was stored."""
    history = read_history(spark, path) if partition_folders(spark, path) else spark.createDataFrame([], like.schema)
    return history.select(*RECEIPT_COLUMNS, *PERIOD_COLUMNS)
