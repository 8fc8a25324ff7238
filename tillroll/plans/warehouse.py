"""Jobs that write tables: the full refresh of the typed tables, the wide
item fact table, cleaned dimensions, brand proposals and the audit history.

Tables are Parquet folders under one warehouse folder.  Writers replace a
table as a whole (a rerun never appends), except the audit history, which
keeps every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.integrity import left_join_non_null
from tillroll.plans import ingest
from tillroll.plans.cleaning import consolidate_brands, dedupe_users
from tillroll.plans.data import ReceiptData, StoredReceiptData
from tillroll.plans.validation import quarantine
from tillroll.schemas import ITEM_COLUMNS, RECEIPT_COLUMNS
from tillroll.sources.tables import append_table, checkpointed, read_table, replace_table, table_exists

TYPED_TABLES = ("users", "brands", "receipts", "receipt_items", "quarantine")


def full_refresh(data: ReceiptData, warehouse: str) -> DataFrame:
    """Load all three exports end to end: replace the users, brands, receipts
    and receipt_items tables and the quarantine, and report rows written.

    The current receipt versions feed both the receipts and the items table;
    they are checkpointed once so the merge runs once.
    """
    spark = data.receipt_docs.sparkSession
    tables = {"user_docs": data.user_docs, "brand_docs": data.brand_docs, "receipt_docs": data.receipt_docs}
    current = data.current if data.materialize else checkpointed(data.current)
    written = {
        "users": replace_table(data.users, f"{warehouse}/users"),
        "brands": replace_table(data.brands, f"{warehouse}/brands"),
        "receipts": replace_table(ingest.current_receipts(current), f"{warehouse}/receipts"),
        "receipt_items": replace_table(
            ingest.flatten_items(current).select("receipt_id", "item_index", *ITEM_COLUMNS), f"{warehouse}/receipt_items"
        ),
        "quarantine": replace_table(quarantine(tables), f"{warehouse}/quarantine"),
    }
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def merge_receipts(data: ReceiptData, path: str) -> DataFrame:
    """Merge landed receipt versions into the current receipts stored at
    ``path`` and return them: one row per receipt id, the newest version wins.

    The table keeps what orders the versions, so batches may come in any order
    and a rerun changes nothing.
    """
    versions = data.header_lines.select(*ingest.VERSION_KEY, *RECEIPT_COLUMNS)
    spark = versions.sparkSession
    if table_exists(spark, path):
        versions = versions.unionByName(read_table(spark, path))
    return replace_table(ingest.current_versions(versions), path).select(*RECEIPT_COLUMNS)


def enriched_items(data: ReceiptData) -> DataFrame:
    """Each current item with its receipt, user and consolidated brand
    attributes.  Both dimensions hold one row per key, so item rows never
    multiply; NULL keys bypass the joins."""
    items = data.scanned_items.select(
        "receipt_id", "item_index", "barcode", "description", "final_price", "quantity_purchased",
        "user_id", "date_scanned", month_start(F.col("date_scanned")).alias("scan_month"), "rewards_receipt_status",
    )
    users = dedupe_users(data.users).select("user_id", F.col("state").alias("user_state"), "sign_up_source")
    brands = consolidate_brands(data.brands).select("barcode", "brand_id", F.col("name").alias("brand_name"), "category")
    return left_join_non_null(left_join_non_null(items, users, "user_id"), brands, "barcode")


ENRICHED_COLUMNS = [
    "receipt_id", "item_index", "barcode", "description", "final_price", "quantity_purchased", "user_id",
    "date_scanned", "scan_month", "rewards_receipt_status", "user_state", "sign_up_source", "brand_id",
    "brand_name", "category",
]


def write_enriched_items(data: ReceiptData, path: str) -> DataFrame:
    """Write the item fact table partitioned by scan month; return it."""
    written = replace_table(enriched_items(data).select(*ENRICHED_COLUMNS), path, partition_by=["scan_month"])
    return written.select(*ENRICHED_COLUMNS)


def write_dimension(df: DataFrame, path: str) -> DataFrame:
    return replace_table(df, path).select(*df.columns)


def append_audit(run: DataFrame, path: str) -> DataFrame:
    """Append one audit run to the history table; return that run's rows as
    stored."""
    run_id = uuid.uuid4().hex
    stamped = run.withColumn("run_id", F.lit(run_id)).withColumn("run_at", F.current_timestamp())
    history = append_table(stamped, path)
    return history.where(F.col("run_id") == run_id).select(*run.columns)


def stored(spark: SparkSession, warehouse: str) -> ReceiptData:
    """The typed tables of a warehouse as a ``ReceiptData`` bundle."""
    return StoredReceiptData(spark, warehouse)

