"""Loads that make several tables current at once: exports all or nothing,
clean tables, and the tables behind the business questions with their report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import json as J
from tillroll.functions.dates import month_start
from tillroll.operators.integrity import left_join_non_null
from tillroll.plans import brands as B
from tillroll.plans import cohorts as H
from tillroll.plans import ingest
from tillroll.plans import spend as S
from tillroll.plans.cleaning import consolidate_brands, dedupe_users
from tillroll.plans.data import SCAN_MONTH, ReceiptData, StoredReceiptData
from tillroll.plans.labelling import label_items
from tillroll.plans.rewards import repair_totals
from tillroll.schemas import ITEM_COLUMNS, LINE_KEY, MONEY_SUM
from tillroll.sources.tables import checkpointed, replace_tables


# Exports, all or nothing -----------------------------------------------------

def typed_tables(export: str, lines: DataFrame) -> dict[str, DataFrame]:
    """The tables that an export fills."""
    if export == "user_docs":
        return {"users": ingest.parse_users(lines)}
    if export == "brand_docs":
        return {"brands": ingest.parse_brands(lines)}
    return {
        "receipts": ingest.receipt_versions(ingest.parse_receipt_lines(lines, with_items=False)),
        "receipt_items": ingest.receipt_line_items(ingest.parse_receipt_lines(lines)),
    }


def load_strict(exports: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Loads each export if every line that is not blank is one JSON object;
    otherwise its tables keep their content.  One row per export, with the
    first bad line.

    An export is parsed once.  What is checked is stored, so exactly the
    checked lines are loaded even if more land meanwhile.
    """
    reports = []
    for export, landed in exports.items():
        lines = checkpointed(ingest.classify_lines(landed))
        kind = F.col("line_kind")
        valid, malformed, first = lines.select(*LINE_KEY, "line_kind").distinct().agg(
            F.count_if(kind == J.VALID), F.count_if(kind == J.MALFORMED), F.min(F.when(kind == J.MALFORMED, F.struct(*LINE_KEY)))
        ).first()
        if not malformed:
            replace_tables(typed_tables(export, lines), warehouse)
        reports.append((export, not malformed, 0 if malformed else valid, malformed, *(first or (None, None))))
    columns = "table_name string, loaded boolean, documents_loaded bigint, malformed_lines bigint, first_bad_file string, first_bad_line bigint"
    return landed.sparkSession.createDataFrame(reports, columns)


# Clean tables ------------------------------------------------------------------

def require_unique(table: DataFrame, key: str) -> None:
    repeated = table.groupBy(key).count().where("count > 1").first()
    if repeated:
        raise ValueError(f"{key} {repeated[0]} occurs {repeated[1]} times")


def publish_clean(data: ReceiptData, warehouse: str) -> DataFrame:
    """Replaces four clean tables together: users and brands with one row per
    key, receipts with corrected totals, items with a brand each.  Nothing is
    replaced if a key still repeats.  One row per table says what was mended.

    ``data`` should be materialized, as its tables are read more than once.
    """
    labels = label_items(data).select("receipt_id", "item_index", "brand_name", "brand_source")
    items = data.items.select("receipt_id", "item_index", *ITEM_COLUMNS).join(labels, ["receipt_id", "item_index"])
    tables = {"users": dedupe_users(data.users), "brands": consolidate_brands(data.brands), "receipts": repair_totals(data), "receipt_items": items}

    def check(written: dict[str, DataFrame]) -> None:
        require_unique(written["users"], "user_id")
        require_unique(written["brands"], "barcode")

    written = replace_tables(tables, warehouse, check=check)
    known = written["users"].select("user_id", F.lit(True).alias("known"))
    receipts = left_join_non_null(written["receipts"], known, "user_id")
    same = F.col("total_spent").eqNullSafe(F.col("reported_total_spent")) & F.col("purchased_item_count").eqNullSafe(F.col("reported_item_count"))
    none = F.lit(False)
    parts = [
        ("users", data.users, written["users"], none, none),
        ("brands", data.brands, written["brands"], none, none),
        ("receipts", data.receipts, receipts, ~same, F.col("known").isNull()),
        ("receipt_items", data.items, written["receipt_items"], F.col("brand_source") == "description", F.col("brand_source") == "none"),
    ]
    rows = [
        (name, read.count(), *stored.agg(F.count(F.lit(1)), F.count_if(corrected), F.count_if(unresolved)).first())
        for name, read, stored, corrected, unresolved in parts
    ]
    return data.receipt_docs.sparkSession.createDataFrame(
        rows, "table_name string, rows_in bigint, rows_stored bigint, rows_corrected bigint, rows_unresolved bigint"
    )


# Business questions ------------------------------------------------------------

def write_question_tables(data: ReceiptData, warehouse: str) -> StoredReceiptData:
    """Replaces the typed tables that the business questions read.

    Items carry the receipt columns that questions filter on, and lie by scan
    month, so a question about a month reads that month alone and joins no receipts.
    """
    header = ["user_id", "date_scanned", "rewards_receipt_status"]
    current = checkpointed(data.current)
    items = ingest.flatten_items(current, *header).withColumn(SCAN_MONTH, month_start(F.col("date_scanned")))
    tables = {"users": data.users, "brands": data.brands, "receipts": ingest.current_receipts(current), "receipt_items": items}
    replace_tables(tables, warehouse, partition_by={"receipt_items": SCAN_MONTH})
    return StoredReceiptData(current.sparkSession, warehouse)


def answers(question: int, rows: DataFrame, order: list[Column], subject: str, measure: str, brand_name: str | None = None) -> DataFrame:
    """The few rows that answer a question, numbered in ``order``."""
    empty = F.lit(None).cast("string")
    return rows.select(
        F.lit(question).alias("question"),
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.col(subject).alias("subject"),
        (F.col(brand_name) if brand_name else empty).alias("brand_name"),
        (F.col("description") if brand_name else empty).alias("description"),
        F.col(measure).cast(MONEY_SUM).alias("measure"),
    )


def business_report(data: ReceiptData) -> DataFrame:
    """The six business questions in one table, a row per answer: leading
    barcodes of the latest month and of the one before, mean spend and items by
    status, and what recent users spend most on and buy most often."""
    status = "rewards_receipt_status"

    def by_status(measure: str) -> list[Column]:
        return [F.col(measure).desc_nulls_last(), F.col(status).asc()]

    def barcodes(question: int, rows: DataFrame, measure: str, name: str = "brand_name") -> DataFrame:
        return answers(question, rows, B.by_measure_then_barcode(measure), "barcode", measure, name)

    parts = [
        barcodes(1, B.top_brands(data), "receipts_scanned"),
        barcodes(2, B.top_brands(data, months_back=1, k=7, closed=True), "receipts_scanned"),
        answers(3, S.avg_spend_by_status(data), by_status("average_spend"), status, "average_spend"),
        answers(4, S.items_by_status(data), by_status("total_num_purchased_items"), status, "total_num_purchased_items"),
        barcodes(5, H.top_barcodes_by_spend(data), "total_spend"),
        barcodes(6, H.top_barcodes_by_transactions(data), "transaction_count", "name"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
