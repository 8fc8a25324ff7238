"""Recently created users and what they buy; sign-up cohorts over time.

The cohort is every users row created within six calendar months of the
newest account (time of day kept).  Because user rows repeat, a receipt
matches once per copy of its user, and brand barcodes can repeat in the
catalogue: the spend question keeps that fan-out, as originally asked, while
``top_brand_spend_recent_users_dedup`` removes it.  The fan-out is computed as
multiplicities (copies of the user times brand rows per barcode) instead of
materialised joined rows, so it costs nothing extra however large it gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, months_between_starts, shift_months
from tillroll.functions.numeric import money_sum
from tillroll.operators.integrity import left_join_non_null
from tillroll.operators.outliers import threshold
from tillroll.operators.ranking import top_k
from tillroll.plans.brands import brand_labels, by_measure_then_barcode
from tillroll.plans.cleaning import consolidate_brands, dedupe_users
from tillroll.plans.data import ReceiptData
from tillroll.schemas import MONEY_SUM


def cohort_users(users: DataFrame, months: int = 6) -> DataFrame:
    """Users rows created at or after the newest ``created_date`` minus
    ``months`` calendar months."""
    cutoff = shift_months(threshold(users, F.max("created_date")), -months)
    return users.where(F.col("created_date") >= cutoff)


def cohort_copies(users: DataFrame, months: int = 6) -> DataFrame:
    """Per cohort user id, how many cohort rows carry it."""
    return cohort_users(users, months).groupBy("user_id").agg(F.count(F.lit(1)).alias("copies"))


def recent_user_receipts(data: ReceiptData, months: int = 6) -> DataFrame:
    """Receipts of cohort users, one row per matching users row."""
    return data.receipts.select("receipt_id", "user_id").join(
        cohort_users(data.users, months).select("user_id"), "user_id", "inner"
    ).select("receipt_id", "user_id")


def top_barcodes_by_spend(data: ReceiptData, months: int = 6, k: int = 1) -> DataFrame:
    """Barcode groups with the largest summed final price over cohort items,
    fan-out included."""
    items = data.scanned_items.groupBy("user_id", "barcode").agg(  # shrinks users with very many receipts
        F.max("description").alias("description"), F.sum("final_price").alias("final_price")
    )
    items = items.join(cohort_copies(data.users, months), "user_id", "inner")
    labeled = left_join_non_null(items, brand_labels(data.brands), "barcode")
    weight = F.col("copies") * F.coalesce(F.col("brand_rows"), F.lit(1))
    grouped = labeled.groupBy("barcode").agg(
        F.max("brand_id").alias("brand_id"),
        F.max("brand_name").alias("brand_name"),
        F.max("description").alias("description"),
        F.sum(F.col("final_price") * weight).cast(MONEY_SUM).alias("total_spend"),
    )
    return top_k(grouped, by_measure_then_barcode("total_spend"), k)


def top_brand_spend_recent_users(data: ReceiptData, months: int = 6, k: int = 1) -> DataFrame:
    """``top_barcodes_by_spend`` without the barcode."""
    return top_barcodes_by_spend(data, months, k).select("brand_id", "brand_name", "description", "total_spend")


def top_barcodes_by_transactions(data: ReceiptData, months: int = 6, k: int = 5) -> DataFrame:
    """Barcode groups with the most distinct cohort receipts.  Distinct counts
    and greatest labels do not change with fan-out, so each item is counted once."""
    items = data.scanned_items.select("receipt_id", "user_id", "barcode", "description")
    items = items.join(cohort_copies(data.users, months).select("user_id"), "user_id", "left_semi")
    labeled = left_join_non_null(items, brand_labels(data.brands), "barcode")
    grouped = labeled.groupBy("barcode").agg(
        F.max("brand_id").alias("brand_id"),
        F.max("brand_name").alias("name"),
        F.max("category").alias("category"),
        F.max("description").alias("description"),
        F.count_distinct("receipt_id").alias("transaction_count"),
    )
    return top_k(grouped, by_measure_then_barcode("transaction_count"), k)


def top_brand_transactions_recent_users(data: ReceiptData, months: int = 6, k: int = 5) -> DataFrame:
    """``top_barcodes_by_transactions`` without the barcode."""
    return top_barcodes_by_transactions(data, months, k).select("brand_id", "name", "category", "description", "transaction_count")


def top_brand_spend_recent_users_dedup(data: ReceiptData, months: int = 6, k: int = 5) -> DataFrame:
    """Top barcodes by cohort spend with each receipt counted once and each
    barcode resolved to its one consolidated brand row."""
    items = data.scanned_items.where(F.col("barcode").isNotNull())
    items = items.groupBy("user_id", "barcode").agg(F.sum("final_price").alias("final_price"))
    items = items.join(cohort_copies(data.users, months).select("user_id"), "user_id", "left_semi")
    brands = consolidate_brands(data.brands).select("barcode", "brand_id", F.col("name").alias("brand_name"))
    grouped = items.groupBy("barcode").agg(money_sum(F.col("final_price")).alias("total_spend"))
    top = top_k(grouped, by_measure_then_barcode("total_spend"), k)
    return top.join(brands, "barcode", "left").select("barcode", "brand_id", "brand_name", "total_spend")


def signup_cohort_monthly_spend(data: ReceiptData) -> DataFrame:
    """Active users, receipts and spend per sign-up month and scan month."""
    users = dedupe_users(data.users).where(F.col("created_date").isNotNull()).select(
        "user_id", month_start(F.col("created_date")).alias("cohort_month")
    )
    r = data.receipts.where(F.col("date_scanned").isNotNull() & F.col("user_id").isNotNull())
    monthly = r.groupBy("user_id", month_start(F.col("date_scanned")).alias("scan_month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_spent").alias("total_spent")
    )
    grouped = monthly.join(users, "user_id", "inner").groupBy("cohort_month", "scan_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("receipts").alias("receipts"),
        money_sum(F.col("total_spent")).alias("total_spend"),
    )
    return grouped.select(
        "cohort_month",
        "scan_month",
        months_between_starts(F.col("scan_month"), F.col("cohort_month")).alias("months_since_signup"),
        "active_users",
        "receipts",
        "total_spend",
    )
