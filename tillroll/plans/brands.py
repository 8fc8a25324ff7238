"""Which brands lead: by month, in the latest months and by name.

"Brand" here is the item barcode, as in the questions these answer; the NULL
barcode is one group.  Labels (description, brand name, category) are each
the greatest value over the group's rows, taken independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.numeric import money_sum
from tillroll.operators.integrity import left_join_non_null
from tillroll.operators.ranking import top_k, top_k_per_group
from tillroll.plans.cleaning import consolidate_brands
from tillroll.plans.data import ReceiptData


def by_measure_then_barcode(measure: str) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), F.col("barcode").asc_nulls_last()]


def brand_labels(brands: DataFrame) -> DataFrame:
    """Per barcode: how many brand rows carry it and the greatest label of each
    kind.  Joining items to this instead of to the brand rows gives the same
    labels without multiplying item rows."""
    return brands.where(F.col("barcode").isNotNull()).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("brand_rows"),
        F.max("brand_id").alias("brand_id"),
        F.max("name").alias("brand_name"),
        F.max("category").alias("category"),
    )


def items_in_months(data: ReceiptData, months_back: int = 0, closed: bool = False) -> DataFrame:
    """Items of receipts scanned in the calendar month ``months_back`` before
    the latest scan's month.  ``closed`` also takes the first day of the next
    month, as the previous-month question was originally asked."""
    start = F.add_months(data.latest_scan_month(), -months_back)
    return data.items_scanned(start, F.add_months(start, 1), closed)


def top_brands(data: ReceiptData, months_back: int = 0, k: int = 5, closed: bool = False) -> DataFrame:
    """Top ``k`` barcodes by distinct receipts in one month, with labels."""
    items = items_in_months(data, months_back, closed).select("receipt_id", "barcode", "description")
    labeled = left_join_non_null(items, brand_labels(data.brands).drop("brand_rows", "brand_id"), "barcode")
    grouped = labeled.groupBy("barcode").agg(
        F.max("description").alias("description"),
        F.max("brand_name").alias("brand_name"),
        F.max("category").alias("category"),
        F.count_distinct("receipt_id").alias("receipts_scanned"),
    )
    return top_k(grouped, by_measure_then_barcode("receipts_scanned"), k).select(
        "barcode", "description", "brand_name", "category", "receipts_scanned"
    )


def monthly_counts(items: DataFrame) -> DataFrame:
    """Per scan month and barcode of items carrying ``date_scanned``:
    distinct receipts, items and spend; undated items are left out."""
    dated = items.where(F.col("date_scanned").isNotNull())
    return dated.groupBy(month_start(F.col("date_scanned")).alias("scan_month"), "barcode").agg(
        F.count_distinct("receipt_id").alias("receipts_scanned"),
        F.count(F.lit(1)).alias("items"),
        money_sum(F.col("final_price")).alias("spend"),
    )


def brand_monthly_receipts(data: ReceiptData) -> DataFrame:
    """Distinct receipts, items and spend per scan month and barcode."""
    return monthly_counts(data.scanned_items)


def approx_brand_monthly_receipts(data: ReceiptData) -> DataFrame:
    """Receipt counts per scan month and barcode for dashboards, within 5% of
    the distinct count.

    A HyperLogLog sketch tight enough for that bound (1% relative standard
    deviation) holds 16,384 registers, about 12 KB per group.  Month-by-barcode
    groups are many and mostly small, so sketches would outweigh the data they
    summarise by orders of magnitude; deduplicating ``(month, barcode,
    receipt)`` keys with a map-side combine and counting them costs less and is
    exact, which meets the bound for every group.
    """
    return brand_monthly_receipts(data).select(
        "scan_month", "barcode", F.col("receipts_scanned").alias("approx_receipts")
    )


def top_brands_by_month(data: ReceiptData, k: int = 5) -> DataFrame:
    """Top ``k`` barcodes by distinct receipts in every scan month, ranked."""
    monthly = brand_monthly_receipts(data).select("scan_month", "barcode", "receipts_scanned")
    ranked = top_k_per_group(
        monthly, ["scan_month"], by_measure_then_barcode("receipts_scanned"), k, spread_by="barcode"
    )
    return ranked.select("scan_month", "rank", "barcode", "receipts_scanned")


def brand_rank_change(data: ReceiptData, k: int = 5) -> DataFrame:
    """Top ``k`` barcodes of the latest calendar month beside the month
    before: both ranks, receipts and the change in rank."""
    latest = data.latest_scan_month()
    previous = F.add_months(latest, -1)
    items = data.scanned_items.where(
        (F.col("date_scanned") >= previous) & (F.col("date_scanned") < F.add_months(latest, 1))
    )
    monthly = items.groupBy(month_start(F.col("date_scanned")).alias("scan_month"), "barcode").agg(
        F.count_distinct("receipt_id").alias("receipts")
    )
    ranked = top_k_per_group(monthly, ["scan_month"], by_measure_then_barcode("receipts"), k, spread_by="barcode")
    now = ranked.where(F.col("scan_month") == latest).select(
        F.col("barcode").alias("b_now"), F.col("rank").alias("rank_latest"), F.col("receipts").alias("receipts_latest")
    )
    before = ranked.where(F.col("scan_month") == previous).select(
        F.col("barcode").alias("b_before"), F.col("rank").alias("rank_previous"), F.col("receipts").alias("receipts_previous")
    )
    both = now.join(before, now["b_now"].eqNullSafe(before["b_before"]), "full_outer")
    return both.select(
        F.when(F.col("rank_latest").isNotNull(), F.col("b_now")).otherwise(F.col("b_before")).alias("barcode"),
        "rank_latest",
        "receipts_latest",
        "rank_previous",
        "receipts_previous",
        (F.col("rank_previous") - F.col("rank_latest")).cast("int").alias("rank_change"),
    )


def top_brand_names_recent_month(data: ReceiptData, k: int = 5) -> DataFrame:
    """Top ``k`` brand names by distinct receipts in the latest month, over
    items whose barcode resolves to a consolidated brand with a name."""
    items = items_in_months(data, 0).select("receipt_id", "barcode").where(F.col("barcode").isNotNull())
    names = consolidate_brands(data.brands).where(F.col("name").isNotNull()).select("barcode", F.col("name").alias("brand_name"))
    grouped = items.join(names, "barcode", "inner").groupBy("brand_name").agg(
        F.count_distinct("receipt_id").alias("receipts_scanned"),
        F.count_distinct("barcode").alias("barcodes"),
    )
    return top_k(grouped, [F.col("receipts_scanned").desc(), F.col("brand_name").asc()], k)


def category_spend(data: ReceiptData) -> DataFrame:
    """Items, receipts, brands and spend per brand category, over items whose
    barcode resolves to a consolidated brand (NULL category is one group)."""
    brands = consolidate_brands(data.brands).select("barcode", "brand_id", "category")
    items = data.items.where(F.col("barcode").isNotNull()).select("receipt_id", "barcode", "final_price")
    return items.join(brands, "barcode", "inner").groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct("brand_id").alias("brands"),
        money_sum(F.col("final_price")).alias("spend"),
    )


def brand_share_by_month(data: ReceiptData) -> DataFrame:
    """Per scan month and consolidated brand name: items, spend, and their
    shares of all items and all item spend of that month (unmatched items
    included in the totals).  Month totals are a grouped aggregate joined
    back on the month, so no window holds a whole month."""
    items = data.scanned_items.where(F.col("date_scanned").isNotNull()).select(
        month_start(F.col("date_scanned")).alias("scan_month"), "barcode", "final_price"
    )
    totals = items.groupBy("scan_month").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("final_price").alias("_spend")
    )
    names = consolidate_brands(data.brands).where(F.col("name").isNotNull()).select("barcode", F.col("name").alias("brand_name"))
    per_brand = items.where(F.col("barcode").isNotNull()).join(names, "barcode", "inner").groupBy("scan_month", "brand_name").agg(
        F.count(F.lit(1)).alias("items"), money_sum(F.col("final_price")).alias("spend")
    )
    joined = per_brand.join(totals, "scan_month")
    return joined.select(
        "scan_month", "brand_name", "items", "spend",
        F.try_divide(F.col("items").cast("double"), F.col("_items").cast("double")).alias("item_share"),
        F.when(F.col("_spend") != 0, (F.col("spend") / F.col("_spend")).cast("double")).alias("spend_share"),
    )
