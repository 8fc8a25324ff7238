"""Data-quality checks over the typed tables.

Each check is one declarative plan: profiles are single-pass aggregates,
duplicate checks are grouped counts, integrity checks are anti joins,
reconciliations sum the lines per receipt, which carry its header totals,
and outlier thresholds are one-row aggregates used as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import folded_name, spaced_once
from tillroll.operators.duplicates import duplicate_keys, duplicate_rate, rows_with_shared_key
from tillroll.operators.integrity import classify_by_key, orphan_keys, orphan_rows, reconcile
from tillroll.operators.outliers import above_approx_percentile, above_exact_percentile, percentile_threshold, threshold
from tillroll.operators.profile import null_profile, null_profile_long, ratio
from tillroll.plans.cleaning import dedupe_users
from tillroll.plans.data import ReceiptData
from tillroll.plans.ingest import ITEMS, oldest_first
from tillroll.schemas import BRAND_COLUMNS, ITEM_COLUMNS, LINE_KEY, MONEY_SUM, RECEIPT_COLUMNS

PROFILED_USER_COLUMNS = ["user_id", "active", "created_date", "role", "sign_up_source"]
EXEMPT_STATUSES = ("SUBMITTED", "PENDING")
PLACEHOLDER_BARCODES = ("4011", "1234")
NOT_FOUND_DESCRIPTION = "item not found"
ITEM_OUTPUT = ["receipt_id", "item_index", *ITEM_COLUMNS]


def users_missing(data: ReceiptData) -> DataFrame:
    """Null profile of five user columns."""
    return null_profile(data.users, PROFILED_USER_COLUMNS)


def users_duplicate_rate(data: ReceiptData) -> DataFrame:
    """Share of user ids with a repeated (user id, creation time) pair."""
    return duplicate_rate(data.users, "user_id", ["user_id", "created_date"])


def brands_missing(data: ReceiptData) -> DataFrame:
    """Null profile of the nine brand columns."""
    return null_profile(data.brands, BRAND_COLUMNS)


def category_code_null_rate(data: ReceiptData) -> DataFrame:
    """Fraction of brand rows without a category code (NULL for no rows)."""
    b = data.brands
    return b.agg(ratio(F.count_if(F.col("category_code").isNull()), F.count(F.lit(1))).alias("pct"))


def duplicate_barcodes(data: ReceiptData) -> DataFrame:
    """Barcodes (NULL is one) carried by more than one brand row."""
    return duplicate_keys(data.brands, ["barcode"], "cnt")


def duplicate_barcode_rows(data: ReceiptData) -> DataFrame:
    """Brand rows whose non-null barcode is shared, with their line."""
    return rows_with_shared_key(data.brands, "barcode").select(*BRAND_COLUMNS, *LINE_KEY)


def receipts_completeness(data: ReceiptData, exempt: Sequence[str] = EXEMPT_STATUSES) -> DataFrame:
    """Rows, distinct ids, missing status, and missing counts or totals outside the exempt statuses."""
    status = F.col("rewards_receipt_status")
    counted = status.isNotNull() & ~status.isin(*exempt)
    return data.receipts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("receipt_id").alias("num_receipts"),
        F.count_if(F.col("purchased_item_count").isNull() & counted).alias("missing_count"),
        F.count_if(status.isNull()).alias("missing_status"),
        F.count_if(F.col("total_spent").isNull() & counted).alias("missing_total_spent"),
    )


def item_count_outliers(data: ReceiptData, p: float = 0.99) -> DataFrame:
    """Receipts strictly above the exact ``p`` percentile of item count, largest first."""
    out = above_exact_percentile(data.receipts, "purchased_item_count", p)
    return out.orderBy(F.col("purchased_item_count").desc(), F.col("receipt_id")).select(*RECEIPT_COLUMNS)


def total_spent_outliers(data: ReceiptData, p: float = 0.99) -> DataFrame:
    """Receipts strictly above the exact ``p`` percentile of total spent, largest first."""
    out = above_exact_percentile(data.receipts, "total_spent", p)
    return out.orderBy(F.col("total_spent").desc(), F.col("receipt_id")).select(*RECEIPT_COLUMNS)


def orphan_users(data: ReceiptData) -> DataFrame:
    """Distinct receipt user ids absent from users; a NULL id is reported once."""
    return orphan_keys(data.receipts, data.users, "user_id")


def items_missing_barcode(data: ReceiptData) -> DataFrame:
    """Items without a barcode, and all items."""
    return data.items.agg(
        F.count_if(F.col("barcode").isNull()).alias("missing_barcode"),
        F.count(F.lit(1)).alias("total_items"),
    )


def blank_items(data: ReceiptData) -> DataFrame:
    """Items whose barcode, description and both prices are all NULL."""
    i = data.items
    blank = (
        F.col("barcode").isNull()
        & F.col("description").isNull()
        & F.col("final_price").isNull()
        & F.col("item_price").isNull()
    )
    return i.where(blank).select(*ITEM_OUTPUT)


def reconcile_spend(data: ReceiptData) -> DataFrame:
    """Receipts whose total differs from their items' summed final prices."""
    return reconcile(data.items_with("total_spent"), "receipt_id", "total_spent", "final_price", "all_spent", MONEY_SUM.simpleString())


def reconcile_item_count(data: ReceiptData) -> DataFrame:
    """Receipts whose item count differs from their items' summed quantities."""
    return reconcile(data.items_with("purchased_item_count"), "receipt_id", "purchased_item_count", "quantity_purchased", "total_counts")


def inflated_totals(data: ReceiptData, factor: float = 2) -> DataFrame:
    """Receipts whose total is above ``factor`` times their items' summed final
    prices, which rounding cannot explain.  ``ratio`` is NULL where the items
    sum to nothing or less; receipts without a total or any price are left out."""
    sums = data.items_with("total_spent").groupBy("receipt_id").agg(
        F.max("total_spent").alias("total_spent"), F.sum("final_price").cast(MONEY_SUM).alias("item_total")
    )
    total, items = F.col("total_spent"), F.col("item_total")
    above = sums.where((total > 0) & (total > F.lit(Decimal(str(factor))) * items))
    return above.withColumn("ratio", F.when(items > 0, total.cast("double") / items.cast("double")))


def description_variants(data: ReceiptData) -> DataFrame:
    """Barcodes described in two or more ways that differ beyond case and
    spacing, a sign of wrong or reused barcodes."""
    described = data.items.where("barcode is not null").withColumn("description", spaced_once(F.lower("description")))
    return (
        described.groupBy("barcode")
        .agg(
            F.count_distinct("description").alias("variants"),
            F.count(F.lit(1)).alias("items"),
            F.count("description").alias("described_items"),
            F.count_distinct("receipt_id").alias("receipts"),
        )
        .where("variants > 1")
    )


def unmatched_barcode_items(data: ReceiptData) -> DataFrame:
    """Items with a non-null barcode that no brand row carries."""
    return orphan_rows(data.items, data.brands, "barcode").select(*ITEM_OUTPUT)


def placeholder_barcodes(
    data: ReceiptData,
    codes: Sequence[str] = PLACEHOLDER_BARCODES,
    label: str = NOT_FOUND_DESCRIPTION,
) -> DataFrame:
    """Items and receipts per stand-in barcode or not-found description."""
    i = data.items
    standin = F.col("barcode").isin(*codes) | (folded_name(F.col("description")) == F.lit(label))
    return i.where(standin).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("receipt_id").alias("receipt_count"),
    )


def barcode_kind(c) -> F.Column:
    """'null', 'numeric' (ASCII digits only) or 'other'."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(r"\A[0-9]+\z"), F.lit("numeric"))
        .otherwise(F.lit("other"))
    )


def barcode_format(data: ReceiptData) -> DataFrame:
    """Rows and distinct barcodes per table and barcode kind."""
    def profile(df: DataFrame, table: str) -> DataFrame:
        return df.groupBy(F.lit(table).alias("table_name"), barcode_kind(F.col("barcode")).alias("kind")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("barcode").alias("distinct_barcodes"),
        )

    return profile(data.brands, "brands").unionByName(profile(data.items, "items"))


def description_case(data: ReceiptData) -> DataFrame:
    """Lower-cased descriptions that group two or more distinct spellings."""
    d = data.items.where(F.col("description").isNotNull())
    grouped = d.groupBy(F.lower(F.col("description")).alias("description_lower")).agg(
        F.count_distinct("description").alias("variants"),
        F.count(F.lit(1)).alias("items"),
    )
    return grouped.where(F.col("variants") > 1)


def outlier_alignment(data: ReceiptData, p: float = 0.99) -> DataFrame:
    """Receipts above either exact percentile, labelled count, spend or both."""
    r = data.receipts
    pc = percentile_threshold(r, "purchased_item_count", p)
    ps = percentile_threshold(r, "total_spent", p)
    by_count = F.coalesce(F.col("purchased_item_count").cast("double") > pc, F.lit(False))
    by_spend = F.coalesce(F.col("total_spent").cast("double") > ps, F.lit(False))
    flagged = r.select(
        "receipt_id", "rewards_receipt_status", "purchased_item_count", "total_spent",
        by_count.alias("_c"), by_spend.alias("_s"),
    ).where(F.col("_c") | F.col("_s"))
    kind = F.when(F.col("_c") & F.col("_s"), F.lit("both")).when(F.col("_c"), F.lit("count")).otherwise(F.lit("spend"))
    return flagged.select("receipt_id", "rewards_receipt_status", "purchased_item_count", "total_spent", kind.alias("outlier_kind"))


def brand_coverage(data: ReceiptData) -> DataFrame:
    """Items per coverage class with their share and distinct barcodes."""
    items = data.items.select("barcode")
    classified = classify_by_key(items, data.brands, "barcode", ("no_barcode", "matched", "unmatched"))
    total = threshold(data.items, F.count(F.lit(1)))
    grouped = classified.groupBy("coverage").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("barcode").alias("distinct_barcodes"),
    )
    return grouped.select("coverage", "items", ratio(F.col("items"), total).alias("share"), "distinct_barcodes")


def null_profile_receipts_items(data: ReceiptData) -> DataFrame:
    """One null-profile row per receipts and items column."""
    return null_profile_long(data.receipts, "receipts", RECEIPT_COLUMNS).unionByName(
        null_profile_long(data.items, "receipt_items", ITEM_COLUMNS)
    )


def receipt_version_history(data: ReceiptData) -> DataFrame:
    """Receipts landed in two or more distinct lines: version count and the
    first and final status (versions ordered as in the merge)."""
    versions = data.header_lines.where(F.col("receipt_id").isNotNull()).select(
        *LINE_KEY, "loaded_at", "modify_ms", "receipt_id", "rewards_receipt_status"
    ).distinct()
    key = F.struct("modify_ms", "loaded_at", "src_file", "line_no")
    per = versions.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("rewards_receipt_status", key).alias("first_status"),
        F.max_by("rewards_receipt_status", key).alias("final_status"),
    )
    return per.where(F.col("versions") > 1).select(
        "receipt_id", "versions", "first_status", "final_status",
        (~F.col("first_status").eqNullSafe(F.col("final_status"))).alias("status_changed"),
    )


def receipts_before_signup(data: ReceiptData) -> DataFrame:
    """Receipts scanned before the calendar day their user was created."""
    users = dedupe_users(data.users).where(F.col("created_date").isNotNull()).select(
        "user_id", F.col("created_date").alias("user_created_date")
    )
    r = data.receipts.where(F.col("user_id").isNotNull() & F.col("date_scanned").isNotNull()).select(
        "receipt_id", "user_id", "date_scanned"
    )
    created_day = F.col("user_created_date").cast("date")
    joined = r.join(users, "user_id", "inner").where(F.col("date_scanned") < created_day)
    return joined.select(
        "receipt_id", "user_id", "date_scanned", "user_created_date",
        F.datediff(created_day, F.col("date_scanned")).cast("int").alias("days_before"),
    )


def receipt_date_order(data: ReceiptData) -> DataFrame:
    """Receipts breaking at least one date-order rule, one flag per rule."""
    def rule(cond) -> F.Column:
        return F.coalesce(cond, F.lit(False))

    r = data.receipts.select(
        "receipt_id",
        rule(F.col("purchase_date") > F.col("date_scanned")).alias("purchase_after_scan"),
        rule(F.col("finished_date") < F.col("date_scanned")).alias("finished_before_scan"),
        rule(F.col("points_awarded_date") < F.col("date_scanned")).alias("awarded_before_scan"),
        rule(F.col("modify_date") < F.col("create_date")).alias("modified_before_created"),
    )
    return r.where(
        F.col("purchase_after_scan") | F.col("finished_before_scan")
        | F.col("awarded_before_scan") | F.col("modified_before_created")
    )


def user_flagged_price_diff(data: ReceiptData) -> DataFrame:
    """Items whose user-flagged price differs from the final price."""
    i = data.items.where(
        F.col("user_flagged_price").isNotNull() & F.col("final_price").isNotNull()
        & (F.col("user_flagged_price") != F.col("final_price"))
    )
    return i.select(
        "receipt_id", "item_index", "barcode", "final_price", "user_flagged_price",
        (F.col("user_flagged_price") - F.col("final_price")).cast("decimal(19,2)").alias("difference"),
    )


def status_transitions(data: ReceiptData) -> DataFrame:
    """Counts of status changes between consecutive versions of a receipt,
    oldest first; equal statuses and NULL count as transitions too."""
    versions = data.header_lines.where(F.col("receipt_id").isNotNull()).select(
        *LINE_KEY, "loaded_at", "modify_ms", "receipt_id", "rewards_receipt_status"
    ).distinct()
    w = Window.partitionBy("receipt_id").orderBy(*oldest_first())
    pairs = versions.select(
        "receipt_id",
        F.lag("rewards_receipt_status").over(w).alias("from_status"),
        F.col("rewards_receipt_status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("receipt_id").alias("receipts"),
    )


def approx_outliers(data: ReceiptData, col: str, p: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Receipts above an approximate ``p`` percentile of ``col``: the
    threshold comes from a fixed-size quantile sketch whose rank error is at
    most ``n / accuracy``, so memory does not grow with distinct values."""
    out = above_approx_percentile(data.receipts, col, p, accuracy)
    other = "total_spent" if col == "purchased_item_count" else "purchased_item_count"
    return out.select("receipt_id", col, other, "rewards_receipt_status")


def heavy_barcodes(data: ReceiptData, share: float = 0.01) -> DataFrame:
    """Barcodes carried by more than ``share`` of the items that have one.

    Counts are exact: a grouped count with map-side combining ships one row
    per barcode per task, and the NULL barcode (the largest group) is dropped
    before that.  Exact counts meet any error bound a sketch would promise.
    """
    coded = data.items.where(F.col("barcode").isNotNull())
    n = threshold(coded, F.count(F.lit(1)))
    counts = coded.groupBy("barcode").agg(F.count(F.lit(1)).alias("approx_items"))
    return counts.where(F.col("approx_items") > n * F.lit(share))


def negative_prices(data: ReceiptData) -> DataFrame:
    """Items with a negative final or item price."""
    neg = (F.col("final_price") < 0) | (F.col("item_price") < 0)
    return data.items.where(neg).select("receipt_id", "item_index", "barcode", "description", "final_price", "item_price")


def receipts_without_items(data: ReceiptData) -> DataFrame:
    """Current receipts whose version carries no item list ('missing': absent
    or null) or an empty one ('empty'), with the header figures that then
    cannot be checked against lines."""
    items = F.col(ITEMS)
    state = F.when(items.isNull(), F.lit("missing")).when(F.size(items) == 0, F.lit("empty"))
    return data.current.select(
        "receipt_id", state.alias("item_list"), "rewards_receipt_status", "purchased_item_count", "total_spent"
    ).where(F.col("item_list").isNotNull())
