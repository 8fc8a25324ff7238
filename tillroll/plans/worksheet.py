"""Small questions over the typed tables, one per building block of an
analyst's worksheet: loading documents, filtering, joining, aggregating,
sorting and the scalar functions on JSON values and dates.

Each is a job of ``(spark, landing_dir)`` written directly with Spark's own
DataFrame API, so it doubles as an example of that construct applied to this
data.  The larger questions in the other modules compose the same pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import json as J
from tillroll.functions.dates import from_epoch_ms, month_start, shift_months
from tillroll.functions.numeric import money_sum, rounded_mean
from tillroll.operators.integrity import left_join_non_null
from tillroll.operators.outliers import exact_percentiles, percentile_threshold, threshold
from tillroll.plans.cleaning import consolidate_brands, dedupe_users
from tillroll.plans.data import ReceiptData
from tillroll.plans.ingest import classify_lines, computed_once
from tillroll.plans.validation import stack_landing
from tillroll.schemas import LANDING_TABLES, LINE_KEY
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import append_table, fresh_dir, read_table, replace_table, warehouse_for


def _data(spark: SparkSession, landing_dir: str) -> ReceiptData:
    return ReceiptData.from_landing(spark, landing_dir)


def _valid_documents(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    lines = classify_lines(read_landing(spark, landing_dir, table))
    return lines.where(F.col("line_kind") == J.VALID)


# Loading and storing ------------------------------------------------------

def documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every valid document of the three exports as one variant value."""
    tables = {t: read_landing(spark, landing_dir, t) for t in LANDING_TABLES}
    lines = classify_lines(stack_landing(tables)).where(F.col("line_kind") == J.VALID)
    docs = lines.select("table_name", *LINE_KEY, F.variant_get("v", "$[0]", "variant").alias("document"))
    return docs.dropDuplicates(["table_name", *LINE_KEY])


def replace_receipts_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the current receipts table twice to one place: the second write
    replaces the first, so the table holds each receipt once."""
    path = f"{warehouse_for(spark, landing_dir)}/receipts_replaced"
    receipts = _data(spark, landing_dir).receipts
    replace_table(receipts, path)
    return replace_table(receipts, path)


def append_receipts_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a receipts table by appending finished receipts, then all others,
    to a fresh table."""
    path = fresh_dir(spark, "appended-receipts")
    receipts = _data(spark, landing_dir).receipts
    finished = F.coalesce(F.col("rewards_receipt_status") == "FINISHED", F.lit(False))
    append_table(receipts.where(finished), path)
    return append_table(receipts.where(~finished), path)


def scan_users_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the users table and read the whole table back."""
    path = f"{warehouse_for(spark, landing_dir)}/users_scanned"
    replace_table(_data(spark, landing_dir).users, path)
    return read_table(spark, path)


# Projection and filters ---------------------------------------------------

def receipt_overview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts with a few columns picked, computed and renamed."""
    r = _data(spark, landing_dir).receipts
    return r.select(
        F.col("receipt_id").alias("receipt"), F.col("user_id").alias("user"),
        F.col("date_scanned").alias("scanned"), F.col("total_spent").alias("spend"),
        F.col("purchased_item_count").alias("item_count"),
    )


def receipts_last_three_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts scanned from the first day of the month two months before the
    latest scan's month onward (a lower bound only)."""
    r = _data(spark, landing_dir).receipts
    start = F.add_months(threshold(r, month_start(F.max("date_scanned"))), -2)
    return r.where(F.col("date_scanned") >= start).select("receipt_id", "date_scanned", "rewards_receipt_status")


def finished_or_rejected(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts whose status is FINISHED or REJECTED."""
    r = _data(spark, landing_dir).receipts
    return r.where(F.col("rewards_receipt_status").isin("FINISHED", "REJECTED")).select("receipt_id", "rewards_receipt_status")


def settled_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts whose status is neither SUBMITTED nor PENDING; a NULL status is
    not selected."""
    r = _data(spark, landing_dir).receipts
    return r.where(~F.col("rewards_receipt_status").isin("SUBMITTED", "PENDING")).select("receipt_id", "rewards_receipt_status")


def described_items_without_barcode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items with no barcode but with a description."""
    i = _data(spark, landing_dir).items
    return i.where(F.col("barcode").isNull() & F.col("description").isNotNull()).select("receipt_id", "item_index", "description")


def discounted_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items whose final price is below their item price."""
    i = _data(spark, landing_dir).items
    return i.where(F.col("final_price") < F.col("item_price")).select(
        "receipt_id", "item_index", "item_price", "final_price"
    )


def spend_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts per spend band: high (100 or more), medium (20 or more), low,
    or unknown when the total is missing."""
    r = _data(spark, landing_dir).receipts
    band = (F.when(F.col("total_spent") >= 100, "high").when(F.col("total_spent") >= 20, "medium")
            .when(F.col("total_spent").isNotNull(), "low").otherwise("unknown"))
    return r.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("receipts"))


def receipts_on_latest_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts scanned on the latest scan date (an uncorrelated scalar
    subquery as the filter bound)."""
    r = _data(spark, landing_dir).receipts
    return r.where(F.col("date_scanned") == threshold(r, F.max("date_scanned"))).select("receipt_id", "date_scanned")


def latest_month_status_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items and spend per status in the latest scan month, built as a chain
    of named intermediate results."""
    data = _data(spark, landing_dir)
    month = threshold(data.receipts, month_start(F.max("date_scanned")))
    in_month = data.scanned_items.where(month_start(F.col("date_scanned")) == month)
    per_receipt = in_month.groupBy("receipt_id", "rewards_receipt_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("final_price").alias("spent")
    )
    return per_receipt.groupBy("rewards_receipt_status").agg(
        F.sum("n").cast("bigint").alias("items"), money_sum(F.col("spent")).alias("spend")
    )


# Joins ----------------------------------------------------------------------

def receipts_with_user_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts of known users with the user's state (inner join on the
    deduplicated users)."""
    data = _data(spark, landing_dir)
    users = dedupe_users(data.users).select("user_id", "state")
    return data.receipts.select("receipt_id", "user_id").join(users, "user_id", "inner")


def items_with_brand_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every item with its consolidated brand's name when the barcode is
    known (left join)."""
    data = _data(spark, landing_dir)
    brands = consolidate_brands(data.brands).select("barcode", F.col("name").alias("brand_name"))
    return left_join_non_null(data.items.select("barcode", "receipt_id", "item_index"), brands, "barcode")


def items_with_receipt_and_brand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items with their receipt's header, which lies in the same document, and
    joined to their consolidated brand (left)."""
    data = _data(spark, landing_dir)
    brands = consolidate_brands(data.brands).select("barcode", F.col("name").alias("brand_name"))
    items = data.scanned_items.select("receipt_id", "item_index", "date_scanned", "rewards_receipt_status", "barcode")
    return left_join_non_null(items, brands, "barcode").select(
        "receipt_id", "item_index", "date_scanned", "rewards_receipt_status", "barcode", "brand_name"
    )


def unscanned_brands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Brand rows whose barcode no current item carries (anti join)."""
    data = _data(spark, landing_dir)
    scanned = data.items.where(F.col("barcode").isNotNull()).select("barcode").distinct()
    return data.brands.where(F.col("barcode").isNotNull()).join(scanned, "barcode", "left_anti").select(
        "brand_id", "barcode", "name"
    )


def users_with_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deduplicated users that have at least one receipt (semi join)."""
    data = _data(spark, landing_dir)
    active = data.receipts.select("user_id").distinct()
    return dedupe_users(data.users).join(active, "user_id", "left_semi").select("user_id", "state")


def pricey_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items priced strictly above the exact 99th percentile of final prices
    (a filter against a one-row aggregate)."""
    i = _data(spark, landing_dir).items
    t = percentile_threshold(i, "final_price", 0.99)
    return i.where(F.col("final_price").cast("double") > t).select("receipt_id", "item_index", "final_price")


def item_positions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per item of each current receipt, keeping the parent id and
    the item's position."""
    return _data(spark, landing_dir).items.select("receipt_id", "item_index", "barcode", "final_price")


# Aggregates -----------------------------------------------------------------

def receipts_by_status_and_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts per status and scan month; NULL is a group."""
    r = _data(spark, landing_dir).receipts
    return r.groupBy("rewards_receipt_status", month_start(F.col("date_scanned")).alias("scan_month")).agg(
        F.count(F.lit(1)).alias("receipts")
    )


def table_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of each typed table and the non-null count of its key column."""
    data = _data(spark, landing_dir)
    parts = [
        data.users.agg(F.lit("users").alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count("user_id").alias("keyed")),
        data.brands.agg(F.lit("brands").alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count("barcode").alias("keyed")),
        data.receipts.agg(F.lit("receipts").alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count("receipt_id").alias("keyed")),
        data.items.agg(F.lit("receipt_items").alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count("barcode").alias("keyed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_distinct_users_and_barcodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct receipt users and distinct item barcodes per scan month."""
    data = _data(spark, landing_dir)
    items = data.scanned_items.where(F.col("date_scanned").isNotNull())
    return items.groupBy(month_start(F.col("date_scanned")).alias("scan_month")).agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("barcode").alias("barcodes")
    )


def spend_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Total spend per status, NULL when every total is missing."""
    r = _data(spark, landing_dir).receipts
    return r.groupBy("rewards_receipt_status").agg(money_sum(F.col("total_spent")).alias("total_spend"))


def average_items_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean purchased item count per status, rounded to two decimals."""
    r = _data(spark, landing_dir).receipts
    return r.groupBy("rewards_receipt_status").agg(
        F.round(F.avg(F.col("purchased_item_count").cast("double")), 2).alias("average_items")
    )


def last_scan_per_user(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest scan date and greatest status label per receipt user."""
    r = _data(spark, landing_dir).receipts.where(F.col("user_id").isNotNull())
    return r.groupBy("user_id").agg(F.max("date_scanned").alias("last_scan"), F.max("rewards_receipt_status").alias("max_status"))


def monthly_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Finished and rejected receipts per scan month, counted by condition."""
    r = _data(spark, landing_dir).receipts.where(F.col("date_scanned").isNotNull())
    return r.groupBy(month_start(F.col("date_scanned")).alias("scan_month")).agg(
        F.count_if(F.col("rewards_receipt_status") == "FINISHED").alias("finished"),
        F.count_if(F.col("rewards_receipt_status") == "REJECTED").alias("rejected"),
    )


def spend_percentiles_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact, interpolated median and 99th percentile of spend per status."""
    r = _data(spark, landing_dir).receipts
    return exact_percentiles(r, "total_spent", {"median_spend": 0.5, "p99_spend": 0.99}, ["rewards_receipt_status"])


def frequent_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipt users with more than five current receipts."""
    r = _data(spark, landing_dir).receipts.where(F.col("user_id").isNotNull())
    return r.groupBy("user_id").agg(F.count(F.lit(1)).alias("receipts")).where(F.col("receipts") > 5)


def statuses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The distinct receipt statuses, NULL kept once."""
    return _data(spark, landing_dir).receipts.select("rewards_receipt_status").distinct()


# Sorting ------------------------------------------------------------------

def receipts_by_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All receipts with a total, largest spend first."""
    r = _data(spark, landing_dir).receipts.where(F.col("total_spent").isNotNull())
    return r.select("receipt_id", "total_spent").orderBy(F.col("total_spent").desc(), F.col("receipt_id"))


def priciest_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten items with the highest final price (ties by receipt, position)."""
    i = _data(spark, landing_dir).items.where(F.col("final_price").isNotNull())
    return i.orderBy(F.col("final_price").desc(), "receipt_id", "item_index").limit(10).select(
        "receipt_id", "item_index", "final_price"
    )


# Scalar functions -----------------------------------------------------------

def receipt_status_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The status key of each valid receipt line, read as text."""
    lines = _valid_documents(spark, landing_dir, "receipt_docs")
    return lines.select(*LINE_KEY, J.text_at(F.col("v"), J.json_path("rewardsReceiptStatus")).alias("status")).distinct()


def brand_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Nested wrapper values of each valid brand line: its id and its maker
    reference (id and collection)."""
    lines = _valid_documents(spark, landing_dir, "brand_docs")
    v = F.col("v")
    return lines.select(
        *LINE_KEY,
        J.text_at(v, J.json_path("_id", "$oid")).alias("brand_id"),
        J.text_at(v, J.json_path("cpg", "$id", "$oid")).alias("cpg_id"),
        J.text_at(v, J.json_path("cpg", "$ref")).alias("cpg_ref"),
    ).distinct()


def receipt_value_casts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Totals, points and item counts of each valid receipt line cast to
    their types; values that do not read as the type give NULL."""
    lines = _valid_documents(spark, landing_dir, "receipt_docs")
    v = F.col("v")
    return lines.select(
        *LINE_KEY,
        J.text_at(v, J.json_path("totalSpent")).try_cast("decimal(18,2)").alias("total_spent"),
        J.text_at(v, J.json_path("pointsEarned")).try_cast("decimal(18,2)").alias("points_earned"),
        J.whole_number(J.text_at(v, J.json_path("purchasedItemCount"))).alias("purchased_item_count"),
    ).distinct()


def user_created_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each valid user line's creation time from epoch milliseconds, on the
    UTC clock."""
    lines = _valid_documents(spark, landing_dir, "user_docs")
    ms = J.whole_number(J.text_at(F.col("v"), J.json_path("createdDate", "$date")))
    return computed_once(lines, LINE_KEY, created=from_epoch_ms(ms)).distinct()


def user_created_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Users per creation day (time of day dropped)."""
    u = _data(spark, landing_dir).users.where(F.col("created_date").isNotNull())
    return u.groupBy(F.col("created_date").cast("date").alias("created_day")).agg(F.count(F.lit(1)).alias("users"))


def receipts_per_scan_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts per scan month (first day of the month)."""
    r = _data(spark, landing_dir).receipts.where(F.col("date_scanned").isNotNull())
    return r.groupBy(month_start(F.col("date_scanned")).alias("scan_month")).agg(F.count(F.lit(1)).alias("receipts"))


def cohort_cutoffs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The newest account's creation time and the times one month later, one
    month earlier and six months earlier, day clamped to the month's end."""
    u = _data(spark, landing_dir).users
    newest = u.agg(F.max("created_date").alias("newest"))
    return newest.select(
        "newest",
        shift_months(F.col("newest"), 1).alias("plus_one_month"),
        shift_months(F.col("newest"), -1).alias("minus_one_month"),
        shift_months(F.col("newest"), -6).alias("minus_six_months"),
    )


def average_spend_by_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean receipt spend per user state, rounded to two decimals."""
    data = _data(spark, landing_dir)
    users = dedupe_users(data.users).select("user_id", "state")
    spent = data.receipts.groupBy("user_id").agg(F.sum("total_spent").alias("spent"), F.count("total_spent").alias("n"))
    by_state = spent.join(users, "user_id", "inner").groupBy("state")
    return by_state.agg(rounded_mean(F.sum("spent"), F.sum("n")).alias("average_spend"))


def receipt_item_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per receipt with items: header total minus the sum of item prices, and
    the share of the item count its lines account for."""
    items = _data(spark, landing_dir).items_with("total_spent", "purchased_item_count")
    r = items.groupBy("receipt_id").agg(
        F.max("total_spent").alias("total_spent"),
        F.max("purchased_item_count").alias("purchased_item_count"),
        F.sum("final_price").alias("line_total"),
        F.sum("quantity_purchased").alias("qty"),
    )
    return r.select(
        "receipt_id",
        (F.col("total_spent") - F.col("line_total")).alias("spend_gap"),
        F.try_divide(F.col("qty").cast("double"), F.col("purchased_item_count").cast("double")).alias("count_ratio"),
    )


