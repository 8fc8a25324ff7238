"""Spend, items and points by receipt status, month, user and reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.numeric import mean_2dp, money_sum
from tillroll.operators.outliers import exact_percentile
from tillroll.operators.ranking import top_k, top_k_per_group
from tillroll.plans.cleaning import dedupe_users
from tillroll.plans.data import ReceiptData

ACCEPTED_OR_REJECTED = ("FINISHED", "REJECTED")


def avg_spend_by_status(data: ReceiptData, statuses: Sequence[str] = ACCEPTED_OR_REJECTED) -> DataFrame:
    """Mean ``total_spent`` per status, exact and rounded half away from zero."""
    r = data.receipts.where(F.col("rewards_receipt_status").isin(*statuses))
    return r.groupBy("rewards_receipt_status").agg(mean_2dp(F.col("total_spent")).alias("average_spend"))


def items_by_status(data: ReceiptData, statuses: Sequence[str] = ACCEPTED_OR_REJECTED) -> DataFrame:
    """Summed ``purchased_item_count`` per status."""
    r = data.receipts.where(F.col("rewards_receipt_status").isin(*statuses))
    return r.groupBy("rewards_receipt_status").agg(F.sum("purchased_item_count").alias("total_num_purchased_items"))


def status_monthly_summary(data: ReceiptData) -> DataFrame:
    """Receipts, spend (total and mean) and items per scan month and status."""
    r = data.receipts.where(F.col("date_scanned").isNotNull())
    return r.groupBy(month_start(F.col("date_scanned")).alias("scan_month"), "rewards_receipt_status").agg(
        F.count(F.lit(1)).alias("receipts"),
        money_sum(F.col("total_spent")).alias("total_spend"),
        mean_2dp(F.col("total_spent")).alias("average_spend"),
        F.sum("purchased_item_count").alias("items"),
    )


def user_spend_summary(data: ReceiptData) -> DataFrame:
    """Per receipt user id: receipts, finished receipts, spend, items, first
    and last scan, and whether the id is a known user.  Receipts are reduced
    to one row per user before the lookup, so a heavy user costs one row."""
    per_user = data.receipts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("rewards_receipt_status") == "FINISHED").alias("finished_receipts"),
        money_sum(F.col("total_spent")).alias("total_spend"),
        F.sum("purchased_item_count").alias("items"),
        F.min("date_scanned").alias("first_scan"),
        F.max("date_scanned").alias("last_scan"),
    )
    known = data.users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_known", F.lit(True))
    return per_user.join(known, "user_id", "left").select(
        "user_id", "receipts", "finished_receipts", "total_spend", "items", "first_scan", "last_scan",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_user"),
    )


def top_users_by_spend(data: ReceiptData, k: int = 20) -> DataFrame:
    """The ``k`` users with the largest spend on finished receipts, ranked."""
    r = data.receipts.where((F.col("rewards_receipt_status") == "FINISHED") & F.col("user_id").isNotNull())
    per_user = r.groupBy("user_id").agg(
        money_sum(F.col("total_spent")).alias("total_spend"),
        F.count(F.lit(1)).alias("receipts"),
    ).where(F.col("total_spend").isNotNull())
    order = [F.col("total_spend").desc(), F.col("user_id").asc()]
    top = top_k(per_user, order, k)
    # At most k rows remain, so numbering them in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "user_id", "total_spend", "receipts")


def bonus_points_by_reason(data: ReceiptData) -> DataFrame:
    """Receipts, bonus points and earned points per bonus reason, for
    finished receipts."""
    r = data.receipts.where(F.col("rewards_receipt_status") == "FINISHED")
    return r.groupBy("bonus_points_reason").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("bonus_points_earned").alias("bonus_points"),
        money_sum(F.col("points_earned")).alias("points_earned"),
    )


def receipt_processing_time(data: ReceiptData) -> DataFrame:
    """Days from scan to finish per status: count, mean, exact median and
    90th percentile, maximum."""
    r = data.receipts.where(F.col("date_scanned").isNotNull() & F.col("finished_date").isNotNull())
    days = F.datediff(F.col("finished_date"), F.col("date_scanned"))
    r = r.select("rewards_receipt_status", days.alias("days"))
    return r.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg(F.col("days").cast("double")).alias("mean_days"),
        exact_percentile(F.col("days"), 0.5).alias("median_days"),
        exact_percentile(F.col("days"), 0.9).alias("p90_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def approx_spend_quantiles_by_status(data: ReceiptData, accuracy: int = 1_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of spend per status, from a
    fixed-size quantile sketch per group (rank error at most ``n/accuracy``)."""
    r = data.receipts.where(F.col("total_spent").isNotNull())
    qs = F.percentile_approx(F.col("total_spent"), [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = r.groupBy("rewards_receipt_status").agg(F.count(F.lit(1)).alias("receipts"), qs.alias("_q"))
    return agg.select(
        "rewards_receipt_status",
        "receipts",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def users_by_state_and_source(data: ReceiptData) -> DataFrame:
    """Deduplicated users per state and sign-up source, with how many are
    active and the receipts and spend of those users.  Receipts are summed
    per user before joining, so each user contributes one row."""
    users = dedupe_users(data.users)
    per_user = data.receipts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_receipts"),
        F.sum("total_spent").alias("_spend"),
    )
    joined = users.join(per_user, "user_id", "left")
    return joined.groupBy("state", "sign_up_source").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("active")).alias("active_users"),
        F.coalesce(F.sum("_receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        money_sum(F.col("_spend")).alias("spend"),
    )


def heavy_user_share(data: ReceiptData) -> DataFrame:
    """Per scan month: receipts with a user, the user with the most receipts
    (ties: least id), that user's receipts and share.  Receipts are counted
    per (month, user) first; ranking runs on those counts, spread over
    sub-groups so a month with millions of users is ranked by many tasks."""
    r = data.receipts.where(F.col("date_scanned").isNotNull() & F.col("user_id").isNotNull())
    per_user = r.groupBy(month_start(F.col("date_scanned")).alias("scan_month"), "user_id").agg(
        F.count(F.lit(1)).alias("user_receipts")
    )
    totals = per_user.groupBy("scan_month").agg(F.sum("user_receipts").cast("bigint").alias("receipts"))
    top = top_k_per_group(
        per_user, ["scan_month"], [F.col("user_receipts").desc(), F.col("user_id").asc()], 1, spread_by="user_id"
    )
    return top.join(totals, "scan_month").select(
        "scan_month", "receipts", F.col("user_id").alias("top_user_id"), F.col("user_receipts").alias("top_user_receipts"),
        (F.col("user_receipts") / F.col("receipts")).cast("double").alias("top_user_share"),
    )
