"""A repeatable audit: one row per check with failures, population, rate and
whether the rate breaches that check's threshold.

Checks that read the same table share one aggregate pass: the user checks,
the brand checks, the receipt checks (the two reconciliations use one
per-receipt roll-up of the items) and the item checks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.duplicates import duplicate_rate
from tillroll.operators.integrity import classify_by_key, left_join_non_null
from tillroll.operators.profile import ratio
from tillroll.plans.data import ReceiptData

DEFAULT_THRESHOLDS: dict[str, float] = {
    "users_duplicate_ids": 0.01,
    "users_missing_sign_up_source": 0.05,
    "brands_missing_category_code": 0.50,
    "brands_shared_barcodes": 0.01,
    "receipts_unknown_user": 0.05,
    "receipts_spend_mismatch": 0.02,
    "receipts_count_mismatch": 0.02,
    "items_missing_barcode": 0.50,
    "items_unmatched_barcode": 0.25,
}


def _stack(df: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one wide aggregate row into rows of (check_name, failed, total)."""
    rows = [F.struct(F.lit(n).alias("check_name"), F.col(f).alias("failed"), F.col(t).alias("total")) for n, f, t in checks]
    return df.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def audit_checks(data: ReceiptData) -> DataFrame:
    """(check_name, failed, total) for every check."""
    users = data.users.agg(
        F.count_if(F.col("sign_up_source").isNull()).alias("no_source"), F.count(F.lit(1)).alias("rows")
    )
    dup = duplicate_rate(data.users, "user_id", ["user_id", "created_date"])
    per_barcode = data.brands.where(F.col("barcode").isNotNull()).groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
    brands = data.brands.agg(
        F.count_if(F.col("category_code").isNull()).alias("no_code"), F.count(F.lit(1)).alias("rows")
    )
    shared = per_barcode.agg(F.count_if(F.col("n") > 1).alias("shared"), F.count(F.lit(1)).alias("barcodes"))

    known = data.users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_known", F.lit(True))
    rolled = data.items.groupBy("receipt_id").agg(
        F.sum("final_price").alias("_spent"), F.sum("quantity_purchased").alias("_qty")
    )
    r = left_join_non_null(data.receipts, known, "user_id").join(rolled, "receipt_id", "left")
    receipts = r.agg(
        F.count_if(F.col("_known").isNull()).alias("unknown"),
        F.count_if(F.col("total_spent") != F.col("_spent")).alias("spend_mismatch"),
        F.count_if(F.col("purchased_item_count") != F.col("_qty")).alias("count_mismatch"),
        F.count(F.lit(1)).alias("rows"),
    )
    coverage = classify_by_key(data.items.select("barcode"), data.brands, "barcode")
    items = coverage.agg(
        F.count_if(F.col("coverage") == "no_key").alias("no_barcode"),
        F.count_if(F.col("coverage") == "unmatched").alias("unmatched"),
        F.count(F.lit(1)).alias("rows"),
    )
    parts = [
        _stack(dup, [("users_duplicate_ids", "num_duplicated_user_id", "num_total_user_id")]),
        _stack(users, [("users_missing_sign_up_source", "no_source", "rows")]),
        _stack(brands, [("brands_missing_category_code", "no_code", "rows")]),
        _stack(shared, [("brands_shared_barcodes", "shared", "barcodes")]),
        _stack(receipts, [
            ("receipts_unknown_user", "unknown", "rows"),
            ("receipts_spend_mismatch", "spend_mismatch", "rows"),
            ("receipts_count_mismatch", "count_mismatch", "rows"),
        ]),
        _stack(items, [("items_missing_barcode", "no_barcode", "rows"), ("items_unmatched_barcode", "unmatched", "rows")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_summary(data: ReceiptData, thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """Checks with ``rate = failed / total`` (NULL for an empty population)
    and ``breached`` when the rate is above the check's threshold."""
    limits = dict(DEFAULT_THRESHOLDS)
    limits.update(thresholds or {})
    limit_of = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    checks = audit_checks(data)
    rate = ratio(F.col("failed"), F.col("total"))
    return checks.select(
        "check_name",
        F.col("failed").cast("bigint").alias("failed"),
        F.col("total").cast("bigint").alias("total"),
        rate.alias("rate"),
        F.coalesce(rate > limit_of[F.col("check_name")], F.lit(False)).alias("breached"),
    )
