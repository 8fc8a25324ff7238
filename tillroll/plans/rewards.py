"""Totals that agree with the items, rewards that customers may have missed,
and the points and activity of users over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.integrity import left_join_non_null
from tillroll.plans.data import ReceiptData
from tillroll.plans.ingest import ITEMS, typed
from tillroll.schemas import ITEM_FIELDS, MONEY_SUM, RECEIPT_COLUMNS
from tillroll.sources.tables import read_table, replace_table


def summed_items(name: str, total_type: str) -> Column:
    """The sum of an item column over a receipt's own item list; NULL where no
    item has a value."""
    field = next(f for f in ITEM_FIELDS if f.name == name)
    values = F.filter(F.transform(ITEMS, lambda item: typed(item, field)), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0).cast(total_type), lambda s, v: (s + v).cast(total_type))
    return F.when(F.size(values) > 0, total)


def repair_totals(data: ReceiptData) -> DataFrame:
    """Current receipts whose total and item count are those of their items
    where both are known and differ; the reported values stay beside them.

    Header and items travel in one row, so nothing is joined or regrouped.
    """
    spent, counted = summed_items("final_price", MONEY_SUM.simpleString()), summed_items("quantity_purchased", "bigint")
    total, count = F.col("total_spent"), F.col("purchased_item_count")
    repaired = {
        "total_spent": F.when(total.isNotNull(), F.coalesce(spent, total)).cast(MONEY_SUM),
        "purchased_item_count": F.when(count.isNotNull(), F.coalesce(counted, count)),
    }
    return data.current.select(
        *[repaired[c].alias(c) if c in repaired else F.col(c) for c in RECEIPT_COLUMNS],
        total.alias("reported_total_spent"), count.alias("reported_item_count"),
    )


def missing_rewards(data: ReceiptData, status: str = "FINISHED") -> DataFrame:
    """Finished receipts without awarded points or without a known user, and how
    many of their items no brand row explains."""
    finished = data.current.where(F.col("rewards_receipt_status") == status).select(
        "receipt_id", "user_id", "date_scanned", "total_spent",
        (F.col("points_earned").isNull() | F.col("points_awarded_date").isNull()).alias("not_awarded"),
        F.transform(ITEMS, lambda item: item["barcode"]).alias("_codes"),
    )
    users = data.users.where("user_id is not null").select("user_id").distinct().withColumn("_user", F.lit(True))
    flagged = left_join_non_null(finished, users, "user_id").withColumn("unknown_user", F.col("_user").isNull())
    flagged = flagged.where("not_awarded or unknown_user")
    header = ["receipt_id", "user_id", "date_scanned", "total_spent", "not_awarded", "unknown_user"]
    codes = flagged.select(*header, F.posexplode_outer("_codes").alias("_item", "barcode"))
    brands = data.brands.where("barcode is not null").select("barcode").distinct().withColumn("_brand", F.lit(True))
    unexplained = F.count_if(F.col("_item").isNotNull() & F.col("_brand").isNull())
    return left_join_non_null(codes, brands, "barcode").groupBy(*header).agg(unexplained.alias("unrecognised_items"))


def points_statement(data: ReceiptData) -> DataFrame:
    """Points awarded per user and month, with the balance so far.  A user has
    one row a month, so the running sum stays small whoever the user is."""
    awarded = data.receipts.where("user_id is not null and points_earned is not null and points_awarded_date is not null")
    monthly = awarded.groupBy("user_id", month_start(F.col("points_awarded_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("points_earned").cast(MONEY_SUM).alias("points")
    )
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("points").over(w).cast(MONEY_SUM))


def write_daily_users(data: ReceiptData, path: str, precision: int = 14) -> DataFrame:
    """Stores a sketch of each scan day's users, of 16 KB at most.  Sketches of
    several days merge into that of all of them, with a standard error below 1 %."""
    seen = data.receipts.where("user_id is not null and date_scanned is not null")
    daily = seen.groupBy(F.col("date_scanned").alias("day")).agg(F.hll_sketch_agg("user_id", precision).alias("users"))
    return replace_table(daily, path)


def active_users(daily: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Approximate distinct users over the ``spans`` of days that end with each
    day in ``daily``, a table written by ``write_daily_users``."""
    lengths = F.explode(F.array(*[F.lit(int(s)) for s in spans])).alias("span_days")
    reach = daily.select("day", "users", lengths)
    reach = reach.select("span_days", "users", F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("day"))
    merged = reach.join(daily.select("day"), "day", "left_semi").groupBy("day", "span_days").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("day", "span_days", F.hll_sketch_estimate("users").alias("approx_users"))


def active_users_by_span(data: ReceiptData, path: str, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Stores the daily results at ``path`` and answers all spans from them."""
    write_daily_users(data, path)
    return active_users(read_table(data.receipts.sparkSession, path), spans)
