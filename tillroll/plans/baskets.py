"""What buyers do with brands: which they buy together, and how often they
come back for one.

A brand here is the name on the consolidated catalogue row of an item's barcode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.outliers import threshold
from tillroll.plans.cleaning import consolidate_brands
from tillroll.plans.data import ReceiptData
from tillroll.sources.tables import checkpointed


def branded_items(data: ReceiptData, *header: str) -> DataFrame:
    """``receipt_id``, the named header columns and ``brand_name`` of every item
    whose barcode leads to a brand with a name."""
    names = consolidate_brands(data.brands).where("name is not null").select("barcode", F.col("name").alias("brand_name"))
    items = data.items_with(*header).where("barcode is not null").select("receipt_id", *header, "barcode")
    return items.join(names, "barcode").drop("barcode")


def pairs_within(baskets: DataFrame, block: int = 64) -> DataFrame:
    """Every pair ``a`` < ``b`` of the sorted array ``names`` of each receipt.

    A long basket is cut into blocks, and each two blocks become a row of
    their own, so that many tasks share the pairs of a basket of any length.
    """
    baskets = baskets.where("size(names) > 1")
    longest = baskets.agg(F.max(F.size("names"))).first()[0] or 0
    cuts = F.sequence(F.lit(1), F.size("names"), F.lit(block))
    blocks = baskets.select("receipt_id", F.transform(cuts, lambda at: F.slice("names", at, block)).alias("blocks"))
    blocks = blocks.select("receipt_id", "blocks", F.posexplode("blocks").alias("i", "left"))
    later = F.slice("blocks", F.col("i") + 1, F.size("blocks"))
    blocks = blocks.select("receipt_id", "i", "left", F.posexplode(later).alias("j", "right"))
    if longest > block:
        blocks = blocks.repartition("receipt_id", "i", "j")
    return blocks.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")


def brands_bought_together(data: ReceiptData, least: int = 5) -> DataFrame:
    """Pairs of brands that at least ``least`` receipts hold together, and
    their lift: how much more often than if receipts chose brands by chance.

    Brands on fewer receipts cannot reach that number and are dropped before
    pairs are formed.
    """
    held = checkpointed(branded_items(data).distinct())
    counts = checkpointed(held.groupBy("brand_name").agg(F.count(F.lit(1)).alias("receipts")).where(F.col("receipts") >= least))
    common = held.join(counts.select("brand_name"), "brand_name", "left_semi")
    baskets = checkpointed(common.groupBy("receipt_id").agg(F.array_sort(F.collect_set("brand_name")).alias("names")))
    together = pairs_within(baskets).groupBy("a", "b").agg(F.count(F.lit(1)).alias("receipts_both")).where(F.col("receipts_both") >= least)
    first, second = counts.toDF("a", "receipts_a"), counts.toDF("b", "receipts_b")
    all_receipts = threshold(held, F.count_distinct("receipt_id")).cast("double")
    return together.join(first, "a").join(second, "b").select(
        F.col("a").alias("brand_a"), F.col("b").alias("brand_b"), "receipts_both", "receipts_a", "receipts_b",
        (F.col("receipts_both") * all_receipts / (F.col("receipts_a").cast("double") * F.col("receipts_b"))).alias("lift"),
    )


def brand_repeat_purchases(data: ReceiptData) -> DataFrame:
    """Per brand: buyers, those who bought it on several days, and the median
    of the days between one purchase day and the next.

    The median keeps one count per different number of days, so it is exact
    and small however many purchases a brand has.
    """
    days = branded_items(data, "user_id", "date_scanned").where("user_id is not null and date_scanned is not null")
    days = days.select("brand_name", "user_id", "date_scanned").distinct()
    w = Window.partitionBy("brand_name", "user_id").orderBy("date_scanned")
    visits = days.select(
        "brand_name", F.row_number().over(w).alias("visit"), F.datediff("date_scanned", F.lag("date_scanned").over(w)).alias("gap")
    )
    return visits.groupBy("brand_name").agg(
        F.count_if(F.col("visit") == 1).alias("buyers"),
        F.count_if(F.col("visit") == 2).alias("repeat_buyers"),
        (F.count_if(F.col("visit") == 2) / F.count_if(F.col("visit") == 1)).alias("repeat_rate"),
        F.percentile("gap", 0.5).alias("median_days_between"),
    )
