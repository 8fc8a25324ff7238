"""One brand and one barcode for every item, as far as the data can tell:
brands from shared barcodes and descriptions, barcodes from items described
alike, and catalogue barcodes that a typing error may have turned into another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import spaced_once, words
from tillroll.operators.integrity import left_join_non_null
from tillroll.operators.text_match import longest_leading_name
from tillroll.plans.cleaning import consolidate_brands
from tillroll.plans.data import ReceiptData
from tillroll.plans.quality import NOT_FOUND_DESCRIPTION, PLACEHOLDER_BARCODES
from tillroll.sources.tables import checkpointed

# A description is common when more than one in this many items that want a barcode has it.
COMMON_SHARE = 1000


def usable(barcode: Column) -> Column:
    """The barcode, or NULL where it is a stand-in."""
    return F.when(~barcode.isin(*PLACEHOLDER_BARCODES), barcode)


def barcode_candidates(brands: DataFrame) -> DataFrame:
    """Per barcode, ``candidates``: the different names that its brand rows
    carry, each with its words and the row it stands for (lowest brand id, NULL
    last, then lowest name)."""
    w = words(F.lower("name"))
    named = brands.where("barcode is not null and name is not null").select(
        "barcode", F.size(w).alias("n_words"), F.array_join(w, " ").alias("key"),
        F.struct(F.col("brand_id").isNull().alias("no_id"), "brand_id", "name").alias("row"),
    )
    names = named.groupBy("barcode", "n_words", "key").agg(F.min("row").alias("row"))
    return names.groupBy("barcode").agg(F.collect_list(F.struct("n_words", "key", "row")).alias("candidates"))


def label_items(data: ReceiptData, max_words: int = 4) -> DataFrame:
    """Every item with ``brand_name`` and ``brand_source``.

    A barcode that several brands share is settled inside the row: of its
    candidates, the name whose words start the description with most words,
    or else the first one.  Items without such a barcode take the brand that
    starts their description.  Items keep their number.
    """
    items = data.items.select("receipt_id", "item_index", "barcode", "description", usable(F.col("barcode")).alias("_code"))
    known = left_join_non_null(items, barcode_candidates(data.brands).withColumnRenamed("barcode", "_code"), "_code")
    known = known.withColumn("_words", words(F.lower("description")))

    def fits(c: Column) -> Column:
        start = F.array_join(F.slice("_words", 1, c["n_words"]), " ")
        return c["n_words"].between(1, max_words) & (F.size("_words") >= c["n_words"]) & (c["key"] == start)

    fitting = F.array_max(F.transform(F.filter("candidates", fits), lambda c: F.struct(c["n_words"].alias("n"), c["row"]["name"].alias("name"))))
    first = F.array_min(F.transform("candidates", lambda c: c["row"]))
    by_code = known.select(
        "receipt_id", "item_index", "barcode", "description", F.coalesce(fitting["name"], first["name"]).alias("_by_code"),
        F.when(F.col("candidates").isNull(), F.col("description")).alias("_text"),
    )
    both = longest_leading_name(by_code, "_text", data.brands, "name", max_words, "_by_text")
    source = F.when(F.col("_by_code").isNotNull(), "barcode").when(F.col("_by_text").isNotNull(), "description").otherwise("none")
    return both.select(
        "receipt_id", "item_index", "barcode", "description",
        F.coalesce("_by_code", "_by_text").alias("brand_name"), source.alias("brand_source"),
    )


def fill_missing_barcodes(data: ReceiptData) -> DataFrame:
    """Every item with its barcode or, where that is missing or a stand-in, the
    one that most items with the same description carry (ties: the lowest).

    Descriptions that many of the items wanting a barcode share are few.  Their
    barcodes go to every task, so that such items need not meet in one.
    """
    text = spaced_once(F.lower("description"))
    items = checkpointed(data.items.select(
        "receipt_id", "item_index", "description", F.col("barcode").alias("reported_barcode"), usable(F.col("barcode")).alias("_code"),
        F.when(text != NOT_FOUND_DESCRIPTION, text).alias("_text"),
    ))
    votes = items.where("_text is not null").groupBy("_text", "_code").agg(F.count(F.lit(1)).alias("n"))
    vote = F.when(F.col("_code").isNotNull(), F.struct((-F.col("n")).alias("n"), "_code"))
    best = checkpointed(votes.groupBy(F.col("_text").alias("_wanted")).agg(
        F.min(vote).alias("_best"), F.coalesce(F.sum(F.when(F.col("_code").isNull(), F.col("n"))), F.lit(0)).alias("_wanting"),
    ).where("_best is not null and _wanting > 0"))
    many = best.agg(F.sum("_wanting")).first()[0] or 0
    common = F.col("_wanting") > many / COMMON_SHARE
    wanting = items.withColumn("_wanted", F.when(F.col("_code").isNull(), F.col("_text"))).drop("_text")
    shared = best.where(common).select("_wanted", F.col("_best").alias("_shared"))
    wanting = wanting.join(F.broadcast(shared), "_wanted", "left")
    wanting = wanting.withColumn("_wanted", F.when(F.col("_shared").isNull(), F.col("_wanted")))
    filled = left_join_non_null(wanting, best.where(~common).select("_wanted", "_best"), "_wanted")
    filled = filled.withColumn("_best", F.coalesce("_shared", "_best"))
    found = F.col("_best._code")
    return filled.select(
        "receipt_id", "item_index", "description", "reported_barcode",
        F.coalesce("_code", found).alias("barcode"),
        F.when(F.col("_code").isNotNull(), "reported").when(found.isNotNull(), "description").otherwise("none").alias("barcode_source"),
        (-F.col("_best.n")).alias("supporting_items"),
    )


def shortened(code: Column) -> Column:
    """The code itself and every form of it with one character left out."""
    places = F.when(F.length(code) > 0, F.sequence(F.lit(1), F.length(code))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))
    return F.array_distinct(F.concat(F.array(code), without))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character replaced, left out or added, or two neighbours
    swapped, turns ``a`` into ``b``."""
    distance = F.levenshtein(a, b)
    places = F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1)))
    at = F.get(places, F.lit(0))
    crossed = (F.substring(a, at, F.lit(1)) == F.substring(b, at + 1, F.lit(1))) & (F.substring(a, at + 1, F.lit(1)) == F.substring(b, at, F.lit(1)))
    swapped = (F.length(a) == F.length(b)) & (F.size(places) == 2) & (F.get(places, F.lit(1)) == at + 1) & crossed
    return (distance == 1) | F.when(distance == 2, swapped).otherwise(False)


def near_miss_barcodes(data: ReceiptData) -> DataFrame:
    """Item barcodes with the catalogue barcodes one typing error away.

    Two such codes agree once a character of either or both is left out, so an
    equi-join on these shorter forms finds every pair, and only pairs that meet
    there are compared in full.
    """
    coded = data.items.where(usable(F.col("barcode")).isNotNull()).groupBy("barcode").agg(F.count(F.lit(1)).alias("items"))
    catalogue = consolidate_brands(data.brands).select(F.col("barcode").alias("near_barcode"), F.col("name").alias("near_brand"))
    scanned = coded.select("barcode", "items", F.explode(shortened(F.col("barcode"))).alias("form"))
    offered = catalogue.select("near_barcode", "near_brand", F.explode(shortened(F.col("near_barcode"))).alias("form"))
    near = scanned.join(offered, "form").where("barcode != near_barcode").drop("form").distinct()
    near = near.where(one_error_apart(F.col("barcode"), F.col("near_barcode")))
    listed = catalogue.select(F.col("near_barcode").alias("barcode"), F.lit(True).alias("_listed"))
    return near.join(listed, "barcode", "left").select(
        "barcode", "near_barcode", "items", F.coalesce("_listed", F.lit(False)).alias("in_catalogue"), "near_brand"
    )
