"""Brands read from item descriptions: attribution of items whose barcode
is unknown, proposals for the catalogue, and learned brand and category
classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import text_model
from tillroll.operators.components import connected_components, with_component_size
from tillroll.operators.dedupe import keep_first
from tillroll.operators.integrity import left_join_non_null
from tillroll.operators.text_match import longest_leading_name
from tillroll.functions.text import folded_name
from tillroll.plans.cleaning import consolidate_brands
from tillroll.plans.data import ReceiptData


def unmatched_items(data: ReceiptData) -> DataFrame:
    """Items whose barcode is NULL or carried by no brand row (one pass over
    the items: a left join to the known barcodes, keeping rows that found
    none)."""
    known = data.brands.where(F.col("barcode").isNotNull()).select("barcode").distinct().withColumn("_known", F.lit(True))
    return left_join_non_null(data.items, known, "barcode").where(F.col("_known").isNull()).drop("_known")


def brand_from_description(data: ReceiptData, max_words: int = 4) -> DataFrame:
    """Unmatched items with a description, attributed to the brand name whose
    words equal the most leading words of the description (1 to
    ``max_words``, ignoring case; ties to the least name)."""
    candidates = unmatched_items(data).where(F.col("description").isNotNull()).select(
        "receipt_id", "item_index", "barcode", "description"
    )
    matched = longest_leading_name(candidates, "description", data.brands, "name", max_words, "inferred_brand")
    return matched.where(F.col("inferred_brand").isNotNull()).select(
        "receipt_id", "item_index", "description", "inferred_brand"
    )


def propose_brand_entries(data: ReceiptData) -> DataFrame:
    """For each unknown non-null barcode with attributed items: the brand most
    often inferred for it (ties: least name), its supporting items, and all
    items and receipts on that barcode."""
    inferred = brand_from_description(data).join(
        data.items.select("receipt_id", "item_index", "barcode"), ["receipt_id", "item_index"]
    ).where(F.col("barcode").isNotNull())
    votes = inferred.groupBy("barcode", "inferred_brand").agg(F.count(F.lit(1)).alias("supporting_items"))
    best = keep_first(votes, ["barcode"], [F.col("supporting_items").desc(), F.col("inferred_brand").asc()])
    on_barcode = data.items.where(F.col("barcode").isNotNull()).join(best.select("barcode"), "barcode", "left_semi")
    totals = on_barcode.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("receipt_id").alias("receipts")
    )
    return best.join(totals, "barcode").select(
        "barcode", F.col("inferred_brand").alias("proposed_brand"), "supporting_items", "items", "receipts"
    )


def brand_entity_groups(data: ReceiptData) -> DataFrame:
    """Brand ids linked by a shared barcode or the same name (trimmed,
    lower-cased), transitively: each id with its entity (least id) and the
    entity's size."""
    b = data.brands.where(F.col("brand_id").isNotNull())
    by_code = b.where(F.col("barcode").isNotNull()).select(
        F.col("brand_id").alias("node"), F.concat(F.lit("b:"), F.col("barcode")).alias("key")
    )
    by_name = b.where(F.col("name").isNotNull()).select(
        F.col("brand_id").alias("node"), F.concat(F.lit("n:"), folded_name(F.col("name"))).alias("key")
    )
    alone = b.select(F.col("brand_id").alias("node"), F.concat(F.lit("i:"), F.col("brand_id")).alias("key"))
    comps = with_component_size(connected_components(by_code.unionByName(by_name).unionByName(alone)), "node")
    return comps.select(
        F.col("node").alias("brand_id"), F.col("component").alias("entity_id"), F.col("size").alias("entity_size")
    )


def _labeled_items(data: ReceiptData, label: str) -> DataFrame:
    brands = consolidate_brands(data.brands).select("barcode", F.col(label).alias("label"))
    items = data.items.where(F.col("description").isNotNull() & F.col("barcode").isNotNull())
    return items.join(brands, "barcode", "inner").select("receipt_id", "item_index", "description", "label")


def learned_from_description(data: ReceiptData, label: str, out_col: str, require_label: bool) -> DataFrame:
    """Train on brand-matched items (label = the consolidated brand's
    ``label`` column) except held-out receipts (id ending in 'f'); predict for
    unmatched items with a description and for every held-out item."""
    labeled = _labeled_items(data, label)
    if require_label:
        labeled = labeled.where(F.col("label").isNotNull())
    held = F.col("receipt_id").endswith("f")
    train = labeled.where(~held)
    model = text_model.fit(train, "description", "label")
    default = text_model.most_frequent_label(train, "label")
    targets = unmatched_items(data).where(F.col("description").isNotNull()).select(
        "receipt_id", "item_index", "description", F.lit(False).alias("held_out")
    )
    holdout = labeled.where(held).select("receipt_id", "item_index", "description", F.lit(True).alias("held_out"))
    rows = targets.unionByName(holdout)
    pred = text_model.predict(model, rows, ["receipt_id", "item_index", "held_out"], "description", default, out_col)
    return pred.select("receipt_id", "item_index", out_col, "held_out")


def learned_brand(data: ReceiptData) -> DataFrame:
    return learned_from_description(data, "name", "predicted_brand", require_label=False)


def learned_category(data: ReceiptData) -> DataFrame:
    return learned_from_description(data, "category", "predicted_category", require_label=True)


def holdout_accuracy(predictions: DataFrame, data: ReceiptData, label: str, out_col: str) -> DataFrame:
    """Share of held-out rows whose prediction equals their label."""
    truth = _labeled_items(data, label).select("receipt_id", "item_index", "label")
    held = predictions.where("held_out").join(truth, ["receipt_id", "item_index"])
    return held.agg(F.avg(F.when(F.col(out_col) == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"), F.count(F.lit(1)).alias("rows"))
