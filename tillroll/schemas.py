"""Typed tables: their columns, Spark types and JSON paths.

Each field names the path of its value inside a document and a *kind* that
says how the raw JSON value is read (see ``tillroll.functions.json``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
# Sums of money keep two decimals and widen by ten digits, as Spark does.
MONEY_SUM = DecimalType(28, 2)

KIND_TYPES: dict[str, DataType] = {
    "text": StringType(),
    "flag": BooleanType(),
    "money": MONEY,
    "count": LongType(),
    "timestamp": TimestampNTZType(),
    "date": DateType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    keys: tuple[str, ...]
    kind: str

    @property
    def data_type(self) -> DataType:
        return KIND_TYPES[self.kind]


def _f(name: str, path: str, kind: str) -> Field:
    return Field(name, tuple(path.split(".")), kind)


USER_FIELDS = (
    _f("user_id", "_id.$oid", "text"),
    _f("active", "active", "flag"),
    _f("created_date", "createdDate.$date", "timestamp"),
    _f("last_login", "lastLogin.$date", "timestamp"),
    _f("role", "role", "text"),
    _f("sign_up_source", "signUpSource", "text"),
    _f("state", "state", "text"),
)

BRAND_FIELDS = (
    _f("brand_id", "_id.$oid", "text"),
    _f("barcode", "barcode", "text"),
    _f("brand_code", "brandCode", "text"),
    _f("category", "category", "text"),
    _f("category_code", "categoryCode", "text"),
    _f("cpg_id", "cpg.$id.$oid", "text"),
    _f("cpg_ref", "cpg.$ref", "text"),
    _f("name", "name", "text"),
    _f("top_brand", "topBrand", "flag"),
)

RECEIPT_FIELDS = (
    _f("receipt_id", "_id.$oid", "text"),
    _f("bonus_points_earned", "bonusPointsEarned", "count"),
    _f("bonus_points_reason", "bonusPointsEarnedReason", "text"),
    _f("create_date", "createDate.$date", "date"),
    _f("date_scanned", "dateScanned.$date", "date"),
    _f("finished_date", "finishedDate.$date", "date"),
    _f("modify_date", "modifyDate.$date", "date"),
    _f("points_awarded_date", "pointsAwardedDate.$date", "date"),
    _f("points_earned", "pointsEarned", "money"),
    _f("purchase_date", "purchaseDate.$date", "date"),
    _f("purchased_item_count", "purchasedItemCount", "count"),
    _f("rewards_receipt_status", "rewardsReceiptStatus", "text"),
    _f("total_spent", "totalSpent", "money"),
    _f("user_id", "userId", "text"),
)

ITEM_FIELDS = (
    _f("barcode", "barcode", "text"),
    _f("description", "description", "text"),
    _f("final_price", "finalPrice", "money"),
    _f("item_price", "itemPrice", "money"),
    _f("needs_review", "needsReview", "flag"),
    _f("partner_item_id", "partnerItemId", "text"),
    _f("prevent_target_gap_points", "preventTargetGapPoints", "flag"),
    _f("quantity_purchased", "quantityPurchased", "count"),
    _f("user_flagged_barcode", "userFlaggedBarcode", "text"),
    _f("user_flagged_new_item", "userFlaggedNewItem", "flag"),
    _f("user_flagged_price", "userFlaggedPrice", "money"),
    _f("user_flagged_quantity", "userFlaggedQuantity", "count"),
)

USER_COLUMNS = [f.name for f in USER_FIELDS]
BRAND_COLUMNS = [f.name for f in BRAND_FIELDS]
RECEIPT_COLUMNS = [f.name for f in RECEIPT_FIELDS]
ITEM_COLUMNS = [f.name for f in ITEM_FIELDS]
# Where a line came from; every typed row keeps it.
LINE_KEY = ["src_file", "line_no"]

# The three landing tables, one per export.
LANDING_TABLES = ("user_docs", "brand_docs", "receipt_docs")
