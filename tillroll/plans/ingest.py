"""From landed JSON lines to typed tables.

Every landed line is classified (blank, malformed, valid) and valid lines are
read into typed columns in one projection.  Receipts arrive in versions: the
current receipt is the version with the greatest ``modifyDate`` (NULL lowest),
then the latest landing time, then the greatest ``(src_file, line_no)``.  The
item list travels with its version, so current items are the flattened list of
the chosen version and never need a join back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import json as J
from tillroll.functions.dates import from_epoch_ms
from tillroll.schemas import (
    BRAND_FIELDS,
    ITEM_FIELDS,
    LINE_KEY,
    RECEIPT_COLUMNS,
    RECEIPT_FIELDS,
    USER_FIELDS,
    Field,
)

ITEMS = "items"
VERSION_KEY = ["modify_ms", "loaded_at", "src_file", "line_no"]


# How each kind of field is read out of the document before conversion.
RAW_DDL = {
    "text": "string",
    "flag": "variant",
    "money": "string",
    "count": "string",
    "timestamp": "string",
    "date": "string",
}


def struct_ddl(fields: tuple[Field, ...]) -> str:
    """DDL of a struct that mirrors the documents' nesting for ``fields``."""
    tree: dict = {}
    for f in fields:
        node = tree
        for k in f.keys[:-1]:
            node = node.setdefault(k, {})
        node[f.keys[-1]] = f

    def render(node: dict) -> str:
        parts = [f"`{k}` {render(v) if isinstance(v, dict) else RAW_DDL[v.kind]}" for k, v in node.items()]
        return "struct<" + ", ".join(parts) + ">"

    return render(tree)


def read_struct(v: Column, fields: tuple[Field, ...], path: str = J.DOC) -> Column:
    """All ``fields`` of the object at ``path`` in one variant-to-struct cast.

    Keys match case-sensitively; a value that cannot be read as its field's
    type gives NULL for that field only.  One cast walks the object once,
    which is cheaper than one path lookup per field.
    """
    return F.try_variant_get(v, path, struct_ddl(fields))


def typed(raw: Column, field: Field) -> Column:
    """Convert a field read by ``read_struct`` to its column type."""
    col = raw
    for k in field.keys:
        col = col.getField(k)
    kind = field.kind
    if kind == "flag":
        token = F.to_json(col)
        col = F.when(token == "true", F.lit(True)).when(token == "false", F.lit(False))
    elif kind == "money":
        col = col.try_cast("decimal(18,2)")
    elif kind == "count":
        col = J.whole_number(col)
    elif kind == "timestamp":
        col = from_epoch_ms(J.whole_number(col))
    elif kind == "date":
        col = from_epoch_ms(J.whole_number(col)).cast("date")
    return col.cast(field.data_type).alias(field.name)


def typed_columns(raw: Column, fields: tuple[Field, ...]) -> list[Column]:
    return [typed(raw, f) for f in fields]


def computed_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, computed by a one-row generator.

    Written as a plain projection, the optimizer would push later filters on
    these columns below it and copy the expression into the filter, so an
    expensive parse or cast would run twice per row.  A generator's output
    cannot be pushed through, so each expression runs once.
    """
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Landed rows with the parsed document ``v`` and ``line_kind``; rows that
    have them already stay as they are."""
    if "line_kind" in raw.columns:
        return raw
    parsed = computed_once(raw, raw.columns, v=J.parse_line(F.col("doc")))
    return parsed.withColumn("line_kind", J.line_kind(F.col("doc"), F.col("v")))


def valid_lines(raw: DataFrame) -> DataFrame:
    return classify_lines(raw).where(F.col("line_kind") == J.VALID)


def drop_landing_repeats(df: DataFrame) -> DataFrame:
    """One row per landed line.

    Repeats of ``(src_file, line_no)`` are full copies of the row, so a
    distinct over the typed row equals a distinct over the line key; it plans
    as a hash aggregate that drops repeats map-side before the shuffle.
    """
    return df.distinct()


def typed_users(lines: DataFrame) -> DataFrame:
    """Valid user lines as typed rows (landing repeats included)."""
    raw = computed_once(valid_lines(lines), LINE_KEY, d=read_struct(F.col("v"), USER_FIELDS))
    return raw.select(*LINE_KEY, *typed_columns(F.col("d"), USER_FIELDS))


def parse_users(user_docs: DataFrame) -> DataFrame:
    """Typed users, one row per valid line; repeated users stay."""
    return drop_landing_repeats(typed_users(user_docs))


def parse_brands(brand_docs: DataFrame) -> DataFrame:
    """Typed brand rows, one per valid line; shared barcodes and names stay."""
    raw = computed_once(valid_lines(brand_docs), LINE_KEY, d=read_struct(F.col("v"), BRAND_FIELDS))
    return drop_landing_repeats(raw.select(*LINE_KEY, *typed_columns(F.col("d"), BRAND_FIELDS)))


ITEM_LIST_PATH = J.json_path("rewardsReceiptItemList")
MODIFY_FIELD = Field("modify_ms", ("modifyDate", "$date"), "count")


def parse_receipt_lines(receipt_docs: DataFrame, with_items: bool = True) -> DataFrame:
    """Every valid receipt line (landing repeats included) with its header
    columns, the version key and, unless left out, the item list.

    Items stay as read from the document (flags still variants) until they are
    flattened: converting after the explode keeps the per-item work inside
    the generated code of a flat projection.
    """
    v = F.col("v")
    items = {ITEMS: F.try_variant_get(v, ITEM_LIST_PATH, "array<" + struct_ddl(ITEM_FIELDS) + ">")} if with_items else {}
    raw = computed_once(valid_lines(receipt_docs), [*LINE_KEY, "loaded_at"], d=read_struct(v, RECEIPT_FIELDS), **items)
    return raw.select(
        *LINE_KEY,
        "loaded_at",
        typed(F.col("d"), MODIFY_FIELD),
        *typed_columns(F.col("d"), RECEIPT_FIELDS),
        *items,
    )


def receipt_versions(receipt_lines: DataFrame) -> DataFrame:
    """Typed receipt headers, one row per valid line (all versions).  A line
    that landed again later counts once, with its first landing time."""
    headers = receipt_lines.groupBy(*LINE_KEY, *RECEIPT_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    return headers.select(*LINE_KEY, "loaded_at", *RECEIPT_COLUMNS)


def receipt_line_items(receipt_lines: DataFrame) -> DataFrame:
    """Items of every valid line with their 1-based position."""
    exploded = receipt_lines.select(*LINE_KEY, "receipt_id", F.posexplode(ITEMS).alias("pos", "item"))
    flat = exploded.select(
        *LINE_KEY,
        (F.col("pos") + 1).cast("int").alias("item_index"),
        "receipt_id",
        *typed_columns(F.col("item"), ITEM_FIELDS),
    )
    return drop_landing_repeats(flat)


def newest_first() -> list[Column]:
    """Version order, newest first: modifyDate (NULL lowest), landing time,
    then the line's file and number."""
    return [
        F.col("modify_ms").desc_nulls_last(),
        F.col("loaded_at").desc_nulls_last(),
        F.col("src_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]


def oldest_first() -> list[Column]:
    """The reverse of ``newest_first``."""
    return [
        F.col("modify_ms").asc_nulls_first(),
        F.col("loaded_at").asc_nulls_first(),
        F.col("src_file").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
    ]


def current_versions(receipt_lines: DataFrame) -> DataFrame:
    """One row per non-null receipt id: the newest version, with its items.

    One shuffle on ``receipt_id``; the sort inside each partition spills, so a
    receipt with many versions or a very wide item list does not need memory
    beyond one row.
    """
    w = Window.partitionBy("receipt_id").orderBy(*newest_first())
    ranked = receipt_lines.where(F.col("receipt_id").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def current_receipts(current: DataFrame) -> DataFrame:
    return current.select(*RECEIPT_COLUMNS)


def flatten_items(current: DataFrame, *carry: str) -> DataFrame:
    """Items of the current versions: ``receipt_id``, ``item_index`` and the
    item columns, plus any header columns named in ``carry``.  An absent,
    null or empty list gives no row; ``[{}]`` gives one row of NULLs."""
    exploded = current.select("receipt_id", *carry, F.posexplode(ITEMS).alias("pos", "item"))
    return exploded.select(
        "receipt_id",
        (F.col("pos") + 1).cast("int").alias("item_index"),
        *typed_columns(F.col("item"), ITEM_FIELDS),
        *carry,
    )
