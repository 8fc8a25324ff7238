"""Typed rows rendered back to JSON documents and parsed again give the same
rows: users, and current receipts with their items."""

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.plans.data import ReceiptData
from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS, USER_FIELDS


def epoch_ms(c: Column) -> Column:
    """Epoch milliseconds of a zoneless timestamp or date, from calendar
    fields only (no session time zone involved)."""
    t = c.cast("timestamp_ntz")
    day_ms = F.unix_date(t.cast("date")).cast("bigint") * 86_400_000
    seconds = F.date_part(F.lit("SECOND"), t) * 1000
    return day_ms + F.hour(t) * 3_600_000 + F.minute(t) * 60_000 + F.floor(seconds).cast("bigint")


def render(fields, row_col=F.col) -> Column:
    """A struct shaped like the export documents for ``fields``."""
    tree = {}
    for f in fields:
        node = tree
        for k in f.keys[:-1]:
            node = node.setdefault(k, {})
        value = row_col(f.name)
        if f.kind in ("timestamp", "date"):
            value = epoch_ms(value)
        node[f.keys[-1]] = value

    def build(node):
        return F.struct(*[(build(v) if isinstance(v, dict) else v).alias(k) for k, v in node.items()])
    return build(tree)


def as_lines(df, doc: Column):
    return df.select(
        F.lit("round/trip.json").alias("src_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.current_timestamp().alias("loaded_at"),
        F.to_json(doc).alias("doc"),
    )


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return ReceiptData.from_landing(spark, sf_small)


def test_users_round_trip(spark, data):
    users = data.users.drop("src_file", "line_no")
    again = ReceiptData(user_docs=as_lines(users, render(USER_FIELDS))).users.drop("src_file", "line_no")
    assert again.count() == users.count()
    assert again.exceptAll(users).count() == 0


def test_receipts_and_items_round_trip(spark, data):
    current = data.current
    flags = {f.name for f in ITEM_FIELDS if f.kind == "flag"}
    json_key = {f.name: f.keys[0] for f in ITEM_FIELDS}

    def item_value(e, name):
        value = e[json_key[name]]
        if name in flags:
            token = F.to_json(value)
            return F.when(token == "true", True).when(token == "false", False)
        return value

    item_doc = F.transform("items", lambda e: render(ITEM_FIELDS, lambda name: item_value(e, name)))
    header = render(RECEIPT_FIELDS)
    doc = F.struct(*[header[k].alias(k) for k in {f.keys[0]: None for f in RECEIPT_FIELDS}],
                   item_doc.alias("rewardsReceiptItemList"))
    again = ReceiptData(receipt_docs=as_lines(current, doc))
    assert again.receipts.count() == data.receipts.count()
    assert again.receipts.exceptAll(data.receipts).count() == 0
    assert again.items.exceptAll(data.items).count() == 0
    assert again.items.count() == data.items.count()
