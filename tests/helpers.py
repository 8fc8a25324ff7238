"""Build small landing tables from JSON lines written in a test."""

from __future__ import annotations

import datetime as dt
import json

from tillroll.plans.data import ReceiptData

LANDING = "src_file string, line_no bigint, loaded_at timestamp, doc string"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def lines(spark, docs, src="export/file-1.json", start=1, loaded=None):
    """One landing row per doc (dicts are dumped as JSON, strings kept)."""
    rows = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        at = loaded[i] if loaded else T0 + dt.timedelta(seconds=i)
        rows.append((src, start + i, at, text))
    return spark.createDataFrame(rows, LANDING)


def empty(spark):
    return spark.createDataFrame([], LANDING)


def bundle(spark, users=(), brands=(), receipts=()):
    def frame(docs, src):
        return lines(spark, list(docs), src) if docs else empty(spark)
    return ReceiptData(frame(users, "users/u.json"), frame(brands, "brands/b.json"), frame(receipts, "receipts/r.json"))


def oid(x):
    return {"$oid": x}


def date(ms):
    return {"$date": ms}
