"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import fresh_dir

# Words are runs of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back: computed once, lineage cut, safe when executors are lost."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*columns: Column | str, seed: int | Column) -> Column:
    """A number in [0, 1) that depends only on the columns' values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), *columns), 11)
    return bits / F.lit(float(1 << 53))


def lookup(rows: DataFrame, table: DataFrame, on: list[str], small: int = 10_000) -> DataFrame:
    """Left join of ``rows`` to ``table``, which holds one row per key.

    NULL keys match each other.  The table is broadcast when a count shows at
    most ``small`` rows.  Otherwise only the entries of keys that hold more
    than a thousandth of the rows are broadcast, of which there are fewer than
    a thousand, and the other rows are joined by a shuffle.
    """
    names = {c: f"_key_{c}" for c in on}
    table = table.withColumnsRenamed(names)
    added = [c for c in table.columns if c not in names.values()]

    def same(other: DataFrame) -> list[Column]:
        return [rows[c].eqNullSafe(other[names[c]]) for c in on]

    if table.limit(small + 1).count() <= small:
        return rows.join(F.broadcast(table), same(table), "left").select(*rows.columns, *added)
    counts = rows.groupBy(*[F.col(c).alias(f"_hot_{c}") for c in on]).count()
    hot = stored(counts.where(F.col("count") > rows.count() / 1000).drop("count"), "hot-keys")
    hot_keys = [hot[f"_hot_{c}"].eqNullSafe(table[name]) for c, name in names.items()]
    hot_table = hot.join(table, hot_keys, "left").select(*[F.col(f"_hot_{c}").alias(name) for c, name in names.items()], *added)
    hot = hot.toDF(*names.values())
    spread = rows.join(F.broadcast(hot_table), same(hot_table), "inner").select(*rows.columns, *added)
    others = rows.join(F.broadcast(hot), same(hot), "left_anti")
    return spread.unionByName(others.join(table, same(table), "left").select(*rows.columns, *added))


def restrict(rows: DataFrame, ids: DataFrame, on: str, how: str = "left_semi", small: int = 200_000) -> DataFrame:
    """The rows whose ``on`` is in the one-column table ``ids`` of distinct
    numbers, or with ``how="left_anti"`` the others.  The ids are broadcast when
    a count shows at most ``small`` of them, a few megabytes."""
    ids = ids.toDF("_id")
    if ids.limit(small + 1).count() <= small:
        ids = F.broadcast(ids)
    return rows.join(ids, rows[on] == ids["_id"], how)


def text_slices(texts: pa.Array, size: int = 8 << 20) -> Iterator[list[str]]:
    """The texts in order as lists of about ``size`` bytes (a longer text
    comes alone); NULL reads as empty.  Bounds what a Python worker holds."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = held = 0
    for i, length in enumerate(lengths):
        if held and held + length > size:
            yield [t or "" for t in texts.slice(start, i - start).to_pylist()]
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield [t or "" for t in texts.slice(start).to_pylist()]
