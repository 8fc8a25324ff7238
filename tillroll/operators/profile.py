"""Null profiles: how many values each column holds and lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``total_rows``, then ``non_null_<c>`` for each column, then
    ``missing_<c>``.  One pass; an empty table gives zeros."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(c)).alias(f"non_null_{c}") for c in cols],
    )
    return agg.select(
        "total_rows",
        *[f"non_null_{c}" for c in cols],
        *[(F.col("total_rows") - F.col(f"non_null_{c}")).alias(f"missing_{c}") for c in cols],
    )


def null_profile_long(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """The same profile as one row per column: ``table_name``,
    ``column_name``, ``total_rows``, ``non_null``, ``missing``,
    ``missing_rate`` (NULL for an empty table)."""
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = wide.select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols])).alias("p"),
    )
    return long.select(
        "table_name",
        F.col("p.column_name").alias("column_name"),
        "total_rows",
        F.col("p.non_null").alias("non_null"),
        (F.col("total_rows") - F.col("p.non_null")).alias("missing"),
        F.try_divide((F.col("total_rows") - F.col("p.non_null")).cast("double"), F.col("total_rows").cast("double")).alias("missing_rate"),
    )


def ratio(numerator, denominator):
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
