"""Repeated keys and the rows that carry them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.profile import ratio


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "cnt") -> DataFrame:
    """Key values carried by more than one row, with their row count
    (NULL is one key value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def rows_with_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-null ``key`` appears on two or more rows."""
    shared = duplicate_keys(df.where(F.col(key).isNotNull()), [key]).select(key)
    return df.join(shared, key, "left_semi")


def duplicate_rate(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Share of distinct non-null ids that have a repeated ``keys`` tuple
    (NULL equals NULL inside the tuple).  One grouped aggregate, no self-join."""
    per_key = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = per_key.groupBy(id_col).agg(F.max(F.col("_n") > 1).alias("_repeated"))
    counts = per_id.agg(
        F.count_if(F.col("_repeated")).alias("num_duplicated_user_id"),
        F.count(F.lit(1)).alias("num_total_user_id"),
    )
    return counts.select(
        "num_duplicated_user_id",
        "num_total_user_id",
        ratio(F.col("num_duplicated_user_id"), F.col("num_total_user_id")).alias("duplicated_pct"),
    )
