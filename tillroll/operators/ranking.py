"""Top-k, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.  Sort and limit stay adjacent, so
    Spark keeps only ``k`` rows per partition and merges them once
    (``TakeOrderedAndProject``) instead of sorting everything."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread_by: str | None = None,
    spread: int = 16,
) -> DataFrame:
    """Rows ranked 1..k within each group (no shared ranks), with the rank.

    With ``spread_by`` the ranking runs in two steps: first within
    ``spread`` sub-groups hashed on that column, keeping ``k`` rows each, then
    over the survivors.  A group with millions of rows is thus ranked by many
    tasks, and the final window sees at most ``k * spread`` rows per group.
    ``order`` must be a total order for ranks to be deterministic.
    """
    if spread_by is not None:
        bucket = F.pmod(F.hash(F.col(spread_by)), F.lit(spread))
        staged = df.withColumn("_bucket", bucket)
        w1 = Window.partitionBy(*groups, "_bucket").orderBy(*order)
        df = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_bucket")
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
