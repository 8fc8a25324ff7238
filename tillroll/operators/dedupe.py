"""Keep one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``.  Unlike
    ``dropDuplicates`` the survivor is chosen, not arbitrary.  Spark plans the
    ``row_number() == 1`` filter with a partial group limit before the shuffle,
    so repeats are dropped map-side."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
