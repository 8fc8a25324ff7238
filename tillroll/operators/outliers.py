"""Thresholds from percentiles, and the rows above them.

The threshold is a one-row result used as a scalar subquery, so the filter
needs no join.  ``exact_percentiles`` selects by rank and suits columns with
any number of distinct values.  ``exact_percentile`` is a plain aggregate that
holds one counter per distinct value in a single task, for columns with few of
them, such as days.  The approximate form keeps a fixed-size sketch instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(values: Column, p: float) -> Column:
    """Exact, linearly interpolated percentile of the non-null values."""
    return F.percentile(values.cast("double"), F.lit(p))


def exact_percentiles(df: DataFrame, col: str, wanted: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``col``, one row per group
    (a single row without ``by``) and one column per entry of ``wanted``.

    Equal values are counted first.  Summed over ranges a thousandth of their
    size wide, the counts tell which ranges hold the ranks in question, and
    only the values in those are put in order.  NULL is left out; a group
    without values has NULL percentiles.  ``col`` holds numbers other than NaN.
    """
    value = F.col("_value")
    counts = df.groupBy(*by, F.col(col).cast("double").alias("_value")).agg(F.count(col).alias("_n"))
    counts = counts.withColumn("_range", (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 1000)).cast("bigint"))

    def holds(rank: Column) -> Column:
        return (F.col("_upto") - F.col("_n") <= rank) & (rank < F.col("_upto"))

    def place(p: float) -> Column:
        return (F.col("_all") - 1) * F.lit(p)

    ranges = counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*by)
    so_far = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select("*", F.sum("_n").over(so_far).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    needed = F.col("_range").isNull()  # keeps groups without values
    for p in wanted.values():
        needed |= holds(F.floor(place(p))) | holds(F.ceil(place(p)))
    keys = [*by, "_range"]
    ranges = ranges.where(needed).select(
        *[F.col(c).alias(f"_key_{i}") for i, c in enumerate(keys)], (F.col("_upto") - F.col("_n")).alias("_before"), "_all"
    )
    values = counts.join(ranges, [counts[c].eqNullSafe(ranges[f"_key_{i}"]) for i, c in enumerate(keys)])
    in_range = Window.partitionBy(*keys).orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("_upto", F.col("_before") + F.sum("_n").over(in_range))

    def percentile(p: float) -> Column:
        low, high = (F.max(F.when(holds(end(place(p))), value)) for end in (F.floor, F.ceil))
        share = F.max(place(p) - F.floor(place(p)))
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return values.groupBy(*by).agg(*[percentile(p).alias(name) for name, p in wanted.items()])


def percentile_threshold(df: DataFrame, col: str, p: float) -> Column:
    """The exact ``p`` percentile of ``col`` as a scalar subquery column."""
    return exact_percentiles(df, col, {"threshold": p}).scalar()


def approx_percentile(values: Column, p: float, accuracy: int = 10_000) -> Column:
    """A value whose rank is within ``n / accuracy`` of ``p * n``."""
    return F.percentile_approx(values, F.lit(p), F.lit(accuracy))


def threshold(df: DataFrame, stat: Column) -> Column:
    """A one-row aggregate over ``df`` as a scalar subquery column."""
    return df.agg(stat.alias("threshold")).scalar()


def above_exact_percentile(df: DataFrame, col: str, p: float = 0.99) -> DataFrame:
    """Rows whose ``col`` is strictly above its exact ``p`` percentile."""
    return df.where(F.col(col).cast("double") > percentile_threshold(df, col, p))


def above_approx_percentile(df: DataFrame, col: str, p: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Rows whose ``col`` is strictly above an approximate ``p`` percentile."""
    t = threshold(df, approx_percentile(F.col(col), p, accuracy))
    return df.where(F.col(col) > t)
