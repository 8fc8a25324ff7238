"""Exact decimal arithmetic for reported money figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY, MONEY_SUM


def money_sum(c: Column) -> Column:
    """Sum of money, NULL when every value is NULL, as decimal(28,2)."""
    return F.sum(c).cast(MONEY_SUM)


def mean_2dp(c: Column) -> Column:
    """Exact mean of the non-null money values, rounded half away from zero to
    two decimals; NULL when there are none.

    Spark's ``avg`` on decimals rounds the quotient first, so a rounding of
    the rounded value could differ from rounding the exact mean.  Here the mean
    is computed in whole cents: ``q = (2|S| + n) div 2n`` with ``S`` the sum in
    cents and ``n`` the count, using only exact integer decimal arithmetic.
    """
    return rounded_mean(F.sum(c), F.count(c))


def rounded_mean(total: Column, count: Column) -> Column:
    """``mean_2dp`` from a sum and the count of its values."""
    n = count.cast("decimal(20,0)")
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    a = F.abs(cents) * F.lit(2) + n
    b = n * F.lit(2)
    q = (a - a % b) / b
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(100)).cast(MONEY))
