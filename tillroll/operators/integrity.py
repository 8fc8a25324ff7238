"""Referential integrity between tables, and header/line reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct child key values that no parent row carries.  A NULL child key
    matches nothing, so it is reported once."""
    keys = child.select(key).distinct()
    pk = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return keys.join(pk, key, "left_anti")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-null key that no parent row carries."""
    pk = parent.select(key).where(F.col(key).isNotNull())
    return child.where(F.col(key).isNotNull()).join(pk, key, "left_anti")


def left_join_non_null(left: DataFrame, right: DataFrame, key: str, spread: int = 1024) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``; a NULL key matches nothing.

    When a large share of keys is NULL, a shuffle join would send all of them
    to one partition.  The join therefore also matches a salt of ``spread``
    values: hashed from the key, or from the row for NULL left keys.  NULL-key
    rows still match nothing, but they are spread over partitions, and the left
    side is computed once.  A constant salt on the right would not do: Spark
    takes constants out of the join's keys.
    """
    row_hash = F.hash(*[F.col(c) for c in left.columns])
    key_hash = F.hash(F.col(key))
    salted_left = left.withColumn("_salt", F.pmod(F.when(F.col(key).isNull(), row_hash).otherwise(key_hash), F.lit(spread)))
    salted_right = right.where(F.col(key).isNotNull()).withColumn("_salt", F.pmod(key_hash, F.lit(spread)))
    joined = salted_left.join(salted_right, [key, "_salt"], "left")
    return joined.select(*left.columns, *[c for c in right.columns if c != key])


def reconcile(lines: DataFrame, key: str, total: str, part: str, rolled: str, out_type: str | None = None) -> DataFrame:
    """Keys whose ``total``, which each of their lines carries, differs from the
    sum of the lines' ``part``.  A NULL total or sum has nothing to compare."""
    summed = F.sum(part).cast(out_type) if out_type else F.sum(part)
    sums = lines.groupBy(key).agg(F.max(total).alias(total), summed.alias(rolled))
    return sums.where(F.col(total) != F.col(rolled))


def classify_by_key(child: DataFrame, parent: DataFrame, key: str, classes: Sequence[str] = ("no_key", "matched", "unmatched")) -> DataFrame:
    """Each child row with a ``coverage`` class: no key, key found in parent,
    key not found.  Parent keys are reduced to distinct values first, so a
    key repeated in the parent never multiplies child rows."""
    no_key, matched, unmatched = classes
    pk = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_found", F.lit(True))
    joined = left_join_non_null(child, pk, key)
    coverage = (
        F.when(F.col(key).isNull(), F.lit(no_key))
        .when(F.col("_found"), F.lit(matched))
        .otherwise(F.lit(unmatched))
    )
    return joined.withColumn("coverage", coverage).drop("_found")
