"""Percentiles selected by rank, against Spark's own aggregate."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.outliers import above_exact_percentile, exact_percentiles

PS = {"least": 0.0, "quarter": 0.25, "median": 0.5, "high": 0.99, "most": 1.0}


def amounts(spark):
    """Made-up amounts: ties, negative ones, wide spread, a group without any."""
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), str(round(rng.choice([-1, 1, 1]) * rng.lognormvariate(3, 3), 2))) for _ in range(3000)]
    rows += [("a", "12.50")] * 500 + [("a", None)] * 50 + [("none", None)] * 3 + [("one", "0.00")] + [("two", "-1.00"), ("two", "4.00")]
    return spark.createDataFrame(rows, "kind string, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_same_as_the_aggregate(spark, by):
    df = amounts(spark)
    plain = df.groupBy(*by).agg(*[F.percentile("amount", p).alias(name) for name, p in PS.items()])
    expected = {tuple(r[c] for c in by): [r[name] for name in PS] for r in plain.collect()}
    found = {tuple(r[c] for c in by): [r[name] for name in PS] for r in exact_percentiles(df, "amount", PS, by).collect()}
    assert found == expected


def test_nothing_is_above_the_percentile_of_no_rows(spark):
    none = amounts(spark).where("false")
    assert exact_percentiles(none, "amount", {"p": 0.5}).collect() == [(None,)]
    assert above_exact_percentile(none, "amount").count() == 0
