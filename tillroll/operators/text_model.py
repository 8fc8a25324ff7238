"""A word n-gram classifier learned with grouped counts.

Training counts, for every n-gram of the lower-cased text, how often each
label goes with it.  Each n-gram keeps its most frequent label (ties: the
least label), its *purity* (that label's share of the n-gram's rows) and its
*support* (rows).  A text is labelled by its single most telling n-gram:
highest purity, then highest support, then the longer n-gram, then the least
n-gram.  Texts with no known n-gram get the most frequent training label.

Everything is a grouped aggregate or an equi-join on the n-gram, so training
and prediction scale with the data; the model has one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import words
from tillroll.operators.dedupe import keep_first
from tillroll.operators.outliers import threshold


def with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Adds ``_words``: the lower-cased words of the text, split once."""
    return df.withColumn("_words", words(F.lower(F.col(text_col))))


def ngrams(w: Column, max_n: int = 2) -> Column:
    """Distinct n-grams (1 to ``max_n`` words) of a word array column."""
    grams = []
    for n in range(1, max_n + 1):
        idx = F.sequence(F.lit(1), F.greatest(F.size(w) - n + 1, F.lit(0)))
        grams.append(F.transform(F.filter(idx, lambda i: i >= 1), lambda i: F.array_join(F.slice(w, i, n), " ")))
    return F.array_distinct(F.flatten(F.array(*grams)))


def fit(train: DataFrame, text_col: str, label_col: str, max_n: int = 2) -> DataFrame:
    """Model rows: ``gram``, ``label``, ``purity``, ``support``, ``gram_words``."""
    rows = with_words(train.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()), text_col)
    exploded = rows.select(F.explode(ngrams(F.col("_words"), max_n)).alias("gram"), F.col(label_col).alias("label"))
    pair = exploded.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("hits"))
    totals = pair.groupBy("gram").agg(F.sum("hits").alias("support"))
    best = keep_first(pair, ["gram"], [F.col("hits").desc(), F.col("label").asc()])
    model = best.join(totals, "gram")
    return model.select(
        "gram", "label",
        (F.col("hits") / F.col("support")).alias("purity"),
        "support",
        F.size(F.split("gram", " ")).alias("gram_words"),
    )


def most_frequent_label(train: DataFrame, label_col: str) -> Column:
    """The most frequent non-null label (ties: the least), as a scalar."""
    counts = train.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    return threshold(counts, F.min_by(F.col(label_col), F.struct(-F.col("n"), F.col(label_col))))


def predict(model: DataFrame, rows: DataFrame, keys: Sequence[str], text_col: str,
            default: Column, out_col: str = "prediction", max_n: int = 2) -> DataFrame:
    """``keys`` and ``out_col`` for each row of ``rows``."""
    grams = with_words(rows, text_col).select(*keys, F.explode_outer(ngrams(F.col("_words"), max_n)).alias("gram"))
    scored = grams.join(model, "gram", "left")
    order = [
        F.col("purity").desc_nulls_last(),
        F.col("support").desc_nulls_last(),
        F.col("gram_words").desc_nulls_last(),
        F.col("gram").asc_nulls_last(),
    ]
    best = keep_first(scored, list(keys), order)
    return best.select(*keys, F.coalesce(F.col("label"), default).alias(out_col))
