"""Matching the first words of a text against a list of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import words


def name_keys(names: DataFrame, name_col: str, max_words: int) -> DataFrame:
    """Distinct match keys of the names: lower-cased words joined by single
    spaces, with the word count and the least name (code-point order) that
    gives each key.  Names longer than ``max_words`` can never match."""
    w = words(F.lower(F.col(name_col)))
    keyed = names.where(F.col(name_col).isNotNull()).select(
        F.array_join(w, " ").alias("key"), F.size(w).alias("n_words"), F.col(name_col).alias("name")
    )
    keyed = keyed.where((F.col("n_words") >= 1) & (F.col("n_words") <= max_words))
    return keyed.groupBy("key", "n_words").agg(F.min("name").alias("name"))


def longest_leading_name(texts: DataFrame, text_col: str, names: DataFrame, name_col: str,
                         max_words: int = 4, out_col: str = "match") -> DataFrame:
    """Adds ``out_col``: the name whose words equal the most leading words of
    the text (1 to ``max_words``, ignoring case); ties go to the least name.

    Each prefix length is one equi-join against the names of that length, so
    no pairs are formed beyond true matches and, with a catalogue small enough
    to broadcast, no shuffle happens at all.  Texts keep their rows.
    """
    keys = name_keys(names, name_col, max_words)
    tw = words(F.lower(F.col(text_col)))
    out = texts.withColumn("_w", tw)
    matched = []
    for n in range(max_words, 0, -1):
        prefix = F.when(F.size("_w") >= n, F.array_join(F.slice("_w", 1, n), " "))
        out = out.withColumn(f"_p{n}", prefix)
        by_len = keys.where(F.col("n_words") == n).select(F.col("key").alias(f"_p{n}"), F.col("name").alias(f"_m{n}"))
        out = out.join(by_len, f"_p{n}", "left")
        matched.append(F.col(f"_m{n}"))
    helper = ["_w"] + [f"_p{n}" for n in range(1, max_words + 1)] + [f"_m{n}" for n in range(1, max_words + 1)]
    return out.withColumn(out_col, F.coalesce(*matched)).drop(*helper)
