"""Mixing sources to target weights.

Each source should contribute a share of the words set by its weight.  The
words per source are summed first; target over size is the source's
repetition rate.  A document is then taken floor(rate) times, plus once more
with a probability equal to the fraction, decided by a seeded hash of its id.

One such draw can leave a source with few or uneven documents far from its
target.  So the words that each of several seeds would give are summed in one
pass, and every source uses the seed that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, lookup, read_table, stored, uniform


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Gives the sources, ordered by code point with NULL last, the weights in
    turn.  ``sources`` has one row per source, so the single sort stays small."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, place % len(weights)))


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target``: the words each source should give.

    ``sources`` has ``source``, ``source_size`` and ``weight``.  All sizes
    together are shared by weight; a target stops at ``most`` times its
    source's size, and the excess is shared again among the others until no
    target is above its stop.  Each pass is one aggregate over the sources;
    without words or weights all targets are 0.
    """
    ceiling = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= ceiling
        fixed, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, ceiling)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
        ).first()
        raised = (total - fixed) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * level, ceiling))
        level = raised


def repetition(seed: int | Column) -> Column:
    """How often a document with its source's figures is taken under ``seed``."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    extra = uniform(F.col("doc_id"), seed=seed) < rate - F.floor(rate)
    return F.floor(rate) + extra.cast("bigint")


def with_seeds(sized: DataFrame, targets: DataFrame, seed: int = 17, draws: int = 64) -> DataFrame:
    """Adds ``seed`` to ``targets``: of ``draws`` seeds from ``seed`` on, the one
    whose draw gives the source's words nearest to its target."""
    drawn = lookup(sized.select("doc_id", "source", "size"), targets, ["source"])
    words = [F.sum(F.col("size") * repetition(seed + i)).alias(f"words_{i}") for i in range(draws)]
    sums = drawn.groupBy("source").agg(F.first("target").alias("aim"), *words)
    misses = F.array(*[F.struct(F.abs(F.col(f"words_{i}") - F.col("aim")), F.lit(seed + i).alias("seed")) for i in range(draws)])
    # One row per source.
    return lookup(targets, stored(sums.select("source", F.array_min(misses)["seed"].alias("seed")), "source-seeds"), ["source"])


def with_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds each document's source figures and ``copies``, how often the mix
    takes it.  Repeated ids get the same draw, and so do reruns."""
    return lookup(docs, targets, ["source"]).withColumn("copies", repetition(F.col("seed"))).drop("seed")


def targets_of(sized: DataFrame) -> DataFrame:
    """``sized`` has ``source`` and ``size``."""
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    return source_targets(stored(cycled_weights(sources), "source-weights"))


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``; a document taken
    several times gives as many rows.

    A NULL source is a source of its own.  A NULL or blank text has no words
    and is taken at its source's rate like any other.  An empty table gives an
    empty mix.  Other columns pass through, whatever their names.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = with_seeds(sized, targets_of(sized), seed)
    kept = docs.select("doc_id", "source", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    taken = with_copies(kept, targets)
    return (
        taken.where("copies > 0")
        .select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select("document.*")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's
    size and target."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return with_copies(sized, with_seeds(sized, targets_of(sized))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
