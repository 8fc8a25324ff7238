"""How filters share the work of removing documents.

When several filters run one after another, what each removes depends on the
order.  This audit answers for every order at once.  A document fails some set
of filters, so it is enough to count documents per set, and from that how many
each coalition of filters removes.  A step's figures are then differences
between two coalitions, whatever the order before them.

A filter's fair share is its Shapley value: what it removes on average over all
orders.  It is the least-squares fit of one share per filter to the removals of
all coalitions, weighted by the Shapley kernel, with the shares adding up to what
all filters remove together.  The normal equations depend only on the number of
filters, so they are solved once, in fractions, for each coalition alone; a part
of the documents then needs only sums of whole numbers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, read_table, stored

COUNTS = ("documents", "good", "toxic")


def _solve(matrix: list[list[Fraction]], sides: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solves ``matrix`` times X = ``sides`` exactly, by elimination."""
    rows = [[*left, *right] for left, right in zip(matrix, sides, strict=True)]
    size = len(rows)
    for column in range(size):
        pivot = next(i for i in range(column, size) if rows[i][column])
        rows[column], rows[pivot] = rows[pivot], rows[column]
        rows[column] = [x / rows[column][column] for x in rows[column]]
        for i in range(size):
            if i != column and rows[i][column]:
                rows[i] = [x - rows[i][column] * y for x, y in zip(rows[i], rows[column], strict=True)]
    return [row[size:] for row in rows]


def shapley_weights(count: int) -> list[list[int]]:
    """For each filter, the whole number that each coalition's removals count
    with in the filter's share, summed over all ``count``! orders.

    Coalitions are numbers whose bits name their filters.  The last equation
    makes the shares add up to what all filters remove.
    """
    everyone = (1 << count) - 1
    between = range(1, everyone)
    kernel = {s: Fraction(count - 1, comb(count, s.bit_count()) * s.bit_count() * (count - s.bit_count())) for s in between}
    matrix = [[sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(count)] + [Fraction(1)] for i in range(count)]
    matrix.append([Fraction(1)] * count + [Fraction(0)])
    sides = [[kernel[s] if s in kernel and s >> i & 1 else Fraction(0) for s in range(everyone + 1)] for i in range(count)]
    sides.append([Fraction(int(s == everyone)) for s in range(everyone + 1)])
    shares = _solve(matrix, sides)[:count]
    return [[int(factorial(count) * x) for x in row] for row in shares]


def coalition_removals(failed: DataFrame, count: int) -> DataFrame:
    """Per ``part``: ``removed``, what each coalition of filters removes, in an
    array with one struct of counts for each coalition, and ``total``.

    ``failed`` has ``part``, ``fails`` (the filters a document fails, as bits)
    and the counts.
    """
    counted = failed.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS])
    removes = [F.col("fails").bitwiseAND(s) != 0 for s in range(1 << count)]
    sums = [F.struct(*[F.coalesce(F.sum(F.when(hit, F.col(c))), F.lit(0)).alias(c) for c in COUNTS]) for hit in removes]
    return counted.groupBy("part").agg(F.array(*sums).alias("removed"), F.sum("documents").alias("total"))


def audit_orders(failed: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step in it.  ``failed`` is as
    in ``coalition_removals``; ``letters`` name the filters, lowest bit first."""
    count = len(letters)
    everyone = (1 << count) - 1
    weights = shapley_weights(count)

    def removed(coalition: Column | int, what: str = "documents") -> Column:
        return F.get("removed", coalition if isinstance(coalition, Column) else F.lit(coalition))[what]

    def coalition(names: Column) -> Column:
        return sum((F.when(F.contains(names, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(letters)), F.lit(0))

    shares = [sum((removed(s) * w for s, w in enumerate(row) if w), F.lit(0)) for row in weights]
    alone = [removed(everyone) - removed(everyone ^ 1 << i) for i in range(count)]
    parts = coalition_removals(failed, count).select("*", F.array(*shares).alias("shares"), F.array(*alone).alias("alone"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(count))))
    steps = steps.withColumn("before", coalition(F.expr("left(filter_order, step - 1)")))
    steps = steps.withColumn("own", coalition(F.expr("substr(filter_order, step, 1)")))
    steps = steps.withColumn("after", F.col("before") + F.col("own"))
    place = F.expr(f"instr('{letters}', substr(filter_order, step, 1)) - 1")
    here = {what: removed(F.col("after"), what) - removed(F.col("before"), what) for what in COUNTS}
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - removed(F.col("after"))).alias("kept"),
        here["documents"].alias("removed"),
        (removed(F.col("own")) - here["documents"]).alias("redundant"),
        F.get("alone", place).alias("unique_fails"),
        here["good"].alias("good_lost"),
        here["toxic"].alias("toxic_lost"),
        F.get("shares", place).alias("shapley"),
    )


def text_failures(text: Column) -> list[Column]:
    """Too few words; words that repeat too much; too many capitals; symbols
    that prose rarely holds."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        capitals * 100 > F.length(text) * 2,
        text.rlike("[#$%&*|]"),
    ]


def failing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input of ``audit_orders`` for the filters of ``text_failures`` and, as
    the last one, documents whose text a smaller ``doc_id`` has too.

    All copies of a text fail the same filters but the last, which only the
    first of them passes.  So all documents are counted as copies, and then the
    first of each text is taken out and counted again as passing: two sums that
    start within each task, however many copies a text has.

    A NULL text is empty, and a NULL source is the part ''.  Where rows repeat
    the smallest id of a text, one of them is the first.  Documents without
    labels count as neither good nor toxic; repeated labels count once.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))), F.lit(0))
    looks = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marked = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("bigint")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("bigint")).alias("toxic"),
    )
    looks = looks.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    looks = stored(looks.withColumn("documents", F.lit(1).cast("bigint")), "filter-failures")
    first = looks.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "fails", *COUNTS)).alias("first")).select("first.*")
    copy = 1 << len(text_failures(text))
    return (
        looks.select("part", (F.col("fails") + copy).alias("fails"), *COUNTS)
        .unionByName(first.select("part", (F.col("fails") + copy).alias("fails"), *[(-F.col(c)).alias(c) for c in COUNTS]))
        .unionByName(first.select("part", "fails", *COUNTS))
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of five filters over ``documents``, for each source."""
    failed = failing_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return audit_orders(failed, "ABCDE")
