"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own bytes say so, which makes equal texts fall into
equal chunks.  A chunk is known by a 64-bit identifier.  The identifiers are
verified by bringing equal ones together with their contents, each content
once per task; after that a text is its recipe, the ordered list of its chunks'
identifiers, and whole texts need not move to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import lookup, read_table, restrict, stored

LEAST, MEAN, MOST = 512, 2048, 16384  # bytes in a chunk


def cut_points(data: np.ndarray) -> list[int]:
    """Ends of the chunks.  A cut may follow any four bytes whose mixed value
    falls below a fixed bound, so it depends on the content around it alone."""
    if len(data) <= LEAST:
        return [len(data)] if len(data) else []
    word = data[3:].astype(np.uint32)
    for back in (1, 2, 3):
        word = (word << np.uint32(8)) | data[3 - back : len(data) - back]
    word *= np.uint32(2654435761)
    ends, start = [], 0
    for place in (np.flatnonzero(word < np.uint32(2**32 // MEAN)) + 4).tolist():
        while place - start > MOST:
            start += MOST
            ends.append(start)
        if place - start >= LEAST:
            start = place
            ends.append(start)
    while len(data) - start > MOST:
        start += MOST
        ends.append(start)
    return ends if start == len(data) else [*ends, len(data)]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def chunk_ends(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Where the chunks of each text end, in bytes; nothing for an empty text.
    Only these places come back from Python, not the contents."""
    for batch in texts:
        values = batch.cast(pa.binary()).fill_null(b"")
        _, offsets, content = values.buffers()
        starts = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].tolist() if len(values) else [0]
        data = np.frombuffer(content or b"", np.uint8)
        yield pa.array([cut_points(data[start:end]) for start, end in pairwise(starts)], pa.list_(pa.int32()))


def with_chunks(docs: DataFrame) -> DataFrame:
    """Adds ``chunks``, the pieces of ``text`` in order as bytes."""
    def piece(end: Column, i: Column) -> Column:
        start = F.coalesce(F.get("_ends", i - 1), F.lit(0))
        return F.substring(F.col("text").cast("binary"), start + 1, end - start)

    return docs.withColumn("_ends", chunk_ends("text")).withColumn("chunks", F.transform("_ends", piece)).drop("_ends")


def chunk_contents(cut: DataFrame, identify: Callable[[Column], Column]) -> DataFrame:
    """Every chunk with its identifier.  The outer form keeps Spark from cutting
    each text a second time only to leave out empty ones."""
    contents = cut.select(F.explode_outer("chunks").alias("chunk")).where("chunk is not null")
    return contents.select(identify(F.col("chunk")).alias("id"), "chunk")


def recipes(docs: DataFrame, identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Adds ``recipe`` to rows with ``doc_id`` and ``text``.

    Different chunks that share an identifier are rare but real at scale.
    Texts that hold such a chunk carry themselves in the recipe, so that
    recipes are equal only where texts are.
    """
    cut = with_chunks(docs)
    shared = stored(chunk_contents(cut, identify).distinct().groupBy("id").count().where("count > 1").select("id"), "shared-identifiers")
    listed = cut.withColumn("ids", F.transform("chunks", lambda chunk: identify(chunk))).drop("chunks")
    if shared.isEmpty():
        return listed.select(*docs.columns, F.struct("ids", F.lit(None).cast("string").alias("exact")).alias("recipe"))
    doubtful = listed.select("doc_id", F.explode("ids").alias("id")).join(shared, "id", "left_semi")
    doubtful = doubtful.select("doc_id", F.lit(True).alias("doubtful")).distinct()
    exact = F.when(F.col("doubtful"), F.col("text")).alias("exact")
    return listed.join(doubtful, "doc_id", "left").select(*docs.columns, F.struct("ids", exact).alias("recipe"))


def exact_duplicates(docs: DataFrame, extra: dict[str, Column] | None = None,
                     identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id among
    equal texts), ``group_size``, ``kept`` and the ``extra`` columns, computed
    from ``doc_id`` and ``text``.

    Texts are compared as they are.  NULL counts as empty, and empty texts are
    equal to each other.  An id that occurs on several rows counts each of
    them.  Other columns of ``docs`` are not read.
    """
    extra = extra or {}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    listed = recipes(texts, identify).select("doc_id", "recipe", *[c.alias(name) for name, c in extra.items()])
    listed = stored(listed, "recipes")
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeated = stored(groups.where("group_size > 1"), "repeated-recipes")
    return lookup(listed, repeated, ["recipe"]).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        *extra,
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose text no document with a larger id repeats."""
    dropped = exact_duplicates(docs).where("not kept").select("doc_id").distinct()
    return restrict(docs, stored(dropped, "exact-copies"), "doc_id", "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays among those with the same text."""
    docs = read_table(spark, folder, "documents")
    return exact_duplicates(docs, {"text_sha256": F.sha2("text", 256)})
