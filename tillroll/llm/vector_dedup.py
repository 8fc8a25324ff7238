"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is rotated at random and only the signs of its coordinates are kept,
with a correction factor that says how well they stand for it.  From one code
and the other vector's rotated coordinates follows an unbiased estimate of the
cosine with a confidence bound; only pairs that the bound leaves open are
computed from the vectors themselves.  The pairs to look at share all signs of
a band of coordinates under further rotations.

The bands widen with the number of vectors, so a bucket stays small, and there
are as many as keep the chance to miss a link equal at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import lookup, read_table, stored
from tillroll.llm.graph import components

MISSED = 0.002  # chance that a pair right at the threshold shares no band
DEVIATIONS = 4.0  # width of the confidence bound


def band_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Number of bands and signs in each."""
    width = max(8, math.ceil(math.log2(max(2, vectors))) - 1)
    together = (1 - math.acos(cosine) / math.pi) ** width
    return math.ceil(math.log(MISSED) / math.log(1 - together)), width


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same on every machine."""
    matrix, upper = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return matrix * np.sign(np.diag(upper))


def rotated(vectors: np.ndarray, columns: int, first: int) -> np.ndarray:
    """``columns`` coordinates of each vector under as many rotations as that takes."""
    size = vectors.shape[1]
    turns = [vectors @ rotation(size, first + i) for i in range(math.ceil(columns / size))]
    return np.concatenate(turns, axis=1)[:, :columns]


def codes(vectors: DataFrame, bands: int, width: int) -> DataFrame:
    """Adds the code of each vector: ``signs``, the correction ``factor``, the
    rotated coordinates as ``levels`` of one byte with their ``step``, and the
    ``bands``' keys.  ``vectors`` has ``vec_id``, ``label`` and ``embedding``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]], int)
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                unit = np.array(rows["embedding"].to_pylist(), float)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                turned = rotated(unit, size, 0)
                factor = np.abs(turned).sum(axis=1) / math.sqrt(size)
                step = np.abs(turned).max(axis=1) / 127
                signs = (rotated(unit, bands * width, 1) > 0).reshape(len(unit), bands, width)
                packed = np.packbits(signs, axis=2)
                keys = [[band.tobytes() for band in row] for row in packed]
                columns = [
                    rows["vec_id"], rows["label"], pa.array([size] * len(unit), pa.int32()),
                    pa.array([row.tobytes() for row in np.packbits(turned > 0, axis=1)], pa.binary()),
                    pa.array(factor, pa.float64()),
                    pa.array([row.tobytes() for row in np.rint(turned / step[:, None]).astype(np.int8)], pa.binary()),
                    pa.array(step, pa.float64()), pa.array(keys, pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "size", "signs", "factor", "levels", "step", "bands"])

    schema = "vec_id bigint, label string, size int, signs binary, factor double, levels binary, step double, bands array<binary>"
    return vectors.select("vec_id", F.col("label").cast("string"), "embedding").mapInArrow(encode, schema)


@F.arrow_udf(T.DoubleType())
def highest_cosine(signs: pa.Array, factor: pa.Array, levels: pa.Array, step: pa.Array) -> pa.Array:
    """The upper confidence bound of the cosine between a vector known by its
    signs and factor and another known by its levels and step."""
    found = []
    for code, f, other, s in zip(signs, factor.to_pylist(), levels, step.to_pylist(), strict=True):
        other = np.frombuffer(other.as_buffer(), np.int8).astype(float)
        size = len(other)
        code = np.unpackbits(np.frombuffer(code.as_buffer(), np.uint8), count=size) * 2.0 - 1
        estimate = code @ other * s / math.sqrt(size) / f
        error = math.sqrt(max(0.0, 1 - f * f)) / f / math.sqrt(max(1, size - 1))
        found.append(estimate + DEVIATIONS * error + s * math.sqrt(size) / f)
    return pa.array(found, pa.float64())


def dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def similar_pairs(vectors: DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of different vectors with equal labels and at least this cosine."""
    bands, width = band_shape(vectors.count(), cosine)
    coded = stored(codes(vectors, bands, width), "vector-codes")
    placed = coded.select("label", "size", F.posexplode("bands").alias("band", "key"), "vec_id")
    bucket = ["label", "size", "band", "key"]
    shared = stored(placed.groupBy(*bucket).count().where("count > 1").drop("count"), "vector-buckets")
    placed = stored(placed.join(shared, bucket), "shared-vectors")
    left, right = placed.withColumnRenamed("vec_id", "a"), placed.withColumnRenamed("vec_id", "b")
    pairs = left.join(right, bucket).where("a < b").select("a", "b").distinct()
    bound = highest_cosine("signs", "factor", "levels", "step")
    open_pairs = (
        pairs.join(coded.select(F.col("vec_id").alias("a"), "signs", "factor"), "a")
        .join(coded.select(F.col("vec_id").alias("b"), "levels", "step"), "b")
        .where(bound >= cosine)
        .select("a", "b")
    )
    x = vectors.select(F.col("vec_id").alias("a"), F.col("embedding").alias("x"))
    y = vectors.select(F.col("vec_id").alias("b"), F.col("embedding").alias("y"))
    exact = dot("x", "y") / F.sqrt(dot("x", "x")) / F.sqrt(dot("y", "y"))
    return open_pairs.join(x, "a").join(y, "b").where(exact >= cosine).select("a", "b")


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with the same
    label and at least this cosine), ``component_id`` (the least id reachable
    over links) and ``kept`` (whether that is the vector itself).

    Equal vectors are compared as one and counted with their number.  A vector
    that is NULL, empty, zero or has a NULL or non-finite component is linked
    with nothing, nor is one without a label or one of another length.  Rows
    that repeat a vector and its id count as links of each other.  Other
    columns are not read.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    different = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    different = stored(different, "different-vectors")
    links = stored(similar_pairs(different, cosine), "vector-links")
    copies = different.select(F.col("vec_id").alias("b"), "copies")
    counts = links.union(links.select("b", "a")).join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    linked = (
        different.join(counts.withColumnRenamed("a", "vec_id"), "vec_id", "left")
        .join(components(links).withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .where("copies > 1 or others is not null")
    )
    figures = linked.select(
        "label",
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    first = F.coalesce("component", "vec_id")
    return lookup(vectors, stored(figures, "linked-vectors"), ["label", "embedding"]).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), first.alias("component_id"), (first == F.col("vec_id")).alias("kept")
    )


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding the group of near duplicates it belongs to."""
    return near_vectors(read_table(spark, folder, "embeddings"))
