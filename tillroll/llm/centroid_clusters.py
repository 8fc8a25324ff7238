"""Clusters of embeddings around centroids, in exact integer arithmetic.

Components become whole numbers, so sums, means and distances are the same
however Spark deals out the rows.  The nearest centroid is found without
computing most distances: centroids are sorted by the sum of their components,
and the search moves outward from the vector's own sum.  For vectors of n
components,

    distance^2  >=  (difference of sums)^2 / n  +  (difference of deviations)^2,

where a deviation is the length of a vector less its mean.  The first term alone
ends the search on a side, and both together reject single centroids.  What is
left is measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, stored

SCALE = 1024
LARGEST = 1 << 27  # greater components could make a squared distance overflow 64 bits


def _matrix(cells: pa.Array, width: int) -> np.ndarray:
    return cells.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``cells``, each component as floor(``scale`` * component).

    Vectors that are NULL, of another length, or hold a component that is NULL,
    not finite or beyond 131,071 in size are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), width), False)
            batch = batch.filter(fits)
            parts = pc.cast(batch["embedding"].flatten(), pa.float64())
            values = np.floor(scale * pc.fill_null(parts, np.nan).to_numpy(zero_copy_only=False)).reshape(-1, width)
            good = (np.abs(values) < LARGEST).all(axis=1)
            cells = pa.array(values[good].astype(np.int32).ravel())
            ends = pa.array(np.arange(good.sum() + 1, dtype=np.int32) * width)
            ids = batch["vec_id"].filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, cells)], ["vec_id", "cells"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id bigint, cells array<int>")


def first_centroids(whole: DataFrame, count: int = 8, seed: int = 3) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest hashes, fewer where the
    table holds fewer.  Rows that repeat an id follow in the order of their cells."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = whole.orderBy(order, "cells").limit(count).select("cells").toArrow()["cells"]
    return np.array(chosen.to_pylist(), np.int64)


class NearestCentroid:
    """Finds each vector's nearest centroid; of equally near ones, the first."""

    def __init__(self, centroids: np.ndarray):
        self.width = centroids.shape[1]
        sums = centroids.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.order], sums[self.order]
        self.deviations = self._deviations(self.centroids, self.sums)

    def _deviations(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.sqrt(((rows - sums[:, None] / self.width) ** 2).sum(axis=1))

    def find(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each row, and its squared distance."""
        count = len(self.sums)
        sums = rows.sum(axis=1)
        deviations = self._deviations(rows, sums)
        nearest = np.full(len(rows), count)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        going = np.arange(len(rows))
        while len(going):
            up, down = above[going], below[going]
            gap_up = np.where(up < count, np.abs(self.sums[np.minimum(up, count - 1)] - sums[going]).astype(float), np.inf)
            gap_down = np.where(down >= 0, np.abs(self.sums[np.maximum(down, 0)] - sums[going]).astype(float), np.inf)
            gap = np.minimum(gap_up, gap_down)
            # The margin keeps rounding from rejecting a centroid that is equally near.
            limit = best[going] * (1 + 1e-9) + 1
            near = gap**2 / self.width <= limit
            going, gap, limit = going[near], gap[near], limit[near]
            upward = (gap_up <= gap_down)[near]
            place = np.where(upward, above[going], below[going])
            above[going] += upward
            below[going] -= ~upward
            open_ = gap**2 / self.width + (self.deviations[place] - deviations[going]) ** 2 <= limit
            at, place = going[open_], place[open_]
            distance = ((rows[at] - self.centroids[place]) ** 2).sum(axis=1)
            number = self.order[place]
            closer = (distance < best[at]) | ((distance == best[at]) & (number < nearest[at]))
            best[at[closer]], nearest[at[closer]] = distance[closer], number[closer]
        return nearest, best


def _cluster_sums(whole: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and component sums of each cluster that is not empty.  Every task
    sends one row per cluster, so the result grows with the centroids alone."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            rows = _matrix(batch["cells"], width).astype(np.int64)
            nearest, _ = search.find(rows)
            sizes += np.bincount(nearest, minlength=count)
            for cluster in np.unique(nearest):
                sums[cluster] += rows[nearest == cluster].sum(axis=0)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "size", "sums"],
        )

    parts = whole.select("cells").mapInArrow(add, "cluster int, size bigint, sums array<bigint>")
    places = parts.select("cluster", "size", F.posexplode("sums").alias("place", "part"))
    totals = places.groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in totals.orderBy("cluster", "place").collect():
        found.setdefault(row.cluster, (row["size"], []))[1].append(int(row.total))
    return found


def fit_centroids(whole: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Centroids after ``rounds`` of assigning every vector and replacing each
    centroid by the floor of its vectors' mean.  A centroid without vectors
    stays.  Ends earlier once nothing changes, as later rounds would not either."""
    centroids = first_centroids(whole, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for cluster, (size, sums) in _cluster_sums(whole, centroids).items():
            moved[cluster] = [total // size for total in sums]
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def assign(whole: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` for every vector."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        for batch in batches:
            cluster, distance = search.find(_matrix(batch["cells"], search.width).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return whole.mapInArrow(nearest, "vec_id bigint, cluster int, distance bigint")


def cluster(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3, width: int = 64) -> DataFrame:
    """One row per usable vector (see ``whole_vectors``): ``vec_id``, ``cluster``,
    ``distance``, the distances summed over its cluster and over all, and the
    digest of its centroid.

    Repeated rows count as often as they occur.  A table without usable vectors
    gives no rows.  Only ``vec_id`` and ``embedding`` are read.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, width), "whole-vectors")
    centroids = fit_centroids(whole, count, rounds, seed)
    columns = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], columns)
    assigned = stored(assign(whole, centroids), "clusters")
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per centroid.
    return assigned.join(F.broadcast(table), "cluster").select(*[c.split()[0] for c in columns.split(", ")])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the table ``embeddings``."""
    return cluster(read_table(spark, folder, "embeddings"))
