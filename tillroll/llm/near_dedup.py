"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  The minima of many hash
functions over the set are cut into bands; documents that agree in a whole band
are candidates.  Of every minimum only the lowest bits are kept for comparison,
packed into a few numbers, and the count of equal ones, corrected for chance,
estimates how similar two sets are.  What the estimate leaves is confirmed on
the full sets.

Groups of similar documents can be large, so their pairs are never listed.
In a few turns each document is compared with one member of every bucket it is
in, which joins nearly all of a group.  Then only pairs that the links so far
leave apart are looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import lookup, read_table, restrict, stored, text_slices
from tillroll.llm.graph import components
from tillroll.llm.words import run_hashes, word_hashes

SHINGLE = 5  # words
BANDS, ROWS = 32, 4  # a pair at 0.75 shares no band once in 190,000 times
KEPT_BITS = 2  # of each minimum
FINE = 1024  # hash functions where documents are hard to tell apart
HUB_TURNS = 2
EVERY_OTHER = 0x5555555555555555
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 32, (FINE, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (FINE, 1), dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """The set of the text's shingles as sorted 64-bit hashes.  A text of fewer
    words has its whole sequence as the only one; a blank text has none."""
    words = word_hashes(text.encode(), lower=True)
    return np.unique(run_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def minima(shingle_set: np.ndarray, count: int = BANDS * ROWS, block: int = 4096) -> np.ndarray:
    """The least value of the set under each of ``count`` hash functions."""
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(values), block):
        np.minimum(least, (_FACTORS[:count] * values[start : start + block] + _SHIFTS[:count]).min(axis=1), out=least)
    return least


def mixed(values: np.ndarray) -> np.ndarray:
    """The 32-bit numbers with every bit spread over all others, one to one."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return values ^ (values >> np.uint32(16))


def low_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the mixed minima, packed into 64-bit numbers.  Unmixed,
    two shingles would agree in them under all of the hash functions or none."""
    bits = (mixed(least)[:, None] >> np.arange(KEPT_BITS, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel()).view(np.int64)


def sketch(shingle_set: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """A digest of the set, a key for each band, and the minima's low bits."""
    least = minima(shingle_set)
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) * _BAND_FACTORS[:, 0]
    digest = hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()
    return digest, keys.view(np.int64), low_bits(least)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest``, ``bands`` and ``bits``; the last three are NULL for an empty set."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, made = [], []
            for texts in text_slices(batch["text"]):
                for text in texts:
                    found = shingles(text)
                    sizes.append(len(found))
                    made.append(sketch(found) if len(found) else (None, None, None))
            digests, bands, bits = zip(*made, strict=True) if made else ((), (), ())
            columns = [
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands", "bits"])

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, bits array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(make, schema)


def estimate(a: Column, b: Column, count: int = BANDS * ROWS) -> Column:
    """Estimated similarity of two sets from the packed bits of ``count``
    minima: the share of equal ones after taking out those equal by chance.
    It loops over the arrays, as written out the code for many minima grows
    too long for the JVM to compile."""

    def add(total: Column, apart: Column) -> Column:
        pairs = apart.bitwiseOR(F.shiftrightunsigned(apart, 1)).bitwiseAND(F.lit(EVERY_OTHER))
        return total + F.bit_count(pairs)

    different = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), add)
    chance = 0.5**KEPT_BITS
    return (1 - different / count - chance) / (1 - chance)


def least_estimate(similarity: float, count: int = BANDS * ROWS, deviations: float = 4.0) -> float:
    """An estimate below this rules out ``similarity`` but for one case in 30,000."""
    chance = 0.5**KEPT_BITS
    equal = similarity + (1 - similarity) * chance
    return similarity - deviations * (equal * (1 - equal) / count) ** 0.5 / (1 - chance)


def per_set(docs: DataFrame, name: str, make: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and an array made from the shingle set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _placed(batch["text"]):
                found = pa.array([make(shingles(t)) for t in texts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), found], ["doc_id", name])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, {name} array<bigint>")


def _placed(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    start = 0
    for part in text_slices(texts):
        yield start, part
        start += len(part)


def confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have 100 * intersection >= percent * union."""
    pairs = stored(pairs, "near-candidates")
    ids = stored(pairs.select("a").union(pairs.select("b")).distinct(), "near-candidate-ids")
    sets = stored(per_set(restrict(docs, ids, "doc_id"), "shingles", lambda s: s.view(np.int64)), "shingle-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    enough = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return stored(pairs.join(left, "a").join(right, "b").where(enough).select("a", "b"), "near-links")


def split_buckets(placed: DataFrame) -> DataFrame:
    """The rows (``key``, ``doc_id``, ``part``) of buckets with more than one part."""
    ends = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    split = stored(ends.where("low < high").select("key"), "split-keys")
    return stored(placed.join(split, "key"), "split-buckets")


def may_link(percent: int) -> Column:
    """Whether sizes and bits (``a_size``, ``a_bits`` and the same for b) leave a link possible."""
    low, high = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    likely = estimate(F.col("a_bits"), F.col("b_bits")) >= least_estimate(percent / 100)
    return (100 * low >= percent * high) & likely


def likely_pairs(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be linked, with their ``estimate``."""
    known = known.drop("bands")
    pairs = pairs.join(known.toDF("a", "a_bits", "a_size"), "a").join(known.toDF("b", "b_bits", "b_size"), "b")
    return pairs.where(may_link(percent)).select("a", "b", estimate(F.col("a_bits"), F.col("b_bits")).alias("estimate"))


def remaining_pairs(docs: DataFrame, placed: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that lie in different parts and may be linked by
    the bits of more hash functions, which tell large groups apart."""
    ids = stored(placed.select("doc_id").distinct(), "remaining-ids")
    fine = stored(per_set(restrict(docs, ids, "doc_id"), "fine", lambda s: low_bits(minima(s, FINE))), "fine-bits")
    rows = stored(placed.join(fine, "doc_id").join(known, "doc_id"), "remaining-buckets")
    rows = rows.select("key", "doc_id", "part", "bits", "n_shingles", "fine", "bands")
    a = rows.toDF("key", "a", "a_part", "a_bits", "a_size", "a_fine", "a_bands")
    b = rows.toDF("b_key", "b", "b_part", "b_bits", "b_size", "b_fine", "b_bands")
    apart = (F.col("key") == F.col("b_key")) & (F.col("a_part") < F.col("b_part"))
    likely = estimate(F.col("a_fine"), F.col("b_fine"), FINE) >= least_estimate(percent / 100, FINE)
    once = F.array_min(F.array_intersect("a_bands", "b_bands")) == F.col("key")  # in one of the buckets they share
    return a.join(b, apart & may_link(percent) & likely & once).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    least id reachable over links of at least ``percent`` similarity) and
    ``kept`` (whether that is the document itself).

    Texts without words, NULL among them, are linked with nothing.  Texts with
    equal sets are always linked.  ``doc_id`` should be unique; rows that repeat
    it are judged one by one and share what is linked under the id.  Only
    ``doc_id`` and ``text`` are read.
    """
    docs = docs.select("doc_id", "text")
    made = stored(sketches(docs), "sketches")
    groups = made.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored(groups.where("n > 1").drop("n"), "equal-sets")
    members = stored(lookup(made.select("doc_id", "n_shingles", "digest"), repeated, ["digest"]).select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "set-members")
    copies = members.where("first != doc_id").select("doc_id").distinct()
    sets = restrict(made.where("digest is not null"), stored(copies, "set-copies"), "doc_id", "left_anti")

    known = stored(sets.select("doc_id", "bits", "n_shingles", "bands"), "set-bits")
    placed = sets.select(F.explode("bands").alias("key"), "doc_id", F.col("doc_id").alias("part"))
    links: DataFrame | None = None
    for turn in range(HUB_TURNS + 1):
        placed = split_buckets(placed)
        if turn < HUB_TURNS:
            order = F.xxhash64(F.lit(turn), "key", "doc_id").alias("order")
            hub = placed.groupBy("key").agg(F.min(F.struct(order, "doc_id", "part")).alias("hub"))
            pairs = placed.join(hub, "key").where("part != hub.part").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
            pairs = likely_pairs(pairs.distinct(), known, percent)
            if turn == 0:  # one each, as most documents of a group join by that
                pairs = pairs.groupBy("a").agg(F.max(F.struct("estimate", "b"))["b"].alias("b"))
        else:
            pairs = remaining_pairs(docs, placed, known, percent)
        found = confirmed(docs, pairs.select("a", "b"), percent)
        joined = stored(components(found if links is None else links.union(found)), "near-components")
        links = joined.where("node != component").toDF("a", "b")  # as good as all links so far
        part = F.coalesce("component", "doc_id").alias("part")
        placed = placed.drop("part").join(joined, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", part)
    return members.join(joined, members["first"] == joined["node"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("component", "first") == F.col("doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return restrict(docs, stored(dropped, "near-copies"), "doc_id", "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
