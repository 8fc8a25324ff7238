"""Passages that repeat across documents, found from difference-cover anchors.

Short runs of words are hashed only where their place modulo a period lies in a
difference cover.  However two copies of a passage are shifted against each
other, some place in both is covered at the same distance from its start, so
any match as long as the window shares an anchor.  Around shared anchors the
search extends to whole windows, which decide what is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import lookup, read_table, restrict, stored, text_slices
from tillroll.llm.words import run_hashes, word_hashes

PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo the period occurs between two of these


def _by_text(docs: DataFrame, columns: list[str], schema: str, make: Callable[..., dict | None]) -> DataFrame:
    """Calls ``make`` with the id, the text in UTF-8 and the other columns of
    every row; it gives arrays by column, of one length, or None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch["text"], 4 << 20):
                part = batch.slice(start, len(texts))
                others = [part[c] for c in columns]
                found = [make(i, t.encode(), *values) for i, t, *values in zip(part["doc_id"].to_pylist(), texts, *others, strict=True)]
                found = [f for f in found if f]
                if found:
                    yield pa.RecordBatch.from_pydict({name: np.concatenate([f[name] for f in found]) for name in found[0]})
                start += len(texts)

    return docs.select("doc_id", "text", *columns).mapInArrow(run, schema)


def word_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and a ``digest`` of the words in order."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [t.encode().split() for texts in text_slices(batch["text"]) for t in texts]
            digests = [hashlib.blake2b(b" ".join(w), digest_size=16).digest() for w in words]
            columns = [batch["doc_id"], pa.array([len(w) for w in words], pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "digest"])

    return docs.select("doc_id", "text").mapInArrow(make, "doc_id bigint, n_words bigint, digest binary")


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """``hash``, ``doc_id`` and ``place`` of the runs at covered places."""
    size = window - PERIOD + 1
    covered = np.isin(np.arange(PERIOD), COVER)

    def make(doc_id: int, text: bytes) -> dict | None:
        words = word_hashes(text)
        if len(words) < window:
            return None
        hashes = run_hashes(words, size)
        places = np.flatnonzero(np.resize(covered, len(hashes)))
        return {"hash": hashes[places].view(np.int64), "doc_id": np.full(len(places), doc_id), "place": places.astype(np.int32)}

    return _by_text(docs, [], "hash bigint, doc_id bigint, place int", make)


def windows(docs: DataFrame, window: int) -> DataFrame:
    """The windows that contain an anchor listed in ``places``: two hashes, ``doc_id`` and ``start``."""
    reach = PERIOD - 1

    def make(doc_id: int, text: bytes, places: pa.Scalar) -> dict | None:
        words = word_hashes(text)
        count = len(words) - window + 1
        if count < 1:
            return None
        edges = np.zeros(len(words) + 2, np.int64)
        places = np.minimum(np.asarray(places.values), len(words))
        np.add.at(edges, np.maximum(places - reach, 0), 1)
        np.add.at(edges, places + 1, -1)
        starts = np.flatnonzero(edges.cumsum()[:count] > 0)
        return {
            "high": run_hashes(words, window)[starts].view(np.int64), "low": run_hashes(words, window, 1)[starts].view(np.int64),
            "doc_id": np.full(len(starts), doc_id), "start": starts.astype(np.int32),
        }

    return _by_text(docs, ["places"], "high bigint, low bigint, doc_id bigint, start int", make)


def _in_several(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that occur in several documents, with the ``first`` of them."""
    ends = rows.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return ends.where("first < last").drop("last")


def remaining_words(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that no
    window starting in ``starts`` covers, joined by single spaces."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                counts, kept = [], []
                for text, starts in zip(texts, batch["starts"].slice(at, len(texts)), strict=True):
                    words = text.encode().split()
                    if starts.is_valid:
                        edges = np.zeros(len(words) + window + 1, np.int64)
                        places = np.minimum(np.unique(np.asarray(starts.values)), len(words))
                        edges[places] += 1
                        edges[places + window] -= 1
                        stay = edges.cumsum()[: len(words)] == 0
                        left = [w for w, s in zip(words, stay.tolist(), strict=True) if s]
                    else:
                        left = words
                    counts.append((len(words), len(words) - len(left)))
                    kept.append(b" ".join(left).decode())
                totals, removed = zip(*counts, strict=True)
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])
                at += len(texts)

    return docs.select("doc_id", "text", "starts").mapInArrow(make, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the text without the words of any ``window`` consecutive words
    that also stand in a document with a smaller id.

    Words are runs of anything but ASCII white space and are compared as they
    are.  All windows are judged on the texts as given.  NULL has no words.
    ``doc_id`` should be unique; rows that repeat it count as one document.
    Other columns are not read.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    docs = docs.select("doc_id", "text")
    # A document that repeats an earlier one as a whole goes as a whole.
    whole = stored(word_digests(docs).where(F.col("n_words") >= window), "word-digests")
    groups = whole.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = stored(lookup(whole, stored(groups, "equal-word-texts"), ["digest"]).where("first < doc_id").select("doc_id", "n_words"), "text-copies")
    copied = copies.select("doc_id").distinct()
    rest = restrict(docs, copied, "doc_id", "left_anti")

    found = anchors(rest, window)
    shared = stored(_in_several(found, ["hash"]).select("hash"), "shared-anchors")
    hits = restrict(found, shared, "hash").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    hits = stored(hits, "anchor-places")
    near = restrict(rest, hits.select("doc_id"), "doc_id")
    near = stored(near.join(hits, "doc_id"), "anchored-texts")

    around = windows(near, window)
    repeated = stored(_in_several(around, ["high", "low"]), "repeated-windows")
    later = around.join(repeated, ["high", "low"]).where("doc_id > first")
    starts = stored(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "window-starts")

    changed = near.select("doc_id", "text").join(starts, "doc_id")
    same = restrict(rest, starts.select("doc_id"), "doc_id", "left_anti").withColumn("starts", F.lit(None).cast("array<int>"))
    gone = copies.select("doc_id", "n_words", F.col("n_words").alias("n_removed"), F.lit("").alias("kept"))
    return remaining_words(same.unionByName(changed), window).unionByName(gone)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the others."""
    cut = without_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
