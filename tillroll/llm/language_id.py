"""Language identification by error-correcting output codes.

Each language has a codeword of several bits.  For each bit, a binary n-gram
classifier tells the languages with a 1 from those with a 0.  A text gets the
language whose codeword fits the classifiers' answers best, each answer
weighted by how well its classifier told the learning texts apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_table, text_slices, uniform

SLOTS = 1 << 16  # n-gram counts are kept in so many slots


def slot_counts(text: str, block: int = 1 << 20) -> np.ndarray:
    """Counts of the text's byte pairs and triples within lower-case words, by slot."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    data = np.where(data < 65, np.uint8(32), data).astype(np.uint32)  # digits and punctuation part words
    counts = np.zeros(SLOTS, np.int64)
    for start in range(0, len(data), block):
        part = data[start : start + block + 2]
        pairs = part[:-1] * np.uint32(257) + part[1:]
        counts += np.bincount(pairs & np.uint32(SLOTS - 1), minlength=SLOTS)
        triples = (pairs[:-1] * np.uint32(257) + part[2:]) * np.uint32(2654435761) >> np.uint32(16)
        counts += np.bincount(triples, minlength=SLOTS)
    return counts


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of 0 and 1 per language.  Up to five languages get every split
    into two sides; more get the random splits that keep rows far apart."""
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return (splits[None, :] >> np.arange(languages)[:, None]) & 1
    rng = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(languages)))

    def apart(code: np.ndarray) -> int:
        same = code @ code.T + (1 - code) @ (1 - code).T
        return width - int(np.max(same - 2 * width * np.eye(languages, dtype=int)))

    return max((rng.integers(0, 2, (languages, width)) for _ in range(50)), key=apart)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # language x bit, -1 or 1
    weights: np.ndarray  # slot x bit
    offsets: np.ndarray  # bit
    trust: np.ndarray  # bit

    def answers(self, counts: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(counts)
        return counts[used] @ self.weights[used] / max(1, counts.sum()) - self.offsets

    def decode(self, answers: np.ndarray) -> tuple[str, float, bool]:
        """The language with the least weighted loss, its share of the
        likelihood, and whether the runner-up is close."""
        loss = np.log1p(np.exp(-np.clip(self.code * answers, -30, 30))) @ self.trust
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        first = int(share.argmax())
        rest = np.delete(share, first)
        return self.languages[first], float(share[first]), bool(len(rest) and rest.max() > share[first] / 4)


def language_shares(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """The summed n-gram shares of each language's texts, a row per language.
    Tasks sum them per language and slot, in whole numbers so that their order
    doesn't matter; what reaches the driver doesn't grow with the texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = chain.from_iterable(text_slices(batch["text"], 1 << 20))
            for lang, text in zip(batch["lang"].to_pylist(), texts, strict=True):
                counts = slot_counts(text)
                sums[lang] = sums.get(lang, 0) + (counts << 30) // max(1, counts.sum())
        for lang, shares in sums.items():
            used = np.flatnonzero(shares)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(shares[used])], ["lang", "slot", "share"])

    parts = sample.select("lang", "text").mapInArrow(add, "lang string, slot bigint, share bigint")
    sums = parts.groupBy("lang", "slot").agg(F.sum("share").alias("share")).toArrow()
    place = {lang: i for i, lang in enumerate(languages)}
    shares = np.zeros((len(languages), SLOTS))
    shares[[place[lang] for lang in sums["lang"].to_pylist()], sums["slot"].to_numpy()] = sums["share"].to_numpy()
    return shares / np.maximum(1, shares.sum(axis=1, keepdims=True))


def sample_answers(sample: DataFrame, model: LanguageModel) -> pa.Table:
    """``lang`` and the classifiers' ``answers``, one number per bit, for each text."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.answers(slot_counts(t)) for texts in text_slices(batch["text"], 1 << 20) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(found, pa.list_(pa.float64()))], ["lang", "answers"])

    return sample.select("lang", "text").mapInArrow(answer, "lang string, answers array<double>").toArrow()


def learn_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Learns from ``text`` and ``lang`` of about ``per_language`` documents of
    each language, chosen by a hash of the id.  None when no row has both.

    There is one classifier per bit: log ratios of the n-gram shares on its two
    sides, set halfway between the two sides' median answers.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    chances = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    sample = labelled.where(uniform("doc_id", seed=3) < chances[F.col("lang")])

    shares, code = language_shares(sample, languages), codewords(len(languages))
    sides = [np.log(1e-6 + (code == side).T @ shares / np.maximum(1, (code == side).sum(axis=0))[:, None]) for side in (1, 0)]
    signs, bits = np.where(code == 1, 1, -1), code.shape[1]
    model = LanguageModel(languages, signs, (sides[0] - sides[1]).T, np.zeros(bits), np.ones(bits))
    return calibrated(model, sample_answers(sample, model))


def calibrated(model: LanguageModel, rows: pa.Table) -> LanguageModel:
    """The model with each bit's offset, scale and trust set by its answers on the learning texts."""
    place = {lang: i for i, lang in enumerate(model.languages)}
    wanted = model.code[np.array([place[lang] for lang in rows["lang"].to_pylist()], int)]
    bits = model.code.shape[1]
    answers = np.array(rows["answers"].to_pylist(), float).reshape(-1, bits)
    offsets, scale, trust = np.zeros(bits), np.ones(bits), np.ones(bits)
    for bit in range(bits):
        up, down = answers[wanted[:, bit] > 0, bit], answers[wanted[:, bit] < 0, bit]
        if len(up) and len(down):
            offsets[bit] = (np.median(up) + np.median(down)) / 2
            scale[bit] = 4 / max(1e-6, np.median(up) - np.median(down))
            right = np.mean((answers[:, bit] > offsets[bit]) == (wanted[:, bit] > 0))
            trust[bit] = max(0.01, 2 * right - 1)
    return LanguageModel(model.languages, model.code, model.weights * scale, offsets * scale, trust)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous``, set when another language fits nearly as well.

    Whole texts are read.  A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text when nothing could be learned.  Repeated rows
    give repeated results, and only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [
                known.decode(known.answers(slot_counts(t))) if known and any(map(str.isalpha, t)) else ("und", 0.0, False)
                for texts in text_slices(batch["text"])
                for t in texts
            ]
            langs, scores, doubts = zip(*found, strict=True) if found else ((), (), ())
            columns = [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    predicted = predict_languages(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
