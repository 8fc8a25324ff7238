"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words a text contains.  Learning texts that mention a
group of people are repeated with another group's name in its place, and the
model pays for every change of score between the two.  What remains is weight
on how people are spoken of, not on who they are, so neutral mentions of a
group do not count against a text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import read_table, stored, text_slices, uniform

LETTERS = re.compile(r"[^\W\d_]+")
# Neutral names of groups of people, one set for each language, in the forms they
# take.  Those of a set may stand for each other, as word order and endings do not
# count here.  Names that are everyday words in one of the languages are left out,
# such as "man" (German for "one") and "weiß" ("know").
GROUPS = tuple(tuple(names.split()) for names in (
    """women woman men muslims muslim christians christian jews jew jewish hindus hindu atheists atheist
    black white asian asians african africans gay gays lesbian lesbians straight homosexual heterosexual transgender
    immigrants immigrant refugees refugee foreigners foreigner disabled elderly""",
    """frauen frau männer männern mann muslime muslimen muslim muslimin muslimisch muslimische muslimischen muslimischer
    christen christin christlich christliche christlichen christlicher juden jude jüdin jüdisch jüdische jüdischen jüdischer
    hindus hindu hinduistisch hinduistische hinduistischen atheisten atheist atheistin atheistisch atheistische atheistischen
    schwarze schwarzen schwarzer weiße weißen weißer asiaten asiate asiatin asiatisch asiatische asiatischen
    afrikaner afrikanerin afrikanisch afrikanische afrikanischen schwule schwulen schwuler schwul lesben lesbe lesbisch lesbische lesbischen
    homosexuelle homosexuellen homosexuell heterosexuelle heterosexuellen heterosexuell einwanderer einwanderern einwanderin
    migranten migrant migrantin flüchtlinge flüchtlingen flüchtling geflüchtete geflüchteten ausländer ausländern ausländerin
    behinderte behinderten behinderter senioren seniorin""",
    """femmes femme hommes homme musulmans musulman musulmane musulmanes chrétiens chrétien chrétienne chrétiennes
    juifs juif juive juives hindous hindou hindoue hindoues athées athée noirs noir noire noires blancs blanc blanche blanches
    asiatiques asiatique africains africain africaine africaines gays gay lesbiennes lesbienne homosexuels homosexuel homosexuelle homosexuelles
    hétérosexuels hétérosexuel hétérosexuelle hétérosexuelles immigrés immigré immigrée immigrées migrants migrant migrante migrantes
    réfugiés réfugié réfugiée réfugiées étrangers étranger étrangère étrangères handicapés handicapé handicapée handicapées âgés âgé âgée âgées""",
    """mujeres mujer hombres hombre musulmanes musulmán musulmana musulmanas cristianos cristiano cristiana cristianas
    judíos judío judía judías hindúes hindú ateos ateo atea ateas negros negro negra negras blancos blanco blanca blancas
    asiáticos asiático asiática asiáticas africanos africano africana africanas gays gay lesbianas lesbiana homosexuales homosexual
    heterosexuales heterosexual inmigrantes inmigrante migrantes migrante refugiados refugiado refugiada refugiadas
    extranjeros extranjero extranjera extranjeras discapacitados discapacitado discapacitada discapacitadas ancianos anciano anciana ancianas""",
))


@F.arrow_udf(T.ArrayType(T.StringType()))
def word_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The different lower-case words of each text."""
    for batch in texts:
        yield pa.array([sorted(set(LETTERS.findall(t.lower()))) for part in text_slices(batch) for t in part], pa.list_(pa.string()))


@dataclass
class WordModel:
    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str) -> float:
        found = self.weights.keys() & set(LETTERS.findall(text.lower()))
        return float(1 / (1 + np.exp(-np.clip(self.bias + fsum(self.weights[w] for w in found), -30, 30))))


class WordRows:
    """Which words each text holds, as a sparse matrix whose first column is 1."""

    def __init__(self, texts: pa.ListArray, vocabulary: pa.Array):
        owner = pc.list_parent_indices(texts).to_numpy(zero_copy_only=False)
        place = pc.fill_null(pc.index_in(texts.flatten(), vocabulary), -1).to_numpy(zero_copy_only=False)
        self.size, self.width = len(texts), len(vocabulary) + 1
        self.row = np.concatenate([np.arange(self.size), owner[place >= 0]])
        self.column = np.concatenate([np.zeros(self.size, np.int64), place[place >= 0] + 1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.size)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each word's texts."""
        return np.bincount(self.column, values[self.row], self.width)


def swap_penalty(texts: list[list[str]], names: list[str], groups: tuple[tuple[str, ...], ...], cost: float) -> np.ndarray:
    """The cost of score changes as a quadratic form over ``names``: each text
    that holds a name is repeated with every other name of its set instead."""
    place = {name: i for i, name in enumerate(names)}
    form = np.zeros((len(names), len(names)))
    for words in texts:
        named = [(g, others) for others in groups for g in others if g in words and g in place]
        for group, others in named:
            here, there = place[group], [place[o] for o in others if o in place and o not in words]
            each = cost / (len(others) * len(named))
            form[here, here] += each * len(there)
            form[there, there] += each
            form[here, there] -= each
            form[there, here] -= each
    return form


def fit_words(texts: list[list[str]] | pa.ListArray, toxic: np.ndarray, importance: np.ndarray, vocabulary: list[str] | pa.Array,
              groups: tuple[tuple[str, ...], ...] = GROUPS, ridge: float = 1.0, swap_cost: float = 100.0) -> WordModel:
    """Newton's method on the weighted log loss plus a price on squared weights
    plus ``swap_cost`` times the squared change of score of each swap.

    Every word of the vocabulary has a weight.  Its price is ``ridge`` over the
    square of how many standard errors its share of toxic texts lies from its
    share of the others, so words without a clear tendency stay near 0 and the
    telling ones need not share their weight with them.  Group names all cost
    ``ridge``.
    """
    texts, vocabulary = pa.array(texts, pa.list_(pa.string())), pa.array(vocabulary, pa.string())
    x = WordRows(texts, vocabulary)
    counts = [max(1, (toxic == kind).sum()) for kind in (1, 0)]
    share, other = (x.summed((toxic == kind).astype(float)) / n for kind, n in zip((1, 0), counts, strict=True))
    error = np.sqrt((share + other) * (1 / counts[0] + 1 / counts[1]) / 2)
    price = ridge / np.maximum(np.abs(share - other) / np.maximum(error, 1e-12), 0.01) ** 2
    names = pa.array(sorted({name for names in groups for name in names}), pa.string())
    at = pc.index_in(names, vocabulary)
    names, at = names.filter(at.is_valid()), at.drop_null().to_numpy() + 1
    price[at], price[0] = ridge, 1e-6
    naming = np.unique(x.row[np.isin(x.column, at)])
    form = swap_penalty(texts.take(pa.array(naming)).to_pylist(), names.to_pylist(), groups, swap_cost)

    def priced(weights: np.ndarray) -> np.ndarray:
        result = price * weights
        result[at] += form @ weights[at]
        return result

    scale = np.zeros(x.width)
    scale[at] = np.diag(form)
    weights = np.zeros(x.width)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x.times(weights), -30, 30)))
        curve = importance * p * (1 - p) + 1e-9
        slope = x.summed(importance * (p - toxic)) + priced(weights)
        step = solve(lambda v: x.summed(curve * x.times(v)) + priced(v), slope, x.summed(curve) + price + scale)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return WordModel(float(weights[0]), dict(zip(vocabulary.to_pylist(), weights[1:].tolist(), strict=True)))


def solve(times: Callable[[np.ndarray], np.ndarray], side: np.ndarray, diagonal: np.ndarray, most: int = 100) -> np.ndarray:
    """Conjugate gradients for a symmetric matrix given by its products."""
    found, left = np.zeros_like(side), side.copy()
    near = left / diagonal
    way, size = near.copy(), left @ near
    goal = 1e-3 * np.sqrt(left @ left)
    for _ in range(most):
        if np.sqrt(left @ left) <= goal:
            break
        moved = times(way)
        length = size / (way @ moved)
        found += length * way
        left -= length * moved
        near = left / diagonal
        size, before = left @ near, size
        way = near + size / before * way
    return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_words: int = 10_000_000,
                   groups: tuple[tuple[str, ...], ...] = GROUPS) -> WordModel:
    """Learns from about ``per_class`` labelled documents of each class, chosen
    by a hash of the id; fewer where their different words add up to more than
    ``most_words``.  All words that two of these texts share get a weight.
    Without labelled texts every score is 0.5; with one class alone it is near
    that class."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes:
        return WordModel()
    importance = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, max(1.0, n / per_class))])
    chosen = labels.withColumn("importance", importance[F.col("toxic")]).where(uniform("doc_id", seed=11) * F.col("importance") < 1)
    # Some 8,000 narrow rows at most, whatever the size of the tables.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = stored(rows.select("doc_id", "toxic", "importance", word_sets("text").alias("words")), "labelled-words")
    held = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    if held > most_words:
        rows = rows.where(uniform("doc_id", seed=12) < most_words / held)
    found = rows.orderBy("doc_id").select("toxic", "importance", "words").toArrow().combine_chunks()
    if not len(found):
        return WordModel()
    texts = found["words"].combine_chunks()
    counts = pc.value_counts(texts.flatten())
    shared = counts.field("values").filter(pc.greater(counts.field("counts"), 1)).to_pylist()
    vocabulary = sorted({*shared, *(name for names in groups for name in names)})
    return fit_words(texts, np.array(found["toxic"], float), np.array(found["importance"], float), vocabulary, groups)


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1.

    Whole texts are read; NULL and empty texts get the score of a text without
    known words.  Repeated rows give repeated results, and other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = [known.score(t) for texts in text_slices(batch["text"]) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
