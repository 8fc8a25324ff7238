"""Document quality by hierarchical empirical Bayes.

A logistic classifier judges each document by the look of its text.  The mean
judgement of a site and of the sections within it says how good their documents
usually are.  Small sections lean on their site and small sites on the whole
corpus, by an amount estimated from how much the sites differ.  A document's
posterior combines its own evidence with what its section makes likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import lookup, read_table, stored, text_slices


def text_look(text: str) -> list[float]:
    """Shares of capitals, digits, symbols and line ends among the bytes, then
    of different words and of words repeated at once, and length figures."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = text.split()
    kinds = np.bincount(data, minlength=256)
    size, count = max(1, len(data)), max(1, len(words))
    letters = max(1, kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum())
    symbols = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    again = sum(map(str.__eq__, words, words[1:]))
    return [
        kinds[65:91].sum() / letters,
        kinds[48:58].sum() / size,
        symbols / size,
        kinds[10] / count,
        len(set(words)) / count,
        again / count,
        float(np.log1p(count)),
        float(np.log(count) * len(set(words)) / count),
        size / count,
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def looks(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([text_look(t) for part in text_slices(batch) for t in part], pa.list_(pa.float64()))


# Spark repeats a deterministic function to filter by its result early.  Every
# text would be looked at twice, by two Python workers at a time in each task.
looks = looks.asNondeterministic()


def logit(p: Column) -> Column:
    held = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def fit_evidence(looked: DataFrame, labels: DataFrame) -> Column:
    """The log odds of good quality as an expression over ``look``.  Without
    labels of both kinds it is 0, no evidence either way."""
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = looked.join(labels, "doc_id").select("label", array_to_vector("look").alias("features"))
    if rows.select("label").distinct().count() < 2:
        return F.lit(0.0)
    model = LogisticRegression(regParam=1e-3, maxIter=60).fit(rows)
    terms = [F.get("look", F.lit(i)) * float(w) for i, w in enumerate(model.coefficients)]
    return sum(terms, F.lit(float(model.intercept)))


def shrunken_rates(groups: DataFrame, above: str) -> Column:
    """The posterior mean of each group's rate.  ``groups`` has ``n``, ``good``
    (the summed judgements) and the prior mean in column ``above``.  The prior
    counts as many documents as fits the spread of the groups' means."""
    mean, prior = F.col("good") / F.col("n"), F.col(above)
    noise = prior * (1 - prior)
    spread, expected, total = groups.agg(
        F.sum(F.col("n") * (mean - prior) ** 2), F.sum(noise), F.sum(F.col("n") * noise)
    ).first()
    between = max(0.0, (spread or 0.0) - (expected or 0.0))
    strength = min(1e6, (total or 0.0) / between) if between else 1e6
    return (F.col("good") + prior * strength) / (F.col("n") + F.lit(strength))


def site_rates(judged: DataFrame, site: str, section: str) -> tuple[DataFrame, float]:
    """``rate`` of good documents for every site and section, and the corpus rate."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")]
    sections = stored(judged.groupBy(site, section).agg(*sums), "section-judgements")
    sites = stored(sections.groupBy(site).agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "site-judgements")
    whole = sites.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = sites.withColumn("corpus_rate", F.lit(whole))
    sites = sites.select(site, shrunken_rates(sites, "corpus_rate").alias("site_rate"))
    sections = stored(lookup(sections, sites, [site]), "section-priors")
    return stored(sections.select(site, section, shrunken_rates(sections, "site_rate").alias("rate")), "section-rates"), whole


def judge_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", least: float = 0.5) -> DataFrame:
    """The documents as a struct column ``document``, with ``evidence`` (the
    classifier's log odds), ``rate`` (of good documents in the section),
    ``quality`` (the posterior from 0 to 1) and ``kept`` (at least ``least``).

    NULL counts as empty text, and a NULL site or section is one of its own.
    Repeated rows are judged alike and each counts for its site.  Extra
    columns stay inside ``document``, whatever their names.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    field = {name: F.col("document")[name].alias(name) for name in ("doc_id", site, section)}
    look = looks(F.col("document")["text"]).alias("look")
    looked = stored(rows.select(*field.values(), look), "document-looks")
    evidence = fit_evidence(looked, labels)
    rates, whole = site_rates(looked.withColumn("p", 1 / (1 + F.exp(-evidence))), site, section)
    judged = lookup(rows.select("document", field[site], field[section], look), rates, [site, section])
    posterior = 1 / (1 + F.exp(-(evidence + logit(F.col("rate")) - logit(F.lit(whole)))))
    return judged.select("document", evidence.alias("evidence"), "rate", posterior.alias("quality")).withColumn("kept", F.col("quality") >= least)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with the columns of ``docs``."""
    return judge_quality(docs, labels).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The posterior quality of every document and whether it is kept."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("document.doc_id", "evidence", "rate", "quality", "kept")
