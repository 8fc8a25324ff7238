"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables.  ``run`` writes every stage's result and reads it back, so
a later failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import read_table, stored
from tillroll.llm.exact_dedup import without_exact_duplicates
from tillroll.llm.mixing import mix
from tillroll.llm.near_dedup import without_near_duplicates
from tillroll.llm.quality import good_documents
from tillroll.llm.sentence_pieces import encode_documents, model_path


BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Texts go to the Python workers at most 1,000 at a time, unless the
    session names a number itself.  Buffers for Spark's 10,000 whole documents
    take several hundred megabytes of an executor, beside its heap."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_ROWS)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of poor quality, as learned from the labels."""
    bound_batches(spark)
    return good_documents(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    bound_batches(spark)
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    bound_batches(spark)
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document of the mix and the text they give back."""
    bound_batches(spark)
    return encode_documents(docs, model_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
