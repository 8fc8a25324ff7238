"""The pipeline from documents to token ids, over a small table made up here."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tillroll.llm import common, sentence_pieces


def test_stages_hand_on_what_they_keep(spark):
    sample = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = tempfile.mkdtemp(prefix="tillroll-pipeline-")
    docs = common.read_table(spark, sample, "documents")
    odd = docs.limit(3).withColumns({"doc_id": F.col("doc_id") + 1_000_000, "text": F.when(F.col("doc_id") % 2 == 0, F.lit("")), "source": F.lit(None)})
    repeated = docs.where("text is not null").limit(20).withColumn("doc_id", F.col("doc_id") + 2_000_000)
    docs.unionByName(odd).unionByName(repeated).write.parquet(f"{folder}/documents.parquet")
    common.read_table(spark, sample, "labels").write.parquet(f"{folder}/labels.parquet")

    texts = {r.doc_id: r.text or "" for r in common.read_table(spark, folder, "documents").collect()}
    bad = {r.doc_id for r in common.read_table(spark, folder, "labels").where("quality = 0").collect()}
    encoded = corpus_pipeline.run(spark, folder).collect()
    library = SentencePieceProcessor(model_file=sentence_pieces.model_path())
    kept = {r.doc_id for r in encoded}
    assert len({texts[i] for i in kept}) == len(kept) > 300  # no text stays twice
    assert len(kept & bad) < 0.1 * len(bad)
    for r in encoded:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_bos=True, add_eos=True)


def test_no_documents_leave_no_tokens(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-pipeline-")
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
