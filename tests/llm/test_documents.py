"""Document operators against plain versions of what they compute, on small
made-up texts with odd rows: NULL, empty, blank, repeated and long ones."""

import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import common, exact_dedup, language_id, mixing, near_dedup, quality, sentence_pieces, substring_dedup, token_counts, toxicity, vector_dedup
from tillroll.llm.graph import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, kept string, document string"


def make_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    base = rng.choices(words, k=300)
    passage = rng.choices(words, k=70)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two", "one two", "a  b\n\n c ", "é ▁ 日本語 🎉 <s> <|endoftext|>", "x" * 30_000]
    texts += [" ".join(base)] * 3
    for _ in range(12):
        near = list(base)
        for place in rng.sample(range(300), rng.randint(1, 12)):
            near[place] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join([*rng.choices(words, k=rng.randint(0, 60)), *passage, *rng.choices(words, k=40)]) for _ in range(12)]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 120))).upper() for _ in range(30)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(make_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", [None, "a", "b", "c"][i % 4], 0, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, texts):
    library = SentencePieceProcessor(model_file=sentence_pieces.model_path())
    found = by_id(sentence_pieces.encode_documents(docs, sentence_pieces.model_path()))
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == ids
        assert (found[i].n_tokens, found[i].decoded) == (len(ids), library.decode(ids))


def test_both_agendas_merge_like_the_library():
    encoder = sentence_pieces.PieceEncoder(sentence_pieces.model_path())
    rng = random.Random(1)
    words = sorted({"▁" + "".join(rng.choices("abéthen.,\n日12", k=rng.randint(1, 20))) for _ in range(2000)})
    expected = encoder.library.encode([w[1:] for w in words])
    assert [encoder.word_ids(w) for w in words] == expected
    together = {}
    for part, ids, counts in encoder.words_ids(words):
        together.update(zip(part, np.split(ids, counts.cumsum()[:-1]), strict=True))
    assert [together[w].tolist() for w in words] == expected


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(token_counts.tokenizer_path())
    found = by_id(token_counts.count_tokens(docs, token_counts.tokenizer_path()))
    for i, text in texts.items():
        expected = len(library.encode(text or "", add_special_tokens=False))
        assert (found[i].n_bytes, found[i].n_tokens) == (len((text or "").encode()), expected)


def test_pre_tokens_end_where_the_tokenizer_splits():
    counter = token_counts.TokenCounter(token_counts.tokenizer_path())
    rng = random.Random(2)
    odd = ["".join(rng.choices(" a'sé\n\t\xa0\x1c.,　12", k=rng.randint(0, 40))) for _ in range(3000)]
    assert counter.count(odd, {}) == counter.lengths(odd)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 0 else f"s{i % 10 % 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("copies", F.lit("own"))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect()}
    sizes = docs.select("source", mixing.word_count(F.col("text")).alias("size"))
    for r in mixing.targets_of(sizes).collect():
        assert r.target <= 3 * r.source_size
        assert taken[r.source] == pytest.approx(r.target, rel=0.01)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in mixing.mix(docs.repartition(3)).collect())


def test_small_sources_come_near_their_targets(spark):
    folder, docs, _ = sample_tables(spark)
    taken = mixing.mixed_documents(spark, folder).join(docs.select("doc_id", "source"), "doc_id")
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.05)


def test_targets_reshare_what_a_source_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 90, 1.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3})


def copies_by_text(texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("identify", [F.xxhash64, lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(3))])
def test_equal_texts_keep_the_largest_id_even_when_identifiers_clash(docs, texts, identify):
    found = {i: tuple(r)[1:] for i, r in by_id(exact_dedup.exact_duplicates(docs, identify=identify)).items()}
    assert found == copies_by_text(texts)


def test_texts_are_cut_once_and_their_contents_stay_in_spark(docs, texts, capsys):
    whole = exact_dedup.with_chunks(docs.select("doc_id", "text"))
    for r in whole.collect():
        assert b"".join(r.chunks or []).decode() == (texts[r.doc_id] or "")
    exact_dedup.chunk_contents(whole, F.xxhash64).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert exact_dedup.chunk_ends.returnType.simpleString() == "array<int>"


def test_chunks_rebuild_the_text():
    rng = np.random.default_rng(3)
    for size in (0, 1, 511, 513, 100_000):
        data = rng.integers(97, 123, size, dtype=np.uint8)
        for sample in (data, np.zeros(size, np.uint8)):
            ends = exact_dedup.cut_points(sample)
            assert ends == sorted(set(ends)) and (ends[-1] if ends else 0) == size
            assert max(np.diff([0, *ends]), default=0) <= exact_dedup.MOST


def near_groups(texts):
    sets, parent = {}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in texts.items():
        words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def test_near_duplicates_equal_all_pairs(docs, texts):
    assert {i: tuple(r)[1:] for i, r in by_id(near_dedup.near_duplicates(docs)).items()} == near_groups(texts)


def test_one_word_longer_copies_of_a_short_text_are_linked(spark):
    start = "made up text of just seven words"
    texts = {0: start} | {i: f"{start} more{i}" for i in range(1, 401)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {i: tuple(r)[1:] for i, r in by_id(near_dedup.near_duplicates(docs)).items()} == near_groups(texts)


def test_estimates_are_close_to_the_similarity(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    rows = [(shared / (4000 - shared), *(near_dedup.low_bits(near_dedup.minima(s, near_dedup.FINE)).tolist() for s in (values[:2000], values[2000 - shared : 4000 - shared])))
            for shared in (1000, 1500, 1900)]
    df = spark.createDataFrame(rows, "true double, a array<bigint>, b array<bigint>")
    for r in df.select("true", near_dedup.estimate(df.a, df.b, near_dedup.FINE)).collect():
        assert r[1] == pytest.approx(r[0], abs=0.08)


def test_repeated_passages_equal_all_windows(docs, texts):
    first, words = {}, {i: WORDS.findall(t or "") for i, t in texts.items()}
    for i, found in words.items():
        for k in range(len(found) - 49):
            first.setdefault(tuple(found[k : k + 50]), i)
    result = by_id(substring_dedup.without_repeated_passages(docs))
    for i, found in words.items():
        gone = {p for k in range(len(found) - 49) if first[tuple(found[k : k + 50])] < i for p in range(k, k + 50)}
        kept = [w for p, w in enumerate(found) if p not in gone]
        assert tuple(result[i])[1:] == (len(found), len(gone), " ".join(kept))


def test_cover_meets_every_shift():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.2, 0.4)]
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, None if i % 50 == 7 else i // 5 % 3) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    links = {i: set() for i, _, _ in rows}
    stored = {r.vec_id: r for r in df.collect()}
    good = [i for i, v, label in rows if label is not None and i < 200]
    for i in good:
        for j in good:
            a, b = np.array(stored[i].embedding, float), np.array(stored[j].embedding, float)
            if i != j and stored[i].label == stored[j].label and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                links[i].add(j)
    found = by_id(vector_dedup.near_vectors(df))
    total, right = sum(map(len, links.values())), sum(found[i].n_links for i in links)
    assert all(found[i].n_links <= len(near) for i, near in links.items())
    assert right >= 0.98 * total > 0
    assert all(found[i].component_id == i and found[i].kept for i in range(200, len(rows)))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(20, 60)]}


def test_lookup_gives_the_same_rows_whatever_the_table_size(spark):
    rows = spark.createDataFrame([(i, None if i % 3 else i % 10) for i in range(5000)], "i int, k int")
    table = spark.createDataFrame([(None, "none"), *[(k, str(k)) for k in range(8)]], "k int, name string")
    small, large = common.lookup(rows, table, ["k"]), common.lookup(rows, table, ["k"], small=2)
    assert small.columns == large.columns == ["i", "k", "name"]
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect())) and small.count() == 5000


def sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folder, common.read_table(spark, folder, "documents"), common.read_table(spark, folder, "labels")


def test_languages_of_texts_not_learned_from(spark):
    folder, docs, _ = sample_tables(spark)
    found = language_id.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "wort")], "doc_id bigint, text string").withColumn("lang", F.lit("de"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(docs, language_id.learn_languages(docs)).collect()}
    assert found == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("de", 1.0)}


def test_good_documents_are_kept(spark):
    _, docs, labels = sample_tables(spark)
    judged = quality.judge_quality(docs, labels).select("document.doc_id", "kept").join(labels, "doc_id")
    assert judged.where("quality = 1 and kept").count() >= 0.97 * judged.where("quality = 1").count()
    assert judged.where("quality = 0 and not kept").count() >= 0.8 * judged.where("quality = 0").count()


def test_each_text_is_judged_once(spark):
    _, docs, labels = sample_tables(spark)
    plan = quality.good_documents(docs, labels)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_quality_of_documents_not_learned_from(spark):
    _, docs, labels = sample_tables(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = quality.judge_quality(docs, labels.where(~held_out)).select("document.doc_id", "kept")
    judged = judged.join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.95 * judged.count() > 0


def test_very_long_words_stay_out_of_the_table_of_frequent_ones(spark):
    docs = spark.createDataFrame([("x" * 5000 + " a b a",)], "text string")
    assert sorted(token_counts.frequent_pre_tokens(docs)) == [" a", " b"]


def test_toxic_documents_not_learned_from_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(common.read_table(spark, folder, "labels"), "doc_id")
    assert found.where("toxic = 1 and predicted = 1").count() >= 0.8 * found.where("toxic = 1").count() > 0
    assert found.where("toxic = 0 and predicted = 1").count() == 0


def test_sparse_steps_solve_the_equations():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((30, 30))
    a, b = a @ a.T + np.eye(30), rng.standard_normal(30)
    assert toxicity.solve(lambda v: a @ v, b, np.diag(a)) == pytest.approx(np.linalg.solve(a, b), abs=0.01)


def test_swapped_group_names_get_the_same_score():
    groups = (("women", "men", "elderly"),)
    # Made up: one group is named mostly in toxic texts, which must not count against it.
    texts = [["women", "awful", "x"]] * 30 + [["women", "x"]] * 5 + [["men", "x"]] * 60 + [["awful", "y"]] * 20 + [["y"]] * 40
    toxic = np.array([1.0 if "awful" in t else 0.0 for t in texts])
    words = ["awful", "elderly", "men", "women", "x", "y"]
    fair = toxicity.fit_words(texts, toxic, np.ones(len(texts)), words, groups)
    free = toxicity.fit_words(texts, toxic, np.ones(len(texts)), words, groups, swap_cost=0.0)
    gap = {name: abs(m.score("Women x") - m.score("men x")) for name, m in (("fair", fair), ("free", free))}
    assert gap["fair"] < 0.02 and gap["fair"] < gap["free"] / 2
    assert fair.score("women awful") > 0.5 > fair.score("women x")


@pytest.mark.parametrize("one, other", [
    ("muslim", "woman"), ("jewish", "asian"), ("muslime", "frauen"), ("jüdische", "asiatische"), ("musulmans", "femmes"), ("judía", "mujer"),
])
def test_group_names_are_swapped_in_each_language_and_form(one, other):
    # Made up: one group is named mostly in toxic texts, which must not count against it.
    texts = [[one, "awful", "x"]] * 30 + [[one, "x"]] * 5 + [[other, "x"]] * 60 + [["awful", "y"]] * 20 + [["y"]] * 40
    toxic = np.array([1.0 if "awful" in t else 0.0 for t in texts])
    model = toxicity.fit_words(texts, toxic, np.ones(len(texts)), sorted(["awful", one, other, "x", "y"]))
    assert abs(model.score(f"{one} x") - model.score(f"{other} x")) < 0.02


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    results = [
        sentence_pieces.encode_documents(none, sentence_pieces.model_path()), mixing.mix(none), token_counts.count_tokens(none, token_counts.tokenizer_path()),
        language_id.predict_languages(none, language_id.learn_languages(none)), exact_dedup.exact_duplicates(none),
        toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)), vector_dedup.near_vectors(vectors), near_dedup.near_duplicates(none),
        quality.good_documents(none, labels), substring_dedup.without_repeated_passages(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_filters_return_the_columns_they_got(docs, texts, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for kept in (exact_dedup.without_exact_duplicates(docs), near_dedup.without_near_duplicates(docs), quality.good_documents(docs, labels), mixing.mix(docs)):
        assert kept.columns == docs.columns and kept.count() > 0


def test_texts_survive_the_digest_columns(spark):
    folder, docs, _ = sample_tables(spark)
    found = by_id(exact_dedup.document_copies(spark, folder))
    row = docs.where("text is not null").first()
    assert found[row.doc_id].text_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
    assert json.dumps(sorted(found)) == json.dumps(sorted(r.doc_id for r in docs.select("doc_id").collect()))
