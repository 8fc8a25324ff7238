"""The audit of filter orders against running the filters one after another."""

import random
import re
from itertools import permutations

from tillroll.llm import filter_audit as audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(texts):
    """The filters each document fails, by letter."""
    found = {}
    for i, text in texts.items():
        text = text or ""
        words = WORDS.findall(text)
        earlier = any((other or "") == text for j, other in texts.items() if j < i)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": earlier,
        }
        found[i] = {letter for letter, failed in fails.items() if failed}
    return found


def plain_audit(texts, sources, good, toxic):
    fails = failures(texts)
    rows = {}
    for part in {s or "" for s in sources.values()}:
        members = [i for i in texts if (sources[i] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, letter in enumerate(order, 1):
                failing = {i for i in members if letter in fails[i]}
                out = left & failing
                left -= out
                total[letter] += len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), len(failing - out), sum(fails[i] == {letter} for i in members), len(out & good), len(out & toxic), letter
                ]
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    return rows


def made_texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeABé", weights=[9, 9, 9, 9, 9, 1, 1, 3], k=rng.randint(1, 6))) for _ in range(500)]
    texts = [None, "", " \n", "A", "a|b", "é" * 5000]
    for _ in range(60):
        words = rng.choices(vocabulary[: rng.choice([50, 500])], k=rng.choice([20, 199, 200, 260, 900]))
        texts.append(" ".join(words).lower() if rng.random() < 0.6 else " ".join(words))
        if rng.random() < 0.3:
            texts[-1] += " 5%"
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_every_order_equals_running_the_filters(spark):
    texts = made_texts()
    rng = random.Random(8)
    sources = {i: rng.choice([None, "", "a", "b", "b"]) for i in texts}
    labelled = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in texts if rng.random() < 0.7}
    docs = spark.createDataFrame([(i, t, sources[i], "x", 1, "y") for i, t in texts.items()], "doc_id bigint, text string, source string, part string, fails int, good string")
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in labelled.items()], "doc_id bigint, quality int, toxic int")
    result = audit.audit_orders(audit.failing_documents(docs.repartition(4), labels), "ABCDE")
    assert result.columns == COLUMNS
    found = {tuple(r[:3]): list(r[3:]) for r in result.collect()}
    good, toxic = ({i for i, marks in labelled.items() if marks[k] == 1} for k in (0, 1))
    assert found == plain_audit(texts, sources, good, toxic)


def test_weights_average_over_all_orders():
    rng = random.Random(4)
    for count in (2, 3, 5):
        value = [0, *[rng.randint(0, 99) for _ in range((1 << count) - 1)]]
        for i, weights in enumerate(audit.shapley_weights(count)):
            added = 0
            for order in permutations(range(count)):
                before = sum(1 << j for j in order[: order.index(i)])
                added += value[before | 1 << i] - value[before]
            assert sum(w * v for w, v in zip(weights, value, strict=True)) == added


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit.audit_orders(audit.failing_documents(docs, labels), "ABCDE").count() == 0
