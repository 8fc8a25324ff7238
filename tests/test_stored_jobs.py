"""Jobs that keep tables up to date, on export lines made up for these tests."""

import datetime as dt
import itertools
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import tillroll.jobs as jobs
from tests.helpers import bundle, date, empty, lines, oid
from tillroll.operators.integrity import left_join_non_null
from tillroll.plans import baskets, history, labelling, loads, monitoring, rewards
from tillroll.plans.data import ReceiptData
from tillroll.sources.tables import partition_folders, read_table
from tillroll.streaming.receipts import scanned_in

DAY = 86_400_000


def folder():
    return tempfile.mkdtemp(prefix="tillroll-stored-") + "/table"


def receipt(number, modified=0, scanned=None, **more):
    scan = {} if scanned is None else {"dateScanned": date(scanned * DAY)}
    return {"_id": oid(f"r{number}"), "modifyDate": date(modified), **scan, **more}


def test_history_is_the_same_for_any_split_of_the_lines(spark):
    rng = random.Random(1)
    docs = [receipt(i % 7, rng.randint(0, 5), rng.choice([None, 10, 45, 80]), rewardsReceiptStatus=str(i)) for i in range(30)]
    landed = lines(spark, docs).collect()
    whole = sorted(map(str, history.merge_history(ReceiptData(receipt_docs=spark.createDataFrame(landed, empty(spark).schema)), folder()).collect()))
    for cuts in ([0, 10, 20, 30], [0, 1, 29, 30]):
        rng.shuffle(landed)
        path = folder()
        batches = [landed[a:b] for a, b in itertools.pairwise(cuts)]
        for batch in [*batches, batches[0]]:
            merged = history.merge_history(ReceiptData(receipt_docs=spark.createDataFrame(batch, empty(spark).schema)), path)
        assert sorted(map(str, merged.collect())) == whole


def test_merging_rewrites_only_the_months_it_touches(spark):
    path = folder()
    history.merge_history(bundle(spark, receipts=[receipt(1, 1, 10), receipt(2, 1, 45), receipt(3, 1, 80)]), path)
    before = partition_folders(spark, path)
    late = ReceiptData(receipt_docs=lines(spark, [receipt(2, 2, 45)], src="late.json"))
    merged = {(r.receipt_id, r.version_no): r.is_current for r in history.merge_history(late, path).collect()}
    after = partition_folders(spark, path)
    assert {month for month in after if after[month] != before.get(month)} == {"1970-02"}
    assert merged == {("r1", 1): True, ("r2", 1): False, ("r2", 2): True, ("r3", 1): True}
    history.merge_history(late, path)
    assert partition_folders(spark, path) == after


def test_no_receipts_have_no_history(spark):
    assert history.merge_history(ReceiptData(receipt_docs=empty(spark)), folder()).count() == 0


def test_a_bad_line_stops_its_export_alone(spark):
    path = folder()
    good = {"user_docs": lines(spark, [{"_id": oid("u1")}, ""]), "brand_docs": empty(spark), "receipt_docs": lines(spark, [receipt(1, rewardsReceiptItemList=[{}])])}
    assert {tuple(r) for r in loads.load_strict(good, path).collect()} == {
        ("user_docs", True, 1, 0, None, None), ("brand_docs", True, 0, 0, None, None), ("receipt_docs", True, 1, 0, None, None)
    }
    bad = {"user_docs": lines(spark, [{"_id": oid("u2")}, {"_id": oid("u3")}]), "receipt_docs": lines(spark, [receipt(2), "{cut", "[]"])}
    assert {tuple(r) for r in loads.load_strict(bad, path).collect()} == {
        ("user_docs", True, 2, 0, None, None), ("receipt_docs", False, 0, 2, "export/file-1.json", 2)
    }
    assert {r.user_id for r in read_table(spark, f"{path}/users").collect()} == {"u2", "u3"}
    assert [r.receipt_id for r in read_table(spark, f"{path}/receipts").collect()] == ["r1"]
    assert read_table(spark, f"{path}/receipt_items").count() == 1


def test_clean_tables_stay_as_they_were_if_a_key_repeats(spark, monkeypatch):
    path = folder()
    data = bundle(spark, users=[{"_id": oid("u1")}] * 2, brands=[{"barcode": "1", "name": "A"}], receipts=[receipt(1)])
    loads.publish_clean(data, path)
    assert read_table(spark, f"{path}/users").count() == 1
    monkeypatch.setattr(loads, "dedupe_users", lambda users: users)
    with pytest.raises(ValueError, match="user_id u1"):
        loads.publish_clean(data, path)
    assert read_table(spark, f"{path}/users").count() == 1


def test_questions_read_stored_months_and_no_json(spark, sf_tiny):
    stored = loads.write_question_tables(ReceiptData.from_landing(spark, sf_tiny), folder())
    plan = loads.business_report(stored)._jdf.queryExecution().executedPlan().toString()
    assert "parseJson" not in plan and "parse_json" not in plan
    assert "PartitionFilters: [isnotnull(scan_month" in plan


def test_questions_without_any_items(spark):
    data = bundle(spark, users=[{"_id": oid("u1")}], receipts=[receipt(1, scanned=3, totalSpent=2, rewardsReceiptStatus="FINISHED")])
    report = loads.business_report(loads.write_question_tables(data, folder())).collect()
    assert {(r.question, r.subject, r.measure and float(r.measure)) for r in report} == {(3, "FINISHED", 2.0), (4, "FINISHED", None)}


def test_long_baskets_give_every_pair_once(spark):
    names = [[f"{i:03d}" for i in range(size)] for size in (0, 1, 2, 9, 10, 11, 37)]
    found = baskets.pairs_within(spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "receipt_id string, names array<string>"), block=10)
    expected = [pair for n in names for pair in itertools.combinations(n, 2)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_near_misses_are_the_codes_one_error_away(spark):
    codes = ["".join(c) for size in range(4) for c in itertools.product("ab1", repeat=size)]

    def apart(a, b):
        forms = {a[:i] + a[i + 1 :] for i in range(len(a))}
        forms |= {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in "ab1" for k in (0, 1)}
        forms |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
        return b in forms and a != b

    pairs = spark.createDataFrame([(a, b) for a in codes for b in codes if a != b], "a string, b string")
    checked = pairs.select("a", "b", labelling.one_error_apart(pairs.a, pairs.b).alias("near")).collect()
    assert {(r.a, r.b) for r in checked if r.near} == {(a, b) for a in codes for b in codes if apart(a, b)}
    data = bundle(spark, brands=[{"barcode": c, "name": c} for c in codes], receipts=[receipt(1, rewardsReceiptItemList=[{"barcode": c} for c in codes])])
    found = {(r.barcode, r.near_barcode) for r in labelling.near_miss_barcodes(data).collect()}
    assert found == {(a, b) for a in codes for b in codes if apart(a, b)}


def test_active_users_are_close_to_the_exact_number(spark):
    rng = random.Random(2)
    seen = {(rng.randint(0, 30) * (i % 3 > 0), f"u{rng.randint(0, 4000)}") for i in range(12_000)}
    docs = [receipt(i, scanned=day, userId=user) for i, (day, user) in enumerate(sorted(seen))]
    spans = (1, 7, 10, 365)
    found = rewards.active_users_by_span(bundle(spark, receipts=docs), folder(), spans).collect()
    assert len(found) == 31 * len(spans)
    for r in found:
        last = (r.day - dt.date(1970, 1, 1)).days
        exact = len({user for day, user in seen if last - r.span_days < day <= last})
        assert abs(r.approx_users - exact) <= max(5, 0.05 * exact)


def test_a_jump_raises_one_alert(spark):
    start = dt.date(2024, 1, 1)
    rows = [("check", start + dt.timedelta(days=i), 60 if i == 35 else 10 + i % 3, 100) for i in range(40)]
    rows += [("small", start + dt.timedelta(days=i), 5 if i == 35 else 0, 10) for i in range(40)]
    figures = spark.createDataFrame(rows, "check_name string, landing_day date, failed bigint, total bigint")
    found = monitoring.with_alerts(figures)
    assert [r.landing_day for r in found.where("alert").collect()] == [start + dt.timedelta(days=35)]
    assert found.where("usual is null").count() == 2 * 28


def test_alerts_are_written_once(spark, monkeypatch):
    start = dt.date(2024, 1, 1)
    rows = [("check", start + dt.timedelta(days=i), 90 if i > 35 else 10, 100) for i in range(40)]
    monkeypatch.setattr(monitoring, "daily_figures", lambda data: data)
    path = folder()
    for last in (37, 40, 40):
        monitoring.write_alerts(spark.createDataFrame(rows[:last], "check_name string, landing_day date, failed bigint, total bigint"), path)
    assert read_table(spark, path).count() == 4


def test_repaired_totals_need_no_repair(spark, sf_tiny):
    repaired = jobs.repair_receipt_totals(spark, sf_tiny)
    items = ReceiptData.from_landing(spark, sf_tiny).items.groupBy("receipt_id").agg({"final_price": "sum", "quantity_purchased": "sum"})
    both = repaired.join(items, "receipt_id")
    assert both.where("total_spent != `sum(final_price)` or purchased_item_count != `sum(quantity_purchased)`").count() == 0
    assert repaired.where("total_spent != reported_total_spent").count() > 0


@pytest.fixture
def fixed_partitions(spark):
    """Shuffle joins keep their partitions, and small tables are not broadcast unasked."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_items_described_alike_do_not_meet_in_one_task(spark, fixed_partitions):
    items = [{"description": "Oat Milk"}] * 50 + [{"description": "oat  milk", "barcode": "77"}] * 2 + [{"description": "Tea"}]
    found = labelling.fill_missing_barcodes(bundle(spark, receipts=[receipt(i, rewardsReceiptItemList=items) for i in range(4)]))
    filled = found.where("barcode_source = 'description'").withColumn("task", F.spark_partition_id()).collect()
    assert {(r.barcode, r.supporting_items) for r in filled} == {("77", 8)}
    assert len(filled) == 200 and len({r.task for r in filled}) > 1


def test_receipts_of_a_month_do_not_meet_in_one_task(spark, fixed_partitions):
    days = spark.range(100, numPartitions=4).select("id", F.make_date(F.lit(2023), F.lit(5), (F.col("id") % 28 + 1).cast("int")).alias("date_scanned"))
    months = spark.createDataFrame([(dt.date(2023, 5, 1),)], "scan_month date")
    found = scanned_in(days, months).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 100 and len({r.task for r in found}) == 4


def test_rows_without_a_key_do_not_meet_in_one_task(spark, fixed_partitions):
    left = spark.range(200).select("id", F.when(F.col("id") < 3, F.col("id").cast("string")).alias("key"))
    right = spark.createDataFrame([("1", "one"), (None, "none")], "key string, name string")
    found = left_join_non_null(left, right, "key").withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 200 and [(r.id, r.name) for r in found if r.name] == [(1, "one")]
    assert len({r.task for r in found if r.key is None}) == 8
