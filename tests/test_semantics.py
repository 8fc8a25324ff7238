"""Hand-built cases for the reading rules and the tricky parts of the
questions.  All documents below are made up for the tests."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tests.helpers import T0, bundle, date, lines, oid
from tillroll.functions.dates import shift_months
from tillroll.functions.numeric import mean_2dp
from tillroll.operators.components import connected_components
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans import brands as B
from tillroll.plans import cleaning as C
from tillroll.plans import cohorts as H
from tillroll.plans import descriptions as D
from tillroll.plans import ingest
from tillroll.plans import quality as Q
from tillroll.plans import validation as V

D2 = decimal.Decimal
MAR = 1709251200000  # 2024-03-01T00:00:00Z in epoch milliseconds
FEB = 1706745600000  # 2024-02-01T00:00:00Z


def test_line_kinds(spark):
    docs = ['{"a":1}', '  {"a":1}\t', "", "   ", "\t", '{"a":', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
            "[1,2]", "123", "null", '{"a":1}]', '{"a":1} x']
    kinds = [r["line_kind"] for r in ingest.classify_lines(lines(spark, docs)).orderBy("line_no").collect()]
    assert kinds == ["valid", "valid", "blank", "blank", "blank"] + ["malformed"] * 8


def test_value_reading_rules(spark):
    doc = {"_id": oid("r1"), "totalSpent": "2.555", "pointsEarned": -2.345, "purchasedItemCount": "7",
           "bonusPointsEarned": "x", "dateScanned": date(1609459200123), "userId": 42,
           "rewardsReceiptItemList": [{"finalPrice": 2.675, "needsReview": "true", "preventTargetGapPoints": True,
                                       "userFlaggedNewItem": False, "itemPrice": "abc"}]}
    data = bundle(spark, receipts=[doc])
    r = data.receipts.first()
    assert r["total_spent"] == D2("2.56") and r["points_earned"] == D2("-2.35")
    assert r["purchased_item_count"] == 7 and r["bonus_points_earned"] is None
    assert r["date_scanned"] == dt.date(2021, 1, 1) and r["user_id"] == "42"
    i = data.items.first()
    assert i["final_price"] == D2("2.68") and i["item_price"] is None
    assert i["needs_review"] is None and i["prevent_target_gap_points"] is True and i["user_flagged_new_item"] is False


def test_timestamps_ignore_session_zone(spark):
    users = bundle(spark, users=[{"_id": oid("u1"), "createdDate": date(1609459200123)}]).users
    assert users.first()["created_date"] == dt.datetime(2021, 1, 1, 0, 0, 0, 123000)


def test_item_list_shapes(spark):
    docs = [{"_id": oid("a")}, {"_id": oid("b"), "rewardsReceiptItemList": []},
            {"_id": oid("c"), "rewardsReceiptItemList": [{}]},
            {"_id": oid("d"), "rewardsReceiptItemList": None},
            {"_id": oid("e"), "rewardsReceiptItemList": [{"barcode": "1"}, {"barcode": "2"}]}]
    items = bundle(spark, receipts=docs).items.orderBy("receipt_id", "item_index").collect()
    assert [(r["receipt_id"], r["item_index"], r["barcode"]) for r in items] == [("c", 1, None), ("e", 1, "1"), ("e", 2, "2")]


def test_newest_version_wins(spark):
    v1 = {"_id": oid("r"), "modifyDate": date(2000), "rewardsReceiptStatus": "SUBMITTED"}
    v2 = {"_id": oid("r"), "modifyDate": date(3000), "rewardsReceiptStatus": "FINISHED"}
    v0 = {"_id": oid("r"), "rewardsReceiptStatus": "PENDING"}
    later = [T0, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1)]
    data = bundle(spark)
    data._docs["receipt_docs"] = lines(spark, [v2, v1, v0], loaded=later).unionByName(lines(spark, [v2], loaded=[T0]))
    assert [r["rewards_receipt_status"] for r in data.receipts.collect()] == ["FINISHED"]
    assert data.receipt_versions.count() == 3


def receipt(rid, user, scanned, items, **extra):
    doc = {"_id": oid(rid), "userId": user, "dateScanned": date(scanned), "rewardsReceiptItemList": items}
    doc.update(extra)
    return doc


def test_top_brands_ties_nulls_and_labels(spark):
    brands = [{"_id": oid("b1"), "barcode": "002", "name": "A", "category": "Z"},
              {"_id": oid("b2"), "barcode": "002", "name": "B", "category": "Y"}]
    receipts = [receipt(f"r{i}", "u", MAR + i, [{"barcode": code}]) for i, code in
                enumerate(["002", "001", None, None, None, "002", "001"])]
    receipts.append(receipt("old", "u", FEB, [{"barcode": "009"}]))
    top = B.top_brands(bundle(spark, brands=brands, receipts=receipts), k=5).collect()
    assert [(r["barcode"], r["receipts_scanned"]) for r in top] == [(None, 3), ("001", 2), ("002", 2)]
    labelled = [r for r in top if r["barcode"] == "002"][0]
    assert (labelled["brand_name"], labelled["category"]) == ("B", "Z")


def test_latest_month_without_items_gives_nothing(spark):
    receipts = [receipt("r1", "u", FEB, [{"barcode": "1"}]), receipt("r2", "u", MAR, None)]
    assert B.top_brands(bundle(spark, receipts=receipts)).count() == 0


def test_previous_month_closed_bound(spark):
    receipts = [receipt("r1", "u", FEB + 5, [{"barcode": "1"}]), receipt("r2", "u", MAR, [{"barcode": "2"}])]
    data = bundle(spark, receipts=receipts)
    assert {r["barcode"] for r in B.top_brands(data, months_back=1, k=7, closed=True).collect()} == {"1", "2"}
    change = {r["barcode"]: r for r in B.brand_rank_change(data).collect()}
    assert change["2"]["rank_previous"] is None and change["1"]["rank_latest"] is None


def test_cohort_spend_keeps_fan_out(spark):
    u = {"_id": oid("u1"), "createdDate": date(MAR)}
    brands = [{"_id": oid("b1"), "barcode": "7", "name": "N"}, {"_id": oid("b2"), "barcode": "7", "name": "N"}]
    receipts = [receipt("r1", "u1", MAR, [{"barcode": "7", "finalPrice": "10.00"}])]
    data = bundle(spark, users=[u, u, u], brands=brands, receipts=receipts)
    assert H.top_brand_spend_recent_users(data).first()["total_spend"] == D2("60.00")
    assert H.top_brand_spend_recent_users_dedup(data).first()["total_spend"] == D2("10.00")
    assert H.top_brand_transactions_recent_users(data).first()["transaction_count"] == 1
    assert H.recent_user_receipts(data).count() == 3


def test_null_keys_in_integrity_checks(spark):
    users = [{"_id": oid("u1")}]
    receipts = [receipt("r1", None, MAR, [{"barcode": None}, {"barcode": "x"}]), receipt("r2", "u2", MAR, [])]
    data = bundle(spark, users=users, receipts=receipts)
    assert {r["user_id"] for r in Q.orphan_users(data).collect()} == {None, "u2"}
    assert [r["barcode"] for r in Q.unmatched_barcode_items(data).collect()] == ["x"]


def test_reconcile_skips_nulls_and_itemless(spark):
    receipts = [receipt("r1", "u", MAR, [{"finalPrice": "2.50"}, {"finalPrice": 2.5}], totalSpent="5.00"),
                receipt("r2", "u", MAR, [{"finalPrice": "1"}]),
                receipt("r3", "u", MAR, [], totalSpent="3"),
                receipt("r4", "u", MAR, [{"finalPrice": "1"}], totalSpent="2")]
    assert [r["receipt_id"] for r in Q.reconcile_spend(bundle(spark, receipts=receipts)).collect()] == ["r4"]


def test_duplicate_rate_per_id(spark):
    users = [{"_id": oid("a"), "createdDate": date(1)}] * 3 + [{"_id": oid("b"), "createdDate": date(1)}]
    r = Q.users_duplicate_rate(bundle(spark, users=users)).first()
    assert (r["num_duplicated_user_id"], r["num_total_user_id"], r["duplicated_pct"]) == (1, 2, 0.5)


def test_string_barcodes_stay_distinct(spark):
    brands = [{"_id": oid(x), "barcode": code} for x, code in [("1", "0042"), ("2", "42"), ("3", "B07"), ("4", "42")]]
    dup = Q.duplicate_barcodes(bundle(spark, brands=brands)).collect()
    assert [(r["barcode"], r["cnt"]) for r in dup] == [("42", 2)]


def test_exact_percentile_threshold(spark):
    receipts = [receipt(f"r{n}", "u", MAR, [], purchasedItemCount=n) for n in (1, 2, 10)]
    receipts.append(receipt("rn", "u", MAR, []))
    out = Q.item_count_outliers(bundle(spark, receipts=receipts)).collect()
    assert [r["receipt_id"] for r in out] == ["r10"]


def test_shift_months_clamps_and_keeps_time(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 8, 31, 10, 0),)], "t timestamp_ntz")
    assert df.select(shift_months(F.col("t"), -6)).first()[0] == dt.datetime(2021, 2, 28, 10, 0)


def test_completeness_status_rules(spark):
    receipts = [receipt("a", "u", MAR, [], rewardsReceiptStatus="PENDING"),
                receipt("b", "u", MAR, [], rewardsReceiptStatus="REJECTED"),
                receipt("c", "u", MAR, [])]
    r = Q.receipts_completeness(bundle(spark, receipts=receipts)).first()
    assert (r["missing_total_spent"], r["missing_status"]) == (1, 1)


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D2("0.01"),), (D2("0.02"),), (None,)], "x decimal(18,2)")
    assert df.agg(mean_2dp(F.col("x"))).first()[0] == D2("0.02")
    neg = spark.createDataFrame([(D2("-0.01"),), (D2("-0.02"),)], "x decimal(18,2)")
    assert neg.agg(mean_2dp(F.col("x"))).first()[0] == D2("-0.02")
    none = spark.createDataFrame([(None,)], "x decimal(18,2)")
    assert none.agg(mean_2dp(F.col("x"))).first()[0] is None


def test_dedupe_users_order_and_idempotence(spark):
    users = [{"_id": oid("u"), "lastLogin": date(5), "state": "AA"},
             {"_id": oid("u"), "lastLogin": date(5), "state": "BB"},
             {"_id": oid("u"), "state": "ZZ"},
             {"_id": oid("v"), "active": False}, {"_id": oid("v"), "active": True}]
    once = C.dedupe_users(bundle(spark, users=users).users)
    got = {r["user_id"]: r for r in once.collect()}
    assert got["u"]["state"] == "BB" and got["v"]["active"] is True
    twice = C.dedupe_users(once.withColumn("src_file", F.lit("x")).withColumn("line_no", F.lit(1)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_description_match_longest_then_lowest(spark):
    brands = [{"_id": oid("1"), "barcode": "1", "name": "Norra"}, {"_id": oid("2"), "barcode": "2", "name": "Norra Labs"},
              {"_id": oid("3"), "barcode": "3", "name": "norra labs"}, {"_id": oid("4"), "barcode": "4", "name": "A B C D E"}]
    receipts = [receipt("r", "u", MAR, [{"description": "  NORRA  labs green tea"}, {"description": "Norra soap"},
                                        {"description": "a b c d e f"}, {"barcode": "1", "description": "Norra x"}])]
    got = {r["item_index"]: r["inferred_brand"] for r in D.brand_from_description(bundle(spark, brands=brands, receipts=receipts)).collect()}
    assert got == {1: "Norra Labs", 2: "Norra"}


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    links = [(f"n{rng.randrange(40):02d}", f"k{rng.randrange(30)}") for _ in range(45)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "node string, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
        find(n)
    for ns in by_key.values():
        for a in ns[1:]:
            ra, rb = find(ns[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    assert got == expected


def test_spread_top_k_equals_plain_window(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(3)}", f"k{i:03d}", rng.randrange(5)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    order = [F.col("v").desc(), F.col("k").asc()]
    a = top_k_per_group(df, ["g"], order, 4, spread_by="k", spread=5).collect()
    b = top_k_per_group(df, ["g"], order, 4).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_validation_counts_repeats_once(spark):
    docs = lines(spark, ['{"_id":{"$oid":"x"}}', "", '{"a":', '{"b":1}'])
    table = docs.unionByName(docs.where("line_no = 3"))
    r = V.validation_report({"user_docs": table}).first()
    assert (r["rows"], r["distinct_lines"], r["repeated_rows"], r["blank_lines"], r["malformed_lines"],
            r["valid_lines"], r["missing_id"]) == (5, 4, 1, 1, 1, 2, 1)
    assert V.quarantine({"user_docs": table}).count() == 1


def test_empty_tables(spark):
    data = bundle(spark)
    assert Q.users_missing(data).first()["total_rows"] == 0
    assert Q.category_code_null_rate(data).first()["pct"] is None
    assert Q.users_duplicate_rate(data).first()["duplicated_pct"] is None
    assert B.top_brands(data).count() == 0


def test_inflated_totals(spark):
    receipts = [receipt("exact", "u", MAR, [{"finalPrice": "1.50"}, {"finalPrice": "1"}], totalSpent="5.00"),
                receipt("above", "u", MAR, [{"finalPrice": "1.50"}, {"finalPrice": "1"}], totalSpent="7.50"),
                receipt("free", "u", MAR, [{"finalPrice": "0"}], totalSpent="1"),
                receipt("unpriced", "u", MAR, [{"barcode": "x"}], totalSpent="9"),
                receipt("untotalled", "u", MAR, [{"finalPrice": "1"}])]
    found = Q.inflated_totals(bundle(spark, receipts=receipts)).collect()
    assert {(r.receipt_id, r.item_total, r.ratio) for r in found} == {("above", D2("2.50"), 3.0), ("free", D2("0.00"), None)}


def test_description_variants_ignore_case_and_spacing(spark):
    items = [{"barcode": "a", "description": "Oat  Milk"}, {"barcode": "a", "description": "\u00a0oat milk "},
             {"barcode": "b", "description": "Oat Milk"}, {"barcode": "b", "description": "Rye Bread"},
             {"barcode": "b", "description": " "}, {"barcode": "b"},
             {"description": "x"}, {"description": "y"}]
    found = Q.description_variants(bundle(spark, receipts=[receipt("r", "u", MAR, items)])).collect()
    assert [tuple(r) for r in found] == [("b", 2, 4, 2, 1)]
