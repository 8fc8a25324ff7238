import tempfile

import pytest

import tillroll.jobs as jobs
from tests.helpers import date, lines, oid
from tillroll.plans import brands as B
from tillroll.plans import quality as Q
from tillroll.plans import validation as V
from tillroll.plans import worksheet as W
from tillroll.plans.data import ReceiptData
from tillroll.plans.warehouse import full_refresh, merge_receipts, stored
from tillroll.schemas import LANDING_TABLES
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import read_table, replace_table, warehouse_for


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def refreshed(spark, sf_small):
    warehouse = tempfile.mkdtemp(prefix="tillroll-wh-")
    data = ReceiptData.from_landing(spark, sf_small)
    counts = {r["table_name"]: r["row_count"] for r in full_refresh(data, warehouse).collect()}
    return data, stored(spark, warehouse), counts


def test_refresh_reports_rows_written(refreshed):
    data, _, counts = refreshed
    assert counts["receipts"] == data.receipts.count()
    assert counts["receipt_items"] == data.items.count()
    assert counts["users"] == data.users.count()


def test_questions_agree_on_stored_tables(refreshed):
    data, warehouse, _ = refreshed
    assert same_rows(B.top_brands(data), B.top_brands(warehouse))
    assert same_rows(Q.reconcile_spend(data), Q.reconcile_spend(warehouse))
    assert same_rows(B.brand_monthly_receipts(data), B.brand_monthly_receipts(warehouse))


def test_refresh_twice_replaces(spark, sf_small):
    warehouse = tempfile.mkdtemp(prefix="tillroll-wh-")
    data = ReceiptData.from_landing(spark, sf_small)
    first = full_refresh(data, warehouse).collect()
    second = full_refresh(data, warehouse).collect()
    assert sorted(first) == sorted(second)


def test_documents_are_the_valid_lines(spark, sf_small):
    tables = {t: read_landing(spark, sf_small, t) for t in LANDING_TABLES}
    valid = V.validation_report(tables).groupBy().sum("valid_lines").first()[0]
    assert W.documents(spark, sf_small).count() == valid


def test_receipt_batches_merge_in_any_order(spark):
    def batch(number, *receipts):
        docs = [{"_id": oid(i), "modifyDate": date(at), "rewardsReceiptStatus": status} for i, at, status in receipts]
        return ReceiptData(receipt_docs=lines(spark, docs, src=f"receipts/{number}.json"))

    first = batch(1, ("r1", 10, "SUBMITTED"), ("r2", 50, "FINISHED"))
    second = batch(2, ("r1", 20, "FINISHED"), ("r2", 40, "PENDING"), ("r3", 5, "REJECTED"))
    for order in ([first, second], [second, first], [first, second, first]):
        path = tempfile.mkdtemp(prefix="tillroll-merge-")
        for data in order:
            merged = merge_receipts(data, path)
        found = {(r.receipt_id, r.rewards_receipt_status) for r in merged.collect()}
        assert found == {("r1", "FINISHED"), ("r2", "FINISHED"), ("r3", "REJECTED")}
        assert merged.count() == 3


def test_replaced_table_leaves_earlier_results_readable(spark):
    path = tempfile.mkdtemp(prefix="tillroll-table-")
    earlier = replace_table(spark.range(3), path)
    replace_table(spark.range(5), path)
    assert earlier.count() == 3
    assert read_table(spark, path).count() == 5


def test_ingest_writes_its_quarantine(spark, sf_tiny):
    jobs.ingest_receipts(spark, sf_tiny)
    written = read_table(spark, f"{warehouse_for(spark, sf_tiny)}/receipt_versions_quarantine")
    assert same_rows(written, V.quarantine({"receipt_docs": read_landing(spark, sf_tiny, "receipt_docs")}))
