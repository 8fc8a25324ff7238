"""Structural checks on the physical plans of every job."""

import inspect

import pytest

import tillroll.jobs as jobs
import tillroll.plans.worksheet as worksheet
from tillroll.plans.data import ReceiptData

JOBS = [f for module in (jobs, worksheet) for n, f in inspect.getmembers(module, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == module.__name__]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_pair_joins_and_no_python(spark, sf_tiny, job):
    plan = physical_plan(job(spark, sf_tiny))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{job.__name__} plans {found}"


def test_each_receipt_line_is_parsed_once(spark, sf_tiny):
    plan = physical_plan(ReceiptData.from_landing(spark, sf_tiny).receipts)
    assert plan.count("parseJson") == 1


def test_questions_about_headers_do_not_read_item_lists(spark, sf_tiny):
    assert "rewardsReceiptItemList" not in physical_plan(jobs.avg_spend_by_status(spark, sf_tiny))
    assert "rewardsReceiptItemList" in physical_plan(jobs.dq_items_missing_barcode(spark, sf_tiny))


def test_reconciliation_parses_once_and_joins_nothing(spark, sf_tiny):
    plan = physical_plan(jobs.dq_reconcile_spend(spark, sf_tiny))
    assert plan.count("parseJson") == 1
    assert "Join" not in plan


def test_results_do_not_depend_on_partition_count(spark, sf_tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.brand_monthly_receipts(spark, sf_tiny).collect()), key=repr)
        b = sorted(map(tuple, jobs.top_brands_by_month(spark, sf_tiny).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert a == sorted(map(tuple, jobs.brand_monthly_receipts(spark, sf_tiny).collect()), key=repr)
        assert b == sorted(map(tuple, jobs.top_brands_by_month(spark, sf_tiny).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
