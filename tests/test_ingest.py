import pytest

from tests.oracle import assert_matches_duckdb
from tillroll.plans.data import ReceiptData


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return ReceiptData.from_landing(spark, sf_small)


def test_users_match_duckdb(data, sf_small):
    assert assert_matches_duckdb(data.users, sf_small, "ingest_users") > 0


def test_brands_match_duckdb(data, sf_small):
    assert assert_matches_duckdb(data.brands, sf_small, "ingest_brands") > 0


def test_receipt_versions_match_duckdb(data, sf_small):
    assert assert_matches_duckdb(data.receipt_versions, sf_small, "ingest_receipts") > 0


def test_items_match_duckdb(data, sf_small):
    assert assert_matches_duckdb(data.items, sf_small, "current_receipt_items") > 0
