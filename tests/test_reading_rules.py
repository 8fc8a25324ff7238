"""Reading rules on lines made up for these tests, with results worked out by hand."""

import datetime as dt

import pytest

from tillroll.functions import json as J
from tillroll.functions.text import folded_name, words
from tillroll.plans import ingest, quality, validation, worksheet

LANDED = dt.datetime(2023, 5, 1, 12)


@pytest.fixture
def landed(spark):
    def make(*docs, loaded=LANDED):
        rows = [("receipts/a.json", i + 1, loaded, doc) for i, doc in enumerate(docs)]
        return spark.createDataFrame(rows, "src_file string, line_no bigint, loaded_at timestamp, doc string")

    return make


def test_date_out_of_range_is_null_and_other_lines_load(landed):
    lines = landed('{"_id":{"$oid":"a"},"dateScanned":{"$date":99999999999999999}}', '{"_id":{"$oid":"b"},"dateScanned":{"$date":86400000}}')
    found = {r.receipt_id: r.date_scanned for r in ingest.receipt_versions(ingest.parse_receipt_lines(lines)).collect()}
    assert found == {"a": None, "b": dt.date(1970, 1, 2)}


def test_booleans_are_not_numbers(landed):
    lines = landed(
        '{"_id":{"$oid":"a"},"totalSpent":true,"purchasedItemCount":true}',
        '{"_id":{"$oid":"b"},"totalSpent":"2.505","purchasedItemCount":"3"}',
    )
    rows = ingest.receipt_versions(ingest.parse_receipt_lines(lines)).collect()
    found = {r.receipt_id: (r.total_spent and str(r.total_spent), r.purchased_item_count) for r in rows}
    assert found == {"a": (None, None), "b": ("2.51", 3)}


def test_true_is_no_date_and_no_number(landed, tmp_path):
    users = ingest.parse_users(landed('{"_id":{"$oid":"a"},"createdDate":{"$date":true}}', '{"_id":{"$oid":"b"},"createdDate":{"$date":"86400000"}}'))
    assert {r.user_id: r.created_date for r in users.collect()} == {"a": None, "b": dt.datetime(1970, 1, 2)}
    receipts = landed('{"_id":{"$oid":"a"},"dateScanned":{"$date":true},"modifyDate":{"$date":true},"totalSpent":true,"pointsEarned":true}')
    row = ingest.receipt_versions(ingest.parse_receipt_lines(receipts)).first()
    assert (row.date_scanned, row.modify_date, row.total_spent, row.points_earned) == (None,) * 4
    for table in ("user_docs", "receipt_docs"):
        receipts.write.parquet(f"{tmp_path}/{table}.parquet")
    assert tuple(worksheet.receipt_value_casts(receipts.sparkSession, str(tmp_path)).first())[2:] == (None,) * 3
    assert worksheet.user_created_times(receipts.sparkSession, str(tmp_path)).first().created is None


def test_white_space_of_any_script_separates_words(spark):
    df = spark.createDataFrame([("Norra\u00a0Labs\u2003tea ",)], "text string")
    assert df.select(words(df.text), folded_name(df.text)).first()[:] == (["Norra", "Labs", "tea"], "norra\u00a0labs\u2003tea")


@pytest.mark.parametrize(
    ("line", "kind"),
    [('{"a":1},0] junk {', J.MALFORMED), ('{"a":1} {"b":2}', J.MALFORMED), ("[1]", J.MALFORMED), (' {"a":1} ', J.VALID), (" ", J.BLANK)],
)
def test_exactly_one_object_is_valid(landed, line, kind):
    assert ingest.classify_lines(landed(line)).first().line_kind == kind


def test_line_landed_again_later_is_one_version(landed):
    doc = '{"_id":{"$oid":"a"},"totalSpent":1}'
    both = landed(doc).union(landed(doc, loaded=LANDED + dt.timedelta(days=3)))
    rows = ingest.receipt_versions(ingest.parse_receipt_lines(both)).collect()
    assert [r.loaded_at for r in rows] == [LANDED]


def test_barcode_with_newline_is_not_numeric(spark):
    df = spark.createDataFrame([("123",), ("123\n",), (None,)], "barcode string")
    assert [r[0] for r in df.select(quality.barcode_kind(df.barcode)).collect()] == ["numeric", "other", "null"]


def test_empty_table_has_a_row_of_duplicate_lines(landed):
    tables = {"user_docs": landed("{}").limit(0), "receipt_docs": landed("{}", "{}")}
    found = {r.table_name: tuple(r)[1:] for r in validation.duplicate_lines(tables).collect()}
    assert found == {"user_docs": (0, 0, 0, 0), "receipt_docs": (2, 2, 0, 1)}
