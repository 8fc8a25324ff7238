import pytest
from pyspark.sql import functions as F

from tillroll.plans import descriptions as D
from tillroll.plans.data import ReceiptData


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return ReceiptData.from_landing(spark, sf_small)


@pytest.mark.parametrize("label,out_col,fn", [
    ("name", "predicted_brand", D.learned_brand),
    ("category", "predicted_category", D.learned_category),
])
def test_classifier_beats_bar_on_held_out_receipts(data, label, out_col, fn):
    predictions = fn(data)
    acc = D.holdout_accuracy(predictions, data, label, out_col).first()
    assert acc["rows"] > 50
    assert acc["accuracy"] >= 0.8


def test_classifier_rows_are_targets_and_held_out_items(data):
    predictions = D.learned_brand(data)
    assert predictions.groupBy("receipt_id", "item_index").count().where("count > 1").count() == 0
    held = predictions.where("held_out")
    assert held.where(~F.col("receipt_id").endswith("f")).count() == 0
    targets = D.unmatched_items(data).where(F.col("description").isNotNull()).count()
    assert predictions.where(~F.col("held_out")).count() == targets


def test_predictions_are_training_labels(data):
    predictions = D.learned_category(data)
    labels = D._labeled_items(data, "category").where(~F.col("receipt_id").endswith("f")).select(
        F.col("label").alias("predicted_category")).distinct()
    assert predictions.join(labels, "predicted_category", "left_anti").count() == 0
