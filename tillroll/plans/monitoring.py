"""Quality figures per landing day, and alerts when one leaves its usual range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_date
from tillroll.operators.integrity import left_join_non_null
from tillroll.plans.data import ReceiptData
from tillroll.plans.ingest import ITEMS
from tillroll.schemas import LINE_KEY
from tillroll.sources.tables import append_table, checkpointed, read_table, table_exists

FIGURES = ["check_name", "landing_day", "failed", "total"]


def _known(keys: DataFrame, key: str) -> DataFrame:
    return keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_known", F.lit(True))


def daily_figures(data: ReceiptData) -> DataFrame:
    """How many of each landing day's items lack a barcode or carry an unknown
    one, how many receipts name no known user, and how many landed rows repeat
    a line.

    Rows are counted per day and key before users and barcodes are looked up,
    so a frequent key is one row a day in the joins.
    """
    codes = F.transform(ITEMS, lambda item: item["barcode"]).alias("codes")
    lines = data.receipt_lines.select(*LINE_KEY, "loaded_at", "user_id", codes).distinct()
    lines = lines.groupBy(*LINE_KEY, "user_id", "codes").agg(F.min("loaded_at").alias("loaded_at"))
    lines = checkpointed(lines.select(utc_date(F.col("loaded_at")).alias("landing_day"), "user_id", "codes"))
    n = F.count(F.lit(1)).alias("n")
    barcodes = lines.select("landing_day", F.explode("codes").alias("barcode")).groupBy("landing_day", "barcode").agg(n)
    users = lines.groupBy("landing_day", "user_id").agg(n)

    def counted(rows: DataFrame, check: str, failed: Column) -> DataFrame:
        sums = [F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failed"), F.sum("n").alias("total")]
        return rows.groupBy("landing_day").agg(*sums).select(F.lit(check).alias("check_name"), "landing_day", "failed", "total")

    coded = left_join_non_null(barcodes, _known(data.brands, "barcode"), "barcode")
    named = left_join_non_null(users, _known(data.users, "user_id"), "user_id")
    landed = data.receipt_docs.groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n"))
    repeats = landed.groupBy(utc_date(F.col("loaded_at")).alias("landing_day")).agg(F.sum(F.col("n") - 1).alias("failed"), F.sum("n").alias("total"))
    return (
        counted(coded, "items_missing_barcode", F.col("barcode").isNull())
        .unionByName(counted(coded, "items_unmatched_barcode", F.col("barcode").isNotNull() & F.col("_known").isNull()))
        .unionByName(counted(named, "receipts_unknown_user", F.col("_known").isNull()))
        .unionByName(repeats.select(F.lit("lines_repeated").alias("check_name"), "landing_day", "failed", "total"))
    )


def middle(values: Column) -> Column:
    """The median of an array of numbers."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def with_alerts(figures: DataFrame, days: int = 28, least_rise: float = 0.05, spreads: float = 4.45, least_total: int = 20) -> DataFrame:
    """Compares each rate with the median of the ``days`` rows before it.  An
    alert needs a rise of ``least_rise`` and of ``spreads`` times the median
    distance from that median, and at least ``least_total`` rows."""
    w = Window.partitionBy("check_name").orderBy("landing_day").rowsBetween(-days, -1)
    rated = figures.withColumn("rate", F.col("failed") / F.col("total"))
    before = rated.withColumn("_before", F.collect_list("rate").over(w))
    usual = before.withColumn("usual", F.when(F.size("_before") == days, middle(F.col("_before"))))
    spread = middle(F.transform("_before", lambda rate: F.abs(rate - F.col("usual"))))
    bounded = usual.withColumn("alert_above", F.when(F.col("usual").isNotNull(), F.col("usual") + F.greatest(F.lit(least_rise), spread * spreads)))
    alert = (F.col("total") >= least_total) & (F.col("rate") > F.col("alert_above") + 1e-9)
    return bounded.select(*FIGURES, "rate", "usual", "alert_above", F.coalesce(alert, F.lit(False)).alias("alert"))


def write_alerts(data: ReceiptData, path: str) -> DataFrame:
    """All days' figures; those that raise an alert are added to the table at
    ``path`` unless it holds an alert for that check and day."""
    days = checkpointed(with_alerts(daily_figures(data)))
    raised = days.where("alert")
    if table_exists(days.sparkSession, path):
        raised = raised.join(read_table(days.sparkSession, path), ["check_name", "landing_day"], "left_anti")
    append_table(checkpointed(raised.select(*days.columns)), path)
    return days
