"""Line-level checks on the landing tables: what landed, what could be read.

All three landing tables are stacked with their ``table_name`` and every row
is classified once (blank, malformed, valid).  Reports reduce rows to one
record per landed line first (a small shuffle of keys and flags, never of the
raw text), then to one record per file or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import json as J
from tillroll.functions.dates import month_start, utc_date
from tillroll.plans.ingest import classify_lines

LINE = ["table_name", "src_file", "line_no"]


def stack_landing(tables: dict[str, DataFrame]) -> DataFrame:
    """The landing tables as one DataFrame with a ``table_name`` column."""
    frames = [df.select(F.lit(name).alias("table_name"), "src_file", "line_no", "loaded_at", "doc") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def classified(tables: dict[str, DataFrame]) -> DataFrame:
    """Every landed row with ``line_kind`` and ``missing_id`` (a valid
    document without ``_id.$oid``)."""
    c = classify_lines(stack_landing(tables))
    missing_id = (F.col("line_kind") == J.VALID) & J.text_at(F.col("v"), J.json_path("_id", "$oid")).isNull()
    return c.select(*LINE, "loaded_at", "doc", "line_kind", missing_id.alias("missing_id"))


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct landed line that is not blank and not exactly one JSON
    object, with its raw text and length in characters."""
    bad = classified(tables).where(F.col("line_kind") == J.MALFORMED)
    return bad.select(*LINE, "doc", F.length("doc").alias("doc_length")).distinct()


def per_line(tables: dict[str, DataFrame]) -> DataFrame:
    """One record per landed line: copies, kind and whether its id is missing."""
    return classified(tables).groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("line_kind").alias("line_kind"),
        F.max("missing_id").alias("missing_id"),
    )


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per export file: rows, distinct lines, landing repeats, blank,
    malformed and valid lines, and valid documents lacking an id."""
    return summarise_lines(per_line(tables))


def summarise_lines(lines: DataFrame) -> DataFrame:
    """Per-file counts from per-line records (``copies``, ``line_kind``,
    ``missing_id``)."""
    kind = F.col("line_kind")
    report = lines.groupBy("table_name", "src_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(kind == J.BLANK).alias("blank_lines"),
        F.count_if(kind == J.MALFORMED).alias("malformed_lines"),
        F.count_if(kind == J.VALID).alias("valid_lines"),
        F.count_if(F.col("missing_id")).alias("missing_id"),
    )
    return report.select(
        "table_name", "src_file", "rows", "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        "blank_lines", "malformed_lines", "valid_lines", "missing_id",
    )


def duplicate_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landing table: rows, distinct lines, landing repeats and repeated
    documents (distinct lines minus distinct texts).  Texts are compared by
    their SHA-256 digest, so the shuffle carries 32 bytes per line instead of
    the document."""
    stacked = stack_landing(tables).select(*LINE, F.sha2(F.col("doc"), 256).alias("digest"))
    lines = stacked.groupBy(*LINE).agg(F.count(F.lit(1)).alias("copies"), F.max("digest").alias("digest"))
    per_table = lines.groupBy("table_name").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("digest").alias("_texts"),
    )
    names = F.explode(F.array(*[F.lit(name) for name in tables])).alias("table_name")
    every = stacked.sparkSession.range(1).select(names)  # an empty table has a row too
    counts = every.join(per_table, "table_name", "left").na.fill(0)
    return counts.select(
        "table_name", "rows", "distinct_lines",
        (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        (F.col("distinct_lines") - F.col("_texts")).alias("repeated_docs"),
    )


def late_arrivals_by_month(receipt_versions: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per scan month: receipt lines, lines landing more than
    ``late_after_days`` days after the scan, and the greatest delay."""
    v = receipt_versions.where(F.col("date_scanned").isNotNull())
    late = F.datediff(utc_date(F.col("loaded_at")), F.col("date_scanned"))
    return v.groupBy(month_start(F.col("date_scanned")).alias("scan_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late > late_after_days).alias("late_lines"),
        F.max(late).cast("int").alias("max_lateness_days"),
    )
