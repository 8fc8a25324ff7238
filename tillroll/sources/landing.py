"""Landing tables: one row per landed line of an export file.

Columns: ``src_file`` (export file), ``line_no`` (1-based line in that file),
``loaded_at`` (landing time) and ``doc`` (the raw line).  Rows equal in
``(src_file, line_no)`` are landing repeats of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import LANDING_TABLES

LANDING_COLUMNS = ["src_file", "line_no", "loaded_at", "doc"]


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read one landing table (``user_docs``, ``brand_docs`` or ``receipt_docs``)."""
    if table not in LANDING_TABLES:
        raise ValueError(f"unknown landing table {table!r}; expected one of {LANDING_TABLES}")
    return spark.read.parquet(landing_path(landing_dir, table)).select(*LANDING_COLUMNS)
