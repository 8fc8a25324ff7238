"""Incremental batch loads of receipt export files into the current
receipts table.

Each run loads only files not loaded by an earlier committed run, merges
their receipt versions into the current table and records the files.  State
lives in three tables under one folder:

* ``snapshots/run=<id>``: the current receipts after run ``id``, with the
  version key of each row so later runs can keep merging;
* ``files``: the source files each run loaded;
* ``commits``: one row per committed run, appended last.

A run writes its snapshot and file list first and its commit row last.  A
run that stops before committing leaves rows nobody reads (readers only
follow committed runs), so rerunning it loads the same files again and
reaches the same table: the merge keeps the newest version per receipt,
which does not change when a line is merged twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import ingest
from tillroll.schemas import RECEIPT_COLUMNS, RECEIPT_FIELDS
from tillroll.sources.tables import read_table, table_exists

VERSION_COLUMNS = ["modify_ms", "loaded_at", "src_file", "line_no"]


@dataclass
class StagedRun:
    run_id: str
    seq: int
    files: int


class IncrementalReceiptLoad:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed(self) -> DataFrame:
        if not table_exists(self.spark, self._path("commits")):
            return self.spark.createDataFrame([], "run_id string, seq bigint")
        return read_table(self.spark, self._path("commits"))

    def _latest(self) -> tuple[str, int] | None:
        row = self.committed().orderBy(F.col("seq").desc()).select("run_id", "seq").first()
        return (row["run_id"], row["seq"]) if row else None

    def loaded_files(self) -> DataFrame:
        if not table_exists(self.spark, self._path("files")):
            return self.spark.createDataFrame([], "src_file string")
        files = read_table(self.spark, self._path("files"))
        return files.join(self.committed().select("run_id"), "run_id", "left_semi").select("src_file").distinct()

    def current_with_keys(self) -> DataFrame | None:
        latest = self._latest()
        if latest is None:
            return None
        return read_table(self.spark, self._path(f"snapshots/run={latest[0]}"))

    def current(self) -> DataFrame:
        """The current receipts table (14 columns) as of the last commit."""
        snap = self.current_with_keys()
        if snap is None:
            return self.spark.createDataFrame([], ingest_schema(self.spark))
        return snap.select(*RECEIPT_COLUMNS)

    def stage(self, receipt_docs: DataFrame) -> StagedRun | None:
        """Merge lines of files not loaded yet into a new snapshot and record
        the files; nothing is visible until ``commit``."""
        new_lines = receipt_docs.join(self.loaded_files(), "src_file", "left_anti")
        new_files = new_lines.select("src_file").distinct()
        files = new_files.count()
        if files == 0:
            return None
        versions = ingest.parse_receipt_lines(new_lines).where(F.col("receipt_id").isNotNull()).select(
            *VERSION_COLUMNS, *RECEIPT_COLUMNS
        )
        previous = self.current_with_keys()
        merged_input = versions if previous is None else previous.unionByName(versions)
        merged = ingest.current_versions(merged_input).select(*VERSION_COLUMNS, *RECEIPT_COLUMNS)
        latest = self._latest()
        run = StagedRun(uuid.uuid4().hex, (latest[1] + 1) if latest else 1, files)
        merged.write.mode("errorifexists").parquet(self._path(f"snapshots/run={run.run_id}"))
        new_files.withColumn("run_id", F.lit(run.run_id)).write.mode("append").parquet(self._path("files"))
        return run

    def commit(self, run: StagedRun) -> None:
        row = self.spark.createDataFrame([(run.run_id, run.seq)], "run_id string, seq bigint")
        row.write.mode("append").parquet(self._path("commits"))

    def run(self, receipt_docs: DataFrame) -> DataFrame:
        """Stage and commit one run; returns the current receipts."""
        staged = self.stage(receipt_docs)
        if staged is not None:
            self.commit(staged)
        return self.current()


def ingest_schema(spark: SparkSession) -> str:
    """DDL of the 14 receipt columns."""
    return ", ".join(f"{f.name} {f.data_type.simpleString()}" for f in RECEIPT_FIELDS)
