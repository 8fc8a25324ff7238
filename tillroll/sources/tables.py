"""Typed tables stored as Parquet, and the shared folder they live in.

Jobs that write tables put them under a warehouse folder inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so a lost executor or a
rerun finds them again.  Writers return the table read back from storage,
which also cuts the lineage of whatever produced it.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without that setting a private temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect: the server side owns the checkpoint folder
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured.rstrip("/")
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, lineage cut.

    Writing a checkpoint runs the plan once for the action and once more to
    write the files; keeping the rows cached while that happens makes the
    second pass read the cache.  The cache is released once the files exist.
    """
    work_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def warehouse_dir(spark: SparkSession, name: str = "warehouse") -> str:
    """Folder holding the typed tables that jobs write."""
    return f"{work_dir(spark)}/tillroll/{name}"


def warehouse_for(spark: SparkSession, landing_dir: str) -> str:
    """Warehouse folder for the tables loaded from one landing folder."""
    tag = hashlib.sha1(landing_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return warehouse_dir(spark, f"warehouse/{tag}")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work folder (for one run's scratch data)."""
    return f"{work_dir(spark)}/tillroll/runs/{purpose}-{uuid.uuid4().hex}"


def _new_version() -> str:
    """A name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def _record(spark: SparkSession, rows: list[tuple], columns: str, path: str) -> None:
    """Appends ``rows`` to the record at ``path`` as one file, which appears
    whole or not at all."""
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(path)


def _write(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` to a new folder.  Without rows a partitioned write leaves no
    file to read the columns from, so an empty one is added."""
    df.write.partitionBy(*partition_by).parquet(folder)
    if partition_by and not _readable(df.sparkSession, folder):
        df.limit(0).write.mode("append").parquet(folder)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the content of the table at ``path`` and return it.

    Each write gets a folder of its own under ``path``/data.  A row added to
    ``path``/versions once the folder is complete makes it the current one, so
    a failed write leaves the table as it was, a rerun starts clean, and results
    that still read earlier content stay valid.  Earlier folders are kept.
    """
    version = _new_version()
    _write(df, f"{path}/data/{version}", partition_by or ())
    _record(df.sparkSession, [(version,)], "version string", f"{path}/versions")
    return df.sparkSession.read.parquet(f"{path}/data/{version}")


def replace_tables(tables: dict[str, DataFrame], warehouse: str, partition_by: dict[str, str] | None = None,
                   check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """``replace_table`` for several tables under ``warehouse``, all at once.

    One record makes all of them current after the last is written, so readers
    never see some new and some old.  ``check`` gets the written tables first;
    if it raises, all tables stay as they were.
    """
    version = _new_version()
    for name, df in tables.items():
        by = (partition_by or {}).get(name)
        _write(df, f"{warehouse}/{name}/data/{version}", [by] if by else ())
    spark = next(iter(tables.values())).sparkSession
    written = {name: spark.read.parquet(f"{warehouse}/{name}/data/{version}") for name in tables}
    if check:
        check(written)
    _record(spark, [(name, version) for name in tables], "table string, version string", f"{warehouse}/published")
    return written


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows
    for; ``column`` holds their names, which are strings and not NULL.  The
    other partitions are neither read nor written."""
    version = _new_version()
    _write(df, f"{path}/data/{version}", [column])
    names = df.sparkSession.read.parquet(f"{path}/data/{version}").select(F.col(column).cast("string")).distinct().collect()
    if names:
        folders = [(name, f"{version}/{column}={name}") for name, in names]
        _record(df.sparkSession, folders, "partition string, folder string", f"{path}/partitions")


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The current folder of each partition; one entry per partition."""
    if not _readable(spark, f"{path}/partitions"):
        return {}
    latest = spark.read.parquet(f"{path}/partitions").groupBy("partition").agg(F.max("folder"))
    return {name: f"{path}/data/{folder}" for name, folder in latest.collect()}


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the table at ``path`` (created when absent), which must
    be one that is only appended to."""
    df.write.mode("append").format("parquet").save(path)
    return read_table(df.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current content."""
    version = _current_version(spark, path)
    return spark.read.parquet(f"{path}/data/{version}" if version else path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable table is stored at ``path``."""
    return _current_version(spark, path) is not None or _readable(spark, path)


def _current_version(spark: SparkSession, path: str) -> str | None:
    """The newest version recorded for the table alone or together with others."""
    warehouse, _, name = path.rstrip("/").rpartition("/")
    found = []
    if _readable(spark, f"{path}/versions"):
        found.append(spark.read.parquet(f"{path}/versions").agg(F.max("version")).first()[0])
    if _readable(spark, f"{warehouse}/published"):
        found.append(spark.read.parquet(f"{warehouse}/published").where(F.col("table") == name).agg(F.max("version")).first()[0])
    return max(filter(None, found), default=None)


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
