"""The four typed tables as one bundle, built from landing tables or read
from a warehouse written by ``load_exports_full_refresh``."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.outliers import threshold
from tillroll.plans import ingest
from tillroll.schemas import ITEM_COLUMNS, RECEIPT_COLUMNS
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import checkpointed, read_table

# The partition column of stored items, where they are partitioned.
SCAN_MONTH = "scan_month"


class ReceiptData:
    """Typed views over the three exports.

    ``users`` and ``brands`` keep every valid line (repeats included);
    ``receipts`` holds the current version of each receipt and ``items`` its
    items.  ``scanned_items`` is ``items`` with the receipt header columns that
    most questions filter or group on, flattened from the same rows, so no
    receipt/item join is needed for them.
    """

    def __init__(self, user_docs: DataFrame | None = None, brand_docs: DataFrame | None = None,
                 receipt_docs: DataFrame | None = None, materialize: bool = False):
        self._docs = {"user_docs": user_docs, "brand_docs": brand_docs, "receipt_docs": receipt_docs}
        self._loader = None
        self.materialize = materialize

    def _landing(self, table: str) -> DataFrame | None:
        if self._docs[table] is None and self._loader is not None:
            self._docs[table] = self._loader(table)
        return self._docs[table]

    @property
    def user_docs(self) -> DataFrame | None:
        return self._landing("user_docs")

    @property
    def brand_docs(self) -> DataFrame | None:
        return self._landing("brand_docs")

    @property
    def receipt_docs(self) -> DataFrame | None:
        return self._landing("receipt_docs")

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_dir: str, materialize: bool = False) -> "ReceiptData":
        """Typed views over the landing tables in ``landing_dir``.

        With ``materialize`` the parsed users, brands and current receipt
        versions are checkpointed to the shared checkpoint folder on first
        use, so a job that reads them in several branches parses and merges
        once.  Jobs reading each table once are faster without it.
        """
        data = cls(materialize=materialize)
        data._loader = lambda table: read_landing(spark, landing_dir, table)
        return data

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        return checkpointed(df)

    @cached_property
    def users(self) -> DataFrame:
        return self._keep(ingest.parse_users(self.user_docs))

    @cached_property
    def brands(self) -> DataFrame:
        return self._keep(ingest.parse_brands(self.brand_docs))

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return ingest.parse_receipt_lines(self.receipt_docs)

    @cached_property
    def header_lines(self) -> DataFrame:
        """``receipt_lines`` without the item lists, which are then not read."""
        return ingest.parse_receipt_lines(self.receipt_docs, with_items=False)

    @cached_property
    def receipt_versions(self) -> DataFrame:
        return ingest.receipt_versions(self.header_lines)

    @cached_property
    def current(self) -> DataFrame:
        return self._keep(ingest.current_versions(self.receipt_lines))

    @cached_property
    def receipts(self) -> DataFrame:
        current = self.current if self.materialize else ingest.current_versions(self.header_lines)
        return ingest.current_receipts(current)

    @cached_property
    def items(self) -> DataFrame:
        return ingest.flatten_items(self.current)

    @cached_property
    def scanned_items(self) -> DataFrame:
        return self.items_with("date_scanned", "user_id", "rewards_receipt_status")

    def items_with(self, *header: str) -> DataFrame:
        """``items`` with these columns of their receipt."""
        return ingest.flatten_items(self.current, *header)

    def latest_scan_month(self) -> Column:
        """First day of the month of the latest scan over all receipts (with or
        without items)."""
        return threshold(self.receipts, month_start(F.max("date_scanned")))

    def items_scanned(self, start: Column, end: Column, closed: bool = False) -> DataFrame:
        """``scanned_items`` from the day ``start`` to before ``end``, or with
        ``closed`` to the end of that day."""
        day = F.col("date_scanned")
        return self.scanned_items.where((day >= start) & ((day <= end) if closed else (day < end)))


class StoredReceiptData(ReceiptData):
    """The same bundle over typed tables already written to a warehouse."""

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__()
        self._spark = spark
        self._warehouse = warehouse.rstrip("/")

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, f"{self._warehouse}/{name}")

    @cached_property
    def users(self) -> DataFrame:
        return self._table("users")

    @cached_property
    def brands(self) -> DataFrame:
        return self._table("brands")

    @cached_property
    def receipts(self) -> DataFrame:
        return self._table("receipts").select(*RECEIPT_COLUMNS)

    @cached_property
    def stored_items(self) -> DataFrame:
        return self._table("receipt_items")

    @property
    def items(self) -> DataFrame:
        return self.stored_items.select("receipt_id", "item_index", *ITEM_COLUMNS)

    def items_with(self, *header: str) -> DataFrame:
        """Joins receipts only for columns that the stored items do not carry."""
        if set(header) <= set(self.stored_items.columns):
            return self.stored_items.select("receipt_id", "item_index", *ITEM_COLUMNS, *header)
        return self.items.join(self.receipts.select("receipt_id", *header), "receipt_id", "inner")

    @cached_property
    def _latest_month(self) -> date | None:
        return self.receipts.agg(month_start(F.max("date_scanned"))).first()[0]

    def latest_scan_month(self) -> Column:
        """A constant, so that filters on it choose which partitions are read."""
        return F.lit(self._latest_month).cast("date")

    def items_scanned(self, start: Column, end: Column, closed: bool = False) -> DataFrame:
        if SCAN_MONTH not in self.stored_items.columns:
            return super().items_scanned(start, end, closed)
        months = StoredReceiptData(self._spark, self._warehouse)
        months.stored_items = self.stored_items.where(F.col(SCAN_MONTH).between(month_start(start), month_start(end)))
        return ReceiptData.items_scanned(months, start, end, closed)

    @property
    def receipt_lines(self) -> DataFrame:
        raise NotImplementedError(
            "stored tables keep current receipts only; questions about receipt versions need the landing lines"
        )

    header_lines = receipt_lines

    @property
    def current(self) -> DataFrame:
        raise NotImplementedError(
            "stored tables keep receipts and items as separate tables; use receipts and items"
        )
