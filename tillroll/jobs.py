"""Ready-made jobs: each reads the landing tables in ``landing_dir``
(``user_docs.parquet``, ``brand_docs.parquet``, ``receipt_docs.parquet``) and
returns one result DataFrame.  Jobs whose purpose is to write a table write it
under the session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import baskets as K
from tillroll.plans import brands as B
from tillroll.plans import cleaning as C
from tillroll.plans import cohorts as H
from tillroll.plans import descriptions as D
from tillroll.plans import history
from tillroll.plans import labelling as L
from tillroll.plans import loads
from tillroll.plans import monitoring
from tillroll.plans import quality as Q
from tillroll.plans import rewards as R
from tillroll.plans import spend as S
from tillroll.plans import validation as V
from tillroll.plans import warehouse as W
from tillroll.plans.audit import audit_summary
from tillroll.plans.data import ReceiptData
from tillroll.plans.ingest import receipt_line_items
from tillroll.schemas import ITEM_COLUMNS, LANDING_TABLES
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import replace_table, warehouse_for


def _data(spark: SparkSession, landing_dir: str) -> ReceiptData:
    return ReceiptData.from_landing(spark, landing_dir)


def _shared(spark: SparkSession, landing_dir: str) -> ReceiptData:
    """For jobs that read the same typed tables in several branches: the
    parsed tables are checkpointed once, so the JSON is parsed once."""
    return ReceiptData.from_landing(spark, landing_dir, materialize=True)


def _landing(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {t: read_landing(spark, landing_dir, t) for t in LANDING_TABLES}


def _table(spark: SparkSession, landing_dir: str, name: str) -> str:
    return f"{warehouse_for(spark, landing_dir)}/{name}"


def _write(df: DataFrame, spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Replace table ``name`` in this landing folder's warehouse; return it."""
    return replace_table(df, _table(spark, landing_dir, name)).select(*df.columns)


def _load(df: DataFrame, spark: SparkSession, landing_dir: str, export: str, name: str) -> DataFrame:
    """Replace typed table ``name``, and beside it the quarantine of lines in
    its export that are not one JSON object."""
    _write(V.quarantine({export: read_landing(spark, landing_dir, export)}), spark, landing_dir, f"{name}_quarantine")
    return _write(df, spark, landing_dir, name)


# Typed tables -----------------------------------------------------------

def ingest_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the typed users table (one row per valid line) and return it."""
    return _load(_data(spark, landing_dir).users, spark, landing_dir, "user_docs", "users")


def ingest_brands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the typed brands table (one row per valid line) and return it."""
    return _load(_data(spark, landing_dir).brands, spark, landing_dir, "brand_docs", "brands")


def ingest_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write typed receipt headers, one row per valid line (all versions)."""
    return _load(_data(spark, landing_dir).receipt_versions, spark, landing_dir, "receipt_docs", "receipt_versions")


def ingest_receipt_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the items of every valid receipt line with their position."""
    items = receipt_line_items(_data(spark, landing_dir).receipt_lines)
    return _write(items, spark, landing_dir, "receipt_line_items")


def merge_receipt_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed versions into the stored current receipts: the newest
    version of each receipt id."""
    return W.merge_receipts(_data(spark, landing_dir), _table(spark, landing_dir, "current_receipts"))


def current_receipt_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the items of the current version of each receipt."""
    items = _data(spark, landing_dir).items.select("receipt_id", "item_index", *ITEM_COLUMNS)
    return _write(items, spark, landing_dir, "receipt_items")


def quarantine_malformed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the quarantine: every distinct line that is not one JSON object."""
    return _write(V.quarantine(_landing(spark, landing_dir)), spark, landing_dir, "quarantine")


def ingest_validation_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per export file: lines, blanks, malformed, repeats, missing ids."""
    return V.validation_report(_landing(spark, landing_dir))


def load_exports_full_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace users, brands, receipts, receipt_items and quarantine; report
    rows written per table."""
    return W.full_refresh(_data(spark, landing_dir), f"{warehouse_for(spark, landing_dir)}/refresh")


def dq_duplicate_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing repeats and repeated documents per landing table."""
    return V.duplicate_lines(_landing(spark, landing_dir))


def late_arrivals_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How late receipt lines land after their scan, per scan month."""
    return V.late_arrivals_by_month(_data(spark, landing_dir).receipt_versions)


def enrich_receipt_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the wide item fact table partitioned by scan month."""
    return W.write_enriched_items(_data(spark, landing_dir), _table(spark, landing_dir, "item_facts"))


def dq_audit_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the audit checks and append them to the audit history."""
    return W.append_audit(audit_summary(_shared(spark, landing_dir)), _table(spark, landing_dir, "audit_history"))


def approx_item_count_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Item-count outliers above an approximate 99th percentile."""
    return Q.approx_outliers(_data(spark, landing_dir), "purchased_item_count")


def approx_total_spent_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spend outliers above an approximate 99th percentile."""
    return Q.approx_outliers(_data(spark, landing_dir), "total_spent")


def approx_top_barcodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Barcodes on more than 1% of the items that have a barcode."""
    return Q.heavy_barcodes(_data(spark, landing_dir))


# Brands -----------------------------------------------------------------

def top_brands_recent_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top 5 barcodes by distinct receipts in the latest scan month."""
    return B.top_brands(_data(spark, landing_dir), months_back=0, k=5)


def top_brands_previous_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top 7 barcodes for the month before the latest, upper bound closed."""
    return B.top_brands(_data(spark, landing_dir), months_back=1, k=7, closed=True)


def brand_monthly_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct receipts, items and spend per scan month and barcode."""
    return B.brand_monthly_receipts(_data(spark, landing_dir))


def approx_brand_monthly_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard receipt counts per scan month and barcode."""
    return B.approx_brand_monthly_receipts(_data(spark, landing_dir))


def top_brands_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top 5 barcodes in every scan month, ranked."""
    return B.top_brands_by_month(_data(spark, landing_dir))


def brand_rank_change(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest month's top 5 against the previous month's."""
    return B.brand_rank_change(_shared(spark, landing_dir))


def top_brand_names_recent_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top 5 brand names in the latest month."""
    return B.top_brand_names_recent_month(_data(spark, landing_dir))


def category_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items, receipts, brands and spend per brand category."""
    return B.category_spend(_data(spark, landing_dir))


# Spend ------------------------------------------------------------------

def avg_spend_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean spend of finished and rejected receipts."""
    return S.avg_spend_by_status(_data(spark, landing_dir))


def items_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Purchased items of finished and rejected receipts."""
    return S.items_by_status(_data(spark, landing_dir))


def status_monthly_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts, spend and items per scan month and status."""
    return S.status_monthly_summary(_data(spark, landing_dir))


def user_spend_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per receipt user: receipts, spend, items, scan span, known or not."""
    return S.user_spend_summary(_data(spark, landing_dir))


def top_users_by_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 20 users with the largest finished spend."""
    return S.top_users_by_spend(_data(spark, landing_dir))


def bonus_points_by_reason(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bonus and earned points per bonus reason, finished receipts."""
    return S.bonus_points_by_reason(_data(spark, landing_dir))


def receipt_processing_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days from scan to finish per status."""
    return S.receipt_processing_time(_data(spark, landing_dir))


def approx_spend_quantiles_by_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate spend quartiles and 99th percentile per status."""
    return S.approx_spend_quantiles_by_status(_data(spark, landing_dir))


def users_by_state_and_source(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Users, active users, receipts and spend per state and sign-up source."""
    return S.users_by_state_and_source(_data(spark, landing_dir))


# Cohorts ----------------------------------------------------------------

def recent_user_receipts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts of users created within six months of the newest account."""
    return H.recent_user_receipts(_data(spark, landing_dir))


def top_brand_spend_recent_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The barcode group with the largest cohort spend, fan-out included."""
    return H.top_brand_spend_recent_users(_data(spark, landing_dir))


def top_brand_transactions_recent_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top 5 barcode groups by distinct cohort receipts."""
    return H.top_brand_transactions_recent_users(_data(spark, landing_dir))


def top_brand_spend_recent_users_dedup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top 5 barcodes by cohort spend without fan-out."""
    return H.top_brand_spend_recent_users_dedup(_data(spark, landing_dir))


def signup_cohort_monthly_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active users, receipts and spend per sign-up month and scan month."""
    return H.signup_cohort_monthly_spend(_data(spark, landing_dir))


# Cleaning ---------------------------------------------------------------

def dedupe_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the deduplicated users table: one row per user."""
    return _write(C.dedupe_users(_data(spark, landing_dir).users), spark, landing_dir, "users_deduplicated")


def consolidate_brands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the consolidated brands table: one row per barcode."""
    return _write(C.consolidate_brands(_data(spark, landing_dir).brands), spark, landing_dir, "brands_consolidated")


# Quality ----------------------------------------------------------------

def dq_users_missing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Null profile of five user columns: rows, non-null and missing counts."""
    return Q.users_missing(_data(spark, landing_dir))


def dq_users_duplicate_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of user ids carrying a repeated (user id, creation time) pair."""
    return Q.users_duplicate_rate(_data(spark, landing_dir))


def dq_brands_missing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Null profile of all nine brand columns."""
    return Q.brands_missing(_data(spark, landing_dir))


def dq_category_code_null_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fraction of brand rows without a category code."""
    return Q.category_code_null_rate(_data(spark, landing_dir))


def dq_duplicate_barcodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Barcodes on more than one brand row, with their row counts."""
    return Q.duplicate_barcodes(_data(spark, landing_dir))


def dq_duplicate_barcode_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full brand rows whose barcode is shared with another row."""
    return Q.duplicate_barcode_rows(_data(spark, landing_dir))


def dq_receipts_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipt rows, distinct ids, missing status, and missing counts or totals where they are due."""
    return Q.receipts_completeness(_data(spark, landing_dir))


def dq_item_count_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts above the exact 99th percentile of item count, largest first."""
    return Q.item_count_outliers(_data(spark, landing_dir))


def dq_total_spent_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts above the exact 99th percentile of total spent, largest first."""
    return Q.total_spent_outliers(_data(spark, landing_dir))


def dq_orphan_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipt user ids that no users row carries (NULL reported once)."""
    return Q.orphan_users(_data(spark, landing_dir))


def dq_items_missing_barcode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items without a barcode, and all items."""
    return Q.items_missing_barcode(_data(spark, landing_dir))


def dq_blank_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items with no barcode, no description and no prices."""
    return Q.blank_items(_data(spark, landing_dir))


def dq_reconcile_spend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts whose total spent differs from their items' summed final prices."""
    return Q.reconcile_spend(_data(spark, landing_dir))


def dq_reconcile_item_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts whose item count differs from their items' summed quantities."""
    return Q.reconcile_item_count(_data(spark, landing_dir))


def dq_receipts_inflated_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts whose total is more than twice what their items cost."""
    return Q.inflated_totals(_data(spark, landing_dir))


def description_variants_by_barcode(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Barcodes whose items are described in several different ways."""
    return Q.description_variants(_data(spark, landing_dir))


def dq_unmatched_barcode_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items whose barcode matches no brand row."""
    return Q.unmatched_barcode_items(_data(spark, landing_dir))


def dq_placeholder_barcodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items and receipts on stand-in barcodes or described as not found."""
    return Q.placeholder_barcodes(_data(spark, landing_dir))


def dq_barcode_format(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Numeric, other and missing barcodes in the brands and items tables."""
    return Q.barcode_format(_data(spark, landing_dir))


def dq_description_case(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Item descriptions that differ only in capitalisation."""
    return Q.description_case(_data(spark, landing_dir))


def dq_outlier_alignment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Outlier receipts labelled as extreme in item count, spend or both."""
    return Q.outlier_alignment(_shared(spark, landing_dir))


def dq_brand_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items matched to a brand, unmatched, or without barcode, with shares."""
    return Q.brand_coverage(_data(spark, landing_dir))


def dq_null_profile_receipts_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Null profile of every receipts and items column, one row per column."""
    return Q.null_profile_receipts_items(_data(spark, landing_dir))


def dq_receipt_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts landed in several versions, with first and final status."""
    return Q.receipt_version_history(_data(spark, landing_dir))


def dq_receipts_before_signup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts scanned before their user's account was created."""
    return Q.receipts_before_signup(_data(spark, landing_dir))


def dq_receipt_date_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Receipts whose dates are out of order, one flag per rule."""
    return Q.receipt_date_order(_data(spark, landing_dir))


def dq_user_flagged_price_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items whose user-flagged price differs from the final price."""
    return Q.user_flagged_price_diff(_data(spark, landing_dir))


def status_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Status changes between consecutive versions of each receipt."""
    return Q.status_transitions(_data(spark, landing_dir))


# Descriptions -----------------------------------------------------------

def brand_from_description(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unmatched items attributed to the longest leading brand name."""
    return D.brand_from_description(_shared(spark, landing_dir))


def propose_brand_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write proposed catalogue entries for unknown barcodes."""
    return _write(D.propose_brand_entries(_shared(spark, landing_dir)), spark, landing_dir, "brand_proposals")


def brand_entity_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Brand ids grouped into entities by shared barcode or name."""
    return D.brand_entity_groups(_data(spark, landing_dir))


def learned_brand_from_description(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Brand predicted from the description, with held-out evaluation rows."""
    return D.learned_brand(_shared(spark, landing_dir))


def learned_category_from_description(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Category predicted from the description, with held-out rows."""
    return D.learned_category(_shared(spark, landing_dir))


def dq_negative_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Items with a negative final or item price."""
    return Q.negative_prices(_data(spark, landing_dir))


def dq_receipts_without_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current receipts with a missing or empty item list."""
    return Q.receipts_without_items(_data(spark, landing_dir))


def brand_share_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each consolidated brand's share of items and spend per scan month."""
    return B.brand_share_by_month(_data(spark, landing_dir))


def heavy_user_share(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The heaviest user's share of receipts per scan month."""
    return S.heavy_user_share(_data(spark, landing_dir))


# Baskets, labels and rewards ----------------------------------------------

def brands_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs of brands on the same receipts, with their lift over chance."""
    return K.brands_bought_together(_data(spark, landing_dir))


def brand_repeat_purchases(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per brand: buyers, how many come back, and after how many days."""
    return K.brand_repeat_purchases(_data(spark, landing_dir))


def label_item_brands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write every item with one brand, from its barcode or its description."""
    return _write(L.label_items(_data(spark, landing_dir)), spark, landing_dir, "labelled_items")


def fill_missing_barcodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write every item with the barcode that items described alike carry,
    where its own is missing."""
    return _write(L.fill_missing_barcodes(_data(spark, landing_dir)), spark, landing_dir, "completed_items")


def near_miss_barcodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalogue barcodes one typing error away from barcodes on items."""
    return L.near_miss_barcodes(_data(spark, landing_dir))


def repair_receipt_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the current receipts with totals and counts that agree with their
    items, and the reported values beside them."""
    return _write(R.repair_totals(_data(spark, landing_dir)), spark, landing_dir, "repaired_receipts")


def receipts_missing_rewards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Finished receipts without awarded points or without a known user."""
    return R.missing_rewards(_data(spark, landing_dir))


def user_points_statement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Points awarded per user and month, with the running balance."""
    return R.points_statement(_data(spark, landing_dir))


def active_users_by_span(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct users of the last 1, 7 and 28 days, for every day,
    from stored daily results."""
    return R.active_users_by_span(_data(spark, landing_dir), _table(spark, landing_dir, "daily_users"))


# Stored tables, published together -----------------------------------------

def receipt_version_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the landed lines into the stored history of receipt versions."""
    return history.merge_history(_data(spark, landing_dir), _table(spark, landing_dir, "receipt_history"))


def load_exports_strict(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load each export all or nothing; one malformed line stops its load."""
    return loads.load_strict(_landing(spark, landing_dir), _table(spark, landing_dir, "strict"))


def publish_clean_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the four clean tables together and report what was mended."""
    return loads.publish_clean(_shared(spark, landing_dir), _table(spark, landing_dir, "clean"))


def business_questions_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the exports into stored tables and answer the six business
    questions from those."""
    return loads.business_report(loads.write_question_tables(_data(spark, landing_dir), _table(spark, landing_dir, "questions")))


def quality_alerts_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality figures per landing day; write the alerts they raise."""
    return monitoring.write_alerts(_data(spark, landing_dir), _table(spark, landing_dir, "quality_alerts"))
