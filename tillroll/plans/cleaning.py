"""Clean copies of the dimension tables: one row per user, one per barcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedupe import keep_first
from tillroll.schemas import BRAND_COLUMNS, USER_COLUMNS


def dedupe_users(users: DataFrame) -> DataFrame:
    """One row per non-null user id: the latest ``last_login`` wins, then the
    latest ``created_date``, then the greatest sign-up source, role and state,
    then active before inactive; NULL loses at every step.  Idempotent."""
    order = [
        F.col("last_login").desc_nulls_last(),
        F.col("created_date").desc_nulls_last(),
        F.col("sign_up_source").desc_nulls_last(),
        F.col("role").desc_nulls_last(),
        F.col("state").desc_nulls_last(),
        F.col("active").desc_nulls_last(),
    ]
    return keep_first(users.where(F.col("user_id").isNotNull()), ["user_id"], order).select(*USER_COLUMNS)


def consolidate_brands(brands: DataFrame) -> DataFrame:
    """One brand row per non-null barcode: the lowest ``brand_id`` wins (NULL
    last), then the earliest ``(src_file, line_no)``."""
    order = [F.col("brand_id").asc_nulls_last(), F.col("src_file").asc(), F.col("line_no").asc()]
    return keep_first(brands.where(F.col("barcode").isNotNull()), ["barcode"], order).select(*BRAND_COLUMNS)
