"""Text helpers for descriptions and brand names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(c: Column) -> Column:
    """Split on runs of white space (of any script), dropping empty pieces."""
    return F.filter(F.split(c, r"(?U)\s+"), lambda w: w != F.lit(""))


def folded_name(c: Column) -> Column:
    """A name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def spaced_once(c: Column) -> Column:
    """Text without white space (of any script) at its ends and with one space
    for each run inside; NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")), F.lit(""))
