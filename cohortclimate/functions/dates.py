"""Compact ``yyyyMMdd`` date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_compact_date(c: Column) -> Column:
    """True when the text is 8 digits naming a real calendar day."""
    return F.coalesce(c.rlike("^[0-9]{8}$") & F.try_to_date(c, "yyyyMMdd").isNotNull(),
                      F.lit(False))


def compact_date(c: Column) -> Column:
    """Parse 8-digit ``yyyyMMdd`` text; null for anything else or an impossible day."""
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def in_compact_range(c: Column, first: str, last: str) -> Column:
    """Inclusive range test on the raw text.

    A plain string comparison, so Parquet min/max statistics can skip row
    groups; combine it with :func:`is_compact_date` for validity.
    """
    return (c >= F.lit(first)) & (c <= F.lit(last))
