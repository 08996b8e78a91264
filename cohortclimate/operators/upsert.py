"""A keyed table of readings where the latest delivery wins.

The winner per (station, date, observation) is the row with the latest
``received_at``; ties go to the greatest value, then qflag, mflag, sflag and
obstime, nulls lowest. The choice is a max over a struct, an associative and
commutative reduction, so merging batches in any order or merging one twice
gives the same table. Few readings are delivered twice, so combining rows before
the shuffle would sort every input split, and spill it, for little. Rows are dealt
out by key first and sorted once, in their share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.dates import compact_date, is_compact_date

KEY = ("station", "date", "observation")
# Order of preference among copies of one key; later fields break ties.
PREFERENCE = ("received_at", "value", "qflag", "mflag", "sflag", "obstime")
TABLE_COLUMNS = ("station", "date", "observation", "value", "mflag", "qflag", "sflag",
                 "obstime", "received_at")


def _latest(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in PREFERENCE])).alias("_best")
    return (rows.repartition(*KEY).groupBy(*KEY).agg(best)
            .select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in PREFERENCE])
            .select(*TABLE_COLUMNS))


def valid_dated(readings: DataFrame) -> DataFrame:
    """Readings with a valid compact date, date parsed."""
    return (readings.where(is_compact_date(F.col("date")))
            .withColumn("date", compact_date(F.col("date"))))


def latest_per_key(readings: DataFrame) -> DataFrame:
    """One row per key holding its latest delivery; invalid dates are left out."""
    return _latest(valid_dated(readings).select(*TABLE_COLUMNS))


def merge_batch(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge raw readings into a keyed table produced by :func:`latest_per_key`."""
    incoming = valid_dated(batch).select(*TABLE_COLUMNS)
    if table is None:
        return _latest(incoming)
    return _latest(table.select(*TABLE_COLUMNS).unionByName(incoming))
