"""Keep every delivery of a reading, and read the latest one of each.

Deliveries are appended to a Parquet table as they arrive, unsorted, so an addition
costs the size of the new readings only. The latest delivery is chosen when the table
is read, which gives the same rows whatever the order and size of the additions, and
even if one is added twice. Deliveries with an invalid date stay in quarantine.

A table is fed either by a stream, whose file sink records complete files and
ignores those of a stopped attempt, or by ``add_deliveries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.functions.dates import is_compact_date
from cohortclimate.operators.upsert import latest_per_key
from cohortclimate.schemas import FEED_SCHEMA
from cohortclimate.streaming.appended import read_appended

_COLUMNS = FEED_SCHEMA.fieldNames()
_STORED_SCHEMA = ("station string, date string, observation string, value int, mflag string, qflag string, "
                  "sflag string, obstime string, received_at timestamp")


def add_deliveries(readings: DataFrame, table_dir: str) -> None:
    """Append raw readings to the table."""
    readings.select(*_COLUMNS).write.mode("append").parquet(table_dir)


def stream_deliveries(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the stream that appends new files of raw readings to the table; returns the query."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).select(*_COLUMNS).writeStream.format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per station, date and element: its latest delivery. Empty before any addition."""
    return latest_per_key(read_appended(spark, table_dir, _STORED_SCHEMA))


def quarantined_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deliveries whose date is not a calendar day written as yyyyMMdd, unchanged."""
    return read_appended(spark, table_dir, _STORED_SCHEMA).where(~is_compact_date(F.col("date"))).select(*_COLUMNS)
