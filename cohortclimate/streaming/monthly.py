"""Streaming monthly means per station and element with a lateness allowance.

A reading counts for its month only if it arrives before midnight UTC at the
start of the 30th day after the month's last day. That rule depends on the row
alone, so the totals are an ordinary streaming aggregation without a watermark:
no reading is lost, in whatever order files arrive. Each micro-batch appends the
totals it changed with its batch id; the newest ones count, and a replayed batch
only repeats them.

A month is published once its closing time lies before the newest arrival. When
a bounded feed has ended nothing more can arrive, and every month is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.functions.dates import compact_date
from cohortclimate.operators.readings import kept_condition
from cohortclimate.schemas import FEED_SCHEMA
from cohortclimate.streaming.appended import read_appended

KEY = ("station", "observation", "month")
TOTALS_SCHEMA = ("station string, observation string, month date, rows long, n_values long, total long, "
                 "late_rows long, close_at timestamp, newest timestamp, batch long")
ALLOWANCE_DAYS = 30


def monthly_rows(readings: DataFrame, first: str = "00000101", last: str = "99991231") -> DataFrame:
    """Clean readings with their month and the month's closing time."""
    day = compact_date(F.col("date"))
    close = F.timestamp_seconds(
        F.unix_date(F.date_add(F.last_day(day), ALLOWANCE_DAYS)).cast("long") * 86400)
    return (readings.where(kept_condition(first, last))
            .select("station", "observation", F.trunc(day, "month").cast("date").alias("month"), "value",
                    "received_at", close.alias("close_at")))


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Counts and sums per station, element and month of the rows that arrived in time."""
    on_time = F.col("received_at") < F.col("close_at")
    return rows.groupBy(*KEY).agg(
        F.count(F.when(on_time, 1)).alias("rows"),
        F.count(F.when(on_time, F.col("value"))).alias("n_values"),
        F.coalesce(F.sum(F.when(on_time, F.col("value"))), F.lit(0)).cast("long").alias("total"),
        F.count(F.when(~on_time, 1)).alias("late_rows"),
        F.max("close_at").alias("close_at"), F.max("received_at").alias("newest"))


def stream_monthly_means(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the stream that keeps monthly totals in ``out_dir``; returns the query."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def save(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)

    writer = (monthly_totals(monthly_rows(reader.parquet(source))).writeStream.outputMode("update")
              .foreachBatch(save).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals of every month."""
    saved = read_appended(spark, out_dir, TOTALS_SCHEMA)
    values = [name for name in saved.columns if name not in KEY]
    return saved.groupBy(*KEY).agg(F.max_by(F.struct(*values), "batch").alias("t")).select(*KEY, "t.*")


def closed_months(spark: SparkSession, out_dir: str, feed_ended: bool = True) -> DataFrame:
    """Closed months with at least one counted row; all months once the feed has ended."""
    totals = _current_totals(spark, out_dir)
    if not feed_ended:
        now = totals.agg(F.max("newest")).first()[0]
        totals = totals.where(F.col("close_at") <= F.lit(now))
    mean = F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values"))
    return (totals.where(F.col("rows") > 0)
            .select(*KEY, "rows", "n_values", mean.alias("mean_value")))


def late_rows_dropped(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows dropped as too late, per station, element and month."""
    return _current_totals(spark, out_dir).where(F.col("late_rows") > 0).select(*KEY, "late_rows")
