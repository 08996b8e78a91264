"""Keep cohort climate summaries current as readings stream in.

Per (station, element) running counts and sums are a streaming aggregation
kept in Spark's state store. After each micro-batch the full aggregate (one
row per station and element, small next to the readings) is joined to the
static station rows and cohort labels, reduced to profiles and summarised,
and appended with its batch id. The rows of the newest batch equal the batch
summary over everything read so far, and a replayed batch only repeats them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.operators.cohorts import cohort_profiles
from cohortclimate.operators.describe import summary, to_long
from cohortclimate.operators.profiles import element_totals, profiles_from_totals
from cohortclimate.operators.readings import kept_condition
from cohortclimate.schemas import FEED_SCHEMA
from cohortclimate.streaming.appended import read_appended

SUMMARY_SCHEMA = "cohort string, measure string, n long, mean double, std double, batch long"


def summarise(totals: DataFrame, stations: DataFrame, members: DataFrame) -> DataFrame:
    """Unrounded n, mean and std per cohort and measure."""
    labelled = cohort_profiles(profiles_from_totals(totals, stations), members)
    return summary(to_long(labelled, ["name", "station", "cohort"]), ["cohort", "measure"],
                   digits=None)


def stream_cohort_summary(spark: SparkSession, source: str, stations: DataFrame,
                          members: DataFrame, out_dir: str, checkpoint_dir: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the stream; each batch appends its summary to ``out_dir``. Returns the query."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = element_totals(reader.parquet(source).where(kept_condition()))
    stations = stations.persist()
    members = members.persist()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        (summarise(batch, stations, members).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(out_dir))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(refresh)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest summary; empty before any batch."""
    newest = F.max_by(F.struct("n", "mean", "std"), "batch").alias("newest")
    return (read_appended(spark, out_dir, SUMMARY_SCHEMA).groupBy("cohort", "measure").agg(newest)
            .select("cohort", "measure", "newest.*"))
