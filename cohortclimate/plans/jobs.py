"""End-to-end jobs over files, as a data team runs them.

Each job reads its inputs from paths, writes its outputs to paths, and
returns what it computed. Paths may name any Hadoop-compatible storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.operators import cohorts, profiles, readings
from cohortclimate.operators.describe import summary, to_long
from cohortclimate.schemas import MEASURE_DIVISOR, MEASURES, PROFILE_SCHEMA
from cohortclimate.sources import files
from cohortclimate.sources.stations import parse_station_lines


def extract_from_files(spark: SparkSession, readings_csv: str, stations_txt: str,
                       out_dir: str) -> DataFrame:
    """Headerless CSV readings and the fixed-width station file to gzip JSON lines.

    Returns the written observations read back.
    """
    raw = files.read_readings_csv(spark, readings_csv)
    stations = parse_station_lines(spark.read.text(stations_txt).withColumnRenamed("value", "line"))
    files.write_json(readings.extract_observations(raw, stations), out_dir, compression="gzip")
    return files.read_enriched_json(spark, out_dir)


def profiles_from_folders(spark: SparkSession, tmax_dir: str, tmin_dir: str, prcp_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Profiles from three per-element observation folders, joined on (name, station)."""
    means = []
    for measure, path in zip(MEASURES, (tmax_dir, tmin_dir, prcp_dir)):
        mean = F.avg("value")
        if MEASURE_DIVISOR[measure] != 1:
            mean = mean / F.lit(float(MEASURE_DIVISOR[measure]))
        means.append(files.read_enriched_json(spark, path).groupBy("name", "station")
                     .agg(mean.alias(measure)))
    joined = (means[0].join(means[1], ["name", "station"]).join(means[2], ["name", "station"])
              .select("name", "station", *MEASURES))
    if out_dir:
        files.write_json(joined, out_dir)
        return spark.read.schema(PROFILE_SCHEMA).json(out_dir)
    return joined


def compare_cohorts(raw_readings: DataFrame, stations: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Extraction rules, profiles and cohort summary in one plan.

    ``raw_readings`` has the 8 raw reading columns, ``stations`` parsed station
    rows (station, latitude, longitude, elevation, name), ``member_rows`` the
    hand-made (station, cohort) list. One row per cohort and measure:
    stations with a value, mean and sample standard deviation, unrounded.
    """
    kept = readings.kept_readings(raw_readings)
    prof = profiles.station_profiles(kept, stations)
    labelled = cohorts.cohort_profiles(prof, cohorts.clean_members(member_rows))
    stats = summary(to_long(labelled, ["name", "station", "cohort"]), ["cohort", "measure"],
                    digits=None)
    return stats.select("cohort", "measure", F.col("n").alias("stations"), "mean", "std")


def describe_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Summaries, histograms and box tables of the labelled and random cohorts, written as JSON."""
    from cohortclimate.plans import queries as q
    tables = {
        "summary": q.describe_cohorts(spark, root),
        "random_summary": q.describe_random_cohort(spark, root),
        "histogram": q.histogram_cohort(spark, root),
        "random_histogram": q.histogram_random(spark, root),
        "box": q.box_summary(spark, root),
        "random_box": box_random(spark, root),
        "outliers": q.box_outliers(spark, root),
    }
    for name, df in tables.items():
        files.write_json(df, f"{out_dir}/{name}", keep_nulls=True)
    return tables


def box_random(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot table of the random cohort."""
    from cohortclimate.operators.distributions import box_summary
    from cohortclimate.plans import inputs
    return box_summary(inputs.random_long(spark, root), ["measure"])


def infer_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """All test results plus the histogram and density tables, written as JSON."""
    from cohortclimate.plans import queries as q
    tables = {
        "tests": q.infer_cohorts(spark, root),
        "random_normality": q.normality_random(spark, root),
        "histogram_shared": q.histogram_shared(spark, root),
        "random_histogram": q.histogram_random(spark, root),
        "density": q.kernel_density(spark, root),
    }
    for name, df in tables.items():
        files.write_json(df, f"{out_dir}/{name}", keep_nulls=True)
    return tables
