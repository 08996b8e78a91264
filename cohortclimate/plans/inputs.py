"""Load the input tables from a folder and derive the shared intermediate tables.

Every function takes the folder holding the tables (``{root}/{name}.parquet``)
and returns a lazy DataFrame, so callers compose them into one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.operators import cohorts, profiles, readings
from cohortclimate.operators.describe import to_long
from cohortclimate.operators.sampling import seeded_sample
from cohortclimate.schemas import FEED_SCHEMA, MEASURES, PROFILE_KEY
from cohortclimate.sources.stations import parse_station_lines
from cohortclimate.sources.tables import read_table, stored

RANDOM_RATE, RANDOM_SEED, RANDOM_CAP = 0.05, 42, 20


def feed(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with the declared nine-column feed schema."""
    return read_table(spark, root, "daily_readings", FEED_SCHEMA)


def station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed station rows."""
    return parse_station_lines(read_table(spark, root, "station_lines"))


def kept(spark: SparkSession, root: str) -> DataFrame:
    """Readings passing extraction's rules, before the station join."""
    return readings.kept_readings(feed(spark, root))


def members(spark: SparkSession, root: str) -> DataFrame:
    """Clean cohort labels."""
    return cohorts.clean_members(read_table(spark, root, "cohort_members"))


def station_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Climate profile per (name, station)."""
    return profiles.station_profiles(kept(spark, root), station_rows(spark, root))


def cohort_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of labelled stations with their cohort."""
    return cohorts.cohort_profiles(station_profiles(spark, root), members(spark, root))


def labelled_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cohort profiles with ``is_popular`` instead of the cohort name."""
    return (cohort_profiles(spark, root)
            .select(*PROFILE_KEY, *MEASURES, (F.col("cohort") == "popular").alias("is_popular")))


def unlabelled_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of stations without a clean label."""
    return cohorts.unlabelled_profiles(station_profiles(spark, root), members(spark, root))


def random_profiles(spark: SparkSession, root: str, exclude_labelled: bool = False) -> DataFrame:
    """A seeded random cohort of at most 20 profiles (rate 0.05, seed 42)."""
    base = unlabelled_profiles(spark, root) if exclude_labelled else station_profiles(spark, root)
    return seeded_sample(base, list(PROFILE_KEY), RANDOM_RATE, RANDOM_SEED, RANDOM_CAP)


def cohort_long(spark: SparkSession, root: str) -> DataFrame:
    """Cohort profiles in long form: name, station, cohort, measure, value.

    Statistics go over their values several times, so the profiles are stored and
    the feed is read once.
    """
    return to_long(stored(cohort_profiles(spark, root), "cohort_long"), ["name", "station", "cohort"])


def random_long(spark: SparkSession, root: str) -> DataFrame:
    """The random cohort in long form, stored like ``cohort_long``."""
    return to_long(stored(random_profiles(spark, root), "random_long"), ["name", "station"])
