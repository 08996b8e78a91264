"""Cohort lists: clean labels, select profiles, find problems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.text import strip_space
from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.schemas import MEASURES, POPULAR, UNPOPULAR

VALID_LABELS = (POPULAR, UNPOPULAR)


def normalise_label(c: Column) -> Column:
    """Label with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))


def _label_ranges(members: DataFrame) -> DataFrame:
    labelled = members.select("station", normalise_label(F.col("cohort")).alias("label"))
    valid = F.col("label").isin(*VALID_LABELS)
    return (labelled.groupBy("station")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(valid, 1)).alias("valid_rows"),
                 F.min(F.when(valid, F.col("label"))).alias("lo"),
                 F.max(F.when(valid, F.col("label"))).alias("hi")))


def clean_members(members: DataFrame) -> DataFrame:
    """One label per station that has exactly one distinct valid label.

    Repeated rows count once; stations with both labels are left out.
    Columns: station, cohort, is_popular.
    """
    return (_label_ranges(members)
            .where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi")))
            .select("station", F.col("lo").alias("cohort"),
                    (F.col("lo") == POPULAR).alias("is_popular")))


def conflicting_members(members: DataFrame) -> DataFrame:
    """Stations listed with both labels."""
    return (_label_ranges(members).where(F.col("lo") != F.col("hi"))
            .select("station", "rows"))


def cohort_profiles(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Profiles of labelled stations with their cohort; ``members`` is clean_members output."""
    labels = bounded_broadcast(members.select("station", "cohort"))
    return (profiles.join(labels, "station", "inner")
            .select("name", "station", "cohort", *MEASURES))


def unlabelled_profiles(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Profiles of stations without a clean label."""
    labels = bounded_broadcast(members.select("station"))
    return profiles.join(labels, "station", "left_anti").select(profiles.columns)


def unmatched_members(members: DataFrame, stations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listed stations that cannot be used, with the first problem that applies.

    Problems in order: no_valid_label, conflict, unknown_station, no_profile.
    """
    known = bounded_broadcast(stations.select("station").distinct()
                              .withColumn("_known", F.lit(True)))
    profiled = bounded_broadcast(profiles.select("station").distinct()
                                 .withColumn("_profiled", F.lit(True)))
    problem = (F.when(F.col("valid_rows") == 0, F.lit("no_valid_label"))
               .when(F.col("lo") != F.col("hi"), F.lit("conflict"))
               .when(F.col("_known").isNull(), F.lit("unknown_station"))
               .when(F.col("_profiled").isNull(), F.lit("no_profile")))
    return (_label_ranges(members)
            .join(known, "station", "left").join(profiled, "station", "left")
            .withColumn("problem", problem)
            .where(F.col("problem").isNotNull())
            .select("station", "problem", "rows"))


def label_rows(df: DataFrame, is_popular: bool) -> DataFrame:
    """Add a constant ``is_popular`` label."""
    return df.withColumn("is_popular", F.lit(is_popular))
