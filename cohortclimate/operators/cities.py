"""Ranked cities and the climate of the weather stations listed for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.functions.text import plain_words, strip_space
from cohortclimate.operators.classify import complete_rows
from cohortclimate.operators.describe import to_long
from cohortclimate.operators.neighbours import nearest_points
from cohortclimate.schemas import MEASURES, POPULAR


def city_climate(ranked: DataFrame, listed: DataFrame, members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ranking rows with their numbers of stations and profiles and the mean of each measure.

    ``listed`` are the hand-made rows that name a station's city, ``members`` the
    clean labels and ``profiles`` those of labelled stations. Popular stations
    count, once for each city that a row names. Cities match by name, without
    surrounding white space and case. A city without stations keeps its row.
    """
    popular = members.where(F.col("cohort") == POPULAR).select("station")
    places = (listed.select("station", _city_key().alias("_city")).where("_city is not null").distinct()
              .join(popular, "station"))
    # One row per station first, so that a station with two names counts as one.
    per_station = profiles.groupBy("station").agg(
        F.count("*").alias("profiles"), *[F.sum(m).alias(f"{m}_sum") for m in MEASURES],
        *[F.count(m).alias(f"{m}_n") for m in MEASURES])
    climate = places.join(per_station, "station", "left").groupBy("_city").agg(
        F.count("*").alias("stations"), F.sum("profiles").alias("profiles"),
        *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(m) for m in MEASURES])
    return ranked.withColumn("_city", _city_key()).join(climate, "_city", "left").select(
        "rank", "city", "country", "arrivals", F.coalesce("stations", F.lit(0)).alias("stations"),
        F.coalesce("profiles", F.lit(0)).alias("profiles"), *MEASURES)


def _city_key() -> Column:
    return F.lower(strip_space(F.col("city")))


def arrivals_correlation(city_rows: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of ``arrivals`` with each measure: always three rows.

    Both are null with fewer than two cities or where either side is constant.
    A ranking is short, so the values of one measure are ranked together.
    """
    values = to_long(city_rows, ["arrivals"]).where("value is not null")
    placed = values.select("measure", F.col("arrivals").cast("double").alias("arrivals"), "value",
                           _mean_rank("arrivals").alias("arrivals_rank"), _mean_rank("value").alias("value_rank"))
    varied = (F.min("arrivals") < F.max("arrivals")) & (F.min("value") < F.max("value"))
    found = placed.groupBy("measure").agg(
        F.count("*").alias("n"),
        F.when(varied, _correlation("arrivals", "value")).alias("pearson"),
        F.when(varied, _correlation("arrivals_rank", "value_rank")).alias("spearman"))
    every = city_rows.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman")


def _mean_rank(column: str) -> Column:
    """Rank within the measure; equal values share the mean of their ranks."""
    return (F.rank().over(Window.partitionBy("measure").orderBy(column))
            + (F.count("*").over(Window.partitionBy("measure", column)) - 1) / 2)


def _correlation(a: str, b: str) -> Column:
    # corr() fails on a constant side; rounding can carry the quotient just past 1.
    quotient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), quotient))


def potential_destinations(candidates: DataFrame, destinations: DataFrame, profiles: DataFrame) -> DataFrame:
    """For every candidate profile the ranked city with the most similar climate.

    Measures are divided by their standard deviation over all complete ``profiles``,
    so their units don't matter; a measure that never varies is left out. Profiles and
    cities with a null measure take no part.
    """
    spread = complete_rows(profiles).agg(*(F.stddev_samp(m).alias(m) for m in MEASURES)).first()
    # Where nothing varies, all distances are 0 on any measure.
    scales = {m: spread[m] for m in MEASURES if spread[m]} or {MEASURES[0]: 1.0}

    def scaled(df: DataFrame, keys: list[str]) -> DataFrame:
        return complete_rows(df).select(*keys, *((F.col(m) / F.lit(s)).alias(m) for m, s in scales.items()))

    place, city = ["name", "station"], ["rank", "city", "country"]
    found = nearest_points(scaled(candidates, place), scaled(destinations, city), place, city, list(scales))
    return found.withColumn("distance", F.round("distance", 9))


def propose_stations(ranked: DataFrame, stations: DataFrame, countries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ranking rows with every station whose name contains the city's words, adjacent and in order.

    Case, accents and punctuation don't matter. ``same_country`` tells whether the
    country that the station id starts with is the city's, null for a code that
    ``countries`` lacks; ``has_profile`` whether the station has a climate profile under
    that name. A city without proposals keeps its row, with nulls. Repeated ranking
    rows are matched once and come back as often as they came in.
    """
    row = ["rank", "city", "country"]
    wanted = (ranked.groupBy(*row).agg(F.count("*").alias("copies"))
              .withColumns({"words": plain_words("city"), "country_words": plain_words("country")}))
    codes = (countries.withColumn("words", plain_words("name")).groupBy("code")
             .agg(F.collect_set("words").alias("country_names")))
    # Only places where a name has the city's first word are compared further.
    named = (stations.select("station", "name").distinct().withColumn("name_words", plain_words("name"))
             .select("*", F.posexplode("name_words").alias("at", "word")))
    size = F.size("words")
    matched = (wanted.withColumn("word", F.get("words", F.lit(0))).join(named, "word")
               .where(F.slice("name_words", F.col("at") + 1, F.greatest(size, F.lit(1))) == F.col("words"))
               .select(*row, "country_words", "station", "name").distinct())
    profiled = profiles.select("name", "station").distinct().withColumn("has_profile", F.lit(True))
    judged = (matched.withColumn("code", F.substring("station", 1, 2)).join(codes, "code", "left")
              .join(profiled, ["name", "station"], "left")
              .select(*(F.col(c).alias(f"{c}_of") for c in row), F.struct(
                  "station", "name", F.array_contains("country_names", F.col("country_words")).alias("same_country"),
                  F.coalesce("has_profile", F.lit(False)).alias("has_profile")).alias("proposal")))
    return (wanted.join(judged, [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in row], "left")
            .select(*row, "proposal.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .drop("copy"))
