"""Audits of the raw reading feed: volume, quality, revisions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.functions.dates import compact_date, is_compact_date
from cohortclimate.functions.text import strip_space
from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.operators.readings import FEED_COLUMNS, kept_condition
from cohortclimate.schemas import PRCP, TMAX, TMIN

DAY_SECONDS = 86400
# Stands for a missing value where a flag should.
MISSING_CODE = -9999
# Larger than every reading's value, which is a 32-bit integer.
ABOVE_INT = 1 << 31


def element_overview(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Per element: rows, distinct stations, unit, and mean value in physical units.

    The mean covers rows with a value and no quality flag; it is null for
    elements missing from the unit list. Distinct stations are counted with a
    two-level aggregation instead of a distinct aggregate, so a busy element
    does not gather its station ids in one task.
    """
    clean = F.col("value").isNotNull() & F.col("qflag").isNull()
    per_station = (readings.groupBy("observation", "station")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(clean, 1)).alias("n_clean"),
                        F.sum(F.when(clean, F.col("value"))).alias("total")))
    per_element = (per_station.groupBy("observation")
                   .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("stations"),
                        F.sum("n_clean").alias("n_clean"), F.sum("total").alias("total")))
    unit = bounded_broadcast(units.select(F.col("element").alias("observation"), "unit",
                                          "divisor"))
    mean = F.when((F.col("n_clean") > 0) & F.col("divisor").isNotNull(),
                  F.col("total").cast("double") / F.col("n_clean") / F.col("divisor"))
    return (per_element.join(unit, "observation", "left")
            .select("observation", "unit", "rows", "stations", mean.alias("mean_in_units")))


def reading_quality_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per element: rows, null values, flagged, bad dates, unknown stations, repeats.

    Repeats are rows minus distinct rows over all nine columns; the distinct
    rows come from a grouping on all columns, partially combined per task.
    """
    known = bounded_broadcast(stations.select("station").distinct()
                              .withColumn("_known", F.lit(True)))
    per_row = (readings.select(*FEED_COLUMNS)
               .groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .join(known, "station", "left"))
    c = F.col("copies")
    return (per_row.groupBy("observation")
            .agg(F.sum(c).alias("rows"),
                 F.sum(F.when(F.col("value").isNull(), c).otherwise(0)).alias("null_value"),
                 F.sum(F.when(F.col("qflag").isNotNull(), c).otherwise(0)).alias("flagged"),
                 F.sum(F.when(~is_compact_date(F.col("date")), c).otherwise(0)).alias("bad_date"),
                 F.sum(F.when(F.col("_known").isNull(), c).otherwise(0)).alias("unknown_station"),
                 F.sum(c - 1).alias("repeated"))
            .select("observation", *[F.col(x).cast("long").alias(x) for x in
                                     ("rows", "null_value", "flagged", "bad_date",
                                      "unknown_station", "repeated")]))


def conflicting_revisions(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once with disagreeing values.

    Groups by (station, date text, observation); a null counts as one
    distinct value. Few readings disagree, so these are found first from a hash
    of the key and the lowest and highest value; only their rows are grouped in
    full. Distinct values come from a first grouping that includes the value, so
    no group gathers its copies in one task.
    """
    reading = ["station", "date", "observation"]
    dated = readings.where(F.col("date").isNotNull()).withColumn("_key", F.xxhash64(*reading))
    value = F.coalesce(F.col("value").cast("long"), F.lit(ABOVE_INT))
    # Readings that share a hash by chance may pass; the full grouping drops them.
    disputed = dated.groupBy("_key").agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low < high")
    # Hashing the few keys, each once, lets readings pass unsorted however often one is repeated.
    per_value = (dated.join(disputed.hint("shuffle_hash"), "_key", "left_semi")
                 .groupBy(*reading, "value")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.min("received_at").alias("first_received"),
                      F.max("received_at").alias("last_received")))
    return (per_value.groupBy(*reading)
            .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_values"),
                 F.min("first_received").alias("first_received"),
                 F.max("last_received").alias("last_received"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .where(F.col("distinct_values") >= 2))


def late_reading_counts(readings: DataFrame, late_days: int = 30) -> DataFrame:
    """Per (station, observation): readings, late ones, largest delay in days, late share.

    Delay is the arrival time minus midnight UTC at the start of the reading's
    date; late means more than ``late_days`` days.
    """
    day = compact_date(F.col("date"))
    day_us = DAY_SECONDS * 1_000_000
    delay = F.unix_micros(F.col("received_at")) - F.unix_date(day).cast("long") * day_us
    return (readings.where(is_compact_date(F.col("date")))
            .withColumn("_delay", delay)
            .groupBy("station", "observation")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("_delay") > late_days * day_us, 1)).alias("late"),
                 F.max("_delay").alias("_max"))
            .select("station", "observation", "readings", "late",
                    F.floor(F.col("_max") / F.lit(day_us)).cast("long").alias("max_delay_days"),
                    (F.col("late") / F.col("readings")).alias("late_share")))


def late_share_by_month(readings: DataFrame, late_days: int = 30) -> DataFrame:
    """Per calendar month of arrival (UTC): readings, late ones and their share.

    Rows without a valid date are left out; late is meant as in
    :func:`late_reading_counts`.
    """
    day_us = DAY_SECONDS * 1_000_000
    arrived = F.unix_micros(F.col("received_at"))
    delay = arrived - F.unix_date(compact_date(F.col("date"))).cast("long") * day_us
    # From the count of days, so that the session's time zone plays no part.
    month = F.trunc(F.date_from_unix_date(F.floor(arrived / day_us).cast("int")), "month")
    return (readings.where(is_compact_date(F.col("date")))
            .groupBy(month.cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(delay > late_days * day_us).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("readings")))


def stations_by_country(stations: DataFrame, members: DataFrame, countries: DataFrame) -> DataFrame:
    """Per two-letter country code: stations, labelled and popular stations.

    ``members`` is clean_members output.
    """
    ids = stations.select("station").distinct()
    labels = bounded_broadcast(members.select("station", "is_popular"))
    names = bounded_broadcast(countries.select("code", strip_space(F.col("name")).alias("country")))
    return (ids.join(labels, "station", "left")
            .withColumn("code", F.substring("station", 1, 2))
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.count("is_popular").alias("labelled"),
                 F.count(F.when(F.col("is_popular"), 1)).alias("popular"))
            .join(names, "code", "left")
            .select("code", "country", "stations", "labelled", "popular"))


def suspect_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean readings of known stations whose value cannot be right, with the first rule they break.

    ``missing_code``: the value stands for a missing one. ``negative_precipitation``:
    less than no rain. ``min_above_max``: a daily minimum above a maximum of the same
    station and day, or the other way round; missing values take no part in that.
    Every delivered copy is judged and returned by itself.
    """
    clean = (readings.where(kept_condition())
             .select("station", compact_date(F.col("date")).alias("date"), "observation", "value", "received_at")
             .join(bounded_broadcast(stations.select("station").distinct()), "station", "left_semi"))
    day = Window.partitionBy("station", "date")
    known = F.when(F.col("value") != MISSING_CODE, F.col("value"))
    is_min, is_max = F.col("observation") == TMIN, F.col("observation") == TMAX
    judged = (clean.withColumn("highest_min", F.max(F.when(is_min, known)).over(day))
              .withColumn("lowest_max", F.min(F.when(is_max, known)).over(day)))
    crossed = (is_min & (F.col("value") > F.col("lowest_max"))) | (is_max & (F.col("value") < F.col("highest_min")))
    reason = (F.when(F.col("value") == MISSING_CODE, "missing_code")
              .when((F.col("observation") == PRCP) & (F.col("value") < 0), "negative_precipitation")
              .when(crossed, "min_above_max"))
    return judged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "station", "date", "observation", "value", "received_at", "reason")
