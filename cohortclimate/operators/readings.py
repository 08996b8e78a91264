"""Rules that decide which raw readings become clean observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.dates import compact_date, in_compact_range, is_compact_date
from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.schemas import FIRST_DAY, LAST_DAY, PROFILE_ELEMENTS

FEED_COLUMNS = ("station", "date", "observation", "value", "mflag", "qflag", "sflag",
                "obstime", "received_at")


def kept_condition(first: str = FIRST_DAY, last: str = LAST_DAY,
                   elements: tuple[str, ...] = PROFILE_ELEMENTS) -> Column:
    """Valid date inside [first, last], no quality flag, one of the elements (case matters).

    The range test is on the raw text first, so it reaches the Parquet scan.
    """
    date = F.col("date")
    return (in_compact_range(date, first, last) & is_compact_date(date)
            & F.col("qflag").isNull() & F.col("observation").isin(*elements))


def kept_readings(readings: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY,
                  elements: tuple[str, ...] = PROFILE_ELEMENTS) -> DataFrame:
    """Readings that pass the date, quality and element rules, date parsed.

    Columns: station, observation, value, date.
    """
    return (readings.where(kept_condition(first, last, elements))
            .select("station", "observation", "value",
                    compact_date(F.col("date")).alias("date")))


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station ids of parsed station rows."""
    return stations.select("station").distinct()


def extract_observations(readings: DataFrame, stations: DataFrame,
                         first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Kept readings joined to every station row with the same id.

    Readings of unknown stations drop; repeated readings are not merged. The
    station side is broadcast when its size allows, so readings are never
    shuffled.
    """
    meta = bounded_broadcast(
        stations.select("station", "latitude", "longitude", "elevation", "name"))
    return (kept_readings(readings, first, last)
            .join(meta, "station", "inner")
            .select("station", "observation", "value", "date", "latitude", "longitude",
                    "elevation", "name"))


def quarantine_readings(readings: DataFrame, stations: DataFrame,
                        first: str = FIRST_DAY, last: str = LAST_DAY,
                        elements: tuple[str, ...] = PROFILE_ELEMENTS) -> DataFrame:
    """Every reading that extraction drops, with the first rule it fails.

    Reasons in order: bad_date, out_of_range, quality_flag, other_element,
    unknown_station.
    """
    known = bounded_broadcast(station_ids(stations).withColumn("_known", F.lit(True)))
    date = F.col("date")
    reason = (F.when(~is_compact_date(date), F.lit("bad_date"))
              .when(~in_compact_range(date, first, last), F.lit("out_of_range"))
              .when(F.col("qflag").isNotNull(), F.lit("quality_flag"))
              .when(~F.coalesce(F.col("observation").isin(*elements), F.lit(False)),
                    F.lit("other_element"))
              .when(F.col("_known").isNull(), F.lit("unknown_station")))
    return (readings.select(*FEED_COLUMNS)
            .join(known, "station", "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*FEED_COLUMNS, "reason"))
