"""Nearest stations on the globe that can stand in for others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.operators.neighbours import candidate_pairs

EARTH_RADIUS_KM = 6371.0
# Distances that round to the same metre tie, so points this much farther than the nearest count too.
_METRES_APART = 1.5


def nearest_substitutes(wanted: DataFrame, candidates: DataFrame, positions: DataFrame) -> DataFrame:
    """For every ``wanted`` station the nearest of the ``candidates`` and its ``distance_km``.

    ``positions`` holds station, latitude and longitude. A station with several
    positions counts with the closest one; positions off the globe are not used.
    Distances follow the great circle; of those that round to the same metre, the
    smallest station id wins. Stations without a position or any candidate get nulls.
    """
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = positions.where(on_globe).select(
        "station", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude")).distinct()
    asked = _on_sphere(places.join(wanted.select("station"), "station", "left_semi"))
    offered = _on_sphere(places.join(candidates.select("station"), "station", "left_semi")).withColumn("label", F.lit(0))
    pairs = candidate_pairs(asked, offered, _PLACE, _PLACE, 1, ["x", "y", "z"], "label",
                            slack=_METRES_APART / 1000 / EARTH_RADIUS_KM)
    distance = _great_circle(F.col("query"), F.col("point.key.k1"), F.col("point.key.k2"))
    # Rows of a pair come in the order of metre, station id and exact distance.
    nearest = (pairs.select(F.col("query.station").alias("station"), F.col("point.key.k0").alias("substitute"),
                            distance.alias("distance_km"))
               .groupBy("station").agg(F.min(F.struct(
                   F.round(F.col("distance_km") * 1000).alias("metres"), "substitute", "distance_km")).alias("best")))
    return wanted.join(nearest, "station", "left").select(
        *wanted.columns, "best.substitute", "best.distance_km")


_PLACE = ["station", "latitude", "longitude"]


def _on_sphere(places: DataFrame) -> DataFrame:
    """Add the point of each position on a sphere of radius 1, where straight distances keep the order."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _great_circle(place: Column, latitude: Column, longitude: Column) -> Column:
    """Kilometres between two positions, by the haversine formula."""
    lat1, lat2 = F.radians(place["latitude"]), F.radians(latitude)
    half_lat = F.sin((lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(longitude - place["longitude"]) / 2)
    share = half_lat * half_lat + F.cos(lat1) * F.cos(lat2) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))
