"""Declared schemas and the fixed element and measure names."""

from __future__ import annotations

from pyspark.sql import types as T

# The three elements a climate profile is built from.
TMAX, TMIN, PRCP = "TMAX", "TMIN", "PRCP"
PROFILE_ELEMENTS = (TMAX, TMIN, PRCP)

# Profile measures, in output order, with the element each one averages and
# the divisor applied to its mean: temperatures go from tenths of a degree to
# degrees, precipitation stays in tenths of a millimetre.
MEASURES = ("avg_tmax", "avg_tmin", "avg_prcp")
MEASURE_ELEMENT = {"avg_tmax": TMAX, "avg_tmin": TMIN, "avg_prcp": PRCP}
MEASURE_DIVISOR = {"avg_tmax": 10, "avg_tmin": 10, "avg_prcp": 1}

POPULAR, UNPOPULAR = "popular", "unpopular"
PROFILE_KEY = ("name", "station")

# Extraction keeps readings dated 2015-01-01 through 2018-12-31.
FIRST_DAY, LAST_DAY = "20150101", "20181231"

# A raw reading as delivered in the headerless CSV feed: 8 columns, all nullable.
READING_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# The feed table adds the arrival time of each reading.
FEED_SCHEMA = T.StructType(READING_SCHEMA.fields + [
    T.StructField("received_at", T.TimestampType()),
])

# Enriched observations as the profile jobs read them back from JSON lines.
ENRICHED_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("avg_tmax", T.DoubleType()),
    T.StructField("avg_tmin", T.DoubleType()),
    T.StructField("avg_prcp", T.DoubleType()),
])
