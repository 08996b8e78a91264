"""Compare groups of weather stations by their climate, on Spark.

The library turns raw daily weather readings and a fixed-width station file
into per-station climate profiles, compares labelled cohorts of stations with
summary statistics, distribution tables and hypothesis tests, trains a voting
classifier that labels new stations, and extracts a city ranking from stored
web pages. Every step is a function from DataFrames to a DataFrame, so Spark
plans, partitions and shuffles the work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
