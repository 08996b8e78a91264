"""Approximate aggregates for groups too large to sort or deduplicate exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.dates import compact_date, is_compact_date

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, groups: list[str], value: str,
                     probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of non-null values per group.

    Each returned quantile is a value of the group whose rank is within
    n / accuracy of p * n. The sketches merge map-side, so a very large group
    never sits in one buffer.
    """
    names = list(probs)
    arr = F.array(*[F.lit(float(probs[k])) for k in names])
    agg = (df.where(F.col(value).isNotNull()).groupBy(*groups)
           .agg(F.count(value).alias("n"),
                F.percentile_approx(value, arr, accuracy).alias("_q")))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def approx_stations_per_day(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (date, observation) of clean-dated unflagged readings: rows and about how many stations."""
    return (readings.where(is_compact_date(F.col("date")) & F.col("qflag").isNull())
            .groupBy(compact_date(F.col("date")).alias("date"), "observation")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("station", rsd).alias("stations")))
