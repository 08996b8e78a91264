"""Measures in long form and their summary statistics.

Statistics work on a long ``(group..., measure, value)`` table, so one
aggregation serves every cohort and measure at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.numeric import round_half_even
from cohortclimate.schemas import MEASURES


def to_long(df: DataFrame, ids: list[str], measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """One row per input row and measure: ids..., measure, value (nulls kept)."""
    casted = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return casted.unpivot(ids, list(measures), "measure", "value")


def summary(long: DataFrame, groups: list[str], digits: int | None = 2) -> DataFrame:
    """n, mean and sample standard deviation of non-null values per group.

    Each row weighs the same; std is null when n < 2, mean when n = 0.
    Rounded on output with halves to even unless ``digits`` is None.
    """
    stats = long.groupBy(*groups).agg(F.count("value").alias("n"),
                                      F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("std"))
    std = F.when(F.col("n") >= 2, F.col("std"))
    if digits is None:
        return stats.select(*groups, "n", "mean", std.alias("std"))
    return stats.select(*groups, "n", round_half_even(F.col("mean"), digits).alias("mean"),
                        round_half_even(std, digits).alias("std"))


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))
