"""Element-wise transforms that bring skewed measures nearer to normal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.numeric import exp_or_null, ln_or_null, sqrt_or_null, square_or_null


def transform_values(long: DataFrame) -> DataFrame:
    """Add ln, sqrt, exp and square of ``value``; out-of-domain results are null."""
    v = F.col("value")
    return long.select("*", ln_or_null(v).alias("ln_value"), sqrt_or_null(v).alias("sqrt_value"),
                       exp_or_null(v).alias("exp_value"), square_or_null(v).alias("square_value"))


def sqrt_measure(long: DataFrame, measure: str = "avg_prcp") -> DataFrame:
    """Replace one measure's values by their square root (negatives become null)."""
    v = F.col("value")
    return long.withColumn("value", F.when(F.col("measure") == measure, sqrt_or_null(v))
                           .otherwise(v))
