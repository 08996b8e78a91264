"""Compare two groups with the test whose assumptions their values meet.

Student's t needs normal values with equal variances and Welch's t normal values
only. All other values are compared by their ranks (Wilcoxon, Mann and Whitney),
with the variance corrected for ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.functions.tails import normal_two_sided, t_two_sided
from cohortclimate.operators.inference import ALPHA, levene, normality, t_test, two_groups

# Values are ranked within this many ranges, so that no task holds all of them.
_RANGES = 256


def compare_groups(long: DataFrame, tests: list[str], group: str, first: str, second: str) -> DataFrame:
    """Per test group ``n1``, ``n2``, the chosen ``test``, ``statistic``, ``p_value`` and ``verdict``.

    ``group`` names the column that tells ``first`` from ``second``; other rows and
    null values take no part. The statistic is positive where the first group's
    values are larger. Without values on one side, or where all values are equal,
    the last three columns are null.
    """
    values = long.where(F.col("value").isNotNull() & F.col(group).isin(first, second))
    side = F.col(group) == first
    normal = (normality(values, [*tests, group]).groupBy(*tests)
              .agg((F.count_if(F.col("verdict") == "normal") == 2).alias("normal")))
    variances = levene(values, tests, group).select(*tests, F.col("verdict").alias("variances"))
    found = normal.join(variances, tests, "left")
    for name, result in (("t", t_test(values, tests, side)), ("welch", welch_test(values, tests, side))):
        found = found.join(result.select(*tests, F.struct("statistic", "p_value").alias(name)), tests, "left")
    found = found.join(rank_sum_test(values, tests, side).select(
        *tests, "n1", "n2", F.struct("statistic", "p_value").alias("rank_sum")), tests, "left")

    test = (F.when(F.col("normal") & (F.col("variances") == "equal"), "t")
            .when(F.col("normal") & (F.col("variances") == "unequal"), "welch").otherwise("rank_sum"))
    result = F.when(test == "t", F.col("t")).when(test == "welch", F.col("welch")).otherwise(F.col("rank_sum"))
    return (found.select(*tests, "n1", "n2", test.alias("test"), result.alias("result"))
            .select(*tests, "n1", "n2", "test", "result.*")
            .withColumn("verdict", F.when(F.col("p_value") < ALPHA, "reject")
                        .when(F.col("p_value").isNotNull(), "fail to reject")))


def welch_test(long: DataFrame, tests: list[str], side: Column) -> DataFrame:
    """Two-sided t-test with separate variances, side 1 minus side 2.

    The degrees of freedom ``df1`` are those of Welch and Satterthwaite. All results
    are null where a side has fewer than two values or neither side varies.
    """
    groups = two_groups(long, tests, side)
    a, b = (F.try_divide(F.col(f"var{i}"), F.col(f"n{i}")) for i in (1, 2))
    statistic = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(a + b))
    freedom = F.try_divide((a + b) * (a + b),
                           F.try_divide(a * a, F.col("n1") - 1) + F.try_divide(b * b, F.col("n2") - 1))
    return (groups.select(*tests, "n1", "n2", statistic.alias("statistic"), freedom.alias("df1"))
            .withColumn("p_value", t_two_sided(F.col("statistic"), F.col("df1"))))


def rank_sum_test(long: DataFrame, tests: list[str], side: Column) -> DataFrame:
    """Two-sided rank-sum test by its normal approximation, corrected for ties.

    Equal values are counted together first. The rest are sorted within ranges of
    values, and what lies in lower ranges is added as one sum per range.
    """
    values = long.where(F.col("value").isNotNull() & side.isNotNull())
    cuts = values.groupBy(*tests).agg(F.percentile_approx(
        "value", [i / _RANGES for i in range(1, _RANGES)], 10 * _RANGES).alias("cuts"))
    counts = (values.groupBy(*tests, "value").agg(F.count_if(side).alias("c1"), F.count_if(~side).alias("c2"))
              .join(cuts, tests)
              .withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts"))

    per_range = counts.groupBy(*tests, "range").agg(F.sum("c2").alias("c2"))
    earlier = Window.partitionBy(*tests).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = per_range.select(*tests, "range", F.coalesce(F.sum("c2").over(earlier), F.lit(0)).alias("lower"))
    inside = Window.partitionBy(*tests, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("lower") + F.coalesce(F.sum("c2").over(inside), F.lit(0))
    placed = counts.join(lower, [*tests, "range"]).withColumn("below", below)

    tied = (F.col("c1") + F.col("c2")).cast("double")
    sums = placed.groupBy(*tests).agg(
        F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
        F.sum(F.col("c1") * (F.col("below") + F.col("c2") / 2)).alias("u"),
        F.sum(tied * tied * tied - tied).alias("ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    variance = n1 * n2 / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    statistic = F.when(variance > 0, F.try_divide(F.col("u") - n1 * n2 / 2, F.sqrt(variance)))
    return (sums.select(*tests, "n1", "n2", statistic.alias("statistic"))
            .withColumn("p_value", normal_two_sided(F.col("statistic"))))
