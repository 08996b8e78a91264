"""Hypothesis tests as grouped aggregates: one row per tested group.

Formulas are the published definitions: D'Agostino's skewness test and the
Anscombe-Glynn kurtosis test combined into the omnibus K^2 (D'Agostino,
Belanger and D'Agostino 1990), the median-centred Levene test of Brown and
Forsythe (1974), and Student's two-sample t-test with pooled variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.tails import f_upper_tail, t_bound, t_two_sided
from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.operators.quantiles import exact_quantiles

ALPHA = 0.05
_GROUP_ROWS = 100_000


def _skew_z(b1: Column, n: Column) -> Column:
    y = b1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    delta = 1.0 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    return delta * F.asinh(y / alpha)


def _kurtosis_z(b2: Column, n: Column) -> Column:
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(var_b2)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    term1 = 1 - 2.0 / (9.0 * a)
    denom = 1 + x * F.sqrt(2.0 / (a - 4.0))
    term2 = F.when(denom != 0, F.cbrt((1 - 2.0 / a) / denom))
    return (term1 - term2) / F.sqrt(2.0 / (9.0 * a))


def normality(long: DataFrame, groups: list[str], min_n: int = 8) -> DataFrame:
    """D'Agostino-Pearson omnibus test of non-null values per group.

    z1 and z2 come from the biased (moment) skewness and kurtosis; statistic
    = z1^2 + z2^2 and p_value = exp(-statistic / 2). All are null when n <
    ``min_n`` or the values are constant. verdict is 'normal' when p_value >
    0.05, else 'not normal'.
    """
    m = (long.where(F.col("value").isNotNull()).groupBy(*groups)
         .agg(F.count("value").alias("n"), F.skewness("value").alias("_skew"),
              F.kurtosis("value").alias("_kurt"), F.min("value").alias("_min"),
              F.max("value").alias("_max")))
    n = F.col("n").cast("double")
    ok = (F.col("n") >= min_n) & (F.col("_min") < F.col("_max"))
    z1 = F.when(ok, _skew_z(F.col("_skew"), n))
    z2 = F.when(ok, _kurtosis_z(F.col("_kurt") + 3.0, n))
    out = m.select(*groups, "n", z1.alias("z1"), z2.alias("z2"))
    stat = F.col("z1") * F.col("z1") + F.col("z2") * F.col("z2")
    out = out.withColumn("statistic", stat).withColumn("p_value", F.exp(-F.col("statistic") / 2))
    return out.withColumn("verdict", F.when(F.col("p_value").isNotNull(),
                                            F.when(F.col("p_value") > ALPHA, "normal")
                                            .otherwise("not normal")))


def two_groups(long: DataFrame, tests: list[str], side: Column) -> DataFrame:
    """Per test group: n, mean and variance of the values on each side (1, 2)."""
    v = F.col("value")
    aggs = []
    for i, cond in ((1, side), (2, ~side)):
        x = F.when(cond, v)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.var_samp(x).alias(f"var{i}")]
    return long.where(v.isNotNull() & side.isNotNull()).groupBy(*tests).agg(*aggs)


def _differences(long: DataFrame, tests: list[str], side: Column) -> DataFrame:
    """Per test group: n, difference of means (side 1 minus side 2), its standard error and df1.

    The error pools both variances. It is null when df1 < 1, a side is empty or
    the pooled variance is 0.
    """
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    df = n1 + n2 - 2
    pooled = ((n1 - 1) * F.coalesce(F.col("var1"), F.lit(0.0))
              + (n2 - 1) * F.coalesce(F.col("var2"), F.lit(0.0))) / df
    ok = (df >= 1) & (n1 > 0) & (n2 > 0) & (pooled > 0)
    return two_groups(long, tests, side).select(
        *tests, (F.col("n1") + F.col("n2")).alias("n"), (F.col("mean1") - F.col("mean2")).alias("difference"),
        F.when(ok, F.sqrt(pooled * (1.0 / n1 + 1.0 / n2))).alias("std_error"), df.alias("df1"))


def difference_intervals(long: DataFrame, tests: list[str], side: Column,
                         confidence: float = 1 - ALPHA) -> DataFrame:
    """Confidence interval of the difference of means, side 1 minus side 2.

    Zero lies outside it exactly when ``t_test`` rejects at 1 - ``confidence``.
    """
    margin = t_bound(confidence, F.col("df1")) * F.col("std_error")
    return _differences(long, tests, side).select(
        *tests, "n", "difference", "std_error", "df1",
        (F.col("difference") - margin).alias("lower"), (F.col("difference") + margin).alias("upper"))


def t_test(long: DataFrame, tests: list[str], side: Column) -> DataFrame:
    """Two-sided Student t-test with pooled variance, side 1 minus side 2.

    Null statistic, p_value and verdict when df < 1, a side is empty or the
    pooled variance is 0; verdict is 'reject' when p_value < 0.05.
    """
    g = _differences(long, tests, side)
    t = F.col("difference") / F.col("std_error")
    out = g.select(*tests, "n", t.alias("statistic"), "df1")
    p = t_two_sided(F.col("statistic"), F.col("df1"))
    return (out.withColumn("p_value", p)
            .withColumn("verdict", F.when(F.col("p_value").isNotNull(),
                                          F.when(F.col("p_value") < ALPHA, "reject")
                                          .otherwise("fail to reject"))))


def levene(long: DataFrame, tests: list[str], group: str, levels: int = 2) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test across the values of ``group``.

    z = |x - median of its group|; W = (N - k) sum n_i (mean z_i - mean z)^2 /
    ((k - 1) sum (z - mean z_i)^2); p = P(F(k - 1, N - k) > W). Null when a
    group has fewer than 2 values or the denominator is 0; verdict 'equal'
    when p_value > 0.05. ``levels`` is the number of groups compared; the
    test is null unless all of them have values.
    """
    vals = long.where(F.col("value").isNotNull() & F.col(group).isNotNull())
    keys = [*tests, group]
    medians = bounded_broadcast(
        exact_quantiles(vals, keys, "value", {"_median": 0.5}).drop("n"), _GROUP_ROWS)
    z = F.abs(F.col("value") - F.col("_median"))
    per_group = (vals.join(medians, keys, "inner").withColumn("z", z)
                 .groupBy(*keys)
                 .agg(F.count("z").alias("ni"), F.avg("z").alias("zi"),
                      F.var_samp("z").alias("vi")))
    w_all = (per_group.groupBy(*tests)
             .agg(F.sum("ni").alias("n"), F.count(F.lit(1)).alias("k"),
                  F.min("ni").alias("min_ni"),
                  (F.sum(F.col("ni") * F.col("zi")) / F.sum("ni")).alias("zbar"),
                  F.sum(F.coalesce((F.col("ni") - 1) * F.col("vi"), F.lit(0.0))).alias("den")))
    num = (per_group.join(w_all.select(*tests, "zbar"), tests, "inner")
           .groupBy(*tests)
           .agg(F.sum(F.col("ni") * F.pow(F.col("zi") - F.col("zbar"), 2)).alias("num")))
    out = w_all.join(num, tests, "inner")
    n, k = F.col("n").cast("double"), F.lit(float(levels))
    ok = (F.col("k") == levels) & (F.col("min_ni") >= 2) & (F.col("den") > 0)
    w = F.when(ok, (n - k) / (k - 1) * F.col("num") / F.col("den"))
    out = out.select(*tests, "n", w.alias("statistic"), (k - 1).alias("df1"),
                     (n - k).alias("df2"))
    p = f_upper_tail(F.col("statistic"), F.col("df1"), F.col("df2"))
    return (out.withColumn("p_value", p)
            .withColumn("verdict", F.when(F.col("p_value").isNotNull(),
                                          F.when(F.col("p_value") > ALPHA, "equal")
                                          .otherwise("unequal"))))
