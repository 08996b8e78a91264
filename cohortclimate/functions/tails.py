"""Tail probabilities of the t, F and normal distributions.

Spark SQL has no distribution functions, but the first two reduce to the
regularized incomplete beta function and the last to the error function, which
the commons-math3 library on Spark's classpath provides. ``reflect`` calls it inside the JVM; a null
argument would fail the query, so every call is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I(x; a, b) for non-null arguments with 0 <= x <= 1 and a, b > 0; else null."""
    call = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"))
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (x >= 0) & (x <= 1) & (a > 0) & (b > 0)
    return F.when(ok, call.cast("double"))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def normal_two_sided(z: Column) -> Column:
    """P(|Z| > |z|) for the standard normal distribution."""
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           F.abs(z.cast("double")) / F.sqrt(F.lit(2.0)))
    return F.when(z.isNotNull(), call.cast("double"))


def f_upper_tail(w: Column, df1: Column, df2: Column) -> Column:
    """P(F > w) for the F distribution with (df1, df2) degrees of freedom."""
    return regularized_beta(df2 / (df2 + df1 * w), df2 / 2.0, df1 / 2.0)


def t_bound(confidence: float, df: Column) -> Column:
    """The t with P(|T| <= t) = ``confidence`` for Student's t with ``df`` degrees of freedom.

    Halves the range of t^2 / (df + t^2), whose distribution is a beta, 100 times.
    """
    def halved(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2
        below = regularized_beta(middle, F.lit(0.5), df / 2.0) < confidence
        return F.struct(F.when(below, middle).otherwise(state["low"]).alias("low"),
                        F.when(below, state["high"]).otherwise(middle).alias("high"))

    share = F.aggregate(F.sequence(F.lit(1), F.lit(100)),
                        F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")),
                        halved, lambda state: state["high"])
    return F.when(df > 0, F.sqrt(df * share / (1 - share)))
