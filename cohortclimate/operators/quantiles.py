"""Exact quantiles without holding a large group in one task.

Linear interpolation at 0-based position p (n - 1), as Spark's
``percentile`` and NumPy's default. Small groups use ``percentile``
directly. For a large group a first pass finds, with ``percentile_approx``,
two values that bracket each needed order statistic. Further passes narrow the
brackets by counts until only a fixed number of values can lie between them, one
pass for every few hundredfold of the group's size. A last pass counts the values
below the lower bracket and at either bracket, and collects the few values strictly
between the brackets. The order statistic is then read off by rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.sources.tables import stored

ACCURACY = 10_000
# Groups up to this size are handled by ``percentile`` in one buffer; above
# it the bracket from ``percentile_approx`` provably contains the ranks.
SMALL_GROUP = 4 * ACCURACY
_GROUP_ROWS = 100_000


def _order_stat(rank: Column, i: int) -> Column:
    """Value at 0-based ``rank`` of the group from the bracket counts of probability i."""
    below, eq_lo, eq_hi = F.col(f"_below{i}"), F.col(f"_eqlo{i}"), F.col(f"_eqhi{i}")
    inside = F.col(f"_in{i}")
    k = rank - below
    return (F.when(k < 0, F.lit(None).cast("double"))
            .when(k < eq_lo, F.col(f"_lo{i}"))
            .when(k < eq_lo + F.size(inside), F.element_at(inside, (k - eq_lo + 1).cast("int")))
            .when(k < eq_lo + F.size(inside) + eq_hi, F.col(f"_hi{i}")))


def _narrowed(vals: DataFrame, brackets: DataFrame, groups: list[str], probs: list[float], accuracy: int,
              small_group: int) -> DataFrame:
    """Brackets between which at most ``small_group`` values of a large group lie."""
    brackets = stored(brackets, "quantile_brackets")
    # A sketch is off by at most 1 / accuracy, its brackets lie 4 / accuracy apart.
    between = (brackets.agg(F.max("n")).first()[0] or 0) * 6 / accuracy
    steps = max(8, accuracy // 10)
    while between > small_group:
        brackets = stored(_closer(vals, bounded_broadcast(brackets, _GROUP_ROWS), groups, probs, accuracy, steps,
                                  small_group), "quantile_brackets")
        counts = brackets.agg(F.max(F.greatest(F.lit(0), *(f"_between{i}" for i in range(len(probs)))))).first()[0]
        between = counts * 5 / steps
        brackets = brackets.drop(*(f"_between{i}" for i in range(len(probs))))
    return bounded_broadcast(brackets, _GROUP_ROWS)


def _closer(vals: DataFrame, brackets: DataFrame, groups: list[str], probs: list[float], accuracy: int, steps: int,
            small_group: int) -> DataFrame:
    """Replace each bracket by two neighbouring steps of a sketch of the values between them."""
    v, n = F.col("_v"), F.col("n")
    grid = F.array(*(F.lit(k / steps) for k in range(steps + 1)))
    aggs, out = [], [*groups, "n"]
    for i, p in enumerate(probs):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        inside = F.when((v > lo) & (v < hi), v)
        aggs += [F.count(F.when(v <= lo, 1)).alias(f"_upto{i}"), F.count(inside).alias(f"_between{i}"),
                 F.percentile_approx(inside, grid, accuracy).alias(f"_grid{i}")]
        position = F.lit(float(p)) * (n - 1)
        part = F.lit(float(steps)) / F.greatest(F.col(f"_between{i}"), F.lit(1))
        below = F.floor((F.floor(position) - F.col(f"_upto{i}")) * part).cast("int") - 1
        above = F.ceil((F.ceil(position) + 1 - F.col(f"_upto{i}")) * part).cast("int") + 1
        found = F.col(f"_grid{i}")
        out += [F.coalesce(F.when(below >= 0, F.get(found, F.least(below, F.lit(steps)))), lo).alias(f"_lo{i}"),
                F.coalesce(F.when(above <= steps, F.get(found, F.greatest(above, F.lit(0)))), hi).alias(f"_hi{i}"),
                f"_between{i}"]
    ends = [c for i in range(len(probs)) for c in (f"_lo{i}", f"_hi{i}")]
    large = vals.join(brackets.where(n > small_group), groups, "inner").groupBy(*groups, "n", *ends).agg(*aggs).select(*out)
    small = brackets.where(n <= small_group)
    return large.unionByName(small.withColumns({f"_between{i}": F.lit(0).cast("long") for i in range(len(probs))}))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                    accuracy: int = ACCURACY, small_group: int | None = None) -> DataFrame:
    """Per group: n and the exact p-quantile for each named probability.

    Groups of at most ``small_group`` values (default and minimum 4 x
    ``accuracy``, where the bracket is guaranteed) use ``percentile``.
    """
    small_group = max(4 * accuracy, small_group or 0)
    names = list(probs)
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    margin = 2.0 / accuracy
    brackets = []
    for k in names:
        brackets += [max(0.0, probs[k] - margin), min(1.0, probs[k] + margin)]
    first = (vals.groupBy(*groups)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("_v", F.array(*[F.lit(b) for b in brackets]), accuracy)
                  .alias("_br")))
    cols = [*groups, "n"]
    for i in range(len(names)):
        cols += [F.col("_br")[2 * i].alias(f"_lo{i}"), F.col("_br")[2 * i + 1].alias(f"_hi{i}")]
    first = _narrowed(vals, first.select(*cols), groups, [probs[k] for k in names], accuracy, small_group)
    v = F.col("_v")
    large = F.col("n") > small_group
    aggs = [F.percentile(F.when(~large, v), F.array(*[F.lit(float(probs[k])) for k in names]))
            .alias("_small")]
    for i in range(len(names)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        aggs += [F.count(F.when(large & (v < lo), 1)).alias(f"_below{i}"),
                 F.count(F.when(large & (v == lo), 1)).alias(f"_eqlo{i}"),
                 F.count(F.when(large & (v == hi) & (hi > lo), 1)).alias(f"_eqhi{i}"),
                 F.array_sort(F.collect_list(F.when(large & (v > lo) & (v < hi), v))).alias(f"_in{i}")]
    second = vals.join(first, groups, "inner").groupBy(*groups, "n", *[
        c for i in range(len(names)) for c in (f"_lo{i}", f"_hi{i}")]).agg(*aggs)
    out = [*groups, "n"]
    for i, k in enumerate(names):
        pos = F.lit(float(probs[k])) * (F.col("n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        a, b = _order_stat(lo_rank, i), _order_stat(hi_rank, i)
        bracketed = a + (pos - lo_rank) * (b - a)
        out.append(F.when(F.col("n") > small_group, bracketed)
                   .otherwise(F.col("_small")[i]).alias(k))
    return second.select(*out)
