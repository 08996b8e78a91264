"""Tests chosen by their assumptions, against sums over all pairs and integrated densities."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortclimate.operators import comparison

SCHEMA = "measure string, cohort string, value double"


def values(spark, groups):
    return spark.createDataFrame([(m, c, v) for (m, c), found in groups.items() for v in found], SCHEMA)


def rank_sum(a, b):
    every = a + b
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    n, ties = len(every), sum(every.count(v) ** 3 - every.count(v) for v in set(every))
    spread = math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (u - len(a) * len(b) / 2) / spread
    return z, math.erfc(abs(z) / math.sqrt(2))


def test_rank_sum_equals_all_pairs_and_turns_with_its_sides(spark):
    rng = random.Random(5)
    groups = {("tied", "a"): [float(rng.randrange(6)) for _ in range(400)],
              ("tied", "b"): [float(rng.randrange(1, 7)) for _ in range(300)],
              ("spread", "a"): [rng.random() ** 4 for _ in range(500)], ("spread", "b"): [rng.random() for _ in range(9)],
              ("two", "a"): [1.0], ("two", "b"): [2.0, None]}
    for first, second in (("a", "b"), ("b", "a")):
        rows = comparison.rank_sum_test(values(spark, groups), ["measure"], F.col("cohort") == first).collect()
        assert len(rows) == 3
        for r in rows:
            sides = [[v for v in groups[r.measure, side] if v is not None] for side in (first, second)]
            assert (r.n1, r.n2) == tuple(map(len, sides))
            assert (r.statistic, r.p_value) == pytest.approx(rank_sum(*sides), rel=1e-9)


def test_assumptions_choose_the_test(spark):
    rng = random.Random(8)
    bell = [rng.gauss(0, 1) for _ in range(60)]
    groups = {("alike", "a"): bell, ("alike", "b"): [v + 1 for v in bell],
              ("wider", "a"): bell, ("wider", "b"): [5 * v + 1 for v in bell[:40]],
              ("skewed", "a"): [math.exp(3 * v) for v in bell], ("skewed", "b"): bell,
              ("constant", "a"): [2.0] * 9, ("constant", "b"): [2.0] * 9,
              ("one side", "a"): bell, ("one side", "b"): [None]}
    found = {r.measure: r for r in
             comparison.compare_groups(values(spark, groups), ["measure"], "cohort", "a", "b").collect()}
    assert {m: r.test for m, r in found.items()} == {
        "alike": "t", "wider": "welch", "skewed": "rank_sum", "constant": "rank_sum", "one side": "rank_sum"}
    for measure in ("constant", "one side"):
        assert (found[measure].statistic, found[measure].p_value, found[measure].verdict) == (None, None, None)
    assert found["alike"].verdict == "reject" and found["alike"].statistic < 0

    a, b = (np.array(groups["wider", side]) for side in "ab")
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t, df = (a.mean() - b.mean()) / math.sqrt(va + vb), (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    # The density of t, summed in small steps over the middle part.
    steps = np.linspace(-abs(t), abs(t), 200_001)
    density = (1 + steps ** 2 / df) ** (-(df + 1) / 2) * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
    p = 1 - np.trapezoid(density / math.sqrt(df * math.pi), steps)
    assert (found["wider"].statistic, found["wider"].p_value) == pytest.approx((t, p), rel=1e-6)


def test_no_values_no_rows(spark):
    assert comparison.compare_groups(values(spark, {}), ["measure"], "cohort", "a", "b").count() == 0
