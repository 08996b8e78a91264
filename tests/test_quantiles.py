import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortclimate.operators import quantiles
from cohortclimate.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("small_group", [None, 10**9])
def test_exact_quantiles_match_numpy_with_heavy_ties(spark, small_group):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.normal(20, 5, 3000).round(2),
        # one value holds a third of the rows
        "tied": np.concatenate([np.full(1500, 7.0), rng.integers(0, 30, 3000).astype(float)]),
        "tiny": np.array([3.0, 1.0]),
        "one": np.array([4.0]),
    }
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("spread", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    # With accuracy 100, groups above 400 values take the bracket path.
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs, accuracy=100,
                                           small_group=small_group).collect()}
    for g, xs in groups.items():
        assert got[g].n == len(xs)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(xs, p)), abs=1e-9), (g, name)


def test_brackets_narrow_until_few_values_lie_between(spark):
    """A tiny sketch needs several passes; half of one group is a single value, another one is skewed."""
    rng = random.Random(2)
    values = {"tied": [5.0 if rng.random() < 0.5 else rng.gauss(5, 3) for _ in range(20000)],
              "skewed": [10 ** rng.uniform(-9, 9) for _ in range(15000)], "small": [1.0, 2.0, 4.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, value double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0}
    accuracy, kept = 100, 400
    vals = df.withColumnRenamed("value", "_v")
    wide = vals.groupBy("g").agg(F.count("*").alias("n"), *(
        F.expr(f"{end}(_v)").alias(f"_{name}{i}") for i in range(4) for name, end in (("lo", "min"), ("hi", "max"))))
    ends = {r.g: r for r in quantiles._narrowed(vals, wide, ["g"], list(probs.values()), accuracy, kept).collect()}
    for r in exact_quantiles(df, ["g"], "value", probs, accuracy=accuracy).collect():
        expected = np.quantile(values[r.g], list(probs.values()))
        assert np.allclose([r[name] for name in probs], expected, rtol=1e-12)
        if r.g != "small":
            assert all(sum(ends[r.g][f"_lo{i}"] < v < ends[r.g][f"_hi{i}"] for v in values[r.g]) <= 2 * kept
                       for i in range(4))
