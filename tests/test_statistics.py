"""Known answers for the statistics on two small samples.

Sample A is the weights example of Shapiro and Wilk (1965); sample B is made
up for the test.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortclimate.operators import distributions as dist
from cohortclimate.operators import inference
from cohortclimate.operators.describe import summary
from cohortclimate.operators.transforms import transform_values

A = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
B = [140, 143, 147, 150, 152, 155, 157, 160, 166, 171]


@pytest.fixture()
def long(spark):
    rows = [("A", "x", float(v)) for v in A] + [("B", "x", float(v)) for v in B]
    return spark.createDataFrame(rows, "cohort string, measure string, value double")


def _by(df, key="cohort"):
    return {r[key]: r for r in df.collect()}


def test_mean_and_std(long):
    s = _by(summary(long, ["cohort", "measure"], digits=None))
    assert s["A"].mean == pytest.approx(172.0)
    assert s["A"].std == pytest.approx(24.951954, abs=1e-6)
    assert s["B"].std == pytest.approx(9.803061, abs=1e-6)
    rounded = _by(summary(long, ["cohort", "measure"]))
    assert rounded["B"].mean == 154.1


def test_rounding_halves_to_even(spark):
    from cohortclimate.functions.numeric import round_half_even
    got = spark.createDataFrame([(0.125,), (1.015,), (2.5,)], "x double").select(
        round_half_even(F.col("x")).alias("r"), round_half_even(F.col("x"), 0).alias("r0")).collect()
    assert [r.r for r in got] == [0.12, 1.01, 2.5]
    assert got[2].r0 == 2.0


def test_box_plot(long):
    b = _by(dist.box_summary(long, ["cohort", "measure"]))
    assert (b["A"].q1, b["A"].median, b["A"].q3) == (159, 162, 176)
    assert (b["A"].lo_whisker, b["A"].hi_whisker, b["A"].n_outliers) == (148, 195, 1)
    assert (b["B"].q1, b["B"].median, b["B"].q3) == (147.75, 153.5, 159.25)
    assert (b["B"].lo_whisker, b["B"].hi_whisker, b["B"].n_outliers) == (140, 171, 0)
    out = dist.box_outliers(long, ["cohort", "measure"]).collect()
    assert [(r.cohort, r.value) for r in out] == [("A", 236.0)]


def test_histogram_counts(long):
    h = dist.histogram(long, ["cohort", "measure"], 10).orderBy("cohort", "bin").collect()
    counts = {c: [r["count"] for r in h if r.cohort == c] for c in "AB"}
    assert counts["A"] == [2, 4, 2, 1, 0, 1, 0, 0, 0, 1]
    assert counts["B"] == [2, 0, 1, 2, 1, 1, 1, 0, 1, 1]
    for c, values in (("A", A), ("B", B)):
        edges = np.linspace(min(values), max(values), 11)
        assert np.histogram(values, edges)[0].tolist() == counts[c]


def test_histogram_constant_and_empty(spark):
    rows = [("c", "x", 5.0), ("c", "x", 5.0), ("e", "x", None)]
    long = spark.createDataFrame(rows, "cohort string, measure string, value double")
    h = dist.histogram(long, ["cohort", "measure"], 10).collect()
    assert {r.cohort for r in h} == {"c"}
    assert min(r.lo_edge for r in h) == 4.5 and max(r.hi_edge for r in h) == 5.5
    assert sum(r["count"] for r in h) == 2


def test_kernel_density_matches_numpy(long):
    kd = dist.kernel_density(long, ["cohort", "measure"], ["measure"]).collect()
    lo, hi = min(A + B), max(A + B)
    for c, values in (("A", A), ("B", B)):
        x = np.array(values, float)
        h = x.std(ddof=1) * len(x) ** (-0.2)
        for r in (r for r in kd if r.cohort == c):
            g = lo + r.k * (hi - lo) / 199
            want = np.mean(np.exp(-((g - x) / h) ** 2 / 2)) / (h * math.sqrt(2 * math.pi))
            assert r.density == pytest.approx(want, rel=1e-9)
            assert r.scaled == pytest.approx(want * len(x) * (hi - lo) / 20, rel=1e-9)
    xa = np.array(A, float)
    ha = xa.std(ddof=1) * len(xa) ** (-0.2)
    assert ha == pytest.approx(15.446355, abs=1e-6)
    at160 = np.mean(np.exp(-((160 - xa) / ha) ** 2 / 2)) / (ha * math.sqrt(2 * math.pi))
    assert at160 == pytest.approx(0.018375, abs=1e-6)


def test_normality(long):
    n = _by(inference.normality(long, ["cohort", "measure"]))
    assert n["A"].z1 == pytest.approx(2.778858, abs=1e-6)
    assert n["A"].z2 == pytest.approx(2.304824, abs=1e-6)
    assert n["A"].statistic == pytest.approx(13.034263, abs=1e-6)
    assert n["A"].p_value == pytest.approx(0.001478, abs=1e-6)
    assert n["A"].verdict == "not normal"
    assert n["B"].z1 == pytest.approx(0.473914, abs=1e-6)
    assert n["B"].z2 == pytest.approx(-0.277983, abs=1e-6)
    assert n["B"].p_value == pytest.approx(0.859904, abs=1e-6)
    assert n["B"].verdict == "normal"


def test_normality_needs_eight_varying_values(spark):
    rows = [("small", "x", float(v)) for v in range(7)] + [("flat", "x", 1.0)] * 9
    long = spark.createDataFrame(rows, "cohort string, measure string, value double")
    for r in inference.normality(long, ["cohort", "measure"]).collect():
        assert r.statistic is None and r.p_value is None and r.verdict is None


def test_levene_and_t(long):
    lev = inference.levene(long, ["measure"], "cohort").collect()[0]
    assert lev.statistic == pytest.approx(1.133352, abs=1e-6)
    assert (lev.df1, lev.df2) == (1.0, 19.0)
    assert lev.p_value == pytest.approx(0.300405, abs=1e-6)
    assert lev.verdict == "equal"
    t = inference.t_test(long, ["measure"], F.col("cohort") == "A").collect()[0]
    assert t.statistic == pytest.approx(2.120635, abs=1e-6)
    assert t.df1 == 19.0
    assert t.p_value == pytest.approx(0.047336, abs=1e-6)
    assert t.verdict == "reject"
    swapped = inference.t_test(long, ["measure"], F.col("cohort") == "B").collect()[0]
    assert swapped.statistic == pytest.approx(-t.statistic)


def test_tests_undefined_for_tiny_groups(spark):
    rows = [("A", "x", 1.0), ("B", "x", 2.0), ("B", "x", 3.0)]
    long = spark.createDataFrame(rows, "cohort string, measure string, value double")
    lev = inference.levene(long, ["measure"], "cohort").collect()[0]
    assert lev.statistic is None and lev.p_value is None
    t = inference.t_test(long, ["measure"], F.col("cohort") == "A").collect()[0]
    assert t.statistic is not None
    empty = spark.createDataFrame([("A", "x", 1.0)], "cohort string, measure string, value double")
    t0 = inference.t_test(empty, ["measure"], F.col("cohort") == "A").collect()[0]
    assert t0.statistic is None and t0.verdict is None


def test_transforms_never_give_nan_or_infinity(spark):
    rows = [(v,) for v in (0.0, -1.0, 4.0, 1000.0, None, 1e200)]
    out = transform_values(spark.createDataFrame(rows, "value double")).collect()
    got = {r.value: r for r in out}
    assert got[0.0].ln_value is None and got[0.0].sqrt_value == 0.0
    assert got[-1.0].sqrt_value is None and got[-1.0].ln_value is None
    assert got[4.0].ln_value == pytest.approx(math.log(4)) and got[4.0].square_value == 16.0
    assert got[1000.0].exp_value is None
    assert got[1e200].square_value is None
    assert got[None].exp_value is None
