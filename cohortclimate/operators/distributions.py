"""Tables behind histograms, density curves and box plots."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.operators.quantiles import exact_quantiles
from cohortclimate.sources.tables import stored

# Per-group statistics tables have one row per group; groups come from
# small fixed lists (cohort x measure, label x measure).
_GROUP_ROWS = 100_000


def _ranges(long: DataFrame, range_groups: list[str]) -> DataFrame:
    """lo and hi of non-null values per group; a constant group gets [x - 0.5, x + 0.5]."""
    r = long.where(F.col("value").isNotNull()).groupBy(*range_groups).agg(
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    same = F.col("_min") == F.col("_max")
    return r.select(*range_groups,
                    F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                    F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))


def histogram(long: DataFrame, groups: list[str], bins: Column | int,
              range_groups: list[str] | None = None) -> DataFrame:
    """Equal-width bin counts of non-null values.

    Bin i covers [lo + i*w, lo + (i+1)*w) with w = (hi - lo) / bins; the last
    bin also holds hi. lo and hi come from ``range_groups`` (default: the
    groups themselves), so several groups can share edges. ``bins`` may be a
    column expression of the range groups. Empty bins are output with count
    0; groups without values give no rows.
    """
    range_groups = range_groups or groups
    bins_col = bins if isinstance(bins, Column) else F.lit(bins)
    ranges = bounded_broadcast(_ranges(long, range_groups).withColumn("bins", bins_col),
                               _GROUP_ROWS)
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    values = long.where(F.col("value").isNotNull()).join(ranges, range_groups, "inner")
    guess = F.floor((F.col("value") - F.col("lo")) / w).cast("int")

    def edge(i: Column) -> Column:
        return F.col("lo") + i * w

    fixed = (F.when(F.col("value") < edge(F.col("_g")), F.col("_g") - 1)
             .when(F.col("value") >= edge(F.col("_g") + 1), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = (values.withColumn("_g", guess)
              .withColumn("bin", F.greatest(F.lit(0), F.least(fixed, F.col("bins") - 1)))
              .groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count")))
    present = long.where(F.col("value").isNotNull()).select(*groups).distinct()
    grid = (present.join(ranges, range_groups, "inner")
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
            .select(*groups, "bin", edge(F.col("bin")).alias("lo_edge"),
                    edge(F.col("bin") + 1).alias("hi_edge")))
    return (grid.join(counts, [*groups, "bin"], "left")
            .select(*groups, F.col("bin").cast("int").alias("bin"), "lo_edge", "hi_edge",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def kernel_density(long: DataFrame, groups: list[str], range_groups: list[str],
                   points: int = 200, hist_bins: int = 20) -> DataFrame:
    """Gaussian kernel density per group on a grid shared by the range groups.

    Grid g_k = lo + k (hi - lo) / (points - 1) over the min and max of the
    range group. Bandwidth h = s n^(-1/5) (Scott's rule) with s the sample
    standard deviation. ``scaled`` multiplies by n and the shared histogram
    bin width, to overlay the counts. Groups with n < 2 or s = 0 give no rows.
    Every task adds up one array of grid points per group, and only these arrays
    are shuffled.
    """
    vals = long.where(F.col("value").isNotNull())
    bounds = vals.groupBy(*range_groups).agg(F.min("value").alias("lo"),
                                             F.max("value").alias("hi"))
    spread = (vals.groupBy(*groups).agg(F.count("value").alias("n"),
                                        F.stddev_samp("value").alias("s"))
              .where((F.col("n") >= 2) & (F.col("s") > 0))
              .join(bounds, range_groups, "inner")
              .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    spread = bounded_broadcast(stored(spread, "density_groups").withColumn("_group", F.monotonically_increasing_id()),
                               _GROUP_ROWS)
    placed = vals.join(spread, groups, "inner").select("_group", F.col("value").cast("double"), "lo", "hi", "h")
    sums = (placed.mapInArrow(_kernel_sums(points), "_group long, sums array<double>").groupBy("_group")
            .agg(F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(points))).alias("sums")))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(hist_bins))
    density = F.col("total") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return (spread.join(sums, "_group").select(*groups, "n", "h", "lo", "hi", F.posexplode("sums").alias("k", "total"))
            .select(*groups, "k", (F.col("lo") + F.col("k") * ((F.col("hi") - F.col("lo")) / F.lit(float(points - 1))))
                    .alias("g"), density.alias("density"), (density * F.col("n") * width).alias("scaled")))


def _kernel_sums(points: int):
    """Per task and group, the sum of all kernels at every grid point."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            group, value, lo, hi, h = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            for name in np.unique(group):
                rows = np.flatnonzero(group == name)
                first = rows[0]
                grid = lo[first] + np.arange(points) * ((hi[first] - lo[first]) / (points - 1))
                kernels = np.exp(-((grid - value[rows, None]) / h[first]) ** 2 / 2)
                sums[name] = sums.get(name, 0.0) + kernels.sum(axis=0)
        yield pa.RecordBatch.from_pydict({
            "_group": pa.array(list(sums), pa.int64()),
            "sums": pa.array([total.tolist() for total in sums.values()], pa.list_(pa.float64()))})

    return add_up


def _quartiles(long: DataFrame, groups: list[str]) -> DataFrame:
    q = exact_quantiles(long, groups, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return (q.withColumn("lo_fence", F.col("q1") - 1.5 * iqr)
            .withColumn("hi_fence", F.col("q3") + 1.5 * iqr))


def box_summary(long: DataFrame, groups: list[str]) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group (Tukey's box plot).

    Quartiles interpolate linearly at position p (n - 1). Each whisker is the
    most extreme value inside its fence but never inside the box; outliers
    lie strictly outside the fences. Quartiles are exact without holding a
    large group in one task (see :mod:`cohortclimate.operators.quantiles`).
    """
    q = bounded_broadcast(_quartiles(long, groups), _GROUP_ROWS)
    v = F.col("value")
    outside = (v < F.col("lo_fence")) | (v > F.col("hi_fence"))
    agg = (long.where(v.isNotNull()).join(q, groups, "inner")
           .groupBy(*groups, "n", "q1", "median", "q3")
           .agg(F.min(F.when(v >= F.col("lo_fence"), v)).alias("_lo"),
                F.max(F.when(v <= F.col("hi_fence"), v)).alias("_hi"),
                F.count(F.when(outside, 1)).alias("n_outliers")))
    return agg.select(*groups, "n", "q1", "median", "q3",
                      F.coalesce(F.least("_lo", "q1"), F.col("q1")).alias("lo_whisker"),
                      F.coalesce(F.greatest("_hi", "q3"), F.col("q3")).alias("hi_whisker"),
                      F.col("n_outliers").cast("long").alias("n_outliers"))


def box_outliers(long: DataFrame, groups: list[str]) -> DataFrame:
    """Rows whose non-null value lies strictly outside its group's fences."""
    q = bounded_broadcast(_quartiles(long, groups), _GROUP_ROWS)
    v = F.col("value")
    return (long.where(v.isNotNull()).join(q, groups, "inner")
            .where((v < F.col("lo_fence")) | (v > F.col("hi_fence")))
            .drop("n", "q1", "median", "q3", "lo_fence", "hi_fence"))
