"""Reproducible sampling and exact-size splits fixed by seed and row key."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.functions.hashing import seeded_uniform

SPLIT_BUCKETS = 4096


def seeded_sample(df: DataFrame, keys: list[str], rate: float, seed: int | None = None,
                  cap: int | None = None) -> DataFrame:
    """Rows chosen with probability ``rate`` by a draw fixed by seed and key.

    Of the chosen rows the ``cap`` with the smallest draws are kept. Each task
    keeps only its own best ``cap`` rows before they are merged, so nothing
    large moves to one task. Without a seed every call draws anew.
    """
    if seed is None:
        seed = random.SystemRandom().getrandbits(31)
    u = seeded_uniform(seed, "sample", *[F.col(k) for k in keys])
    chosen = df.withColumn("_u", u).where(F.col("_u") < F.lit(rate))
    if cap is not None:
        chosen = chosen.orderBy("_u", *keys).limit(cap)
    return chosen.drop("_u")


def exact_split(df: DataFrame, keys: list[str], fraction: float = 0.2, seed: int = 42,
                small: str = "valid", large: str = "train", col: str = "split") -> DataFrame:
    """Label exactly ceil(fraction * n) rows ``small`` and the rest ``large``.

    Rows are ordered by a draw fixed by seed and key, ties by key. Instead of a
    global sort, rows are hashed into buckets by their draw; bucket counts
    (a few thousand numbers) find the bucket holding the cut, and a window
    ranks rows only within their own bucket.
    """
    u = seeded_uniform(seed, "split", *[F.col(k) for k in keys])
    drawn = df.withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * SPLIT_BUCKETS), F.lit(SPLIT_BUCKETS - 1)))
    counts = {r["_bucket"]: r["n"] for r in
              drawn.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    target = -(-(Fraction(str(fraction)) * n).numerator // (Fraction(str(fraction)) * n).denominator)
    cut_bucket, before = SPLIT_BUCKETS, 0
    running = 0
    for b in sorted(counts):
        if running + counts[b] >= target:
            cut_bucket, before = b, running
            break
        running += counts[b]
    if target == 0:
        cut_bucket, before = -1, 0
    remaining = target - before
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_u", *keys))
    is_small = ((F.col("_bucket") < cut_bucket)
                | ((F.col("_bucket") == cut_bucket) & (rank <= remaining)))
    return (drawn.withColumn(col, F.when(is_small, F.lit(small)).otherwise(F.lit(large)))
            .drop("_u", "_bucket"))


def balanced_folds(df: DataFrame, keys: list[str], folds: int, seed: int = 42, col: str = "fold") -> DataFrame:
    """Deal rows into ``folds`` parts, numbered from 0, whose sizes differ by at most one, larger ones first.

    Rows are dealt in the order of a draw fixed by seed and key. They are ranked
    within buckets of draws only; the sizes of earlier buckets are added from one small table.
    """
    draw = seeded_uniform(seed, "folds", *[F.col(k) for k in keys])
    drawn = df.withColumn("_u", draw).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * SPLIT_BUCKETS), F.lit(SPLIT_BUCKETS - 1)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_u", *keys)) - 1
    return (drawn.join(F.broadcast(starts), "_bucket")
            .withColumn(col, F.pmod(F.col("_start") + rank, F.lit(folds)).cast("int"))
            .drop("_u", "_bucket", "_start"))
