"""The neighbour index adapts to the data: exact results from few candidate pairs."""

import random

from pyspark.sql import functions as F

from cohortclimate.operators import neighbours

COLUMNS = "key string, a double, b double, c double"


def test_outliers_do_not_widen_dense_cells(spark):
    """A dense cloud with made-up outliers up to 1e9 away, which a uniform grid would put into one cell."""
    rng = random.Random(5)
    cloud = [(f"T{i:04}", *(rng.gauss(0, 1) for _ in range(3)), i % 2 == 0) for i in range(2000)]
    cloud += [(f"Z{i}", 10.0 ** i, -(10.0 ** i), 0.0, True) for i in range(3, 10)]
    asked = [(f"Q{i:03}", *(rng.gauss(0, 1) for _ in range(3))) for i in range(200)] + [("Q_far", 5e8, -5e8, 0.0)]
    train = spark.createDataFrame(cloud, f"{COLUMNS}, label boolean")
    queries = spark.createDataFrame(asked, COLUMNS)
    arguments = (queries, train, ["key"], ["key"], 5, ["a", "b", "c"], "label")
    votes = {r.key: r.votes for r in neighbours.knn_vote(*arguments).collect()}
    for key, *place in asked:
        near = sorted((sum((p - x) ** 2 for p, x in zip(place, point)), name, label)
                      for name, *point, label in cloud)[:5]
        assert votes[key] == sum(label for *_, label in near)
    # All pairs would be 403,407.
    assert neighbours.candidate_pairs(*arguments).count() < 100_000


def test_pairs_grow_with_queries_and_not_with_the_points_of_a_cell(spark):
    """Sixty points share one cell, and each query keeps only those that can be its nearest."""
    points = spark.createDataFrame([(f"P{i:02}", float(i), 0.0, 0.0, 0) for i in range(60)], f"{COLUMNS}, label int")
    queries = spark.createDataFrame([(f"Q{i:03}", i * 0.06 + 0.01, 1.0, 0.0) for i in range(900)], COLUMNS)
    pairs = neighbours.candidate_pairs(queries, points, ["key"], ["key"], 1, ["a", "b", "c"], "label")
    # All pairs would be 54,000.
    assert pairs.count() == 900
    nearest = neighbours.nearest_points(queries.select(F.col("key").alias("asked"), "a", "b", "c"), points,
                                        ["asked"], ["key"], ["a", "b", "c"])
    assert {r.asked: r.key for r in nearest.collect()} == {
        f"Q{i:03}": f"P{min(59, round(i * 0.06 + 0.01)):02}" for i in range(900)}
