from fractions import Fraction

import numpy as np
import pytest

from cohortclimate.operators.trees import LEAF, Tree, tree_fit, tree_predict

COLUMNS = ["a", "b", "c"]
SCHEMA = "a double, b double, c double, is_popular boolean"


def sample(spark, n, seed):
    """Rows with many equal values, repeated rows and one constant feature."""
    rng = np.random.default_rng(seed)
    points = [(float(rng.integers(0, 12)), float(rng.normal()), 3.0) for _ in range(n)]
    points[n // 2:] = points[:n - n // 2]
    rows = [(*p, bool(p[0] + 2 * p[1] + rng.normal() > 6)) for p in points]
    return rows, spark.createDataFrame(rows, SCHEMA)


def impurity(rows):
    """Rows times Gini impurity, exactly."""
    n, p = len(rows), sum(row[3] for row in rows)
    return Fraction(2 * p * (n - p), n)


def brute_force(rows, node, max_depth, min_leaf):
    """(node, feature, rows left) of every split, from trying each value as a threshold."""
    options = []
    for feature in range(3):
        for value in sorted({row[feature] for row in rows}):
            left = [row for row in rows if row[feature] <= value]
            right = [row for row in rows if row[feature] > value]
            if min(len(left), len(right)) >= max(1, min_leaf):
                options.append((impurity(left) + impurity(right), feature, value, left, right))
    if node.bit_length() > max_depth or not options:
        return []
    best = min(options, key=lambda option: option[:3])
    if best[0] >= impurity(rows):
        return []
    return [(node, best[1], len(best[3])), *brute_force(best[3], 2 * node, max_depth, min_leaf),
            *brute_force(best[4], 2 * node + 1, max_depth, min_leaf)]


@pytest.mark.parametrize("max_depth, min_leaf", [(3, 1), (30, 10)])
def test_every_split_is_the_best_one(spark, max_depth, min_leaf):
    rows, df = sample(spark, 120, 5)
    tree = tree_fit(df, max_depth, min_leaf, COLUMNS)
    reached = {1: rows}
    for node, feature, threshold, _ in tree.nodes:
        if feature != LEAF:
            reached[2 * node] = [row for row in reached[node] if row[feature] <= threshold]
            reached[2 * node + 1] = [row for row in reached[node] if row[feature] > threshold]
    found = [(node, feature, len(reached[2 * node])) for node, feature, *_ in tree.nodes if feature != LEAF]
    assert found == sorted(brute_force(rows, 1, max_depth, min_leaf))


@pytest.mark.parametrize("local_rows", [0, 40])
def test_large_nodes_are_split_like_small_ones(spark, local_rows):
    _, df = sample(spark, 120, 8)
    assert tree_fit(df, 3, 4, COLUMNS, local_rows=local_rows) == tree_fit(df, 3, 4, COLUMNS)


def test_odd_training_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tree_fit(none, features=COLUMNS).nodes == ((1, LEAF, 0.0, False),)
    tied = spark.createDataFrame([(1.0, 1.0, 1.0, True), (1.0, 1.0, 1.0, False)], SCHEMA)
    assert tree_fit(tied, features=COLUMNS).nodes == ((1, LEAF, 0.0, False),)
    close = np.nextafter(1.0, 2.0)
    near = spark.createDataFrame([(1.0, 0.0, 0.0, False), (float(close), 0.0, 0.0, True),
                                  (float("inf"), 0.0, 0.0, True)], SCHEMA)
    judged = tree_predict(near, tree_fit(near, features=COLUMNS), "said", features=COLUMNS)
    assert judged.where("said != is_popular").isEmpty()


def test_tree_is_saved_and_loaded(spark, tmp_path):
    _, df = sample(spark, 60, 2)
    tree = tree_fit(df, features=COLUMNS)
    tree.save(spark, str(tmp_path / "tree"))
    assert Tree.load(spark, str(tmp_path / "tree")) == tree
