"""Gini decision trees grown by exact split search.

Every place between two neighbouring values of a feature is tried as a
threshold. Spark splits large nodes by prefix counts over sorted values: equal
values are counted first, then each range of values is summed on its own and
continues from the totals of the ranges before it. A node of at most
``LOCAL_ROWS`` rows is grown down to its leaves in one task. Both ways compare
the same numbers, so the bound never changes a tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortclimate.operators.classify import FEATURES, LABEL
from cohortclimate.sources.tables import stored

LOCAL_ROWS = 200_000
LEAF = -1  # stands for the feature of a node that isn't split
_NODE = "node long, feature int, threshold double, prediction boolean"


@dataclass(frozen=True)
class Tree:
    """Nodes as (number, feature, threshold, prediction), ordered by number.

    The root is 1 and node i has the children 2 i, where the feature is at most
    the threshold, and 2 i + 1.
    """

    nodes: tuple[tuple[int, int, float, bool], ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes to ``path``, a folder that does not exist yet."""
        spark.createDataFrame(list(self.nodes), _NODE).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tree:
        return cls(tuple(sorted(map(tuple, spark.read.parquet(path).collect()))))


def tree_fit(train: DataFrame, max_depth: int = 4, min_leaf: int = 1, features: list[str] = FEATURES,
             label: str = LABEL, local_rows: int = LOCAL_ROWS) -> Tree:
    """A tree of at most ``max_depth`` (up to 30) levels with ``min_leaf`` rows or more in each leaf.

    Each node takes the split with the least Gini impurity; of equal ones the
    first feature, then the lowest threshold. A node stays a leaf if no split
    lowers its impurity. Leaves predict their majority, false on a tie or
    without any rows. Features must not be null; a null label counts as false.
    The driver holds the nodes of the tree, never rows.
    """
    if not 0 <= max_depth <= 30:
        raise ValueError("max_depth must lie between 0 and 30")
    rows = train.select(F.array(*(F.col(name).cast("double") for name in features)).alias("point"),
                        F.coalesce(F.col(label).cast("int"), F.lit(0)).alias("positive"))
    split: list[tuple[int, int, float, bool]] = []
    closed: dict[int, bool] = {}
    while True:
        frontier = _with_children(split, closed)
        placed = rows.select(_reached(frontier, F.col("point"))["leaf"].cast("long").alias("node"), "point", "positive")
        counts = {row["node"]: (row["n"], row["positive"]) for row in placed.groupBy("node").agg(
            F.count("*").alias("n"), F.sum("positive").alias("positive")).collect()}
        large = {node: count for node, count in counts.items() if count[0] > local_rows and node not in closed}
        if not large:
            break
        found = _best_splits(placed, large, min_leaf) if max_depth >= min(large).bit_length() else {}
        for node, (n, positive) in large.items():
            if node in found and _lowers_impurity(found[node][0], n, positive):
                _, feature, below, above = found[node]
                split.append((node, feature, _threshold(below, above), 2 * positive > n))
            else:
                closed[node] = 2 * positive > n

    def grown(group: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(group["point"].to_numpy())
        nodes = _grow(points, group["positive"].to_numpy(), int(group["node"].iloc[0]), max_depth, min_leaf)
        return pd.DataFrame(nodes, columns=["node", "feature", "threshold", "prediction"])

    small = placed.where(~F.col("node").isin(list(closed))) if closed else placed
    leaves = [(node, LEAF, 0.0, prediction) for node, prediction in closed.items()]
    subtrees = [tuple(row) for row in small.groupBy("node").applyInPandas(grown, _NODE).collect()]
    return Tree(tuple(sorted(split + leaves + subtrees)) or ((1, LEAF, 0.0, False),))


def tree_predict(df: DataFrame, tree: Tree, out: str, leaf_out: str | None = None,
                 features: list[str] = FEATURES) -> DataFrame:
    """Add the tree's prediction (and optionally the number of the leaf reached)."""
    reached = _reached(tree.nodes, F.array(*(F.col(name).cast("double") for name in features)))
    added = {out: reached["prediction"]} | ({leaf_out: reached["leaf"]} if leaf_out else {})
    return df.withColumns(added)


def _with_children(split: list[tuple[int, int, float, bool]], closed: dict[int, bool]) -> list[tuple]:
    """The nodes split so far and the leaves below them."""
    inner = {node for node, *_ in split}
    ends = {child for node in inner for child in (2 * node, 2 * node + 1)} - inner if inner else {1}
    return sorted([*split, *((node, LEAF, 0.0, closed.get(node, False)) for node in ends)])


def _reached(nodes, point: Column) -> Column:
    """The leaf that a point comes to, with its prediction."""
    number, feature, threshold, prediction = (np.array(column) for column in zip(*nodes))
    children = np.searchsorted(number, np.stack((2 * number, 2 * number + 1)))

    @F.pandas_udf("leaf int, prediction boolean")
    def reach(points: pd.Series) -> pd.DataFrame:
        at = np.zeros(len(points), dtype=np.int64)
        values = np.stack(points.to_numpy()) if len(points) else np.zeros((0, 1))
        while (inner := np.flatnonzero(feature[at] != LEAF)).size:
            here = at[inner]
            right = ~(values[inner, feature[here]] <= threshold[here])
            at[inner] = children[right.astype(int), here]
        return pd.DataFrame({"leaf": number[at].astype(np.int32), "prediction": prediction[at]})

    return reach(point)


def _purity(n_left, left, n_right, right):
    """Grows as the Gini impurity of a split falls; takes numbers, arrays or columns."""
    return ((left * left + (n_left - left) * (n_left - left)) / n_left
            + (right * right + (n_right - right) * (n_right - right)) / n_right)


def _lowers_impurity(purity: float, n: int, positive: int) -> bool:
    whole = (float(positive) ** 2 + float(n - positive) ** 2) / n
    return purity > whole * (1 + 1e-12)


def _threshold(below: float, above: float) -> float:
    """The middle between two neighbouring values, or the lower one if rounding leaves no room."""
    middle = below / 2 + above / 2
    return middle if below <= middle < above else below


def _best_splits(placed: DataFrame, large: dict[int, tuple[int, int]],
                 min_leaf: int) -> dict[int, tuple[float, int, float, float]]:
    """Purity, feature and the two values around the threshold of each node's best split."""
    spark = placed.sparkSession
    totals = F.broadcast(spark.createDataFrame(
        [(node, float(n), float(positive)) for node, (n, positive) in large.items()],
        "node long, n_all double, positive_all double"))
    values = (placed.join(totals.select("node"), "node")
              .select("node", "positive", F.posexplode("point").alias("feature", "value"))
              .groupBy("node", "feature", "value")
              .agg(F.count("*").cast("double").alias("n"), F.sum("positive").cast("double").alias("positive")))
    # Stored, because a range must keep its number while its sums are joined back.
    ranged = stored(values.repartitionByRange("node", "feature", "value")
                    .withColumn("range", F.spark_partition_id()), "tree_values")
    feature = ["node", "feature"]
    by_range = Window.partitionBy(*feature).orderBy("range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(*feature, "range")
              .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"), F.min("value").alias("least"))
              .select(*feature, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0.0)).alias("n_before"),
                      F.coalesce(F.sum("positive").over(earlier), F.lit(0.0)).alias("positive_before"),
                      F.lead("least").over(by_range).alias("next_least")))
    inside = Window.partitionBy(*feature, "range").orderBy("value")
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    cuts = (ranged.select(*feature, "range", "value", F.sum("n").over(running).alias("n"),
                          F.sum("positive").over(running).alias("positive"),
                          F.lead("value").over(inside).alias("next"))
            .join(ranges, [*feature, "range"]).join(totals, "node")
            .withColumns({"n_left": F.col("n") + F.col("n_before"),
                          "left": F.col("positive") + F.col("positive_before"),
                          "above": F.coalesce("next", "next_least")})
            .withColumns({"n_right": F.col("n_all") - F.col("n_left"), "right": F.col("positive_all") - F.col("left")})
            .where(F.col("above").isNotNull() & ~F.isnan("above")
                   & (F.col("n_left") >= min_leaf) & (F.col("n_right") >= min_leaf)))
    purity = _purity(*(F.col(name) for name in ("n_left", "left", "n_right", "right")))
    best = cuts.groupBy("node").agg(F.max(F.struct(
        purity.alias("purity"), (-F.col("feature")).alias("feature"), (-F.col("value")).alias("value"),
        "above")).alias("best"))
    return {row["node"]: (row["best"]["purity"], -row["best"]["feature"], -row["best"]["value"], row["best"]["above"])
            for row in best.collect()}


def _grow(points: np.ndarray, positive: np.ndarray, root: int, max_depth: int,
          min_leaf: int) -> list[tuple[int, int, float, bool]]:
    """All nodes from ``root`` down to the leaves."""
    nodes = []
    waiting = [(root, np.arange(len(points)))]
    while waiting:
        node, rows = waiting.pop()
        n, total = len(rows), int(positive[rows].sum())
        best = None
        if node.bit_length() <= max_depth:
            for feature in range(points.shape[1]):
                order = rows[np.argsort(points[rows, feature], kind="stable")]
                values = points[order, feature]
                cuts = np.flatnonzero(values[:-1] < values[1:])
                cuts = cuts[(cuts + 1 >= min_leaf) & (n - cuts - 1 >= min_leaf)]
                if cuts.size:
                    n_left, left = cuts + 1.0, np.cumsum(positive[order], dtype=float)[cuts]
                    purity = _purity(n_left, left, n - n_left, total - left)
                    at = int(np.argmax(purity))
                    if best is None or purity[at] > best[0]:
                        best = float(purity[at]), feature, float(values[cuts[at]]), float(values[cuts[at] + 1])
        if best and _lowers_impurity(best[0], n, total):
            _, feature, below, above = best
            threshold = _threshold(below, above)
            nodes.append((node, feature, threshold, 2 * total > n))
            low = points[rows, feature] <= threshold
            waiting += [(2 * node, rows[low]), (2 * node + 1, rows[~low])]
        else:
            nodes.append((node, LEAF, 0.0, 2 * total > n))
    return nodes
