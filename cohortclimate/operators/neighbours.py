"""Exact nearest neighbours through an index whose cells adapt to the data.

Training points are sorted into cells. A cell with more than ``LEAF`` points is
split at the median of every feature, again and again, so dense regions get small
cells and a few far-away points get a cell of their own without widening the others.
Queries move down with the points. On the way each one learns a radius that holds
enough neighbours, first from the borders of its cells, then from the points of its
last cell. It is finally compared with the points of those cells that its radius
touches, which holds all its nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cohortclimate.sources.tables import stored

LEAF = 64
# Splitting stops here at the latest; cell numbers have three bits per level.
MAX_DEPTH = 20
# Where the median is the smallest value, a higher quantile separates the points.
_SPLITS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def knn_vote(queries: DataFrame, train: DataFrame, query_keys: list[str], train_keys: list[str], k: int,
             features: list[str], label: str, leaf: int = LEAF) -> DataFrame:
    """Votes of the k nearest training rows for each query row.

    Euclidean distance on the raw features; ties broken by the training key
    ascending. Returns query keys, ``taken`` (min(k, training rows)) and ``votes``.
    """
    take = min(k, train.count())
    if take == 0 or queries.isEmpty():
        return queries.select(*query_keys, F.lit(0).alias("taken"), F.lit(0).alias("votes"))
    pairs = candidate_pairs(queries, train, query_keys, train_keys, take, features, label, leaf)
    return (_nearest(pairs, take).groupBy("query")
            .agg(F.count("*").cast("int").alias("taken"), F.sum("point.label").cast("int").alias("votes"))
            .select("query.*", "taken", "votes"))


def nearest_points(queries: DataFrame, points: DataFrame, query_keys: list[str], point_keys: list[str],
                   features: list[str]) -> DataFrame:
    """Query keys, keys of the nearest point and its ``distance``, ties broken by the point's keys ascending.

    No points, no rows.
    """
    keyed = points.withColumn("label", F.lit(0))
    pairs = candidate_pairs(queries, keyed, query_keys, point_keys, 1, features, "label")
    return _nearest(pairs, 1).select("query.*", *(F.col(f"point.key.k{i}").alias(c) for i, c in enumerate(point_keys)),
                                     F.sqrt("distance").alias("distance"))


def candidate_pairs(queries: DataFrame, train: DataFrame, query_keys: list[str], train_keys: list[str],
                    take: int, features: list[str], label: str, leaf: int = LEAF, slack: float = 0.0) -> DataFrame:
    """Every query with the training points that can be among its ``take`` nearest, and their squared ``distance``.

    With ``slack``, points that are up to that much farther away are among them too.
    Other pairs are dropped as they are joined, so what is sorted later grows with the
    queries and not with their product with the points.
    """
    at = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    key = F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(train_keys))).alias("key")
    points = _useful_points(train.select(*at, key, F.col(label).cast("int").alias("label")), len(features), take)
    rows = points.select(*_xs(features), F.struct("key", "label").alias("point")).unionByName(
        queries.select(*at, F.struct(*query_keys).alias("query")), allowMissingColumns=True)
    placed, cells = _index(rows, len(features), take, leaf)

    points = bounded_broadcast(placed.where("point is not null").select(
        "cell", "point", *(F.col(x).alias(f"p{x}") for x in _xs(features))))
    asked = placed.where("query is not null").select("cell", "query", "reach", *_xs(features))
    # Least skips nulls, so a cell with too few points leaves the radius as it was.
    reach = F.least("reach", _distance_within_cell(len(features), take))
    if slack:
        reach = F.pow(F.sqrt(reach) + slack, 2)
    asked = stored(asked.join(_points_of_cells(points, len(features)), "cell", "left")
                   .select("query", reach.alias("reach"), *_xs(features)), "neighbours")
    return _measured(_touched_cells(asked, cells, len(features)), points, len(features))


def _points_of_cells(points: DataFrame, width: int) -> DataFrame:
    """One row per cell with the places of its points, which are few."""
    return bounded_broadcast(points.groupBy("cell").agg(
        F.collect_list(F.struct(*(f"px{i}" for i in range(width)))).alias("places")), DEFAULT_BROADCAST_ROWS // LEAF)


def _distance_within_cell(width: int, take: int) -> Column:
    """Squared distance of a query to the ``take``-th nearest of ``places``, null if there are fewer."""
    distances = F.transform("places", lambda place: _squared_distance(width, lambda i: place[f"px{i}"]))
    return F.get(F.sort_array(distances), F.lit(take - 1))


def _xs(features: list[str]) -> list[str]:
    return [f"x{i}" for i in range(len(features))]


def _useful_points(points: DataFrame, width: int, take: int, salts: int = 1024) -> DataFrame:
    """Keep at most ``take`` rows per point: those with the smallest keys.

    Rows at the same point are equally far from any query and ties go to the
    smaller key, so no other row of the point is ever needed. The smallest are
    taken per salted share first, so a point that holds a large part of the data is
    split across tasks.
    """
    place = [f"x{i}" for i in range(width)]
    shares = points.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(salts)))
    for keys in ([*place, "salt"], place):
        order = Window.partitionBy(*keys).orderBy("key")
        shares = shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)
    return shares.drop("salt", "rank")


def _index(rows: DataFrame, width: int, take: int, leaf: int) -> tuple[DataFrame, DataFrame]:
    """All rows with their last ``cell`` and, for queries, ``reach``; and the table of all cells.

    ``reach`` is the squared radius within which ``take`` points are certain.
    """
    placed = rows.withColumns({"cell": F.lit(1).cast("long"), "open": F.lit(True),
                               "reach": F.lit(float("inf"))})
    cells = []
    for depth in range(MAX_DEPTH):
        level = stored(_described(placed.where("open and point is not null"), width, leaf, depth), "neighbours")
        n_open = level.where("splits is not null").count()
        placed = stored(_moved(placed, _small(level), width, take), "neighbours")
        cells.append(level)
        if not n_open:
            break
    every = cells[0]
    for level in cells[1:]:
        every = every.unionByName(level)
    return placed, stored(every, "neighbours")


def _small(cells: DataFrame) -> DataFrame:
    return F.broadcast(cells) if cells.count() <= DEFAULT_BROADCAST_ROWS else cells


def _described(points: DataFrame, width: int, leaf: int, depth: int) -> DataFrame:
    """Per cell its number of points, its borders and, if it has too many points, where to split it."""
    sums = [F.count("*").alias("n"), F.array(*(F.min(f"x{i}") for i in range(width))).alias("low"),
            F.array(*(F.max(f"x{i}") for i in range(width))).alias("high"),
            F.array(*(F.percentile_approx(f"x{i}", F.array(*map(F.lit, _SPLITS))) for i in range(width))).alias("cuts")]
    split = F.transform("cuts", lambda values, i: F.coalesce(
        F.get(F.filter(values, lambda v: v > F.get("low", i)), F.lit(0)), F.get("high", i)))
    # Without two different points there is nothing to split.
    crowded = (F.col("n") > leaf) & (F.col("low") != F.col("high")) & F.lit(depth < MAX_DEPTH - 1)
    return points.groupBy("cell").agg(*sums).select("cell", "n", "low", "high", F.when(crowded, split).alias("splits"))


def _moved(placed: DataFrame, level: DataFrame, width: int, take: int) -> DataFrame:
    """Move the rows of split cells one level down and narrow the reach of queries."""
    farthest = sum((F.greatest(F.abs(F.col(f"x{i}") - F.get("low", F.lit(i))),
                               F.abs(F.col(f"x{i}") - F.get("high", F.lit(i)))) ** 2 for i in range(width)), F.lit(0.0))
    side = sum((F.when(F.col(f"x{i}") >= F.get("splits", F.lit(i)), 1 << i).otherwise(0) for i in range(width)), F.lit(0))
    divided = F.col("splits").isNotNull()
    reach = F.when(F.col("n") >= take, F.least("reach", farthest)).otherwise(F.col("reach"))
    cell = F.when(divided, (F.col("cell") * (1 << width) + side).cast("long")).otherwise(F.col("cell"))
    return (placed.join(level, "cell", "left")
            .withColumns({"reach": reach, "cell": cell, "open": divided}).drop("n", "low", "high", "splits"))


def _touched_cells(asked: DataFrame, cells: DataFrame, width: int) -> DataFrame:
    """Every query with all undivided cells within its reach."""
    nearest = sum((F.greatest(F.get("low", F.lit(i)) - F.col(f"x{i}"), F.col(f"x{i}") - F.get("high", F.lit(i)),
                              F.lit(0.0)) ** 2 for i in range(width)), F.lit(0.0))
    deepest = cells.agg(F.max(F.length(F.bin("cell")))).first()[0] or 1  # no cells without points
    depth = (deepest - 1) // width
    known = _small(cells.select("cell", "low", "high", F.col("splits").isNotNull().alias("divided")))
    touched = asked.withColumn("cell", F.lit(1).cast("long"))
    for level in range(depth + 1):
        touched = touched.join(known, "cell").where(nearest <= F.col("reach"))
        if level < depth:
            below = F.sequence(F.col("cell") * (1 << width), F.col("cell") * (1 << width) + (1 << width) - 1)
            touched = touched.withColumn("cell", F.explode(F.when(F.col("divided"), below).otherwise(F.array("cell"))))
        touched = touched.drop("low", "high", "divided")
    return touched


def _measured(asked: DataFrame, points: DataFrame, width: int) -> DataFrame:
    """Pairs of a query and a point of its cell within its reach, with their squared distance."""
    distance = _squared_distance(width, lambda i: F.col(f"px{i}"))
    return (asked.join(points, "cell").where(distance <= F.col("reach"))
            .select("query", "point", distance.alias("distance")))


def _squared_distance(width: int, place: Callable[[int], Column]) -> Column:
    return sum(((F.col(f"x{i}") - place(i)) ** 2 for i in range(width)), F.lit(0.0))


def _nearest(pairs: DataFrame, take: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "point.key")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)
