"""Mine hard negatives: rows of another label that score almost like an anchor's positives.

Every anchor searches all rows, in blocks. Anchors are dealt into groups, and each
group becomes a minimum spanning tree over the distances of its vectors. A task
holds one group and one share of the rows. It scores them against the root and
walks down the tree: by the Cauchy-Schwarz inequality a row's score at an anchor
differs from its score at the parent by at most the length of the edge times the
norm of the row. Only rows whose bounds reach into the window of scores that still
matters for an anchor are scored again.

The search runs twice. The first pass finds the positives, whose window starts at the
worst one found so far; the second finds the negatives, whose windows follow from the
scores of the positives. Scores are whole numbers, so results are exact as long as
they stay below 2 ** 53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.llm.storage import written

POSITIVES, NEGATIVES = 5, 3
# A negative scores between these parts of its positive's score, in percent.
LOW, HIGH = 50, 95
SCALE = 256
# Rows of a task: anchors of a group, and rows searched for them in chunks.
GROUP, SHARE, CHUNK = 2048, 8192, 1024
_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Per anchor and positive up to ``NEGATIVES`` rows: ``rank``, ``negative_id`` and both scores.

    Components are multiplied by ``SCALE`` and rounded down; a score is the inner
    product of two such vectors. The positives of an anchor are the ``POSITIVES``
    best other rows of its label. Higher scores come first, ties by smaller id.
    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Of rows that repeat an id, the one with the least label
    and vector counts. A shorter vector is treated as if it ended in zeros. An
    anchor without positives or without matching negatives gives no rows.
    """
    rows = written(_usable(vectors, is_anchor, vec_id, vector, label))
    anchors = rows.where("is_anchor")
    n_rows, n_anchors, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    groups, shares = -(-n_anchors // GROUP) or 1, -(-n_rows // SHARE) or 1

    grouped = anchors.withColumn("group", _dealt(groups)).drop("is_anchor")
    trees = written(grouped.groupBy("group").applyInArrow(
        _spanning_tree(width or 0), "group int, place int, parent int, edge double, id long, label long, vector array<double>"))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    shared = rows.select("id", "label", "vector", _dealt(shares).alias("share"), every_group)

    def search(tasks: DataFrame, window) -> DataFrame:
        copies = tasks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        return (copies.groupBy("group", "share").cogroup(shared.groupBy("group", "share"))
                .applyInArrow(_walk(width or 0, window), _FOUND))

    no_windows = F.array().cast("array<struct<id:bigint,score:bigint>>")
    positives = _best(search(trees.withColumn("positives", no_windows), _PositiveSearch), ["anchor_id"], POSITIVES)
    windows = written(positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("found_id").alias("id"), "score"))).alias("positives")))
    # Anchors without positives stay in the tree, because others hang on them.
    known = trees.join(windows, "id", "left").withColumn("positives", F.coalesce("positives", no_windows))
    return _best(search(known, _NegativeSearch), ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _usable(vectors: DataFrame, is_anchor: Column, vec_id: str, vector: str, label: str) -> DataFrame:
    """One row per id with whole-number components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(vec_id).alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                    F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("id").agg(F.bool_or("is_anchor").alias("is_anchor"), F.min("row").alias("row"))
            .select("id", "is_anchor", "row.*"))


def _dealt(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _best(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; doubles hold sums of whole numbers exactly up to 2 ** 53."""
    whole = column.combine_chunks()
    sizes = np.diff(whole.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = whole.flatten().to_numpy()
    return matrix


def _spanning_tree(width: int):
    """Order the anchors of a group so that each follows its parent in a minimum spanning tree."""
    def build(table: pa.Table) -> pa.Table:
        vectors = _matrix(table["vector"], width)
        norms = (vectors ** 2).sum(axis=1)
        n = len(vectors)
        distance, parent = np.full(n, np.inf), np.full(n, -1)
        order, place, edges = [], np.zeros(n, dtype=np.int32), np.zeros(n)
        left = np.ones(n, dtype=bool)
        new = 0
        for k in range(n):
            order.append(new)
            place[new], edges[new], left[new] = k, distance[new] if k else 0.0, False
            to_new = np.sqrt(np.maximum(norms + norms[new] - 2 * (vectors @ vectors[new]), 0.0))
            nearer = left & (to_new < distance)
            distance[nearer], parent[nearer] = to_new[nearer], new
            new = int(np.argmin(np.where(left, distance, np.inf)))
        order = np.array(order)
        above = np.where(parent[order] < 0, -1, place[parent[order]]).astype(np.int32)
        table = table.take(order)
        return pa.table({"group": table["group"], "place": np.arange(n, dtype=np.int32), "parent": above,
                         "edge": edges[order], **{name: table[name] for name in ("id", "label", "vector")}})

    return build


class _PositiveSearch:
    """The best rows of an anchor's own label."""

    def __init__(self, anchor: dict):
        self.id, self.label = anchor["id"], anchor["label"]
        self.best = _Best(POSITIVES)

    def window(self) -> tuple[float, float]:
        return self.best.least, np.inf

    def candidates(self, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (labels == self.label) & (ids != self.id)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.best.add(ids, scores)

    def rows(self):
        return ((self.id, None, None, i, score) for i, score in self.best.rows())


class _NegativeSearch:
    """For every positive the best rows of other labels within its window."""

    def __init__(self, anchor: dict):
        self.id, self.label = anchor["id"], anchor["label"]
        self.searches = []
        for positive in anchor["positives"]:
            score = positive["score"]
            low, high = -(-LOW * score // 100), HIGH * score // 100
            if low <= high:
                self.searches.append((positive, high, _Best(NEGATIVES, low)))

    def window(self) -> tuple[float, float]:
        return (min((best.least for _, _, best in self.searches), default=np.inf),
                max((high for _, high, _ in self.searches), default=-np.inf))

    def candidates(self, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return labels != self.label

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for _, high, best in self.searches:
            inside = scores <= high
            best.add(ids[inside], scores[inside])

    def rows(self):
        return ((self.id, positive["id"], positive["score"], i, score)
                for positive, _, best in self.searches for i, score in best.rows())


class _Best:
    """The ``n`` highest scores so far that reach ``least``, ties by smaller id."""

    def __init__(self, n: int, least: float = -np.inf):
        self.n, self.least = n, least
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[:self.n]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.n:
            self.least = self.scores[-1]

    def rows(self):
        return zip(self.ids.tolist(), self.scores.astype(np.int64).tolist())


def _walk(width: int, search_type):
    """Search one share of the rows for the anchors of one group."""
    def walk(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("place")
        searches = [search_type(anchor) for anchor in anchors.select(["id", "label", "positives"]).to_pylist()]
        points, vectors = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
        parents, edges = anchors["parent"].to_pylist(), anchors["edge"].to_pylist()
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for start in range(0, len(ids), CHUNK):
            part = slice(start, start + CHUNK)
            _search_chunk(searches, points, parents, edges, ids[part], labels[part], vectors[part])
        found = list(zip(*(row for search in searches for row in search.rows()))) or [()] * 5
        names = ("anchor_id", "positive_id", "positive_score", "found_id", "score")
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, found)})

    return walk


def _search_chunk(searches, points, parents, edges, ids, labels, vectors) -> None:
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    low, high = np.empty((len(points), len(ids))), np.empty((len(points), len(ids)))
    for k, search in enumerate(searches):
        if parents[k] < 0:
            scored = np.arange(len(ids))
        else:
            # A little more than the edge allows, for rounding in the square roots.
            reach = norms * (edges[k] * (1 + 1e-9)) + 1e-6
            np.subtract(low[parents[k]], reach, out=low[k])
            np.add(high[parents[k]], reach, out=high[k])
            least, most = search.window()
            scored = np.flatnonzero((high[k] >= least) & (low[k] <= most))
        if not len(scored):
            continue
        scores = (vectors if len(scored) == len(ids) else vectors[scored]) @ points[k]
        low[k, scored] = high[k, scored] = scores
        fit = search.candidates(ids[scored], labels[scored])
        search.add(ids[scored][fit], scores[fit])
