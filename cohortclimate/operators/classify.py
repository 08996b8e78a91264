"""Classifiers of popularity from the three climate features.

Five members are fitted on the same training rows: Gaussian naive Bayes,
5-nearest-neighbour vote, a linear soft-margin SVM and two Gini decision
trees. Their hard vote is the ensemble prediction. Naive Bayes, the
neighbour search and the SVM's Newton steps are DataFrame aggregates and
joins; the trees are in ``trees``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.operators import neighbours
from cohortclimate.operators.describe import to_long
from cohortclimate.schemas import MEASURES

FEATURES = list(MEASURES)
LABEL = "is_popular"


def complete_rows(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows with no null feature."""
    cond = None
    for f in features:
        cond = F.col(f).isNotNull() if cond is None else cond & F.col(f).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------- naive Bayes

def gaussian_nb_fit(train: DataFrame, features: list[str] = FEATURES,
                    label: str = LABEL, var_smoothing: float = 1e-9) -> DataFrame:
    """Per class and feature: prior, mean and smoothed population variance.

    The variance adds ``var_smoothing`` times the largest population variance
    of any feature over all training rows.
    """
    long = to_long(train, [label], tuple(features))
    per_class = long.groupBy(label, "measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.var_pop("value").alias("var"))
    totals = train.agg(F.count(F.lit(1)).alias("total"),
                       F.greatest(*[F.var_pop(f) for f in features]).alias("max_var"))
    return (per_class.crossJoin(F.broadcast(totals))
            .select(F.col(label), F.col("measure").alias("feature"),
                    (F.col("n") / F.col("total")).alias("prior"), "mean",
                    (F.col("var") + var_smoothing * F.col("max_var")).alias("variance")))


# Stands in for the variance of a feature that is constant within a class.
MIN_VARIANCE = 1e-9


def gaussian_nb_predict(df: DataFrame, model: DataFrame, out: str = "nb_pred",
                        label: str = LABEL) -> DataFrame:
    """Add the class with the larger prior times likelihood (ties to false).

    The model has one row per class and feature, so it is read to the driver
    and becomes a column expression evaluated in the JVM.
    """
    params: dict[bool, dict[str, tuple[float, float, float]]] = {}
    for r in model.collect():
        params.setdefault(r[label], {})[r["feature"]] = (r["prior"], r["mean"], r["variance"])

    def log_joint(cls: bool) -> Column:
        feats = params[cls]
        prior = next(iter(feats.values()))[0]
        expr = F.lit(math.log(prior))
        for f, (_, mean, var) in feats.items():
            var = max(var, MIN_VARIANCE)
            expr = expr - F.lit(0.5 * math.log(2 * math.pi * var)) \
                - F.pow(F.col(f) - F.lit(mean), 2) / F.lit(2 * var)
        return expr

    if True in params and False in params:
        pred = log_joint(True) > log_joint(False)
    else:
        pred = F.lit(True in params)
    return df.withColumn(out, pred)


# ------------------------------------------------------- k nearest neighbours

def knn_vote(queries: DataFrame, train: DataFrame, query_keys: list[str], train_keys: list[str],
             k: int = 5, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Votes of the k nearest training rows; see :mod:`cohortclimate.operators.neighbours`."""
    return neighbours.knn_vote(queries, train, query_keys, train_keys, k, features, label)


# ------------------------------------------------------------- MLlib members

def right_size(df: DataFrame, rows: int, rows_per_partition: int = 200_000) -> DataFrame:
    """Coalesce a small table to one partition per ``rows_per_partition`` rows.

    Iterative trainers run one distributed job per iteration; on a table of
    station profiles, many near-empty partitions cost more in scheduling than
    they save in parallelism.
    """
    return df.coalesce(max(1, -(-rows // rows_per_partition)))


def assemble(df: DataFrame, features: list[str] = FEATURES, out: str = "features") -> DataFrame:
    """Unscaled feature vector of the climate measures."""
    return VectorAssembler(inputCols=features, outputCol=out).transform(df)


def _svm_terms(data: DataFrame, points: list[np.ndarray], h: float, c: float):
    """Smoothed and exact objectives at each point, plus gradient and Hessian at the first.

    One pass over ``data`` (features, then the label as 1 or -1). The points are
    data to a vectorised partial sum, so Spark compiles nothing new in a step.
    The driver adds up one short array per partition.
    """
    thetas = np.array(points)
    width = thetas.shape[1]

    def partial_sums(batches):
        total = np.zeros(width + width * width + 2 * len(points))
        for batch in batches:
            *x, y = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            x = np.column_stack([*x, np.ones(len(y))])
            z = y[:, None] * (x @ thetas.T)
            quad = (z < 1) & (z > 1 - h)
            hinge = np.maximum(0.0, 1 - z)
            smooth = np.where(quad, hinge * hinge / (2 * h), np.where(z < 1, hinge - h / 2, 0.0))
            slope = -y * np.minimum(hinge[:, 0] / h, 1.0)
            total += np.concatenate([slope @ x, (x[quad[:, 0]].T @ x[quad[:, 0]]).ravel() / h,
                                     smooth.sum(axis=0), hinge.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"sums": [total.tolist()]})

    sums = c * np.sum([part.sums for part in data.mapInArrow(partial_sums, "sums array<double>").collect()], axis=0)
    gradient, hessian, smooth, exact = np.split(sums, np.cumsum([width, width * width, len(points)]))
    reg = np.append(np.ones(width - 1), 0.0)  # the intercept is not regularised
    penalty = 0.5 * (reg * thetas * thetas).sum(axis=1)
    return (list(zip((penalty + smooth).tolist(), (penalty + exact).tolist())),
            reg * thetas[0] + gradient, np.diag(reg) + hessian.reshape(width, width))


class LinearSvmModel:
    """Weights and intercept of a fitted linear SVM."""

    def __init__(self, coefficients: np.ndarray, intercept: float):
        self.coefficients = coefficients
        self.intercept = intercept


def linear_svm_fit(train: DataFrame, c: float = 0.1, features: list[str] = FEATURES,
                   label: str = LABEL,
                   smoothing: tuple[float, ...] = (2.0, 0.3, 0.05, 1e-2, 2e-3, 5e-4, 1e-4, 2e-5),
                   max_newton: int = 20) -> LinearSvmModel:
    """Soft-margin linear SVM minimising 0.5 |w|^2 + C sum hinge, unscaled features.

    The hinge is replaced by a Huber-smoothed hinge whose quadratic zone
    shrinks step by step (continuation), and each stage is solved by damped
    Newton steps. A step costs one distributed aggregation: the objective at a
    few candidate step lengths, with gradient and Hessian at the full step, and
    a second one only where a shorter step is taken. The driver only ever holds
    a few numbers. The intercept is not regularised. The smoothed objective never exceeds the hinge objective and
    falls short of it by at most C n h / 2, so the minimiser of the last stage
    is within C n h / 2 of the hinge minimum; the point returned is the one
    with the lowest exact hinge objective among all accepted steps.
    """
    nfeat = len(features)
    data = train.select(*[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)],
                        F.when(F.col(label), 1.0).otherwise(-1.0).alias("_y"))
    theta = np.zeros(nfeat + 1)
    steps = (1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 3e-3, 1e-3, 1e-4, 1e-5)
    best = (c * float(data.count()), theta)
    for h in smoothing:
        [(obj, _exact)], grad, hess = _svm_terms(data, [theta], h, c)
        for _ in range(max_newton):
            damping = 1e-9 * max(1.0, float(np.max(np.abs(np.diag(hess)))))
            try:
                direction = -np.linalg.solve(hess + damping * np.eye(nfeat + 1), grad)
            except np.linalg.LinAlgError:
                direction = -grad
            if float(grad @ direction) >= 0:
                direction = -grad
            decrease = float(grad @ direction)
            if -decrease <= 1e-13 * max(1.0, abs(obj)):
                break
            trials, *full_step = _svm_terms(data, [theta + t * direction for t in steps], h, c)
            accepted = [(t, exact) for t, (o, exact) in zip(steps, trials)
                        if o <= obj + 1e-4 * t * decrease]
            if not accepted:
                break
            t, exact = accepted[0]
            theta = theta + t * direction
            if exact < best[0]:
                best = (exact, theta)
            previous = obj
            obj = next(o for step, (o, _) in zip(steps, trials) if step == t)
            grad, hess = full_step if t == steps[0] else _svm_terms(data, [theta], h, c)[1:]
            if previous - obj <= 1e-12 * max(1.0, abs(obj)):
                break
    theta = best[1]
    return LinearSvmModel(theta[:nfeat], float(theta[nfeat]))


def svm_weights(model, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    """(feature, weight) pairs and ('intercept', b)."""
    return [*zip(features, [float(w) for w in model.coefficients]),
            ("intercept", float(model.intercept))]


def linear_predict(df: DataFrame, weights: list[tuple[str, float]], out: str) -> DataFrame:
    """Predict popular when w.x + b > 0."""
    w = dict(weights)
    score = F.lit(w["intercept"])
    for f, v in w.items():
        if f != "intercept":
            score = score + F.col(f) * F.lit(v)
    return df.withColumn(out, score > 0)
