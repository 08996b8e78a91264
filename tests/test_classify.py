import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortclimate.operators import classify as C
from cohortclimate.operators.trees import tree_fit, tree_predict
from cohortclimate.plans import classification


def test_gaussian_nb_known_answer(spark):
    rows = [(-3.0, 1.0, False), (-1.0, 2.0, False), (0.0, 4.0, False), (2.0, 3.0, True),
            (5.0, 7.0, True)]
    train = spark.createDataFrame(rows, "a double, b double, is_popular boolean")
    m = {(r.is_popular, r.feature): r for r in C.gaussian_nb_fit(train, ["a", "b"]).collect()}
    assert m[(False, "a")].prior == pytest.approx(0.6)
    assert m[(True, "b")].prior == pytest.approx(0.4)
    assert m[(False, "a")].variance == pytest.approx(1.555556, abs=1e-6)
    assert m[(False, "b")].variance == pytest.approx(1.555556, abs=1e-6)
    assert m[(True, "a")].variance == pytest.approx(2.25, abs=1e-6)
    assert m[(True, "b")].variance == pytest.approx(4.0, abs=1e-6)


def test_linear_svm_two_points(spark):
    train = spark.createDataFrame([(-1.0, False), (1.0, True)], "x double, is_popular boolean")
    w = dict(C.svm_weights(C.linear_svm_fit(train, 0.1, ["x"]), ["x"]))
    assert w["x"] == pytest.approx(0.2, abs=1e-3)
    assert w["intercept"] == pytest.approx(0.0, abs=1e-3)


def _brute(queries, train, k):
    out = {}
    for qk, q in queries.items():
        d = sorted((sum((a - b) ** 2 for a, b in zip(q, t[0])), tk, t[1]) for tk, t in train.items())
        top = d[:k]
        out[qk] = sum(1 for x in top if x[2])
    return out


def test_knn_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    # Integer coordinates make many equal distances; ties go to the smaller key.
    train = {(f"n{i % 3}", f"T{i:03d}"): ((rnd.randint(0, 6), rnd.randint(0, 6), rnd.randint(0, 40)),
                                          rnd.random() < 0.5) for i in range(120)}
    queries = {(f"q{i % 2}", f"Q{i:03d}"): (rnd.randint(-3, 9), rnd.randint(0, 6), rnd.randint(-20, 80))
               for i in range(60)}
    feats = ["f1", "f2", "f3"]
    tdf = spark.createDataFrame([(k[0], k[1], *map(float, v[0]), v[1]) for k, v in train.items()],
                                "name string, station string, f1 double, f2 double, f3 double, is_popular boolean")
    qdf = spark.createDataFrame([(k[0], k[1], *map(float, v)) for k, v in queries.items()],
                                "name string, station string, f1 double, f2 double, f3 double")
    got = {(r.name, r.station): (r.votes, r.taken) for r in
           C.knn_vote(qdf, tdf, ["name", "station"], ["name", "station"], 5, feats).collect()}
    want = _brute(queries, {k: (v[0], v[1]) for k, v in train.items()}, 5)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] == 5 for v in got.values())


def test_knn_with_fewer_training_rows_than_k(spark):
    tdf = spark.createDataFrame([("a", "1", 0.0, 0.0, 0.0, True), ("a", "2", 1.0, 1.0, 1.0, False)],
                                "name string, station string, f1 double, f2 double, f3 double, is_popular boolean")
    qdf = spark.createDataFrame([("q", "1", 5.0, 5.0, 5.0)],
                                "name string, station string, f1 double, f2 double, f3 double")
    r = C.knn_vote(qdf, tdf, ["name", "station"], ["name", "station"], 5, ["f1", "f2", "f3"]).collect()[0]
    assert (r.taken, r.votes) == (2, 1)


def test_trees_obey_their_laws(spark):
    rng = np.random.default_rng(3)
    n = 300
    x = rng.normal(size=(n, 3)) * [5, 4, 10] + [20, 5, 30]
    y = (x[:, 0] + rng.normal(0, 3, n)) > 21
    df = spark.createDataFrame([(f"s{i}", *map(float, x[i]), bool(y[i])) for i in range(n)],
                               "station string, avg_tmax double, avg_tmin double, avg_prcp double, is_popular boolean")
    for depth, min_leaf in ((4, 1), (30, 10)):
        model = tree_fit(df, max_depth=depth, min_leaf=min_leaf)
        out = tree_predict(df, model, "pred", "leaf").toPandas()
        leaves = out.groupby("leaf")
        if depth == 4:
            assert out["leaf"].nunique() <= 16
        else:
            assert leaves.size().min() >= 10
        for _, g in leaves:
            majority = g["is_popular"].sum() * 2 > len(g)
            assert (g["pred"] == majority).all()
        acc = (out["pred"] == out["is_popular"]).mean()
        assert acc >= max(y.mean(), 1 - y.mean())


def test_linear_svm_objective_not_above_mllib(spark):
    from pyspark.ml.classification import LinearSVC
    rng = np.random.default_rng(11)
    n = 120
    x = rng.normal(size=(n, 3)) * [6, 5, 20] + [18, 6, 35]
    y = (x[:, 0] - 0.05 * x[:, 2] + rng.normal(0, 4, n)) > 16
    df = spark.createDataFrame([(*map(float, x[i]), bool(y[i])) for i in range(n)],
                               "avg_tmax double, avg_tmin double, avg_prcp double, is_popular boolean")
    s = np.where(y, 1.0, -1.0)

    def objective(w, b):
        return 0.5 * w @ w + 0.1 * np.maximum(0, 1 - s * (x @ w + b)).sum()

    ours = C.linear_svm_fit(df, 0.1)
    data = C.assemble(df).withColumn("_y", F.col("is_popular").cast("double"))
    ref = LinearSVC(labelCol="_y", regParam=1 / (0.1 * n), standardization=False, maxIter=500,
                    tol=1e-12).fit(data)
    assert objective(np.asarray(ours.coefficients), ours.intercept) <= \
        1.01 * objective(ref.coefficients.toArray(), ref.intercept)


def test_knn_with_a_heavily_repeated_training_point(spark):
    rnd = random.Random(3)
    # A third of the training rows sit on one point, as a hot key would.
    train = {}
    for i in range(90):
        point = (1.0, 2.0, 3.0) if i % 3 == 0 else (rnd.randint(0, 5), rnd.randint(0, 5), rnd.randint(0, 5))
        train[("n", f"T{i:03d}")] = (tuple(map(float, point)), rnd.random() < 0.5)
    queries = {("q", f"Q{i:02d}"): (rnd.randint(-1, 6), rnd.randint(-1, 6), rnd.randint(-1, 6))
               for i in range(40)}
    tdf = spark.createDataFrame([(k[0], k[1], *v[0], v[1]) for k, v in train.items()],
                                "name string, station string, f1 double, f2 double, f3 double, is_popular boolean")
    qdf = spark.createDataFrame([(k[0], k[1], *map(float, v)) for k, v in queries.items()],
                                "name string, station string, f1 double, f2 double, f3 double")
    got = {(r.name, r.station): r.votes for r in
           C.knn_vote(qdf, tdf, ["name", "station"], ["name", "station"], 5,
                      ["f1", "f2", "f3"]).collect()}
    assert got == _brute(queries, train, 5)


def test_ensemble_vote_and_reports(spark):
    # Two clouds of made-up profiles, warm ones popular, and three to be labelled.
    rng = random.Random(4)
    columns = "name string, station string, avg_tmax double, avg_tmin double, avg_prcp double"
    rows = [(f"N{i}", f"S{i:03}", rng.gauss(28 if i % 2 else 8, 3), rng.gauss(18 if i % 2 else 0, 3),
             rng.gauss(3, 1), bool(i % 2)) for i in range(60)]
    labelled = spark.createDataFrame(rows, f"{columns}, is_popular boolean")
    new = spark.createDataFrame([("W", "X1", 29.0, 19.0, 3.0), ("C", "X2", 7.0, -1.0, 3.0),
                                 ("?", "X3", None, 1.0, 2.0)], columns)
    ensemble = classification.fit_ensemble(labelled, new)
    scored = ensemble.scored.collect()
    assert len(scored) == 62
    for row in scored:
        votes = sum(row[member] for member in classification.MEMBER_COLUMNS)
        assert (row.votes, row.is_popular) == (votes, votes >= 3)
    assert {r.station: r.is_popular for r in classification.predictions(ensemble).collect()} == {"X1": True, "X2": False}
    counts = {(r.kind, r.label): r["count"] for r in classification.class_counts(ensemble).collect()}
    assert counts["actual", True] + counts["actual", False] == 12
    assert counts["predicted", True] + counts["predicted", False] == 12
    assert all(r.accuracy >= 0.9 for r in classification.accuracy(ensemble).collect())
