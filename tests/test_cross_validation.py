"""Cross-validation of the classifier on made-up profiles of two kinds."""

import random

from cohortclimate.plans import classification

SCHEMA = "name string, station string, avg_tmax double, avg_tmin double, avg_prcp double, is_popular boolean"


def test_every_complete_profile_is_judged_once(spark):
    rng = random.Random(4)
    rows = [("n", f"s{i:02}", 20.0 + 9 * (i % 2) + rng.random(), 8.0 + 9 * (i % 2) + rng.random(), rng.random(), i % 2 == 1)
            for i in range(61)]
    rows.append(("n", "incomplete", None, 1.0, 1.0, True))
    found = classification.cross_validation(spark.createDataFrame(rows, SCHEMA), folds=2).collect()
    assert sorted((r.fold, r.model, r.n) for r in found) == sorted(
        (fold, model, n) for fold, n in ((0, 31), (1, 30)) for model in classification.MODELS)
    assert all(r.accuracy > 0.9 for r in found)


def test_a_single_profile_has_no_training_rows(spark):
    one = spark.createDataFrame([("n", "s", 1.0, 1.0, 1.0, True)], SCHEMA)
    for labelled, n in ((one, 1), (one.limit(0), 0)):
        found = classification.cross_validation(labelled).collect()
        assert len(found) == 30 and sum(r.n for r in found) == 6 * n
        assert all(r.accuracy is None for r in found)
