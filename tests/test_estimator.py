"""The vote inside a pipeline, tuned, saved and loaded, equals the classification job's vote."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from cohortclimate.plans import classification
from cohortclimate.plans.estimator import ClimateVote

COLUMNS = "name string, station string, avg_tmax double, avg_tmin double, avg_prcp double"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up profiles in two overlapping clouds, one row without precipitation."""
    rng = random.Random(8)
    rows = [(f"N{i}", f"S{i:03}", rng.gauss(22 if i % 2 else 14, 5), rng.gauss(12 if i % 2 else 5, 4),
             rng.gauss(30, 8), bool(i % 2)) for i in range(80)]
    return spark.createDataFrame([*rows, ("N", "null", 1.0, 1.0, None, True)], f"{COLUMNS}, is_popular boolean")


def test_vote_works_in_a_saved_pipeline(spark, labelled, scratch):
    pipeline = Pipeline(stages=[
        SQLTransformer(statement="SELECT *, is_popular AS truth FROM __THIS__"),
        ClimateVote(labelCol="truth", predictionCol="popular")])
    pipeline.write().save(f"{scratch}/pipeline")
    fitted = Pipeline.load(f"{scratch}/pipeline").fit(labelled)
    fitted.write().save(f"{scratch}/fitted")
    loaded = PipelineModel.load(f"{scratch}/fitted")

    members = classification.fit_members(classification.C.complete_rows(labelled))
    expected = {r.station: (r.votes, r.is_popular) for r in
                classification.member_votes(members, labelled.drop("is_popular")).collect()}
    assert len(expected) == 80
    for model in (fitted, loaded):
        found = model.transform(labelled)
        assert found.columns == [*labelled.columns, "truth", "votes", "popular"]
        assert {r.station: (r.votes, r.popular) for r in found.collect()} == expected
