"""The table of a job holds exactly one complete output, whatever happened before."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortclimate.plans import queries
from cohortclimate.plans.outputs import output_table, replace_json
from cohortclimate.schemas import PROFILE_SCHEMA


def profiles(spark, *stations):
    return spark.createDataFrame([("X", s, 1.0, 2.0, 3.0) for s in stations], PROFILE_SCHEMA)


def current(spark, job):
    return sorted(r.station for r in spark.table(output_table(job)).collect())


def test_a_run_replaces_the_earlier_output(spark):
    first = replace_json(profiles(spark, "A", "B"), "replaced", PROFILE_SCHEMA)
    assert current(spark, "replaced") == ["A", "B"]
    replace_json(profiles(spark, "C"), "replaced", PROFILE_SCHEMA)
    assert current(spark, "replaced") == ["C"]
    assert first.count() == 2  # a reader of the earlier output is not disturbed


def test_a_stopped_run_changes_nothing(spark):
    replace_json(profiles(spark, "A"), "stopped", PROFILE_SCHEMA)
    failing = profiles(spark, "B", "C").withColumn(
        "name", F.when(F.col("station") == "C", F.raise_error(F.lit("stopped half-way"))).otherwise(F.col("name")))
    with pytest.raises(PySparkException):
        replace_json(failing, "stopped", PROFILE_SCHEMA)
    assert current(spark, "stopped") == ["A"]
    replace_json(profiles(spark, "B", "C"), "stopped", PROFILE_SCHEMA)
    assert current(spark, "stopped") == ["B", "C"]


def test_extraction_run_twice_leaves_one_output(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        found = queries.extract_observations(spark, root)
    stored = spark.table(output_table("extract_observations"))
    assert stored.count() == found.count() > 0
    assert stored.exceptAll(found).count() == 0
    queries.write_split(spark, root)
    per_element = [spark.table(output_table(f"observations_{e}")).count() for e in ("tmax", "tmin", "prcp")]
    assert sum(per_element) == found.count()
