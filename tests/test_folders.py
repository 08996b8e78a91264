import pytest

from cohortclimate.plans import classification as model
from cohortclimate.plans import folders
from cohortclimate.schemas import PROFILE_SCHEMA
from cohortclimate.sources.files import write_json


@pytest.fixture()
def cohort_folders(spark, scratch):
    """Made-up profiles: warm popular and cold unpopular places, and a third folder with new ones."""
    warm = [("W", f"W{i}", 25.0 + i % 5, 15.0, 20.0 + i) for i in range(30)]
    cold = [("C", f"C{i}", 5.0 + i % 5, -5.0, 20.0 + i) for i in range(30)]
    third = [("N", "N1", 27.5, 15.5, 30.0), ("N", "N1", 27.5, 15.5, 30.0), ("N", "N2", 4.5, -5.5, 30.0),
             ("N", "N3", None, -5.5, 30.0)]
    for name, rows in (("popular", warm), ("unpopular", cold), ("random", third), ("empty", [])):
        write_json(spark.createDataFrame(rows, PROFILE_SCHEMA), f"{scratch}/{name}")
    return folders.CohortFolders(*(f"{scratch}/{name}" for name in ("popular", "unpopular", "random")))


def test_profiles_outside_the_fit_get_the_saved_members_vote(spark, scratch, cohort_folders):
    found = folders.classify_folders(spark, cohort_folders, f"{scratch}/out")
    assert sorted((r.station, r.is_popular) for r in found.collect()) == [("N1", True), ("N1", True), ("N2", False)]
    saved = model.load_members(spark, f"{scratch}/out/members")
    votes = model.member_votes(saved, found.drop("is_popular")).collect()
    assert sorted((r.station, r.is_popular) for r in votes) == [("N1", True), ("N1", True), ("N2", False)]
    assert all(r.votes == sum(r[c] for c in model.MEMBER_COLUMNS) for r in votes)
    accuracy = {r.split: r for r in spark.read.json(f"{scratch}/out/accuracy").collect()}
    assert accuracy["valid"].n == 12 and accuracy["valid"].accuracy == 1.0


def test_describe_folders_has_a_row_for_every_cohort_and_measure(spark, scratch, cohort_folders):
    cohort_folders.random = f"{scratch}/empty"
    found = {(r.cohort, r.measure): r for r in
             folders.describe_folders(spark, cohort_folders, f"{scratch}/out").collect()}
    assert len(found) == 9
    warm = found["popular", "avg_tmax"]
    assert (warm.n, warm.mean, warm.q1, warm.median, warm.q3, warm.n_outliers) == (30, 27.0, 26.0, 27.0, 28.0, 0)
    empty = found["random", "avg_prcp"]
    assert (empty.n, empty.mean, empty.median, empty.n_outliers) == (0, None, None, 0)


def test_random_folder_adds_only_its_normality_rows(spark, scratch, cohort_folders):
    found = folders.infer_folders(spark, cohort_folders, f"{scratch}/out").collect()
    drawn = [r for r in found if r.cohort == "random"]
    assert {(r.test, r.stage, r.measure, r.n, r.verdict) for r in drawn} == {
        ("normality", "raw", "avg_tmax", 3, None), ("normality", "raw", "avg_tmin", 4, None),
        ("normality", "raw", "avg_prcp", 4, None)}
    t = {(r.stage, r.measure): r for r in found if r.test == "t"}
    assert t["raw", "avg_tmax"].n == 60 and t["raw", "avg_tmax"].verdict == "reject"
    assert t["raw", "avg_prcp"].statistic == 0 and t["raw", "avg_prcp"].verdict == "fail to reject"
