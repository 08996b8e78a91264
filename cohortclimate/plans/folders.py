"""Analyses that start from folders of station profiles instead of raw tables.

Each job takes the folders of the popular, the unpopular and the random cohort
and an output folder for the tables written beside its result. The queries write
those three folders from the raw tables first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortclimate.operators import inference, profiles, readings
from cohortclimate.operators import distributions as dist
from cohortclimate.operators.describe import summary, to_long
from cohortclimate.operators.sampling import seeded_sample
from cohortclimate.plans import classification as model
from cohortclimate.plans import inputs
from cohortclimate.plans.queries import all_tests, load_cohort_folders, load_profile_folder, random_bins
from cohortclimate.schemas import MEASURES, PROFILE_KEY
from cohortclimate.session import new_run_dir
from cohortclimate.sources.files import write_json
from cohortclimate.sources.tables import stored

COHORTS = ("popular", "unpopular", "random")
# The years after those that the classifier is trained on.
LATER_YEARS = ("20190101", "20201231")


@dataclass
class CohortFolders:
    """Paths of the three profile folders."""
    popular: str
    unpopular: str
    random: str


def write_cohort_folders(spark: SparkSession, root: str) -> CohortFolders:
    """Write the three cohorts from the raw tables, reading the readings once."""
    sets = model.profile_sets(spark, root)
    out = new_run_dir(spark, "cohort_folders")
    for cohort, flag in (("popular", True), ("unpopular", False)):
        write_json(sets.labelled.where(F.col("is_popular") == flag).drop("is_popular"), f"{out}/{cohort}")
    write_json(seeded_sample(sets.profiles, list(PROFILE_KEY), inputs.RANDOM_RATE, inputs.RANDOM_SEED,
                             inputs.RANDOM_CAP), f"{out}/random")
    return CohortFolders(*(f"{out}/{cohort}" for cohort in COHORTS))


def _long(spark: SparkSession, folders: CohortFolders) -> DataFrame:
    """All profiles of the three folders: cohort, measure, value."""
    parts = [load_profile_folder(spark, getattr(folders, cohort)).withColumn("cohort", F.lit(cohort))
             for cohort in COHORTS]
    return to_long(stored(parts[0].unionByName(parts[1]).unionByName(parts[2]), "cohort_folders"), ["cohort"])


def _every_group(found: DataFrame, cohort_names: tuple[str, ...]) -> DataFrame:
    """One row per cohort and measure, whether or not a statistic was found for it."""
    groups = [(c, m) for c in cohort_names for m in MEASURES]
    return (found.sparkSession.createDataFrame(groups, "cohort string, measure string")
            .join(found, ["cohort", "measure"], "left").withColumn("n", F.coalesce("n", F.lit(0))))


def describe_folders(spark: SparkSession, folders: CohortFolders, out_dir: str) -> DataFrame:
    """Mean, deviation and box figures per cohort and measure; writes the labelled histograms."""
    long = _long(spark, folders)
    write_json(dist.histogram(long.where("cohort <> 'random'"), ["cohort", "measure"], 10),
               f"{out_dir}/histogram", keep_nulls=True)
    groups = ["cohort", "measure"]
    found = summary(long, groups).join(dist.box_summary(long, groups).drop("n"), groups, "left")
    return _every_group(found, COHORTS).select(
        *groups, "n", "mean", "std", "q1", "median", "q3", "lo_whisker", "hi_whisker",
        F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"))


def infer_folders(spark: SparkSession, folders: CohortFolders, out_dir: str) -> DataFrame:
    """Every test of the labelled cohorts and the random cohort's normality tests.

    Writes the shared histogram and density tables and the random histogram.
    """
    long = _long(spark, folders)
    labelled, drawn = long.where("cohort <> 'random'"), long.where("cohort = 'random'")
    flagged = labelled.select("measure", "value", (F.col("cohort") == "popular").alias("is_popular"))
    sides = ["measure", "is_popular"]
    for name, table in (
            ("histogram_shared", dist.histogram(flagged, sides, 20, range_groups=["measure"])),
            ("density", dist.kernel_density(flagged, sides, ["measure"])),
            ("random_histogram", dist.histogram(drawn, ["measure"], random_bins()))):
        write_json(table, f"{out_dir}/{name}", keep_nulls=True)
    tests = all_tests(labelled)
    normal = _every_group(inference.normality(drawn, ["cohort", "measure"]), ("random",)).select(
        F.lit("normality").alias("test"), F.lit("raw").alias("stage"), "cohort", "measure", "n", "statistic",
        F.lit(None).cast("double").alias("df1"), F.lit(None).cast("double").alias("df2"), "p_value", "verdict")
    return tests.unionByName(normal)


def classify_folders(spark: SparkSession, folders: CohortFolders, out_dir: str) -> DataFrame:
    """Train on the labelled folders and predict popularity for the third one.

    Writes the fitted members, accuracy, class counts and the predictions.
    """
    labelled = load_cohort_folders(spark, folders.popular, folders.unpopular)
    ensemble = model.fit_ensemble(labelled, labelled.limit(0))
    model.save_members(ensemble.members, f"{out_dir}/members")
    write_json(model.accuracy(ensemble), f"{out_dir}/accuracy")
    write_json(model.class_counts(ensemble), f"{out_dir}/class_counts")
    predicted = model.member_votes(ensemble.members, load_profile_folder(spark, folders.random)).select(
        *PROFILE_KEY, *MEASURES, "is_popular")
    model.prediction_records(predicted, f"{out_dir}/predictions")
    return predicted


def describe_cohort_folders(spark: SparkSession, root: str) -> DataFrame:
    return describe_folders(spark, write_cohort_folders(spark, root), new_run_dir(spark, "describe_folders"))


def infer_cohort_folders(spark: SparkSession, root: str) -> DataFrame:
    return infer_folders(spark, write_cohort_folders(spark, root), new_run_dir(spark, "infer_folders"))


def classify_cohort_folders(spark: SparkSession, root: str) -> DataFrame:
    return classify_folders(spark, write_cohort_folders(spark, root), new_run_dir(spark, "classify_folders"))


def score_new_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the saved members for every station's climate after the training years."""
    train = model.split_profiles(model.profile_sets(spark, root).labelled)
    path = new_run_dir(spark, "members")
    model.save_members(model.fit_members(model.training_rows(train)), path)
    later = profiles.station_profiles(readings.kept_readings(inputs.feed(spark, root), *LATER_YEARS),
                                      inputs.station_rows(spark, root))
    names = dict(zip(model.MEMBER_COLUMNS, ("gaussian_nb", "knn_classify", "linear_svm", *model.TREES)))
    return (model.member_votes(model.load_members(spark, path), later).withColumnsRenamed(names)
            .select(*PROFILE_KEY, *MEASURES, *names.values(), "votes", "is_popular"))
