"""The classification job: split, fit five members, vote, score, report.

The labelled profiles are split once and checkpointed to the shared
checkpoint folder, so every member trains on exactly the same rows and a
lost executor recomputes from the saved split instead of from raw readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cohortclimate.functions.numeric import round_half_even
from cohortclimate.operators import classify as C
from cohortclimate.operators import cohorts
from cohortclimate.operators.sampling import balanced_folds, exact_split, seeded_sample
from cohortclimate.operators.trees import Tree, tree_fit, tree_predict
from cohortclimate.plans import inputs
from cohortclimate.plans.outputs import publish
from cohortclimate.schemas import MEASURES, PROFILE_KEY, PROFILE_SCHEMA
from cohortclimate.session import ensure_checkpoint_dir, new_run_dir
from cohortclimate.sources.files import write_json
from cohortclimate.sources.tables import stored

KEYS = list(PROFILE_KEY)
MEMBER_COLUMNS = ("nb_pred", "knn_pred", "svm_pred", "tree_depth_pred", "tree_leaf_pred")
TREES = ("tree_max_depth", "tree_min_leaf")
SVM_C = 0.1
FOLDS = 5
# Models as reports name them, with the column that holds their predictions.
MODELS = dict(zip(("gaussian_nb", "knn_classify", "linear_svm", *TREES, "vote"), (*MEMBER_COLUMNS, "is_popular")))


def split_profiles(labelled: DataFrame, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Labelled profiles with ``split`` = 'valid' for exactly ceil(0.2 n) rows, else 'train'."""
    ensure_checkpoint_dir(labelled.sparkSession)
    return exact_split(labelled, KEYS, fraction, seed).checkpoint()


def training_rows(split: DataFrame) -> DataFrame:
    """Complete training rows of a split, stored for the members that read them repeatedly."""
    train = C.complete_rows(split.where(F.col("split") == "train"))
    return stored(C.right_size(train, train.count()), "training_rows")


@dataclass
class Members:
    """The five fitted members; ``trees`` is empty when there was no training row."""
    train: DataFrame
    nb_model: DataFrame
    svm_weights: list[tuple[str, float]]
    trees: tuple[Tree, ...]


@dataclass
class Ensemble:
    """Fitted members and every scored row with each member's prediction."""
    split: DataFrame
    members: Members
    scored: DataFrame


def _svm(train: DataFrame) -> list[tuple[str, float]]:
    classes = {r[0] for r in train.select(C.LABEL).distinct().collect()}
    if len(classes) == 2:
        return C.svm_weights(C.linear_svm_fit(train, SVM_C))
    # One class: w = 0 and b = +-1 reach the minimum objective 0.
    b = 1.0 if classes == {True} else -1.0 if classes == {False} else 0.0
    return [*[(f, 0.0) for f in C.FEATURES], ("intercept", b)]


def _tree(train: DataFrame, rows: DataFrame, depth: int, min_leaf: int, out: str,
          leaf: str) -> DataFrame:
    if train.limit(1).count() == 0:
        return rows.withColumn(out, F.lit(False)).withColumn(leaf, F.lit(0))
    model = tree_fit(train, max_depth=depth, min_leaf=min_leaf)
    return tree_predict(rows, model, out, leaf)


def fit_members(train: DataFrame) -> Members:
    """Fit every member on the same complete, labelled rows."""
    trees = () if train.isEmpty() else (tree_fit(train, max_depth=4, min_leaf=1),
                                        tree_fit(train, max_depth=30, min_leaf=10))
    return Members(train, stored(C.gaussian_nb_fit(train), "naive_bayes"), _svm(train), trees)


def save_members(members: Members, path: str) -> None:
    """Write the fitted members below ``path``, a folder that does not exist yet."""
    members.train.select(*KEYS, *MEASURES, C.LABEL).write.parquet(f"{path}/neighbours")
    members.nb_model.write.parquet(f"{path}/naive_bayes")
    spark = members.train.sparkSession
    spark.createDataFrame(members.svm_weights, "feature string, weight double").write.parquet(f"{path}/svm")
    for name, tree in zip(TREES, members.trees):
        tree.save(spark, f"{path}/{name}")


def load_members(spark: SparkSession, path: str) -> Members:
    """Read back what ``save_members`` wrote."""
    train = spark.read.parquet(f"{path}/neighbours")
    trees = () if train.isEmpty() else tuple(
        Tree.load(spark, f"{path}/{name}") for name in TREES)
    weights = [(r["feature"], r["weight"]) for r in spark.read.parquet(f"{path}/svm").collect()]
    return Members(train, spark.read.parquet(f"{path}/naive_bayes"), weights, trees)


def member_votes(members: Members, rows: DataFrame) -> DataFrame:
    """Rows without a null feature, with each member's prediction, ``votes`` and ``is_popular``.

    Each distinct point is judged once, so equal features get equal predictions
    and repeated rows stay as they are. A training row is its own nearest neighbour.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = C.complete_rows(rows).withColumn("_point", F.concat_ws(" ", *C.FEATURES))
    points = placed.select("_point", *C.FEATURES).dropDuplicates(["_point"]).checkpoint()
    near = C.knn_vote(points, members.train, ["_point"], KEYS, k=5).select(
        "_point", (F.col("votes") * 2 > F.col("taken")).alias("knn_pred"))
    judged = C.gaussian_nb_predict(points, members.nb_model, "nb_pred").join(near, "_point")
    judged = C.linear_predict(judged, members.svm_weights, "svm_pred")
    for i, out in enumerate(("tree_depth_pred", "tree_leaf_pred")):
        judged = (tree_predict(judged, members.trees[i], out) if members.trees
                  else judged.withColumn(out, F.lit(False)))
    votes = sum(F.col(c).cast("int") for c in MEMBER_COLUMNS)
    judged = judged.select("_point", *MEMBER_COLUMNS, votes.alias("votes"), (votes >= 3).alias("is_popular"))
    return placed.join(judged, "_point").drop("_point")


def fit_ensemble(labelled: DataFrame, unlabelled: DataFrame) -> Ensemble:
    """Split the labelled profiles, fit the five members and score every row.

    Scored rows are the split rows and the unlabelled profiles, all with no
    null feature; unlabelled rows get split 'score'.
    """
    split = split_profiles(labelled)
    members = fit_members(training_rows(split))
    scored = member_votes(members, split.select(*KEYS, *MEASURES, "split").unionByName(
        unlabelled.select(*KEYS, *MEASURES).withColumn("split", F.lit("score"))))
    # Every report reads the saved rows instead of scoring them again.
    return Ensemble(split, members, stored(scored, "scored_profiles"))


def cross_validation(labelled: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Accuracy of every member and of their vote per fold, each fitted on the other folds only.

    One row per fold and model; ``accuracy`` is null where the fold or the rest is empty.
    Profiles with a null feature take no part.
    """
    spark = labelled.sparkSession
    dealt = stored(balanced_folds(C.complete_rows(labelled), KEYS, folds), "folds")
    results = spark.createDataFrame([], "fold int, model string, correct double")
    for fold in range(folds):
        train = dealt.where(F.col("fold") != fold).drop("fold")
        held_out = dealt.where(F.col("fold") == fold).withColumnRenamed("is_popular", "truth")
        if train.isEmpty() or held_out.isEmpty():
            continue
        voted = member_votes(fit_members(stored(C.right_size(train, train.count()), "training_rows")), held_out)
        right = F.explode(F.array(*(F.struct(F.lit(model).alias("model"), (F.col(c) == F.col("truth")).alias("right"))
                                    for model, c in MODELS.items()))).alias("m")
        results = results.unionByName(voted.select("fold", right).groupBy("fold", "m.model").agg(
            F.avg(F.col("m.right").cast("double")).alias("correct")))
    every = spark.createDataFrame([(k, m) for k in range(folds) for m in MODELS], "fold int, model string")
    sizes = dealt.groupBy("fold").agg(F.count("*").alias("n"))
    return (every.join(sizes, "fold", "left").join(results, ["fold", "model"], "left")
            .select("fold", "model", F.coalesce("n", F.lit(0)).alias("n"), F.col("correct").alias("accuracy")))


@dataclass
class ProfileSets:
    """Station profiles computed once, and the sets the classifier uses."""
    profiles: DataFrame
    labelled: DataFrame
    unlabelled: DataFrame


def profile_sets(spark: SparkSession, root: str) -> ProfileSets:
    """Profiles checkpointed once (one row per station), then split by label.

    Every later step reads the saved profiles instead of the raw readings.
    """
    ensure_checkpoint_dir(spark)
    prof = inputs.station_profiles(spark, root).checkpoint()
    members = inputs.members(spark, root)
    labelled = (cohorts.cohort_profiles(prof, members)
                .select(*KEYS, *MEASURES, (F.col("cohort") == "popular").alias("is_popular")))
    return ProfileSets(prof, labelled, cohorts.unlabelled_profiles(prof, members))


def ensemble_for(spark: SparkSession, root: str) -> Ensemble:
    """Fit the ensemble on the tables in ``root``."""
    sets = profile_sets(spark, root)
    return fit_ensemble(sets.labelled, sets.unlabelled)


def with_truth(ens: Ensemble) -> DataFrame:
    """Split rows with the ensemble prediction and the true label."""
    truth = ens.split.select(*KEYS, F.col("is_popular").alias("truth"))
    return (ens.scored.where(F.col("split").isin("train", "valid"))
            .join(truth, KEYS, "inner"))


def accuracy(ens: Ensemble) -> DataFrame:
    """Share of correct ensemble predictions per split."""
    correct = (F.col("is_popular") == F.col("truth")).cast("double")
    return (with_truth(ens).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy")))


def class_counts(ens: Ensemble) -> DataFrame:
    """Actual and predicted class counts among validation rows, zeros included."""
    valid = with_truth(ens).where(F.col("split") == "valid")
    counts = (valid.select(F.explode(F.array(
        F.struct(F.lit("actual").alias("kind"), F.col("truth").alias("label")),
        F.struct(F.lit("predicted").alias("kind"), F.col("is_popular").alias("label"))))
        .alias("c")).select("c.kind", "c.label").groupBy("kind", "label").count())
    spark = ens.split.sparkSession
    grid = spark.createDataFrame([(k, lab) for k in ("actual", "predicted") for lab in (True, False)],
                                 "kind string, label boolean")
    return (grid.join(counts, ["kind", "label"], "left")
            .select("kind", "label", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def predictions(ens: Ensemble) -> DataFrame:
    """Unlabelled profiles with their ensemble prediction."""
    return (ens.scored.where(F.col("split") == "score")
            .select(*KEYS, *MEASURES, "is_popular"))


def prediction_records(df: DataFrame, path: str, digits: int = 10) -> None:
    """Write predictions as JSON lines: fixed key order, numbers rounded, nulls kept."""
    rounded = df.select(*KEYS, *[round_half_even(F.col(m), digits).alias(m) for m in MEASURES],
                        "is_popular")
    write_json(rounded, path, keep_nulls=True)


# --------------------------------------------------------- named queries

def train_valid_split(spark: SparkSession, root: str) -> DataFrame:
    return split_profiles(profile_sets(spark, root).labelled)


def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    split = split_profiles(profile_sets(spark, root).labelled)
    return C.gaussian_nb_fit(training_rows(split))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    sets = profile_sets(spark, root)
    split = split_profiles(sets.labelled)
    train = training_rows(split)
    queries = C.complete_rows(sets.unlabelled)
    votes = C.knn_vote(queries.select(*KEYS, *MEASURES), train, KEYS, KEYS, k=5)
    return votes.select(*KEYS, "votes", (F.col("votes") * 2 > F.col("taken")).alias("is_popular"))


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    split = split_profiles(profile_sets(spark, root).labelled)
    weights = _svm(training_rows(split))
    return spark.createDataFrame(weights, "feature string, weight double")


def _tree_query(spark: SparkSession, root: str, depth: int, min_leaf: int) -> DataFrame:
    sets = profile_sets(spark, root)
    split = split_profiles(sets.labelled)
    train = training_rows(split)
    rows = (C.complete_rows(split).select(*KEYS, *MEASURES, "split")
            .unionByName(C.complete_rows(sets.unlabelled)
                         .select(*KEYS, *MEASURES).withColumn("split", F.lit("score"))))
    out = _tree(train, rows, depth, min_leaf, "is_popular", "leaf")
    return out.select(*KEYS, "split", "leaf", "is_popular")


def tree_max_depth(spark: SparkSession, root: str) -> DataFrame:
    return _tree_query(spark, root, 4, 1)


def tree_min_leaf(spark: SparkSession, root: str) -> DataFrame:
    return _tree_query(spark, root, 30, 10)


def voting_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return ensemble_for(spark, root).scored.select(*KEYS, "split", "votes", "is_popular")


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return accuracy(ensemble_for(spark, root))


def cross_validate_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the classifier and its members on every labelled profile, in five folds."""
    return cross_validation(profile_sets(spark, root).labelled)


def class_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return class_counts(ensemble_for(spark, root))


def classify_stations(spark: SparkSession, root: str) -> DataFrame:
    """The whole job: predictions for unlabelled stations, with reports written beside them.

    Writes prediction records, accuracy, class counts and the scored random
    cohort under one run folder; returns the predictions.
    """
    sets = profile_sets(spark, root)
    ens = fit_ensemble(sets.labelled, sets.unlabelled)
    out = new_run_dir(spark, "classify_stations")
    preds = predictions(ens)
    prediction_records(preds, f"{out}/predictions")
    write_json(accuracy(ens), f"{out}/accuracy")
    write_json(class_counts(ens), f"{out}/class_counts")
    random_cohort = seeded_sample(sets.profiles, KEYS, inputs.RANDOM_RATE, inputs.RANDOM_SEED,
                                  inputs.RANDOM_CAP)
    random_scored = member_votes(ens.members, random_cohort)
    prediction_records(random_scored, f"{out}/random_predictions")
    schema = ("name string, station string, avg_tmax double, avg_tmin double, avg_prcp double, "
              "is_popular boolean")
    return spark.read.schema(schema).json(f"{out}/predictions")


def prediction_records_query(spark: SparkSession, root: str) -> DataFrame:
    """Predictions written as JSON records (10 decimals, nulls kept) and read back."""
    ens = ensemble_for(spark, root)
    out = new_run_dir(spark, "prediction_records")
    prediction_records(predictions(ens), out)
    schema = StructType([*PROFILE_SCHEMA, StructField("is_popular", BooleanType())])
    publish(spark, "prediction_records", out, schema)
    return spark.read.schema(schema).json(out)
