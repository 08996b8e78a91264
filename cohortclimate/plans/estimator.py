"""The five-member vote as a ``pyspark.ml`` estimator, for pipelines, tuning and saving.

>>> from pyspark.ml import Pipeline
>>> fitted = Pipeline(stages=[ClimateVote(labelCol="is_popular")]).fit(labelled)  # doctest: +SKIP
>>> fitted.write().save("hdfs:///models/vote")  # doctest: +SKIP
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader,
    MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.operators import classify
from cohortclimate.plans.classification import (
    KEYS, MEMBER_COLUMNS, Members, fit_members, load_members, member_votes, save_members,
)
from cohortclimate.schemas import MEASURES
from cohortclimate.sources.tables import stored


class ClimateVote(Estimator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits naive Bayes, nearest neighbours, a linear SVM and two trees on station profiles.

    Rows need ``name``, ``station`` and the three climate measures; rows with a
    null measure or label take no part in the fit. ``labelCol`` is boolean.
    """

    @keyword_only
    def __init__(self, *, labelCol: str = classify.LABEL, predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(labelCol=classify.LABEL, predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ClimateVoteModel:
        label = F.col(self.getLabelCol()).cast("boolean").alias(classify.LABEL)
        train = stored(classify.complete_rows(dataset.select(*KEYS, *MEASURES, label)).where(
            F.col(classify.LABEL).isNotNull()), "training_rows")
        return self._copyValues(ClimateVoteModel(fit_members(train)))


class ClimateVoteModel(Model, HasLabelCol, HasPredictionCol, MLReadable, MLWritable):
    """Adds ``votes``, the number of members that predict true, and the majority as ``predictionCol``.

    Columns of these names are replaced. Rows with a null measure have no prediction
    and are left out.
    """

    def __init__(self, members: Members | None = None):
        super().__init__()
        self._setDefault(labelCol=classify.LABEL, predictionCol="prediction")
        self.members = members

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self.getPredictionCol()
        kept = [name for name in dataset.columns if name not in ("votes", prediction)]
        rows = dataset.select(F.struct(*kept).alias("row"), *MEASURES)
        return member_votes(self.members, rows).select("row.*", "votes", F.col("is_popular").alias(prediction))

    def member_predictions(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` with the prediction of every single member."""
        rows = dataset.select(F.struct("*").alias("row"), *MEASURES)
        return member_votes(self.members, rows).select("row.*", *MEMBER_COLUMNS)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ClimateVoteModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        save_members(self.model.members, f"{path}/members")


class _ModelReader(MLReader):
    def load(self, path: str) -> ClimateVoteModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ClimateVoteModel(load_members(self.sparkSession, f"{path}/members"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
