"""Spark ML models that bind an ensemble to input and output columns."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Self

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasThresholds,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from boostframe.ensemble import (
    BINARY,
    MULTICLASS,
    NODE_SCHEMA,
    REGRESSION,
    Ensemble,
    Header,
)
from boostframe.functions.columns import check_columns
from boostframe.functions.links import check_thresholds
from boostframe.functions.vectors import is_ml_vector
from boostframe.operators.scoring import output_columns
from boostframe.operators.walking import with_margins
from boostframe.sources.ensembles import NodeTable
from boostframe.stages.saving import SavedStage
from boostframe.training.boosting import TrainingResult
from boostframe.training.settings import Settings


class BoostedPredictorParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, SavedStage):
    """Column params shared by all boosted estimators and models."""

    def setFeaturesCol(self, value: str) -> Self:
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)


class BoostedClassifierParams(HasRawPredictionCol, HasProbabilityCol, HasThresholds):
    """Additional params for classifiers."""

    def setRawPredictionCol(self, value: str) -> Self:
        return self._set(rawPredictionCol=value)

    def setProbabilityCol(self, value: str) -> Self:
        return self._set(probabilityCol=value)

    def setThresholds(self, value: Sequence[float]) -> Self:
        return self._set(thresholds=value)


class BoostedModel(BoostedPredictorParams, Model):
    """Base class for boosted models. Trees passed as a `NodeTable` are not loaded until needed for scoring.

    `training_params` holds the training settings, if known, and is saved with the model.
    """

    tasks: tuple[str, ...] = ()

    def __init__(
        self,
        trees: Ensemble | NodeTable,
        training_params: Mapping[str, str] | None = None,
        **params: object,
    ):
        super().__init__()
        if trees.header.task not in self.tasks:
            raise ValueError(
                f"a {trees.header.task} ensemble cannot be a {type(self).__name__}"
            )
        self.header = trees.header
        self._trees = trees
        self.training_params = training_params
        self._configure(params)

    @property
    def ensemble(self) -> Ensemble:
        return self._trees if isinstance(self._trees, Ensemble) else self._trees.load()

    @property
    def settings(self) -> Settings:
        if self.training_params is None:
            raise ValueError(f"the training settings of {self.uid} are not known")
        return Settings.from_params(self.training_params)

    def node_table(self, spark: SparkSession) -> NodeTable:
        return (
            self._trees
            if isinstance(self._trees, NodeTable)
            else NodeTable.of(spark, self._trees)
        )

    def _outputs(
        self, margins: Column, use_ml_vectors: bool
    ) -> list[tuple[str, Column]]:
        return [
            (
                self.getPredictionCol(),
                output_columns(self.header, margins)["prediction"],
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_col = self.getFeaturesCol()
        check_columns(dataset, [features_col], [])
        outputs = self._outputs(col("_margins"), is_ml_vector(dataset, features_col))
        check_columns(dataset, [], [name for name, _ in outputs])
        return (
            with_margins(dataset, self._trees, features_col, "_margins")
            .withColumns(dict(outputs))
            .drop("_margins")
        )

    def save_data(self, spark: SparkSession, path: str) -> dict:
        self.node_table(spark).nodes.write.parquet(path)
        # Serialise the missing value as a string: it is usually NaN, which JSON does not support.
        header = {
            **asdict(self.header),
            "missing_value": repr(self.header.missing_value),
        }
        return {**header, "training_params": self.training_params}

    @classmethod
    def restore(
        cls, spark: SparkSession, path: str, params: Mapping, details: Mapping
    ) -> Self:
        header = {**details, "missing_value": float(details["missing_value"])}
        training_params = header.pop("training_params", None)
        nodes_df = spark.read.schema(from_arrow_schema(NODE_SCHEMA)).parquet(path)
        return cls(
            NodeTable(Header(**header), nodes_df),
            training_params=training_params,
            **params,
        )


class BoostedRegressionModel(BoostedModel):
    """Appends a column with the predicted value."""

    tasks = (REGRESSION,)


class BoostedClassificationModel(BoostedModel, BoostedClassifierParams):
    """Appends the raw prediction, the class probabilities and the predicted class.

    If the features are Spark ML vectors, the raw prediction and probabilities are too, for compatibility with
    Spark's evaluators. Otherwise they are arrays.
    """

    tasks = (BINARY, MULTICLASS)

    def __init__(self, trees: Ensemble | NodeTable, **params: object):
        super().__init__(trees, **params)
        if self.isSet(self.thresholds):
            check_thresholds(self.getThresholds(), self.numClasses)

    @property
    def numClasses(self) -> int:
        return self.header.num_classes

    def _outputs(
        self, margins: Column, use_ml_vectors: bool
    ) -> list[tuple[str, Column]]:
        outputs = output_columns(
            self.header,
            margins,
            self.getThresholds() if self.isSet(self.thresholds) else None,
        )
        raw_prediction, probability = (
            (
                when(margins.isNotNull(), array_to_vector(outputs[name]))
                if use_ml_vectors
                else outputs[name]
            )
            for name in ("raw_prediction", "probability")
        )
        return [
            (self.getRawPredictionCol(), raw_prediction),
            (self.getProbabilityCol(), probability),
            (self.getPredictionCol(), outputs["prediction"].cast("double")),
        ]


def model_from(
    trees: Ensemble | NodeTable | TrainingResult, **params: object
) -> BoostedModel:
    """Create a classifier or regressor based on the ensemble's task, preserving a `TrainingResult`'s settings."""
    if isinstance(trees, TrainingResult):
        return model_from(
            trees.ensemble, training_params=trees.settings.as_params(), **params
        )
    return (
        BoostedRegressionModel
        if trees.header.task == REGRESSION
        else BoostedClassificationModel
    )(trees, **params)
