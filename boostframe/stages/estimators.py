"""Spark ML estimators for boosted trees. Every training setting is a Param, so they work with Spark's tuning tools."""

from collections.abc import Mapping
from dataclasses import fields
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasValidationIndicatorCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boostframe.functions.columns import check_columns, is_finite, named
from boostframe.stages.models import (
    BoostedClassificationModel,
    BoostedModel,
    BoostedRegressionModel,
    BoostedClassifierParams,
    BoostedPredictorParams,
)
from boostframe.training.boosting import train
from boostframe.training.settings import Settings, training_params

SETTING_NAMES = tuple(setting.name for setting in fields(Settings))


class _BoostedEstimator(BoostedPredictorParams, HasValidationIndicatorCol, Estimator):
    model_class: type[BoostedModel]

    def __init__(self, param_map: Mapping[str, object] | None = None, **params: object):
        """Accept settings and column names as keyword arguments or as a param map, e.g. from a saved model."""
        super().__init__()
        self.setParams(**{**(param_map or {}), **params})

    def setParams(self, **params: object) -> Self:
        declared = {
            name: value for name, value in params.items() if self.hasParam(name)
        }
        self._configure(
            {
                **declared,
                **training_params(
                    {name: params[name] for name in params.keys() - declared.keys()}
                ),
            }
        )
        return self

    def setNumRound(self, value: int) -> Self:
        return self.setParams(num_round=value)

    def setObjective(self, value: str) -> Self:
        return self.setParams(objective=value)

    def _objective_for(
        self, dataset: DataFrame, overrides: Mapping[str, object]
    ) -> dict[str, object]:
        return {"objective": "reg:squarederror"}

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        check_columns(dataset, [self.getFeaturesCol(), self.getLabelCol()], [])
        model_params = self.chosen_params()
        overrides = {
            name: model_params.pop(name)
            for name in SETTING_NAMES
            if name in model_params
        }
        settings = Settings(**{**self._objective_for(dataset, overrides), **overrides})
        if settings.task not in self.model_class.tasks:
            raise ValueError(
                f"a {type(self).__name__} cannot train {settings.objective}"
            )
        indicator_col = model_params.pop("validationIndicatorCol", None)
        is_validation = named(indicator_col) if indicator_col else None
        result = train(
            dataset,
            settings,
            self.getFeaturesCol(),
            self.getLabelCol(),
            validation=is_validation,
        )
        return self.model_class(
            result.ensemble, training_params=settings.as_params(), **model_params
        )


for _setting in fields(Settings):
    setattr(
        _BoostedEstimator,
        _setting.name,
        Param(Params._dummy(), _setting.name, _setting.metadata["doc"]),
    )


class BoostedRegressor(_BoostedEstimator):
    """Trains boosted trees that minimise squared error."""

    model_class = BoostedRegressionModel


class BoostedClassifier(_BoostedEstimator, BoostedClassifierParams):
    """Trains on zero-based class labels. The objective and class count are inferred from the labels unless set."""

    model_class = BoostedClassificationModel

    def _objective_for(
        self, dataset: DataFrame, overrides: Mapping[str, object]
    ) -> dict[str, object]:
        if overrides.get("objective", "multi:softprob") != "multi:softprob":
            return {}
        num_classes = overrides.get("num_class")
        if num_classes is None:
            label = named(self.getLabelCol()).cast("double")
            num_classes = max(
                int(dataset.filter(is_finite(label)).agg(F.max(label)).first()[0] or 0)
                + 1,
                2,
            )
        return {
            "objective": (
                "multi:softprob" if float(num_classes) > 2 else "binary:logistic"
            ),
            "num_class": num_classes,
        }
