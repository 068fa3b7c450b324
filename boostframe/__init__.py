"""Gradient-boosted trees on Spark DataFrames: prepare, train, score, evaluate, explain and store."""

from boostframe.ensemble import Ensemble
from boostframe.operators.bags import score_bags
from boostframe.operators.scoring import score
from boostframe.session import build_session
from boostframe.sources.ensembles import EnsembleStore
from boostframe.stages.encoders import (
    CategoryIndexer,
    CategoryIndexerModel,
    FeatureAssembler,
)
from boostframe.stages.estimators import BoostedClassifier, BoostedRegressor
from boostframe.stages.models import (
    BoostedClassificationModel,
    BoostedRegressionModel,
    model_from,
)
from boostframe.stages.registry import load, publish
from boostframe.stages.retraining import unfitted
from boostframe.training.boosting import train
from boostframe.training.settings import Settings

__all__ = [
    "BoostedClassificationModel",
    "BoostedClassifier",
    "BoostedRegressionModel",
    "BoostedRegressor",
    "CategoryIndexer",
    "CategoryIndexerModel",
    "Ensemble",
    "EnsembleStore",
    "FeatureAssembler",
    "Settings",
    "build_session",
    "load",
    "model_from",
    "publish",
    "score",
    "score_bags",
    "train",
    "unfitted",
]
