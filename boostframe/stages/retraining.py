"""Retraining a saved pipeline from the params stored in its stages."""

from dataclasses import asdict

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from boostframe.functions.columns import all_of
from boostframe.sources.ensembles import NodeTable
from boostframe.stages.encoders import CategoryIndexer, CategoryIndexerModel
from boostframe.stages.estimators import BoostedClassifier, BoostedRegressor
from boostframe.stages.models import BoostedModel, BoostedRegressionModel


def unfitted(pipeline: PipelineModel) -> Pipeline:
    """Convert category indexer and boosted models to estimators with the same params. Other stages are unchanged."""
    return Pipeline(stages=[_to_unfitted_stage(stage) for stage in pipeline.stages])


def trees_match(first: NodeTable, second: NodeTable, tolerance: float = 1e-9) -> bool:
    """Return whether both tables have the same nodes and splits, with leaf values within `tolerance`."""
    joined_df = first.nodes.alias("one").join(
        second.nodes.alias("other"), ["round_no", "class_no", "node_no"], "full"
    )
    split_cols = ("feature_no", "threshold", "missing_left", "left_no", "right_no")
    within_tolerance = (
        F.abs(col("one.leaf_value") - col("other.leaf_value")) <= tolerance
    )
    is_match = (
        all_of(col(f"one.{name}") == col(f"other.{name}") for name in split_cols)
        & within_tolerance
    )
    return joined_df.filter(~coalesce(is_match, lit(False))).isEmpty()


def _to_unfitted_stage(stage: Transformer) -> Estimator | Transformer:
    if isinstance(stage, CategoryIndexerModel):
        return CategoryIndexer(**stage.chosen_params())
    if not isinstance(stage, BoostedModel):
        return stage
    # Disable checkpointing so that training does not resume from the original run's trees.
    settings = {
        **asdict(stage.settings),
        "checkpoint_path": "",
        "checkpoint_interval": 0,
    }
    estimator_class = (
        BoostedRegressor
        if isinstance(stage, BoostedRegressionModel)
        else BoostedClassifier
    )
    return estimator_class(settings, **stage.chosen_params())
