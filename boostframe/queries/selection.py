"""Model selection and validation jobs."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boostframe.datasets import (
    NUM_FLOWER_CLASSES,
    HOLDOUT_FRACTION,
    load_indexed_flowers,
    load_labelled_passengers,
)
from boostframe.functions.links import sigmoid
from boostframe.functions.vectors import wrap
from boostframe.operators.ranking import roc_auc
from boostframe.operators.routing import EnsembleRouter
from boostframe.operators.splitting import assign_fold, is_held_out
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import scratch_path
from boostframe.queries.results import return_empty_if_no_usable_rows
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.tables import create_small_dataframe
from boostframe.stages.models import model_from
from boostframe.stages.registry import publish
from boostframe.training.boosting import train
from boostframe.training.selection import (
    cross_validate,
    search_param_grid,
    train_per_group,
)
from boostframe.training.settings import Settings

_LOSSES = "round_no int, passenger_count bigint, train_loss double, valid_loss double, kept boolean"
_SEARCHED = """max_depth int, rate_percent int, flower_count bigint, valid_count bigint, train_loss double,
    valid_loss double, best boolean"""


@return_empty_if_no_usable_rows(_LOSSES)
def train_early_stopping(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Train with early stopping, save the model truncated to its best round, and return per-round losses."""
    settings = Settings(
        num_round=100,
        max_depth=3,
        eta=0.3,
        early_stopping_rounds=5,
        min_improvement=0.001,
    )
    is_validation = is_held_out(["passenger_id"], HOLDOUT_FRACTION)
    result = train(
        load_labelled_passengers(spark, data_dir),
        settings,
        label="survived",
        validation=is_validation,
    )
    publish(
        spark,
        model_from(result, labelCol="survived"),
        work_path or scratch_path(spark, "stopped_model"),
    )
    passenger_count = result.train_rows + result.valid_rows
    rows = [
        (
            report.round_no,
            passenger_count,
            report.train_loss,
            report.valid_loss,
            report.round_no <= result.kept_rounds,
        )
        for report in result.history
    ]
    return create_small_dataframe(spark, rows, _LOSSES)


@return_empty_if_no_usable_rows(
    "passenger_id bigint, survived double, fold_no int, probability double, fold_auc double"
)
def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return each passenger's out-of-fold probability and fold AUC."""
    num_folds = 5
    passengers_df = load_labelled_passengers(spark, data_dir).withColumn(
        "fold_no", assign_fold(["passenger_id"], num_folds)
    )
    results = cross_validate(
        passengers_df,
        Settings(num_round=10, eta=0.3),
        col("fold_no"),
        num_folds,
        label="survived",
    )
    models = EnsembleStore.of(
        spark,
        {f"fold {i}": result.ensemble for i, result in enumerate(results)},
        first_id=0,
    )
    request_cols = {
        "ensemble_id": col("fold_no").cast("bigint"),
        "array_features": wrap(col("features")),
    }
    requests_df = passengers_df.withColumns(request_cols)
    scored_df = EnsembleRouter(models).score(
        requests_df, output="margins", as_margins=True
    )
    scored_df = scored_df.select(
        "passenger_id",
        "survived",
        "fold_no",
        sigmoid(col("margins")[0][0]).alias("probability"),
    )
    auc_df = roc_auc(
        scored_df.selectExpr("fold_no", "survived AS label", "probability AS score"),
        ["fold_no"],
    )
    return lookup_join(
        scored_df,
        auc_df.selectExpr("fold_no", "auc AS fold_auc"),
        ["fold_no"],
        num_folds * ROW_OVERHEAD_BYTES,
    )


@return_empty_if_no_usable_rows(_SEARCHED)
def parameter_search(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Grid search two tree depths and two learning rates on one validation set, and save the best model."""
    param_pairs = list(product((2, 4), (10, 30)))
    param_grid = [
        Settings(
            "multi:softprob",
            NUM_FLOWER_CLASSES,
            num_round=10,
            max_depth=depth,
            eta=rate_percent / 100,
        )
        for depth, rate_percent in param_pairs
    ]
    is_validation = is_held_out(["flower_id"], HOLDOUT_FRACTION)
    results, best_index = search_param_grid(
        load_indexed_flowers(spark, data_dir),
        param_grid,
        is_validation,
        label="class_index",
    )
    best_model = model_from(results[best_index], labelCol="class_index")
    publish(spark, best_model, work_path or scratch_path(spark, "best_model"))
    rows = []
    for index, (params, result) in enumerate(zip(param_pairs, results)):
        last_round = result.history[-1]
        flower_count = result.train_rows + result.valid_rows
        rows.append(
            (
                *params,
                flower_count,
                result.valid_rows,
                last_round.train_loss,
                last_round.valid_loss,
                index == best_index,
            )
        )
    return create_small_dataframe(spark, rows, _SEARCHED)


def train_per_port(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Train a model per port and score its passengers. Ports with fewer than 100 passengers get no model."""
    passengers_df = load_labelled_passengers(spark, data_dir, "embarked").filter(
        "embarked IS NOT NULL"
    )
    settings = Settings(num_round=10, eta=0.3, sketch_eps=0)
    path = work_path or scratch_path(spark, "port_models")
    router = EnsembleRouter(
        train_per_group(
            passengers_df, "embarked", settings, path, min_rows=100, label="survived"
        )
    )
    requests_df = passengers_df.withColumns(
        {"ensemble_name": col("embarked"), "array_features": wrap(col("features"))}
    )
    scored_df = router.score(
        router.attach(requests_df, "ensemble_name", "ensemble_id"),
        output="margins",
        as_margins=True,
    )
    return scored_df.select(
        "passenger_id",
        "embarked",
        "survived",
        col("ensemble_id").isNotNull().alias("has_model"),
        sigmoid(col("margins")[0][0]).alias("probability"),
    )
