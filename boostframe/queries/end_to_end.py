"""Jobs that run the command-line workflows on the CSV lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boostframe.datasets import CLASS_PROBABILITY_EXPRS, MEASUREMENT_COLUMNS, export_csv
from boostframe.plans.lineage import scratch_path
from boostframe.queries.results import return_empty_if_no_usable_rows
from boostframe.sources.tables import create_small_dataframe
from boostframe.stages.models import model_from
from boostframe.stages.registry import describe_pipeline, load, publish
from boostframe.workflows import flowers, passengers

_CLASS_INDEX = f"int({flowers.CLASS_INDEX}) AS class_index"
_PREDICTION = "int(prediction) AS prediction"
_MEASURED = tuple(
    f"nanvl(features[{i}], NULL) AS {name}"
    for i, name in enumerate(MEASUREMENT_COLUMNS)
)

_MEASUREMENT_TYPES = ", ".join(f"{name} double" for name in MEASUREMENT_COLUMNS)
_SCORED_LINES = f"{_MEASUREMENT_TYPES}, class_index int, p0 double, p1 double, p2 double, prediction int"
_LOSS_CURVE = "round_no int, run_no int, row_count bigint, log_loss double"
_STAGES = """stage_no int, kind string, uid string, input_cols array<string>, output_col string,
    label_list array<string>, tree_count int"""
_RELOADED = """species string, class_index int, features array<double>, probabilities array<double>, prediction int,
    reload_gap double"""
_BAGS = f"""{_MEASUREMENT_TYPES}, species string, class_index int, held_out boolean,
    array_features array<array<double>>, arrayed_output array<array<float>>"""
_EVALUATED = """passenger_id bigint, survived double, held_out boolean, raw double, probability double, prediction int,
    auc double"""


@return_empty_if_no_usable_rows(_SCORED_LINES)
def flower_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a three-class model on the valid flower records and score those same records."""
    scored_df = flowers.train_and_score(
        spark, export_csv(spark, data_dir, "flower_lines")
    )
    return scored_df.selectExpr(
        *_MEASURED, _CLASS_INDEX, *CLASS_PROBABILITY_EXPRS, _PREDICTION
    )


@return_empty_if_no_usable_rows(_SCORED_LINES)
def flower_train_checkpoint_save(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Train with checkpointing, save and reload the model, then score the flower records, including those with NaN."""
    csv_path = export_csv(spark, data_dir, "flower_lines")
    scored_df = flowers.train_and_save(
        spark, csv_path, work_path or scratch_path(spark, "flower_model")
    )
    return scored_df.selectExpr(
        *_MEASURED, _CLASS_INDEX, *CLASS_PROBABILITY_EXPRS, _PREDICTION
    )


@return_empty_if_no_usable_rows(_LOSS_CURVE)
def flower_train_resume(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Stop training after round 41, resume from a checkpoint, and return the loss curve across both runs."""
    examples_df = flowers.read_examples(
        spark, export_csv(spark, data_dir, "flower_lines")
    )
    path = work_path or scratch_path(spark, "flower_model")
    flowers.train_with_checkpoints(examples_df, f"{path}/checkpoints", stop_after=41)
    training_result = flowers.train_with_checkpoints(examples_df, f"{path}/checkpoints")
    publish(spark, model_from(training_result, labelCol=flowers.CLASS_INDEX), path)
    rows = [
        (report.round_no, report.run_no, training_result.train_rows, report.train_loss)
        for report in training_result.history
    ]
    return create_small_dataframe(spark, rows, _LOSS_CURVE)


@return_empty_if_no_usable_rows(_STAGES)
def flower_chain_fit_save(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Fit and save a pipeline, then reload it and describe its stages."""
    path = work_path or scratch_path(spark, "flower_chain")
    flowers.fit_and_save_chain(spark, export_csv(spark, data_dir, "flower_lines"), path)
    return describe_pipeline(spark, load(spark, path), with_labels=True)


@return_empty_if_no_usable_rows(_RELOADED)
def flower_chain_score_reload(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Score the flower records with a reloaded pipeline and report score differences from the save/load round trip."""
    csv_path = export_csv(spark, data_dir, "flower_lines")
    scored_df = flowers.score_with_saved_chain(
        spark, csv_path, work_path or scratch_path(spark, "flower_chain")
    )
    return scored_df.selectExpr(
        "species",
        _CLASS_INDEX,
        "features",
        "probability AS probabilities",
        _PREDICTION,
        "reload_gap",
    )


@return_empty_if_no_usable_rows(_BAGS)
def flower_holdout_bag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flower records 80/20, fit on the training set, and score each holdout record as a bag."""
    scored_df = flowers.score_held_out_bags(
        spark, export_csv(spark, data_dir, "flower_lines")
    )
    return scored_df.selectExpr(
        *MEASUREMENT_COLUMNS,
        "species",
        _CLASS_INDEX,
        "held_out",
        "array_features",
        "arrayed_output",
    )


@return_empty_if_no_usable_rows(_EVALUATED)
def passenger_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a survival classifier, score the complete passenger records, and report AUC on the 20% holdout set."""
    scored_df = passengers.train_and_evaluate(
        spark, export_csv(spark, data_dir, "passenger_lines")
    )
    return scored_df.selectExpr(
        "passenger_id",
        "survived",
        "held_out",
        "raw",
        "score AS probability",
        _PREDICTION,
        "auc",
    )
