"""Train three-class classifiers on CSV files of flower measurements."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, lit, nanvl, when

from boostframe.datasets import (
    NUM_FLOWER_CLASSES,
    FLOWER_FIELDS,
    HOLDOUT_FRACTION,
    MEASUREMENT_COLUMNS,
)
from boostframe.functions.columns import all_of, is_finite
from boostframe.functions.vectors import assemble, wrap
from boostframe.operators.bags import score_bags
from boostframe.operators.dictionaries import most_frequent_labels
from boostframe.operators.splitting import hold_out_rows
from boostframe.plans.lineage import materialize, scratch_path
from boostframe.sources.csv import read_csv
from boostframe.stages.encoders import CategoryIndexer, FeatureAssembler
from boostframe.stages.estimators import BoostedClassifier
from boostframe.stages.models import model_from
from boostframe.stages.registry import load, publish
from boostframe.training.boosting import TrainingResult, train

CLASS_INDEX = "classIndex"
# Exact bin edges make the model independent of how the input is partitioned across files and tasks.
PARAMS = {
    "objective": "multi:softprob",
    "num_class": NUM_FLOWER_CLASSES,
    "num_round": 100,
    "max_depth": 2,
    "eta": 0.1,
    "lambda": 1.0,
    "missing": float("nan"),
    "max_bin": 16,
    "sketch_eps": 0.0,
}
CHECKPOINT_INTERVAL = 2


def read_flowers(
    spark: SparkSession, csv_path: str, allow_nan: bool = False
) -> tuple[DataFrame, list[str]]:
    """Return the valid records of the three most frequent species, and those species by descending frequency."""
    measurement_checks = (
        is_finite(nanvl(name, lit(0.0)) if allow_nan else col(name))
        for name in MEASUREMENT_COLUMNS
    )
    is_valid = ~col("malformed") & all_of(measurement_checks)
    parsed_df = read_csv(spark, csv_path, FLOWER_FIELDS)
    flowers_df = materialize(
        parsed_df.select(
            *MEASUREMENT_COLUMNS, when(is_valid, col("species")).alias("species")
        )
    )
    species_counts = most_frequent_labels(flowers_df, "species", NUM_FLOWER_CLASSES)
    total_count = flowers_df.count()
    valid_count = sum(species_counts.values())
    print(
        f"Kept {valid_count} of {total_count} lines; rejected {total_count - valid_count}."
    )
    return flowers_df.filter(col("species").isin(*species_counts)), list(species_counts)


def read_examples(
    spark: SparkSession, csv_path: str, allow_nan: bool = False
) -> DataFrame:
    """Return the feature vector and class index of each record selected by `read_flowers`."""
    flowers_df, species = read_flowers(spark, csv_path, allow_nan)
    class_index = array_position(lit(species).cast("array<string>"), col("species")) - 1
    return flowers_df.select(
        assemble(MEASUREMENT_COLUMNS), class_index.alias(CLASS_INDEX)
    )


def train_and_score(
    spark: SparkSession, csv_path: str, params: Mapping = PARAMS
) -> DataFrame:
    """Train a classifier on CSV files and score the same rows."""
    examples_df = read_examples(spark, csv_path)
    scored_df = (
        BoostedClassifier(params, labelCol=CLASS_INDEX)
        .fit(examples_df)
        .transform(examples_df)
    )
    scored_df.show()
    return scored_df


def train_with_checkpoints(
    examples_df: DataFrame,
    checkpoint_path: str,
    params: Mapping = PARAMS,
    stop_after: int | None = None,
) -> TrainingResult:
    """Resume from the latest complete checkpoint under `checkpoint_path`, or train from scratch if there is none."""
    params = {
        "checkpoint_interval": CHECKPOINT_INTERVAL,
        **params,
        "checkpoint_path": checkpoint_path,
    }
    return train(examples_df, params, label=CLASS_INDEX, stop_after=stop_after)


def train_and_save(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    checkpoint_path: str | None = None,
    params: Mapping = PARAMS,
) -> DataFrame:
    """Train with checkpointing, treating NaN as missing, then save the model and score the rows with it."""
    checkpoint_path = checkpoint_path or scratch_path(spark, "checkpoints")
    print(f"Checkpoints go to {checkpoint_path}")
    examples_df = read_examples(spark, csv_path, allow_nan=True)
    result = train_with_checkpoints(examples_df, checkpoint_path, params)
    publish(spark, model_from(result, labelCol=CLASS_INDEX), model_path)
    scored_df = load(spark, model_path).transform(examples_df)
    scored_df.show()
    return scored_df


def fit_chain(
    flowers_df: DataFrame, params: Mapping = PARAMS, unknown_species: str = "error"
) -> PipelineModel:
    """Fit a pipeline consisting of an indexer, an assembler and a classifier."""
    stages = [
        CategoryIndexer(
            inputCols=["species"],
            outputCols=[CLASS_INDEX],
            handleInvalid=unknown_species,
        ),
        FeatureAssembler(inputCols=MEASUREMENT_COLUMNS),
        BoostedClassifier(params, labelCol=CLASS_INDEX),
    ]
    return Pipeline(stages=stages).fit(flowers_df)


def fit_and_save_chain(
    spark: SparkSession, csv_path: str, output_path: str, params: Mapping = PARAMS
) -> PipelineModel:
    """Fit the three-stage pipeline on CSV files and save it, replacing any earlier version."""
    pipeline = fit_chain(read_flowers(spark, csv_path)[0], params)
    _describe_and_publish(spark, pipeline, output_path)
    return pipeline


def score_with_saved_chain(
    spark: SparkSession, csv_path: str, output_path: str, params: Mapping = PARAMS
) -> DataFrame:
    """Fit, save and reload the pipeline, then score the raw rows and compare probabilities before and after."""
    flowers_df, _ = read_flowers(spark, csv_path)
    pipeline = fit_chain(flowers_df, params)
    scored_df = pipeline.transform(flowers_df)
    scored_df.show()
    _describe_and_publish(spark, pipeline, output_path)
    rescored_df = load(spark, output_path).transform(
        scored_df.select(*flowers_df.columns, col("probability").alias("before"))
    )
    abs_diffs = (
        F.abs(col("probability")[i] - col("before")[i])
        for i in range(NUM_FLOWER_CLASSES)
    )
    return rescored_df.withColumn("reload_gap", greatest(*abs_diffs)).drop("before")


def score_held_out_bags(
    spark: SparkSession, csv_path: str, params: Mapping = PARAMS
) -> DataFrame:
    """Fit on the training split, wrap each holdout vector in a bag, and score the bags directly with the ensemble."""
    flowers_df = hold_out_rows(read_flowers(spark, csv_path)[0], HOLDOUT_FRACTION)
    pipeline = fit_chain(
        flowers_df.filter(~col("held_out")), params, unknown_species="keep"
    )
    *encoders, classifier = pipeline.stages
    encoded_df = PipelineModel(encoders).transform(flowers_df)
    bags_df = encoded_df.withColumn(
        "array_features", when(col("held_out"), wrap(col("features")))
    )
    bags_df.filter("held_out").show()
    scored_df = score_bags(bags_df, classifier.ensemble)
    scored_df.filter("held_out").show()
    return scored_df


def _describe_and_publish(
    spark: SparkSession, pipeline: PipelineModel, path: str
) -> None:
    print(*(stage.uid for stage in pipeline.stages), sep="\n")
    publish(spark, pipeline, path)
