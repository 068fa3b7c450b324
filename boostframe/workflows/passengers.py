"""Train a survival classifier on CSV files of passenger records."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boostframe.datasets import (
    HOLDOUT_FRACTION,
    IS_LABELLED,
    PASSENGER_FIELDS,
    PASSENGER_INDEX_COLUMNS,
    PASSENGER_ASSEMBLER_INPUTS,
    PASSENGER_STRING_COLUMNS,
)
from boostframe.functions.vectors import assemble, vector_element
from boostframe.operators.cleaning import drop_incomplete
from boostframe.operators.ranking import roc_auc
from boostframe.operators.splitting import hold_out_rows
from boostframe.sources.csv import read_csv_inferred
from boostframe.stages.encoders import CategoryIndexer, FeatureAssembler
from boostframe.stages.estimators import BoostedClassifier
from boostframe.stages.registry import load
from boostframe.stages.retraining import trees_match, unfitted

PARAMS = {"objective": "binary:logistic", "num_round": 100, "max_depth": 2, "eta": 0.1}


def read_passengers(spark: SparkSession, csv_path: str) -> DataFrame:
    return read_csv_inferred(
        spark, csv_path, list(PASSENGER_FIELDS), required=PASSENGER_FIELDS
    )


def assemble_complete_rows(passengers_df: DataFrame) -> DataFrame:
    """Fit the indexer for the four string columns on all rows, then drop incomplete rows and assemble features."""
    indexer = CategoryIndexer(
        inputCols=PASSENGER_STRING_COLUMNS,
        outputCols=PASSENGER_INDEX_COLUMNS,
        handleInvalid="keep",
    )
    indexed_df = indexer.fit(passengers_df).transform(drop_incomplete(passengers_df))
    return indexed_df.select(
        "passenger_id", "survived", assemble(PASSENGER_ASSEMBLER_INPUTS)
    )


def train_and_evaluate(
    spark: SparkSession, csv_path: str, params: Mapping = PARAMS
) -> DataFrame:
    """Fit on the training split of the complete rows, score both splits, and report the holdout AUC."""
    examples_df = hold_out_rows(
        assemble_complete_rows(read_passengers(spark, csv_path)).filter(IS_LABELLED),
        HOLDOUT_FRACTION,
    )
    scored_df = (
        BoostedClassifier(params, labelCol="survived")
        .fit(examples_df.filter(~col("held_out")))
        .transform(examples_df)
    )
    scored_df = scored_df.withColumns(
        {
            "raw": vector_element(scored_df, "rawPrediction", 0),
            "score": vector_element(scored_df, "probability", 1),
        }
    )
    holdout_df = scored_df.filter("held_out")
    holdout_df.show()
    auc = roc_auc(holdout_df.withColumnRenamed("survived", "label")).first().auc
    print(f"Held-out AUC: {auc}")
    return scored_df.withColumn("auc", lit(auc).cast("double"))


def survival_chain(params: Mapping = PARAMS) -> Pipeline:
    """Build an indexer, assembler and classifier pipeline for raw passenger rows. The trees handle missing values."""
    indexer = (
        CategoryIndexer()
        .setInputCols(PASSENGER_STRING_COLUMNS)
        .setOutputCols(PASSENGER_INDEX_COLUMNS)
        .setHandleInvalid("keep")
    )
    classifier = (
        BoostedClassifier(params)
        .setObjective("binary:logistic")
        .setLabelCol("survived")
    )
    return Pipeline(
        stages=[
            indexer,
            FeatureAssembler().setInputCols(PASSENGER_ASSEMBLER_INPUTS),
            classifier,
        ]
    )


def reproduce_pipeline(df: DataFrame, path: str) -> PipelineModel:
    """Refit the pipeline saved at `path` on `df`. Raise ValueError if the trees differ from the saved ones."""
    spark = df.sparkSession
    saved_model = load(spark, path)
    retrained_model = unfitted(saved_model).fit(df)
    if not trees_match(
        saved_model.stages[-1].node_table(spark),
        retrained_model.stages[-1].node_table(spark),
    ):
        raise ValueError(f"these rows do not reproduce the trees saved at {path}")
    return retrained_model
