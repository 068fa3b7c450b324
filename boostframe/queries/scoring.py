"""Batch scoring jobs that use stored models."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from boostframe.datasets import (
    CLASS_PROBABILITY_EXPRS,
    PASSENGER_ASSEMBLER_INPUTS,
    flower_vectors,
    deduplicate_passengers,
    load_passenger_vectors,
    load_species_dictionary,
    filter_valid_scores,
)
from boostframe.functions.columns import named
from boostframe.functions.links import argmax
from boostframe.functions.vectors import vector_element, wrap
from boostframe.legacy.migration import StoredChain
from boostframe.operators.bags import score_bags
from boostframe.operators.dictionaries import decode
from boostframe.operators.rollout import PredictionTable
from boostframe.operators.scoring import join_latest, score, top_n_per_group
from boostframe.plans.lineage import scratch_path
from boostframe.sources.ensembles import read_ensemble_nodes
from boostframe.sources.tables import read_table
from boostframe.stages.models import model_from
from boostframe.workflows.chains import migrate_chain


def flower_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flowers with flower_main and return class probabilities, predicted class index and species."""
    scored_df = score(
        flower_vectors(spark, data_dir),
        read_ensemble_nodes(spark, data_dir, "flower_main"),
    )
    decoded_df = decode(
        scored_df,
        "prediction",
        load_species_dictionary(spark, data_dir),
        "predicted_species",
    )
    return decoded_df.selectExpr(
        "flower_id", *CLASS_PROBABILITY_EXPRS, "prediction", "predicted_species"
    )


def passenger_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every passenger row with the saved dictionaries and score it with passenger_main."""
    scored_df = score(
        load_passenger_vectors(spark, data_dir),
        read_ensemble_nodes(spark, data_dir, "passenger_main"),
    )
    return scored_df.select(
        "passenger_id", "raw_prediction", "probability", "prediction"
    )


def passenger_vector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passengers from dense or sparse Spark ML vectors, both per row and as feature bags."""
    indexed_df = load_passenger_vectors(spark, data_dir).drop("features")
    model = model_from(read_ensemble_nodes(spark, data_dir, "passenger_main"))
    assembler = VectorAssembler(
        inputCols=list(PASSENGER_ASSEMBLER_INPUTS),
        outputCol="features",
        handleInvalid="keep",
    )
    scored_df = (
        PipelineModel([assembler, model])
        .transform(indexed_df)
        .withColumn("array_features", wrap(col("features")))
    )
    bag_scores_df = score_bags(scored_df, model.node_table(spark))
    return bag_scores_df.select(
        "passenger_id",
        vector_element(bag_scores_df, "rawPrediction", 0).alias("raw"),
        vector_element(bag_scores_df, "probability", 1).alias("probability"),
        "arrayed_output",
    )


def flower_threshold_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flower's class with and without decision thresholds that favour the rare species."""
    ensemble = read_ensemble_nodes(spark, data_dir, "flower_main")
    scored_df = score(
        flower_vectors(spark, data_dir), ensemble, thresholds=(0.4, 0.1, 0.5)
    )
    return scored_df.select(
        "flower_id", "prediction", argmax(col("probability")).alias("plain_prediction")
    )


def fare_scores(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Migrate the fare_legacy pipeline and use it to predict the fare for every passenger row."""
    passengers_df = read_table(spark, data_dir, "passengers")
    path = work_path or scratch_path(spark, "fare_chain")
    legacy_pipeline = StoredChain.from_old_store(spark, data_dir, "fare_legacy")
    pipeline = migrate_chain(
        passengers_df, legacy_pipeline, path, allow_lost_labels=True
    )
    prediction = named(pipeline.stages[-1].getPredictionCol())
    return pipeline.transform(passengers_df).select(
        "passenger_id", prediction.alias("prediction")
    )


def raw_margin_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first raw prediction and the positive-class probability from the score log's vector columns."""
    log_df = read_table(spark, data_dir, "score_log")
    raw_margin = vector_element(log_df, "raw_prediction", 0)
    positive_prob = vector_element(log_df, "probability", 1)
    return log_df.select(
        "score_id", raw_margin.alias("raw"), positive_prob.alias("positive_probability")
    )


def attach_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every passenger row to its latest valid score from any external scorer."""
    scores_df = (
        filter_valid_scores(read_table(spark, data_dir, "score_log"))
        .filter("scored_at IS NOT NULL")
        .selectExpr(
            "passenger_id",
            "scored_at",
            "score_id",
            "scorer",
            "score AS positive_probability",
        )
        .distinct()
    )
    passengers_df = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "ticket"
    )
    return join_latest(
        passengers_df, scores_df, ["passenger_id"], ["scored_at", "score_id"]
    ).drop("scored_at")


def top_scored_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 passengers per port by passenger_main score, breaking ties deterministically by ID."""
    scored_df = score(
        load_passenger_vectors(spark, data_dir),
        read_ensemble_nodes(spark, data_dir, "passenger_main"),
    )
    passengers_df = deduplicate_passengers(
        scored_df, "embarked", "margins[0] AS margin", "probability[1] AS probability"
    )
    top_df = top_n_per_group(
        passengers_df, ["embarked"], [desc("margin"), asc("passenger_id")], 20
    )
    return top_df.select("passenger_id", "embarked", "place", "probability")


def flower_scores_upsert(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Write flower_main predictions, upsert flower_next's for recent or undated flowers, and return the table."""
    flowers_df = flower_vectors(spark, data_dir)
    table = PredictionTable(
        spark, work_path or scratch_path(spark, "flower_predictions"), "flower_id"
    )
    runs = [
        ("flower_main", "measured_at < TIMESTAMP_NTZ '2025-04-01'"),
        (
            "flower_next",
            "measured_at >= TIMESTAMP_NTZ '2025-03-25' OR measured_at IS NULL",
        ),
    ]
    for run_no, (name, date_filter) in enumerate(runs):
        table.roll_out(
            flowers_df.filter(date_filter),
            name,
            read_ensemble_nodes(spark, data_dir, name),
            run_no=run_no,
        )
    return table.read()
