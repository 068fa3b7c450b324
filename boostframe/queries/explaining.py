"""Explainability jobs for stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from boostframe.datasets import (
    MEASUREMENT_COLUMNS,
    PASSENGER_ASSEMBLER_INPUTS,
    load_indexed_flowers,
    deduplicate_vectors,
    flower_vectors,
    load_passenger_vectors,
)
from boostframe.operators import explaining
from boostframe.sources.ensembles import EnsembleStore, read_ensemble_nodes


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance by split count and gain for every stored ensemble."""
    return explaining.split_importance(EnsembleStore.read(spark, data_dir))


def leaf_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf that each passenger reaches in every tree of passenger_small."""
    ensemble = read_ensemble_nodes(spark, data_dir, "passenger_small")
    passengers_df = deduplicate_vectors(load_passenger_vectors(spark, data_dir))
    return explaining.predict_leaves(passengers_df, ensemble, ["passenger_id"]).drop(
        "class_no"
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each flower's margin from flower_pair into a bias term and a Shapley value per feature."""
    ensemble = read_ensemble_nodes(spark, data_dir, "flower_pair")
    shapley_df = explaining.shapley_values(flower_vectors(spark, data_dir), ensemble)
    contribution_exprs = (
        f"contributions[{i}] AS c{i}" for i in range(len(MEASUREMENT_COLUMNS))
    )
    return shapley_df.selectExpr("flower_id", "bias", *contribution_exprs, "margin")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in flower_main's accuracy when each feature is permuted across all flowers."""
    flowers_df = load_indexed_flowers(spark, data_dir)
    ensemble = read_ensemble_nodes(spark, data_dir, "flower_main")
    return explaining.permutation_importance(
        flowers_df, ensemble, MEASUREMENT_COLUMNS, "class_index", ["flower_id"]
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of passenger_main's survival probability on age, by passenger class."""
    passengers_df = deduplicate_vectors(
        load_passenger_vectors(spark, data_dir).filter("pclass IS NOT NULL")
    )
    ensemble = read_ensemble_nodes(spark, data_dir, "passenger_main")
    scored_df = explaining.score_on_grid(
        passengers_df,
        ensemble,
        PASSENGER_ASSEMBLER_INPUTS.index("age"),
        range(5, 80, 10),
    )
    return scored_df.groupBy("pclass", col("grid_value").alias("set_age")).agg(
        count("*").alias("passenger_count"),
        expr("avg(probability[1]) AS mean_probability"),
    )
