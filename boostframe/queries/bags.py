"""Jobs over bags: rows that contain an array of feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hour, posexplode, size

from boostframe.datasets import (
    CLASS_PROBABILITY_EXPRS,
    load_distinct_bags,
    flower_vectors,
)
from boostframe.functions.links import argmax
from boostframe.functions.vectors import densify
from boostframe.operators.bags import (
    flatten_bags,
    pool_bags,
    regroup,
    regroup_in_pages,
    score_bags,
)
from boostframe.operators.routing import EnsembleRouter
from boostframe.operators.scoring import score
from boostframe.operators.walking import with_margins
from boostframe.sources.ensembles import EnsembleStore, read_ensemble_nodes
from boostframe.sources.tables import read_table

_PLOT_DAYS = {
    "owners": ["plot_id", "measured_on"],
    "order": ["measured_at", "flower_id"],
    "arrays": {"flower_ids": "flower_id", "arrayed_output": "output"},
}


def bag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request row with flower_main, returning class probabilities for each of its vectors."""
    scored_df = score_bags(
        read_table(spark, data_dir, "feature_bags"),
        read_ensemble_nodes(spark, data_dir, "flower_main"),
    )
    return scored_df.select("bag_id", "plot_id", "arrayed_output")


def bag_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct bag into one row per vector, with values cast to 32-bit floats."""
    return flatten_bags(load_distinct_bags(spark, data_dir), ["bag_id"])


def bag_margins_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw margins for each distinct bag using the stored ensemble it references."""
    router = EnsembleRouter(EnsembleStore.read(spark, data_dir))
    scored_df = router.score(
        load_distinct_bags(spark, data_dir), output="arrayed_margins", as_margins=True
    )
    return router.attach(scored_df, "ensemble_id", "task").select(
        "bag_id", "task", "arrayed_margins"
    )


def bag_pooled_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one class per distinct bag by averaging the class probabilities of its vectors."""
    pooled_df = pool_bags(
        read_table(spark, data_dir, "feature_bags"),
        read_ensemble_nodes(spark, data_dir, "flower_main"),
    )
    # Deduplicate after pooling to avoid shuffling the feature vectors.
    predictions_df = pooled_df.selectExpr(
        "bag_id", "scored", "skipped", *CLASS_PROBABILITY_EXPRS, "prediction"
    )
    return predictions_df.dropDuplicates(["bag_id"])


def sparse_zero_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted classes for sparse vectors when absent entries are treated as zero versus missing."""
    ensemble = read_ensemble_nodes(spark, data_dir, "flower_main")
    vector = col("vector")
    sparse_df = (
        read_table(spark, data_dir, "feature_bags")
        .select("bag_id", posexplode("array_features").alias("entry_no", "vector"))
        .filter(
            vector["indices"].isNotNull()
            & (vector["width"] == ensemble.header.num_features)
        )
        .withColumn("zeroed", densify(vector, 0.0))
    )
    return (
        with_margins(
            with_margins(sparse_df, ensemble, "vector", "if_missing"),
            ensemble,
            "zeroed",
            "if_zero",
        )
        .select(
            "bag_id",
            "entry_no",
            (vector["width"] - size(vector["indices"])).alias("absent_slots"),
            argmax(col("if_missing")).alias("class_if_missing"),
            argmax(col("if_zero")).alias("class_if_zero"),
        )
        .distinct()
        .groupBy("absent_slots", "class_if_missing", "class_if_zero")
        .agg(count("*").alias("vector_count"))
    )


def plot_day_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect flower IDs and class probabilities into arrays per plot and day, ordered by measurement time."""
    return regroup(
        _score_plot_days(spark, data_dir), **_PLOT_DAYS, section=hour("measured_at")
    )


def plot_day_bag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `plot_day_bags` arrays in pages of 64 flowers to keep row size bounded for large plots."""
    return regroup_in_pages(
        _score_plot_days(spark, data_dir), **_PLOT_DAYS, page_size=64
    )


def _score_plot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    flowers_df = flower_vectors(spark, data_dir).filter(
        "plot_id IS NOT NULL AND measured_at IS NOT NULL"
    )
    return score(
        flowers_df, read_ensemble_nodes(spark, data_dir, "flower_main")
    ).selectExpr(
        "plot_id",
        "date(measured_at) AS measured_on",
        "measured_at",
        "flower_id",
        "CAST(probability AS array<float>) AS output",
    )
