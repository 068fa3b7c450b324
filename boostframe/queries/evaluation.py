"""Evaluation jobs for external scorers and stored models."""

from pyspark.sql import DataFrame, SparkSession

from boostframe.datasets import (
    NUM_FLOWER_CLASSES,
    IS_LABELLED,
    load_indexed_flowers,
    filter_labelled_scores,
    deduplicate_passengers,
    load_passenger_vectors,
)
from boostframe.functions.columns import is_finite, named
from boostframe.operators import metrics, ranking
from boostframe.operators.scoring import score
from boostframe.plans.running import partition_by_range
from boostframe.sources.ensembles import read_ensemble_nodes
from boostframe.sources.tables import read_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each scorer."""
    return ranking.roc_auc(_read_distinct_scores(spark, data_dir), ["scorer"])


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for the entire score log to within 0.001, in a single pass without sorting."""
    return ranking.roc_auc_estimate(
        filter_labelled_scores(read_table(spark, data_dir, "score_log")), error=0.001
    )


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's AUC with its standard error and 95% confidence interval."""
    return ranking.roc_auc_interval(_read_distinct_scores(spark, data_dir), ["scorer"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each scorer's ROC curve."""
    return ranking.roc_curve(_read_distinct_scores(spark, data_dir), ["scorer"])


def precision_recall_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the precision-recall curve for each scorer."""
    return ranking.precision_recall_area(
        _read_distinct_scores(spark, data_dir), ["scorer"]
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each scorer."""
    return ranking.best_f1_threshold(_read_distinct_scores(spark, data_dir), ["scorer"])


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's predicted and observed survival rates in ten probability bins."""
    return metrics.calibration_curve(_read_distinct_scores(spark, data_dir), ["scorer"])


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of passenger_main overall and by passenger class, sex and port, in one scoring pass."""
    labelled_df = load_passenger_vectors(spark, data_dir).filter(IS_LABELLED)
    scored_df = score(
        labelled_df, read_ensemble_nodes(spark, data_dir, "passenger_main")
    )
    segments_expr = (
        "map('all', 'all', 'pclass', string(pclass), 'sex', sex, 'embarked', embarked)"
    )
    passengers_df = deduplicate_passengers(
        scored_df,
        "pclass",
        "sex",
        "embarked",
        "margins[0] AS score",
        "survived AS label",
    )
    # A passenger has the same score in all four segments, so partition before exploding to shuffle only one row.
    partitioned_df, max_slices = partition_by_range(
        passengers_df.drop("passenger_id"), "score", fan_out=4
    )
    exploded_df = partitioned_df.selectExpr(
        "*", f"explode({segments_expr}) AS (field_name, segment)"
    )
    return ranking.roc_auc(
        exploded_df.filter("segment IS NOT NULL"), ["field_name", "segment"], max_slices
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of flower_main; the proportions on its diagonal are recall and precision."""
    scored_df = score(
        load_indexed_flowers(spark, data_dir),
        read_ensemble_nodes(spark, data_dir, "flower_main"),
    )
    matrix_df = metrics.confusion_matrix(
        scored_df, "class_index", "prediction", NUM_FLOWER_CLASSES
    )
    return matrix_df.withColumnRenamed("row_count", "flower_count")


def fare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for passenger_fare by passenger class."""
    valid_df = (
        load_passenger_vectors(spark, data_dir)
        .filter(is_finite(named("fare")))
        .filter("pclass IS NOT NULL")
    )
    scored_df = score(valid_df, read_ensemble_nodes(spark, data_dir, "passenger_fare"))
    passengers_df = deduplicate_passengers(scored_df, "pclass", "fare", "prediction")
    metrics_df = metrics.regression_metrics(
        passengers_df, "fare", "prediction", ["pclass"]
    )
    return metrics_df.withColumnRenamed("row_count", "passenger_count")


def loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and error count of flower_main after each boosting round, to help choose the number of trees."""
    ensemble = read_ensemble_nodes(spark, data_dir, "flower_main")
    loss_df = metrics.loss_by_round(
        load_indexed_flowers(spark, data_dir), ensemble, "class_index"
    )
    return loss_df.withColumnRenamed("row_count", "flower_count")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of flower_main and its successor flower_next with each other and with the labels."""
    current, candidate = (
        read_ensemble_nodes(spark, data_dir, name)
        for name in ("flower_main", "flower_next")
    )
    flowers_df = load_indexed_flowers(spark, data_dir, unknown="null")
    return metrics.compare_classifiers(
        flowers_df, current, candidate, "class_index"
    ).toDF(
        "main_class",
        "next_class",
        "flower_count",
        "labelled_count",
        "main_right",
        "next_right",
        "mean_gap",
    )


def _read_distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = filter_labelled_scores(read_table(spark, data_dir, "score_log")).filter(
        "scorer IS NOT NULL"
    )
    return scores_df.select("score_id", "scorer", "score", "label").distinct()
