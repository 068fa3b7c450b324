"""Monitoring tables updated from streams of flower measurements or logged scores. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    when,
)

from boostframe.datasets import (
    MEASUREMENT_COLUMNS,
    filter_labelled_scores,
    filter_valid_scores,
)
from boostframe.ensemble import Ensemble
from boostframe.functions.columns import any_of, is_missing
from boostframe.functions.vectors import assemble
from boostframe.operators.scoring import score
from boostframe.sources.ensembles import NodeTable
from boostframe.streaming.copies import deduplicate_stream
from boostframe.streaming.sinks import upsert_stream

# Clip probabilities to this minimum so that one confident misprediction cannot make the daily log loss infinite.
MIN_PROBABILITY = 1e-15


def hourly_classes(
    flowers_df: DataFrame, ensemble: Ensemble | NodeTable, path: str
) -> DataFrame:
    """Aggregate flower count, incomplete count and mean confidence by measurement hour and predicted class."""
    scored_df = score(
        flowers_df.filter("measured_at IS NOT NULL").select(
            "*", assemble(MEASUREMENT_COLUMNS)
        ),
        ensemble,
    )
    hour_cols = (
        expr("date(measured_at) AS measured_on"),
        expr("hour(measured_at) AS hour_no"),
    )
    class_stats_df = scored_df.groupBy(*hour_cols, "prediction").agg(
        count("*").alias("flower_count"),
        count_if(any_of(is_missing(col(name)) for name in MEASUREMENT_COLUMNS)).alias(
            "incomplete_count"
        ),
        avg(array_max("probability")).alias("mean_probability"),
    )
    return upsert_stream(class_stats_df, path, ["measured_on", "hour_no", "prediction"])


def daily_quality(log_df: DataFrame, path: str) -> DataFrame:
    """Aggregate entry count, accuracy and log loss by scorer and day, deduplicating on score_id."""
    entries_df = filter_labelled_scores(log_df).selectExpr(
        "score_id", "scorer", "date(scored_at) AS scored_on", "score", "label"
    )
    true_class_probability = when(col("label") == 1, col("score")).otherwise(
        1 - col("score")
    )
    metrics_df = (
        deduplicate_stream(
            entries_df.filter("scorer IS NOT NULL AND scored_on IS NOT NULL"),
            "score_id",
        )
        .groupBy("scorer", "scored_on")
        .agg(
            count("*").alias("entry_count"),
            expr("avg(int((score > 0.5) = (label = 1))) AS accuracy"),
            avg(-log(greatest(true_class_probability, lit(MIN_PROBABILITY)))).alias(
                "log_loss"
            ),
        )
    )
    return upsert_stream(metrics_df, path, ["scorer", "scored_on"])


def latest_scores(log_df: DataFrame, path: str) -> DataFrame:
    """Upsert the latest score per passenger and scorer. The sink compares timestamps, so the stream is stateless."""
    entries_df = filter_valid_scores(log_df).selectExpr(
        "passenger_id",
        "scorer",
        "scored_at",
        "score_id",
        "score AS positive_probability",
    )
    return upsert_stream(
        entries_df.na.drop(),
        path,
        ["passenger_id", "scorer"],
        newest_by=["scored_at", "score_id"],
    )
