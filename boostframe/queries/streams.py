"""Streaming jobs that use the models and dictionaries in a data directory.

Given an `inbox` and a `work_path`, a job incrementally processes the files that have arrived since its last run
with that `work_path`. Without an `inbox`, it backfills from the corresponding table in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from boostframe.datasets import (
    NUM_FLOWER_CLASSES,
    MEASUREMENT_COLUMNS,
    PASSENGER_FIELDS,
    load_passenger_encoder,
    load_species_dictionary,
)
from boostframe.functions.vectors import assemble
from boostframe.operators.dictionaries import encode
from boostframe.operators.scoring import score
from boostframe.plans.lineage import scratch_path
from boostframe.sources.ensembles import EnsembleStore, read_ensemble_nodes
from boostframe.sources.tables import read_table
from boostframe.streaming import monitoring
from boostframe.streaming.inputs import (
    BACKFILL_BATCHES,
    FILES_PER_BATCH,
    read_csv_stream,
    replay_in_batches,
    read_inbox_stream,
    read_table_stream,
)
from boostframe.streaming.learning import score_and_learn
from boostframe.streaming.serving import serve_requests, score_or_quarantine
from boostframe.training.settings import Settings


def stream_bag_scores(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Score each request exactly once with the requested ensemble."""
    path = work_path or scratch_path(spark, "answers")
    request_stream = read_table_stream(spark, data_dir, "feature_bags", path, inbox)
    return serve_requests(request_stream, EnsembleStore.read(spark, data_dir), path)


def stream_csv_scores(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Score incoming passenger CSV records with passenger_main and quarantine malformed records."""
    path = work_path or scratch_path(spark, "csv_scores")
    encoder = load_passenger_encoder(spark, data_dir)
    ensemble = read_ensemble_nodes(spark, data_dir, "passenger_main")
    scored_df, _ = score_or_quarantine(
        read_csv_stream(
            spark, data_dir, "passenger_lines", list(PASSENGER_FIELDS), path, inbox
        ),
        types={
            **PASSENGER_FIELDS,
            "pclass": "double",
            "sib_sp": "double",
            "par_ch": "double",
        },
        score=lambda df: score(encoder.transform(df), ensemble),
        outputs={"probability": "probability[1]", "prediction": "prediction"},
        path=path,
    )
    return scored_df


def stream_hourly_classes(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Compute flower_main's predicted class distribution per measurement hour."""
    path = work_path or scratch_path(spark, "hourly_classes")
    flower_stream = read_table_stream(spark, data_dir, "flowers", path, inbox)
    return monitoring.hourly_classes(
        flower_stream, read_ensemble_nodes(spark, data_dir, "flower_main"), path
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Compute daily accuracy and log loss for each scorer."""
    path = work_path or scratch_path(spark, "daily_quality")
    return monitoring.daily_quality(
        read_table_stream(spark, data_dir, "score_log", path, inbox), path
    )


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the latest score per passenger and scorer."""
    path = work_path or scratch_path(spark, "latest_scores")
    return monitoring.latest_scores(
        read_table_stream(spark, data_dir, "score_log", path, inbox), path
    ).drop("scored_at")


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    backfill_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Score each micro-batch of flowers with the current model version, then train three more boosting rounds on it.

    A micro-batch contains up to `files_per_batch` files from `inbox`. Without an `inbox`, it contains one of
    `backfill_batches` ID ranges.
    """
    path = work_path or scratch_path(spark, "refreshed_model")
    species_dictionary = load_species_dictionary(spark, data_dir)
    initial_ensemble = read_ensemble_nodes(spark, data_dir, "flower_main")
    settings = Settings("multi:softprob", NUM_FLOWER_CLASSES, num_round=3, sketch_eps=0)
    if inbox:
        input_streams = [read_inbox_stream(spark, inbox, "flowers", files_per_batch)]
    else:
        input_streams = replay_in_batches(
            read_table(spark, data_dir, "flowers"), "flower_id", backfill_batches, path
        )
    for flower_stream in input_streams:
        indexed_df = encode(
            flower_stream, "species", species_dictionary, "class_index", invalid="null"
        )
        examples_df = indexed_df.select(
            "flower_id", "class_index", assemble(MEASUREMENT_COLUMNS)
        )
        scored_df = score_and_learn(
            examples_df, initial_ensemble, settings, path, label="class_index"
        )
    return scored_df.selectExpr(
        "flower_id",
        "int(class_index) AS class_index",
        "model_version",
        "model_rounds",
        "prediction",
        "probability[prediction] AS probability",
    )
