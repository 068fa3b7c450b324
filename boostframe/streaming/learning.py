"""Online learning: incrementally trains a model on the stream it scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boostframe.ensemble import Ensemble
from boostframe.functions.columns import named
from boostframe.operators.scoring import score
from boostframe.plans.lineage import materialize
from boostframe.sources.ensembles import NodeTable
from boostframe.sources.folders import VersionStore
from boostframe.stages.models import model_from
from boostframe.stages.registry import load
from boostframe.streaming.sinks import append_stream
from boostframe.training.boosting import train
from boostframe.training.settings import Settings


def score_and_learn(
    stream_df: DataFrame,
    initial_model: Ensemble | NodeTable,
    settings: Settings,
    path: str,
    features: str = "features",
    label: str = "label",
) -> DataFrame:
    """Score batch n with model version n, then train `settings.num_round` more rounds on its labelled rows.

    Only the new trees are published, as version n + 1; `load_learned_trees` reconstructs any full version. Rows are
    always scored before they are used for training, and a replayed batch is scored with the same version without
    retraining. Returns all scored rows, each with its `model_version` and `model_rounds`.
    """
    spark = stream_df.sparkSession
    VersionStore(spark, f"{path}/initial").publish(
        model_from(initial_model).write().session(spark).save, 0
    )
    versions, empty_ensemble = VersionStore(spark, f"{path}/model"), Ensemble(
        initial_model.header
    )
    # Stored versions are listed once at the start of a run. Trees added during the run are tracked in memory.
    base_model, run_delta = None, empty_ensemble

    def score_with_version(
        df: DataFrame, ensemble: Ensemble | NodeTable, version: int
    ) -> DataFrame:
        version_cols = {
            "model_version": lit(version).cast("bigint"),
            "model_rounds": lit(ensemble.last_round),
        }
        return (
            score(df, ensemble, features)
            .drop(features, "margins", "raw_prediction")
            .withColumns(version_cols)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        nonlocal base_model, run_delta
        if versions.exists(batch_id + 1):
            return score_with_version(
                batch_df, load_learned_trees(spark, path, batch_id), batch_id
            )
        base_model, materialized_df = base_model or load_learned_trees(
            spark, path, batch_id
        ), materialize(batch_df)
        current_model, labelled_df = base_model.extended(
            run_delta.trees
        ), materialized_df.filter(named(label).isNotNull())
        batch_delta = empty_ensemble
        if not labelled_df.isEmpty():
            batch_delta = train(
                labelled_df, settings, features, label, start_from=current_model
            ).added
        nodes_df = NodeTable.of(spark, batch_delta).nodes.withColumn(
            "round_no", col("round_no") + current_model.last_round
        )
        versions.publish(nodes_df.write.parquet, batch_id + 1)
        run_delta = run_delta.extended(batch_delta.trees)
        return score_with_version(materialized_df, current_model, batch_id)

    return append_stream(
        stream_df,
        path,
        score_with_version(stream_df, empty_ensemble, 0).schema.toNullable().toDDL(),
        process_batch,
    )


def load_learned_trees(
    spark: SparkSession, path: str, version: int | None = None
) -> NodeTable:
    """Load a model version published by `score_and_learn` under `path`, defaulting to the latest."""
    initial_model = load(spark, f"{path}/initial").node_table(spark)
    versions = VersionStore(spark, f"{path}/model")
    if not versions.exists(1):
        return initial_model
    added_nodes_df = spark.read.schema(initial_model.nodes.schema).parquet(
        versions.path
    )
    selected_nodes_df = (
        added_nodes_df
        if version is None
        else added_nodes_df.filter(col("version") <= version)
    )
    return NodeTable(
        initial_model.header,
        initial_model.nodes.unionByName(selected_nodes_df.drop("version")),
    )
