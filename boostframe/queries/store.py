"""Jobs that audit, migrate and export stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, nanvl

from boostframe.datasets import MEASUREMENT_COLUMNS, export_csv, export_files
from boostframe.functions.columns import named
from boostframe.legacy import audit
from boostframe.legacy.folders import read_folder_store
from boostframe.legacy.format import PAYLOAD_COLUMNS, with_stage_identity, with_payload
from boostframe.legacy.migration import (
    MODEL_KINDS,
    StoredChain,
    migrate_folder_store,
    migrate_store,
)
from boostframe.plans.lineage import scratch_path
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.tables import read_table, table_path
from boostframe.stages.export import export_store
from boostframe.stages.registry import STAGE_KINDS
from boostframe.workflows.chains import (
    identified_passengers,
    measured_flowers,
    migrate_chain,
)


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy store's stages, reconciling each folder against its pipeline's declared stages."""
    pipelines_df = read_table(spark, data_dir, "saved_chains")
    stages_df = read_table(spark, data_dir, "saved_stages")
    return (
        audit.reconcile_stages(pipelines_df, stages_df)
        .filter("status != 'stray'")
        .drop("folder")
    )


def legacy_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract column bindings and thresholds from the payload of every legacy classifier and regressor."""
    models_df = with_stage_identity(read_table(spark, data_dir, "saved_stages")).filter(
        named("kind").isin(*MODEL_KINDS)
    )
    return with_payload(models_df).select(
        "stage_id", "kind", "readable", *PAYLOAD_COLUMNS
    )


def unsupported_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved training settings that prevent a model from being retrained."""
    return audit.unsupported_settings(read_table(spark, data_dir, "saved_stages"))


def chain_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stages against the flower and passenger schemas for missing inputs and output column collisions."""
    source_dfs = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("flowers", "passengers")
    )
    columns = {name for df in source_dfs for name in df.columns}
    return audit.validate_stage_columns(
        read_table(spark, data_dir, "saved_stages"), sorted(columns)
    )


def ensemble_save_reload(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Save each stored ensemble as a separate model, reload it, and return its nodes with their paths from the root."""
    store = EnsembleStore.read(spark, data_dir)
    path = work_path or scratch_path(spark, "models")
    return export_store(
        store, path, featuresCol="features", predictionCol="prediction"
    ).selectExpr(
        "ensemble_name",
        "round_no",
        "class_no",
        "route",
        "task",
        "base_margin",
        "feature_no",
        "float(threshold) AS threshold",
        "missing_left",
        "leaf_value",
    )


def legacy_chain_migrate(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Migrate, save and reload the flower_legacy pipeline, then score the flower CSV records with it."""
    flowers_df = measured_flowers(spark, export_csv(spark, data_dir, "flower_lines"))
    legacy_pipeline = StoredChain.from_old_store(spark, data_dir, "flower_legacy")
    pipeline = migrate_chain(
        flowers_df, legacy_pipeline, work_path or scratch_path(spark, "chain")
    )
    indexer, *_, classifier = pipeline.stages
    return pipeline.transform(flowers_df).select(
        *MEASUREMENT_COLUMNS,
        "species",
        named(indexer.getOutputCols()[0]).cast("int").alias("species_index"),
        named(classifier.getRawPredictionCol())[1].alias("margin"),
        named(classifier.getProbabilityCol())[1].alias("probability"),
        named(classifier.getPredictionCol()).cast("int").alias("prediction"),
    )


def model_store_migrate(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Migrate the entire legacy store to a new store and return the outcome for each pipeline."""
    return migrate_store(
        spark, data_dir, work_path or scratch_path(spark, "model_store")
    ).report.drop("chain_name")


def saved_folder_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the folder store against declared stages, including unrecognized folders and empty pipelines."""
    pipelines_df, stages_df = read_folder_store(spark, export_files(spark, data_dir))
    return audit.catalog(pipelines_df, stages_df).withColumnRenamed(
        "chain_id", "chain_name"
    )


def saved_folder_migrate(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Migrate the folder store and list each migrated stage's contents and the reason for each rejected pipeline."""
    source_path = export_files(spark, data_dir)
    target_path = work_path or scratch_path(spark, "model_store")
    return migrate_folder_store(
        spark, source_path, EnsembleStore.read(spark, data_dir), target_path
    ).listing()


def mixed_chain_migrate(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Migrate and load the passenger_mixed pipeline folder, then apply all its stages to the passenger CSV records."""
    passengers_df = identified_passengers(
        spark, export_csv(spark, data_dir, "passenger_lines")
    )
    pipeline_dir = f"{export_files(spark, data_dir)}/passenger_mixed"
    legacy_pipeline = StoredChain.from_folder(
        spark, pipeline_dir, EnsembleStore.read(spark, data_dir)
    )
    pipeline = migrate_chain(
        passengers_df, legacy_pipeline, work_path or scratch_path(spark, "chain")
    )
    stages = {STAGE_KINDS[type(stage)]: stage for stage in pipeline.stages}
    features = named(stages["assembler"].getOutputCol())
    num_features = len(stages["assembler"].getInputCols())
    return pipeline.transform(passengers_df).select(
        "passenger_id",
        named(stages["bucketizer"].getOutputCol()).alias("age_band"),
        array(*(nanvl(features[i], lit(None)) for i in range(num_features))).alias(
            "features"
        ),
        named(stages["classifier"].getProbabilityCol())[1].alias("probability"),
        named(stages["classifier"].getPredictionCol()).cast("int").alias("prediction"),
        named(stages["labeller"].getOutputCol()).alias("outcome"),
    )
