"""Migrate a saved pipeline and validate it against the data it will score."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boostframe.datasets import FLOWER_FIELDS, MEASUREMENT_COLUMNS, PASSENGER_FIELDS
from boostframe.functions.columns import all_of, is_finite
from boostframe.functions.text import PLAIN_INTEGER
from boostframe.legacy.migration import StoredChain
from boostframe.sources.csv import WIDTH, read_csv, read_fields, cast_fields
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.folders import MetadataFolder
from boostframe.stages.registry import load, publish


def open_stored_pipeline(
    spark: SparkSession, legacy_path: str, ensembles_path: str | None = None
) -> StoredChain:
    """Open the pipeline directory `legacy_path` or, if it is absent, resolve it as `<table store>/<pipeline name>`.

    For a pipeline directory, ensemble tables are read from `ensembles_path`, which defaults to the parent directory.
    """
    store_path, _, name = str(legacy_path).rstrip("/").rpartition("/")
    if MetadataFolder(spark, legacy_path).has("."):
        return StoredChain.from_folder(
            spark,
            legacy_path,
            EnsembleStore.read(spark, ensembles_path or store_path or "."),
        )
    return StoredChain.from_old_store(spark, store_path or ".", name)


def migrate_chain(
    df: DataFrame,
    legacy_pipeline: StoredChain,
    output_path: str,
    allow_lost_labels: bool = False,
) -> PipelineModel:
    """Rebuild a legacy pipeline for scoring `df`, publish it over any earlier version, and return it reloaded."""
    pipeline = legacy_pipeline.rebuild(allow_lost_labels=allow_lost_labels)
    # Planning the transform validates every stage against the input schema before anything is overwritten.
    pipeline.transform(df.limit(0))
    publish(df.sparkSession, pipeline, output_path)
    return load(df.sparkSession, output_path)


def measured_flowers(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the well-formed flower records whose four measurements are all finite."""
    parsed_df = read_csv(spark, csv_path, FLOWER_FIELDS)
    return parsed_df.filter(
        ~col("malformed") & all_of(is_finite(col(name)) for name in MEASUREMENT_COLUMNS)
    ).drop("malformed")


def identified_passengers(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read passenger records with the expected field count and an integer ID. Cast other numeric fields to double."""
    column_types = {
        name: "string" if dtype == "string" else "double"
        for name, dtype in PASSENGER_FIELDS.items()
    }
    raw_df = read_fields(spark.read, csv_path, list(column_types))
    valid_df = raw_df.filter(
        (col(WIDTH) == len(column_types)) & col("passenger_id").rlike(PLAIN_INTEGER)
    )
    return valid_df.select(
        *cast_fields({**column_types, "passenger_id": "bigint"})
    ).filter("passenger_id IS NOT NULL")


CSV_READERS = {"flowers": measured_flowers, "passengers": identified_passengers}
