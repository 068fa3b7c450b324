"""Feature engineering jobs for category dictionaries and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, nanvl, when

from boostframe.datasets import (
    IS_LABELLED,
    MEASUREMENT_COLUMNS,
    PASSENGER_INDEX_COLUMNS,
    PASSENGER_STRING_COLUMNS,
    load_species_dictionary,
)
from boostframe.functions.columns import is_finite, named
from boostframe.legacy.migration import ENCODER_KINDS, StoredChain
from boostframe.operators.dictionaries import label_coverage, rank_labels
from boostframe.operators.examples import filter_valid_examples, validate_examples
from boostframe.plans.quantiles import compute_cut_points
from boostframe.sources.tables import read_table
from boostframe.stages.encoders import CategoryIndexer
from boostframe.workflows.passengers import assemble_complete_rows


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency-ordered dictionaries for the four categorical passenger columns."""
    return rank_labels(
        read_table(spark, data_dir, "passengers"), PASSENGER_STRING_COLUMNS
    )


def flower_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's features and class index, or the reason it failed validation."""
    flowers_df = read_table(spark, data_dir, "flowers")
    validated_df = validate_examples(
        flowers_df,
        MEASUREMENT_COLUMNS,
        "species",
        load_species_dictionary(spark, data_dir),
    )
    return validated_df.select("flower_id", "status", "features", "class_index")


def flower_examples(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return only the features and class index of the flowers that are valid for training."""
    return filter_valid_examples(flower_training_table(spark, data_dir), strict)


def passenger_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble nine-feature vectors for complete passenger records, using dictionaries fitted on all rows."""
    return assemble_complete_rows(read_table(spark, data_dir, "passengers"))


def unlabelled_passenger_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index unlabelled rows using dictionaries fitted on labelled rows; unseen categories share one extra index."""
    passengers_df = read_table(spark, data_dir, "passengers")
    indexer = CategoryIndexer(
        inputCols=PASSENGER_STRING_COLUMNS,
        outputCols=PASSENGER_INDEX_COLUMNS,
        handleInvalid="keep",
    )
    indexed_df = indexer.fit(passengers_df.filter(IS_LABELLED)).transform(
        passengers_df.filter(f"({IS_LABELLED}) IS NOT TRUE")
    )
    return indexed_df.select("passenger_id", *PASSENGER_INDEX_COLUMNS)


def saved_stages_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors with the passenger_legacy pipeline's encoders, using null for missing numeric values."""
    stored_pipeline = StoredChain.from_old_store(spark, data_dir, "passenger_legacy")
    encoders = stored_pipeline.rebuild(ENCODER_KINDS, allow_lost_labels=True)
    assembler = encoders.stages[-1]
    vector = named(assembler.getOutputCol())
    feature_exprs = (
        nanvl(vector[i], lit(None)) for i in range(len(assembler.getInputCols()))
    )
    encoded_df = encoders.transform(read_table(spark, data_dir, "passengers"))
    return encoded_df.select("passenger_id", array(*feature_exprs).alias("features"))


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much current data the saved dictionaries do not cover, to help decide when to refit them."""
    passengers_df = read_table(spark, data_dir, "passengers")
    labels_df = read_table(spark, data_dir, "saved_labels")
    return label_coverage(passengers_df, labels_df, PASSENGER_STRING_COLUMNS)


def feature_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quantiles that split each flower measurement into 16 bins."""
    finite_values = [
        when(is_finite(col(name)), col(name)) for name in MEASUREMENT_COLUMNS
    ]
    cut_points_df = compute_cut_points(
        read_table(spark, data_dir, "flowers"), finite_values, bins=16, rank_error=0.01
    )
    feature_name = lit(list(MEASUREMENT_COLUMNS))[col("feature_no")]
    return cut_points_df.select(
        feature_name.alias("feature_name"), "cut_no", "cut_value", "value_count"
    )
