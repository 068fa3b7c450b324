"""Jobs for CSV ingestion, data quality checks and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from boostframe.datasets import (
    FLOWER_FIELDS,
    HOLDOUT_FRACTION,
    PASSENGER_FIELDS,
    export_csv,
)
from boostframe.operators.cleaning import missing_value_report
from boostframe.operators.splitting import is_held_out
from boostframe.sources.csv import infer_field_types, read_csv
from boostframe.sources.tables import read_table
from boostframe.workflows.passengers import read_passengers


def flower_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank flower CSV lines with the declared schema, keeping and flagging malformed records."""
    return read_csv(spark, export_csv(spark, data_dir, "flower_lines"), FLOWER_FIELDS)


def passenger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank passenger CSV lines, naming columns by position and inferring and validating their types."""
    return read_passengers(spark, export_csv(spark, data_dir, "passenger_lines"))


def passenger_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each passenger file to detect schema mismatches between exports."""
    lines_df = read_table(spark, data_dir, "passenger_lines")
    return infer_field_types(
        lines_df, "line_text", ["file_name"], len(PASSENGER_FIELDS)
    )


def passenger_incomplete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column and how many passenger rows would be dropped as incomplete."""
    return missing_value_report(read_table(spark, data_dir, "passengers"))


def passenger_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to a deterministic 80/20 train/test split, keeping duplicates of a passenger in the same set."""
    split_name = when(
        is_held_out(["passenger_id"], HOLDOUT_FRACTION), "test"
    ).otherwise("train")
    return read_table(spark, data_dir, "passengers").select(
        "passenger_id", split_name.alias("side")
    )
