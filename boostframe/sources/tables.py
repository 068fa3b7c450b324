"""Schemas and readers for a data directory's Parquet tables. Explicit schemas avoid a footer scan in every job."""

from collections.abc import Collection, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "flowers": """
        flower_id bigint, plot_id bigint, measured_at timestamp_ntz, sepal_length double, sepal_width double,
        petal_length double, petal_width double, species string""",
    "passengers": """
        passenger_id bigint, survived double, pclass bigint, full_name string, sex string, age double,
        sib_sp bigint, par_ch bigint, ticket string, fare double, cabin string, embarked string""",
    "flower_lines": "line_id bigint, file_name string, line_text string",
    "passenger_lines": "line_id bigint, file_name string, line_text string",
    "feature_bags": """
        bag_id bigint, plot_id bigint, ensemble_id bigint, sent_at timestamp_ntz,
        array_features array<struct<width: int, indices: array<int>, vals: array<double>>>""",
    "score_log": """
        score_id bigint, passenger_id bigint, scorer string, scored_at timestamp_ntz,
        raw_prediction array<double>, probability array<double>, survived double""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "ensembles": """
        ensemble_id bigint, ensemble_name string, task string, num_features int, num_margins int,
        base_margin double, missing_value double""",
    "tree_nodes": """
        ensemble_id bigint, round_no int, class_no int, node_no int, feature_no int, threshold float,
        missing_left boolean, left_no int, right_no int, leaf_value double, gain double, cover double""",
    "saved_labels": "field_name string, label_text string, label_index int",
    "saved_chains": "chain_id bigint, chain_name string, meta_json string",
    "saved_stages": """
        stage_id bigint, chain_id bigint, folder string, meta_json string, label_list array<string>,
        payload binary, ensemble_id bigint""",
    "saved_files": "file_id bigint, file_path string, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet_folders(
    spark: SparkSession, paths: Collection[str], schema: str
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a training report, via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)
