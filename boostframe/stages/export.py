"""Exports every ensemble in a store as a separate model, using a single write.

Each model directory is a Parquet table of its nodes that also includes its header and column names, so it can be
copied and loaded independently. Parquet encodes these constant columns in a few bytes.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from boostframe.ensemble import NODE_SCHEMA, Header, trees_from_arrow
from boostframe.sources.ensembles import HEADER_COLUMNS, EnsembleStore, NodeTable
from boostframe.sources.folders import VersionStore
from boostframe.stages.models import BoostedModel, model_from

# Number of boosting rounds per group when computing node paths.
ROUNDS_PER_GROUP = 64


def export_store(store: EnsembleStore, path: str, **column_params: str) -> DataFrame:
    """Publish each ensemble to an `ensemble_id=<id>` partition as a model configured with `column_params`.

    Returns the nodes of all models, read back from the export, with each node's path from the root in `route`.
    """
    spark = store.headers.sparkSession
    models_df = store.headers.join(store.nodes, "ensemble_id", "left").withColumns(
        {
            "threshold": col("threshold").cast("double"),
            "column_params": lit(json.dumps(column_params)),
        }
    )
    versions = VersionStore(spark, path)
    versions.publish(
        models_df.hint("rebalance", "ensemble_id")
        .write.partitionBy("ensemble_id")
        .parquet
    )
    exported_df = spark.read.schema(models_df.schema).parquet(versions.latest())
    return add_node_paths(
        exported_df.filter("node_no IS NOT NULL").drop("column_params")
    )


def load_exported_model(spark: SparkSession, model_path: str) -> BoostedModel:
    """Load a classifier or regressor from a partition directory written by `export_store`."""
    exported_df = spark.read.parquet(model_path)
    *header, column_params = exported_df.select(
        *HEADER_COLUMNS, "column_params"
    ).first()
    nodes_df = exported_df.filter("node_no IS NOT NULL").select(NODE_SCHEMA.names)
    return model_from(NodeTable(Header(*header), nodes_df), **json.loads(column_params))


def add_node_paths(nodes_df: DataFrame) -> DataFrame:
    """Add a `route` column with the path from the root to each node, as a string of 'L' and 'R' steps."""

    def add_route_column(table: pa.Table) -> pa.Table:
        paths_by_node = {
            (tree.round_no, tree.class_no, node_no): "".join(
                "L" if is_left else "R" for _, is_left in steps
            )
            for tree in trees_from_arrow(table)
            for node_no, steps in tree.paths()
        }
        node_keys = zip(
            *(table[name].to_pylist() for name in ("round_no", "class_no", "node_no"))
        )
        return table.append_column(
            "route",
            pa.array([paths_by_node.get(key) for key in node_keys], pa.string()),
        )

    bucketed_df = nodes_df.withColumn(
        "tree_group", expr(f"round_no DIV {ROUNDS_PER_GROUP}")
    )
    schema = StructType(
        [*bucketed_df.schema.toNullable(), StructField("route", StringType())]
    )
    return (
        bucketed_df.groupBy("ensemble_id", "tree_group")
        .applyInArrow(add_route_column, schema)
        .drop("tree_group")
    )
