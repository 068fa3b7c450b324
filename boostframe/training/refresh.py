"""Refits leaf values on new data without changing the tree structure."""

from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from boostframe.ensemble import Ensemble
from boostframe.functions.columns import named
from boostframe.functions.tree_sql import double_literal_sql
from boostframe.functions.trees import chunk_ensemble
from boostframe.functions.vectors import as_array
from boostframe.operators.walking import (
    checkpoint_between_chunks,
    with_leaf_numbers,
    with_margins,
)
from boostframe.plans.lineage import materialize
from boostframe.sources.ensembles import NodeTable
from boostframe.training.exact import compute_derivatives
from boostframe.training.settings import Settings
from boostframe.training.validation import validate_cells

# Margins are checkpointed after this many trees, to keep query plans small.
TREES_PER_PLAN = 16


def refresh_leaves(
    rows: DataFrame,
    ensemble: Ensemble | NodeTable,
    settings: Settings,
    features: str = "features",
    label: str = "label",
) -> NodeTable:
    """Return the ensemble with refitted leaf values and covers, plus a `row_count` column of rows per leaf.

    The rows are scanned once per ensemble chunk and counted by the leaves they reach. Each round is then one
    aggregation of those counts, using margins from the refitted values of earlier rounds. Splits keep their
    original gains, and a leaf that no row reaches is set to 0.
    """
    header, node_dfs = ensemble.header, []
    if settings.task != header.task:
        raise ValueError(
            f"{settings.objective} cannot refresh a {header.task} ensemble"
        )
    features_col = as_array(rows, features).alias("features")
    label_col = named(label).cast("double").alias("label")
    rows = rows.select(features_col, label_col, lit(0.0).alias("margin"))
    for chunk in chunk_ensemble(ensemble):
        refreshed_chunk, row_counts = _refresh_part(rows, chunk.ensemble, settings)
        nodes = refreshed_chunk.to_arrow()
        node_keys = zip(nodes["round_no"].to_pylist(), nodes["node_no"].to_pylist())
        counts = pa.array(map(row_counts.get, node_keys), pa.int64())
        node_dfs.append(
            checkpoint_between_chunks(
                rows.sparkSession.createDataFrame(
                    nodes.append_column("row_count", counts)
                ),
                chunk,
            )
        )
        scored_df = with_margins(rows, refreshed_chunk).selectExpr(
            "features", "label", "margin + margins[0] AS margin"
        )
        rows = checkpoint_between_chunks(scored_df, chunk)
    return NodeTable(header, reduce(DataFrame.union, node_dfs))


def _refresh_part(
    examples_df: DataFrame, ensemble: Ensemble, settings: Settings
) -> tuple[Ensemble, dict[tuple[int, int], int]]:
    routed_df = with_leaf_numbers(examples_df, ensemble, "features", "leaves")
    counts_df = routed_df.groupBy("leaves", "label", "margin").agg(
        count("*").alias("rows")
    )
    cells_df = materialize(
        counts_df.withColumn("margin", col("margin") + ensemble.header.base_margin)
    )
    validate_cells(
        cells_df, ensemble.header, has_vector=col("leaves").isNotNull(), allow_none=True
    )

    trees, row_counts = [], {}
    stat_cols = [
        *compute_derivatives(
            settings, col("margin"), col("label"), col("rows")
        ).values(),
        col("rows"),
    ]
    for tree_idx, tree in enumerate(ensemble.trees):
        if tree_idx and tree_idx % TREES_PER_PLAN == 0:
            cells_df = materialize(cells_df)
        leaf_col = col("leaves")[tree_idx]
        leaf_stats = {
            node_no: stats
            for node_no, *stats in cells_df.groupBy(leaf_col)
            .agg(*map(F.sum, stat_cols))
            .collect()
        }
        nodes = {}
        for node_no, _ in reversed(list(tree.paths())):
            node = tree.nodes[node_no]
            if node.is_leaf:
                gradient, hessian, row_counts[tree.round_no, node_no] = leaf_stats.get(
                    node_no, (0.0, 0.0, 0)
                )
                nodes[node_no] = node._replace(
                    leaf_value=settings.leaf_value(gradient, hessian), cover=hessian
                )
            else:
                nodes[node_no] = node._replace(
                    cover=nodes[node.left_no].cover + nodes[node.right_no].cover
                )
        map_entries = ", ".join(
            f"{leaf_no}, {double_literal_sql(node.leaf_value)}"
            for leaf_no, node in nodes.items()
            if node.is_leaf
        )
        cells_df = cells_df.withColumn(
            "margin", col("margin") + expr(f"map({map_entries})")[leaf_col]
        )
        trees.append(tree._replace(nodes=nodes))
    return replace(ensemble, trees=tuple(trees)), row_counts
