"""Bin edge computation and aggregation of rows into cells: the only two training steps that scan every row."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, xxhash64

from boostframe.ensemble import Header, Node
from boostframe.functions.tree_sql import feature_value_sql
from boostframe.kernels.matrices import to_feature_major, to_matrix
from boostframe.kernels.pairs import Cuts, to_bins
from boostframe.plans.quantiles import compute_cut_points
from boostframe.training.settings import Settings

# The last cut point of every feature. Splitting there separates missing values from all others.
MAX_CUT_VALUE = float(np.finfo(np.float32).max)


def to_binned_tree(
    nodes: Mapping[int, Node],
    cuts: Cuts,
    leaf_indices: Mapping[int, int],
    node_no: int = 0,
) -> tuple | int:
    """Convert a tree to the binned form that tasks use to route cells. Unlisted leaves map to `len(leaf_indices)`."""
    node = nodes[node_no]
    if node.is_leaf:
        return leaf_indices.get(node_no, len(leaf_indices))
    left = to_binned_tree(nodes, cuts, leaf_indices, node.left_no)
    right = to_binned_tree(nodes, cuts, leaf_indices, node.right_no)
    if left == right:
        return left
    return (
        node.feature_no,
        bisect_left(cuts[node.feature_no], node.threshold) + 1,
        node.missing_left,
        left,
        right,
    )


def compute_bin_edges(
    examples_df: DataFrame,
    header: Header,
    settings: Settings,
    segments: Collection[int],
) -> dict[int, Cuts]:
    """Compute the distinct quantiles of every feature, independently for each segment."""
    feature_cols = [
        expr(feature_value_sql(header, feature_idx))
        for feature_idx in range(header.num_features)
    ]
    train_df = examples_df.filter(col("segment").isin(*segments))
    cut_points_df = compute_cut_points(
        train_df, feature_cols, settings.max_bin, settings.sketch_eps, ["segment"]
    )
    cut_values = defaultdict(set)
    for segment, feature_no, value in cut_points_df.select(
        "segment", "feature_no", "cut_value"
    ).collect():
        cut_values[segment, feature_no].add(value)
    return {
        segment: [
            sorted(cut_values[segment, feature_idx] | {MAX_CUT_VALUE})
            for feature_idx in range(header.num_features)
        ]
        for segment in segments
    }


def bin_and_count_rows(
    examples_df: DataFrame, header: Header, segment_cuts: Mapping[int, Cuts]
) -> DataFrame:
    """Bin the features and count identical rows. `bins` is null for a vector of the wrong length.

    Each output row is a cell: a group of rows that no tree can distinguish. Training on cells weighted by row count
    gives the same model as training on rows. With few features, the number of cells stops growing with the data.
    """
    bin_edges = {
        segment: [np.array(feature_cuts) for feature_cuts in cuts]
        for segment, cuts in segment_cuts.items()
    }

    @arrow_udf("binary")
    def bin_vectors(segments: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix, valid_mask = to_matrix(vectors, header.num_features)
        features = to_feature_major(
            matrix, header.missing_value, header.double_precision
        )
        row_segments = segments.to_numpy()[valid_mask]
        bins = np.empty(features.shape, np.uint16)
        for segment in np.unique(row_segments):
            row_indices = np.flatnonzero(row_segments == segment)
            for feature_no, feature_edges in enumerate(bin_edges[segment]):
                bins[feature_no, row_indices] = to_bins(
                    features[feature_no].take(row_indices), feature_edges
                )
        offsets = np.concatenate(
            [[0], np.cumsum(valid_mask * bins.itemsize * len(bins))]
        ).astype(np.int32)
        buffers = [
            np.packbits(valid_mask, bitorder="little"),
            offsets,
            bins.T.tobytes(),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(valid_mask), [pa.py_buffer(buffer) for buffer in buffers]
        )

    binned_df = examples_df.withColumn("bins", bin_vectors("segment", "features")).drop(
        "features"
    )
    return binned_df.groupBy(binned_df.columns).agg(
        count("*").alias("rows"), xxhash64(*binned_df.columns).alias("hash")
    )
