"""Represents shallow trees as sums of pairwise lookup tables.

A leaf of a depth-2 tree depends on at most two features. Any number of such leaves can therefore be summed into one
table per class and feature pair, so scoring costs one lookup per table instead of one traversal per tree.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np

from boostframe.ensemble import Node, Tree

# Ascending cut points for each feature. Bin 0 holds missing values, bin k has cut k (1-based) as its inclusive
# upper bound, and the last bin holds values above all cuts.
Cuts = Sequence[Sequence[float]]
# Bin-indexed lookup tables, keyed by class and a tuple of one or two features.
PairTables = dict[tuple[int, tuple[int, ...]], np.ndarray]


def bin_count(feature_cuts: Sequence[float]) -> int:
    return len(feature_cuts) + 2


def to_bins(values: np.ndarray, feature_cuts: np.ndarray) -> np.ndarray:
    return (np.searchsorted(feature_cuts, values) + 1) * ~np.isnan(values)


def left_bin_mask(split: Node, cuts: Cuts) -> np.ndarray:
    """Return a boolean mask of the feature bins that the split routes to its left child."""
    return np.concatenate(
        [
            [split.missing_left],
            np.asarray(cuts[split.feature_no]) <= split.threshold,
            [False],
        ]
    )


def fold(tree: Tree, cuts: Cuts, tables: PairTables, max_entries: int) -> bool:
    """Accumulate the tree's leaf values into `tables` in place and return True.

    Return False and leave `tables` unchanged if any leaf depends on more than two features or needs a table
    larger than `max_entries`.
    """
    leaf_paths = {
        node_no: path for node_no, path in tree.paths() if tree.nodes[node_no].is_leaf
    }
    shapes = {}
    for node_no, path in leaf_paths.items():
        features = sorted(
            {tree.nodes[split_no].feature_no for split_no, _ in path} or {0}
        )
        shapes[node_no] = {
            feature_no: bin_count(cuts[feature_no]) for feature_no in features
        }
        if len(features) > 2 or math.prod(shapes[node_no].values()) > max_entries:
            return False
    for node_no, shape in shapes.items():
        bin_masks = {
            feature_no: np.ones(count, bool) for feature_no, count in shape.items()
        }
        for split_no, went_left in leaf_paths[node_no]:
            split = tree.nodes[split_no]
            bin_masks[split.feature_no] &= left_bin_mask(split, cuts) == went_left
        key = (tree.class_no, tuple(shape))
        leaf_value = tree.nodes[node_no].leaf_value
        tables[key] = tables.get(key, 0.0) + reduce(
            np.multiply.outer, bin_masks.values(), leaf_value
        )
    return True
