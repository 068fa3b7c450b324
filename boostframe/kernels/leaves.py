"""Vectorized leaf lookup for a batch of feature vectors across many trees.

Each tree's leaves are encoded as a bitmask spanning one or more machine words (lanes). For each feature, a lookup
table maps every bin between thresholds to the leaves still reachable from it. ANDing one mask per feature leaves
exactly one bit set per tree, so the cost is independent of depth (QuickScorer; Lucchese et al., SIGIR 2015).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from boostframe.ensemble import Tree

# Chunk size in elements (lanes x vectors), chosen so that intermediate arrays fit in the CPU cache.
STEP_SIZE = 1 << 16


class LeafIndex:
    """Leaf bitmask lookup tables for a group of trees."""

    def __init__(self, trees: Sequence[Tree], double_precision: bool):
        layouts = [_build_leaf_layout(tree) for tree in trees]
        max_leaves = max(len(leaves) for leaves, _ in layouts)
        bits = next((size for size in (8, 16, 32) if max_leaves <= size), 64)
        mask_dtype = np.dtype(f"uint{bits}")
        full_mask = (1 << bits) - 1

        lanes = []
        first_lanes = []
        splits = defaultdict(list)
        for tree, (leaves, child_masks) in zip(trees, layouts):
            first_lanes.append(len(lanes))
            for start in range(0, len(leaves), bits):
                for node_no, (left, right) in child_masks.items():
                    node = tree.nodes[node_no]
                    left = left >> start & full_mask
                    right = right >> start & full_mask
                    if left | right:
                        splits[node.feature_no].append(
                            (len(lanes), node.threshold, node.missing_left, left, right)
                        )
                lanes.append(
                    [
                        (leaf_no, tree.nodes[leaf_no].leaf_value)
                        for leaf_no in leaves[start : start + bits]
                    ]
                )

        self.first_lanes = np.array(first_lanes)
        self.all_leaves = np.array([(1 << len(lane)) - 1 for lane in lanes], mask_dtype)
        # A lane with no bit set maps to the trailing padding slot, which contributes zero.
        padded = np.array(
            [lane + [(0, 0.0)] * (bits + 1 - len(lane)) for lane in lanes]
        )
        self.node_numbers = padded[..., 0].astype(np.int32).ravel()
        self.leaf_values = padded[..., 1].ravel()
        self.offsets = np.arange(len(lanes)) * (bits + 1)
        float_dtype = np.float64 if double_precision else np.float32
        self.tables = {
            feature_no: _build_leaf_masks(
                feature_splits, mask_dtype, float_dtype, len(lanes)
            )
            for feature_no, feature_splits in splits.items()
        }

    def positions(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and its per-lane indices into `leaf_values` and `node_numbers`."""
        lookups = []
        for feature_no, (thresholds, table) in self.tables.items():
            values = features[feature_no]
            lookups.append(
                (table, np.searchsorted(thresholds, values) + np.isnan(values))
            )
        row_count = features.shape[1]
        chunk_size = max(1, STEP_SIZE // len(self.offsets))
        for start in range(0, row_count, chunk_size):
            rows = slice(start, min(start + chunk_size, row_count))
            reachable = np.tile(self.all_leaves, (rows.stop - start, 1))
            for table, bins in lookups:
                reachable &= table.take(bins[rows], axis=0)
            yield rows, np.bitwise_count(reachable - 1) + self.offsets


def _build_leaf_layout(tree: Tree) -> tuple[list[int], dict[int, list[int]]]:
    """Return the leaves in left-to-right order and the leaf bitmasks of each split's left and right subtrees."""
    leaves = []
    child_masks = defaultdict(lambda: [0, 0])
    for node_no, path in tree.paths():
        if tree.nodes[node_no].is_leaf:
            for split_no, went_left in path:
                child_masks[split_no][0 if went_left else 1] |= 1 << len(leaves)
            leaves.append(node_no)
    return leaves, child_masks


def _build_leaf_masks(
    splits: list[tuple], mask_dtype: np.dtype, float_dtype: type, lane_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature's sorted thresholds and reachable-leaf masks per bin; the last row is for missing values."""
    lanes, split_thresholds, missing_left, left, right = zip(*splits)
    lanes = np.array(lanes)
    left = np.array(left, mask_dtype)
    right = np.array(right, mask_dtype)
    thresholds, ranks = np.unique(
        np.array(split_thresholds, float_dtype), return_inverse=True
    )
    above, below = ~np.zeros((2, len(thresholds) + 1, lane_count), mask_dtype)
    missing_masks = ~np.zeros(lane_count, mask_dtype)
    np.bitwise_and.at(above, (ranks + 1, lanes), ~left)
    np.bitwise_and.at(below, (ranks, lanes), ~right)
    np.bitwise_and.at(missing_masks, lanes, ~np.where(missing_left, right, left))
    bin_masks = (
        np.bitwise_and.accumulate(above) & np.bitwise_and.accumulate(below[::-1])[::-1]
    )
    return thresholds, np.vstack([bin_masks, missing_masks])
