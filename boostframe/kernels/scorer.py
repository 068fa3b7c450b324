"""Scores batches of feature vectors with a tree ensemble."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from boostframe.ensemble import Ensemble
from boostframe.kernels.leaves import LeafIndex
from boostframe.kernels.matrices import to_feature_major, to_bags, to_lists, to_matrix
from boostframe.kernels.objectives import outputs
from boostframe.kernels.pairs import Cuts, PairTables, fold, to_bins

# Index size is quadratic in the number of leaves, so large ensembles are split across several indexes.
LEAVES_PER_INDEX = 8192
# Caps the size of the pair tables relative to the ensemble, whose own size is checked separately.
TABLE_ENTRIES_PER_NODE = 64


class Scorer:
    """An ensemble with precomputed lookup tables for batch scoring. Methods produce one result per input vector."""

    def __init__(self, ensemble: Ensemble):
        self.header = ensemble.header
        self.tree_count = len(ensemble.trees)
        round_positions = {
            round_no: position
            for position, round_no in enumerate(ensemble.round_numbers)
        }
        self.round_count = len(round_positions)
        self.tree_rounds = np.array(
            [round_positions[tree.round_no] for tree in ensemble.trees], np.intp
        )
        self.tree_classes = np.array(
            [tree.class_no for tree in ensemble.trees], np.intp
        )
        self.indexes = [
            (
                np.array(group),
                LeafIndex(
                    [ensemble.trees[tree_no] for tree_no in group],
                    self.header.double_precision,
                ),
            )
            for group in _group_trees(ensemble)
        ]
        self.cuts, self.tables = _build_pair_tables(ensemble)

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        features = to_feature_major(
            matrix, self.header.missing_value, self.header.double_precision
        )
        margins = np.full(
            (len(matrix), self.header.num_margins), float(self.header.base_margin)
        )
        if self.tables:
            bins = list(map(to_bins, features, self.cuts))
            for (class_no, feature_nos), table in self.tables.items():
                flat_indices = (
                    bins[feature_nos[0]] * table.shape[1] + bins[feature_nos[1]]
                    if len(feature_nos) == 2
                    else bins[feature_nos[0]]
                )
                margins[:, class_no] += table.take(flat_indices, mode="wrap")
            return margins
        for tree_nos, index in self.indexes:
            classes, first_trees = np.unique(
                self.tree_classes[tree_nos], return_index=True
            )
            first_lanes = index.first_lanes[first_trees]
            for rows, positions in index.positions(features):
                values = index.leaf_values.take(positions, mode="wrap")
                margins[rows, classes] += np.add.reduceat(values, first_lanes, axis=1)
        return margins

    def outputs(self, matrix: np.ndarray) -> np.ndarray:
        return self._linked(self.margins(matrix))

    def leaf_numbers(self, matrix: np.ndarray) -> np.ndarray:
        return self._per_tree(
            matrix, [index.node_numbers for _, index in self.indexes], np.int32
        )

    def leaf_values(self, matrix: np.ndarray) -> np.ndarray:
        return self._per_tree(
            matrix, [index.leaf_values for _, index in self.indexes], np.float64
        )

    def staged_margins(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each boosting round, with one row per class."""
        values = np.ascontiguousarray(self.leaf_values(matrix).T)
        margins = np.full(
            (self.header.num_margins, len(matrix)), float(self.header.base_margin)
        )
        for position in range(self.round_count):
            margins = margins.copy()
            for tree_no in np.flatnonzero(self.tree_rounds == position):
                margins[self.tree_classes[tree_no]] += values[tree_no]
            yield margins

    def bags(
        self,
        bags: pa.Array,
        as_margins: bool,
        fill_value: float,
        prior_margins: pa.Array | None = None,
    ) -> pa.Array:
        """Score the vectors in each bag, preserving their positions and adding any `prior_margins` of earlier trees."""
        matrix, valid_mask = to_matrix(
            bags.flatten(), self.header.num_features, fill_value
        )
        margins = self.margins(matrix)
        if prior_margins is not None:
            margins += (
                prior_margins.flatten().flatten().to_numpy().reshape(margins.shape)
            )
        return to_bags(
            to_lists(margins if as_margins else self._linked(margins), valid_mask), bags
        )

    def _linked(self, margins: np.ndarray) -> np.ndarray:
        return outputs(self.header.task, np.ascontiguousarray(margins.T)).T.astype(
            np.float32
        )

    def _per_tree(
        self, matrix: np.ndarray, leaf_arrays: list[np.ndarray], dtype: type
    ) -> np.ndarray:
        features = to_feature_major(
            matrix, self.header.missing_value, self.header.double_precision
        )
        results = np.empty((len(matrix), self.tree_count), dtype)
        for (tree_nos, index), leaf_array in zip(self.indexes, leaf_arrays):
            for rows, positions in index.positions(features):
                values = leaf_array.take(positions, mode="wrap")
                one_lane_per_tree = values.shape[1] == len(tree_nos)
                results[rows, tree_nos] = (
                    values
                    if one_lane_per_tree
                    else np.add.reduceat(values, index.first_lanes, axis=1)
                )
        return results


def score_bags_by_id(
    scorers: Mapping[int, Scorer],
    ids: pa.Array,
    bags: pa.Array,
    as_margins: bool,
    fill_value: float,
):
    """Score each bag with the scorer for its ensemble id, returning null where the id is null or unknown."""
    result_type = pa.list_(pa.list_(pa.float64() if as_margins else pa.float32()))
    encoded = ids.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    chunks = [pa.nulls(1, result_type)]
    result_indices = np.zeros(len(ids), np.int64)
    offset = 1
    for code, ensemble_id in enumerate(encoded.dictionary.to_pylist()):
        if ensemble_id in scorers:
            rows = np.flatnonzero(codes == code)
            chunks.append(
                scorers[ensemble_id].bags(bags.take(rows), as_margins, fill_value)
            )
            result_indices[rows] = np.arange(offset, offset + len(rows))
            offset += len(rows)
    return pa.concat_arrays(chunks).take(result_indices)


def _build_pair_tables(ensemble: Ensemble) -> tuple[Cuts, PairTables]:
    """Build cuts and pair tables from the split thresholds; both are empty if trees are too deep or tables too large."""
    header, tables = ensemble.header, {}
    thresholds = [[] for _ in range(header.num_features)]
    for tree in ensemble.trees:
        for split in tree.splits.values():
            thresholds[split.feature_no].append(split.threshold)
    cuts = [
        np.unique(
            np.array(values, np.float64 if header.double_precision else np.float32)
        )
        for values in thresholds
    ]
    max_entries = TABLE_ENTRIES_PER_NODE * sum(
        len(tree.nodes) for tree in ensemble.trees
    )
    for tree in ensemble.trees:
        if (
            not fold(tree, cuts, tables, max_entries)
            or sum(map(np.size, tables.values())) > max_entries
        ):
            return [], {}
    return cuts, tables


def _group_trees(ensemble: Ensemble) -> Iterator[list[int]]:
    """Yield tree indices, ordered by class, in groups of about `LEAVES_PER_INDEX` leaves."""
    group, leaf_count = [], 0
    for tree_no, tree in sorted(
        enumerate(ensemble.trees), key=lambda entry: entry[1].class_no
    ):
        group.append(tree_no)
        leaf_count += (len(tree.nodes) + 1) // 2
        if leaf_count >= LEAVES_PER_INDEX:
            yield group
            group, leaf_count = [], 0
    if group:
        yield group
