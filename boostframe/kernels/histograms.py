"""Per-partition aggregation for a training pass: gradient sums by tree node and feature bin.

A *request* specifies what a pass must compute for one model; see `Booster.request` for its fields.
"""

from collections.abc import Sequence
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from boostframe.ensemble import BINARY
from boostframe.kernels.cells import Batches, Block, serialize_block, unpack
from boostframe.kernels.objectives import compute_gradients, compute_losses
from boostframe.kernels.sampling import sample_row_counts

# Offsets into a model's result for a pass: the scalar sums come first, followed by the histograms.
TRAIN_LOSS, TRAIN_WEIGHT, VALID_LOSS, VALID_WEIGHT, SAMPLED_ROWS, FIRST_HISTOGRAM = (
    range(6)
)


def sum_blocks(batches: Batches, requests: Sequence[dict]) -> Batches:
    """Yield one row containing the partition's sums for all requests, concatenated."""
    request_sums = [np.zeros(request["size"]) for request in requests]
    for segment, block in unpack(batches):
        for request, sums in zip(requests, request_sums):
            if segment in request["first_margin"]:
                accumulate(segment, block, request, sums)
    yield _sums_to_batch(np.concatenate(request_sums))


def merge_sums(batches: Batches) -> Batches:
    yield _sums_to_batch(
        sum(
            np.frombuffer(entry.as_buffer())
            for batch in batches
            for entry in batch["sums"]
        )
    )


def update_blocks(batches: Batches, requests: Sequence[dict]) -> Batches:
    """Yield the blocks with the outputs of each request's new trees added to their margins."""
    for segment, block in unpack(batches):
        for request in requests:
            if segment in request["first_margin"]:
                apply_pending_updates(
                    segment,
                    block,
                    request,
                    BinReader(block["bins"], request["bin_counts"]),
                )
        yield serialize_block(segment, block)


class BinReader:
    """Reads one block's bins and caches joint bin indices for reuse across trees."""

    def __init__(self, bins: np.ndarray, bin_counts: Sequence[int]):
        self._bins = bins
        self._bin_counts = bin_counts
        self._joints = {}

    def route(self, subtree: tuple | int) -> np.ndarray | int:
        """Return the index of the leaf each cell reaches.

        A subtree is either a leaf index or a tuple of (feature, last left bin, missing left, left, right).
        """
        if not isinstance(subtree, tuple):
            return subtree
        feature_no, last_left_bin, missing_left, left, right = subtree
        feature_bins = self._bins[feature_no]
        left = self.route(left)
        right = self.route(right)
        # Subtracting 1 wraps the missing-value bin around to the maximum unsigned value.
        goes_left = (
            feature_bins <= last_left_bin
            if missing_left
            else feature_bins - 1 < last_left_bin
        )
        return right ^ (goes_left.astype(np.uint32) * (left ^ right))

    def joint(self, features: tuple[int, ...]) -> np.ndarray:
        """Return each cell's flat index into the joint bins of one or two features."""
        if features not in self._joints:
            first = self._bins[features[0]]
            last = self._bins[features[-1]]
            self._joints[features] = (
                first * self._bin_counts[features[1]] + last
                if len(features) == 2
                else last
            ).astype(np.intp)
        return self._joints[features]


def apply_pending_updates(
    segment: int, block: Block, request: dict, reader: BinReader
) -> np.ndarray:
    """Apply the model's pending lookup tables and trees to its margins in the block, in place. Return those margins."""
    offset = request["first_margin"][segment]
    margins = block["margins"][offset : offset + request["num_margins"]]
    for (class_no, features), lookup_table in request["new_tables"].items():
        margins[class_no] += lookup_table.take(reader.joint(features), mode="wrap")
    for class_no, tree, leaf_values in request["new_trees"]:
        margins[class_no] += np.array(leaf_values).take(reader.route(tree), mode="wrap")
    return margins


def accumulate(segment: int, block: Block, request: dict, sums: np.ndarray) -> None:
    """Add one block's losses and histograms for one model to `sums`."""
    task = request["task"]
    labels = block["labels"]
    row_counts = block["rows"]
    reader = BinReader(block["bins"], request["bin_counts"])
    margins = apply_pending_updates(segment, block, request, reader)
    class_weights = (
        1.0 + (request["positive_weight"] - 1.0) * labels if task == BINARY else 1.0
    )
    is_training = segment == request["train_segment"]
    if request["measure_loss"]:
        weights = row_counts * class_weights
        sums[TRAIN_LOSS if is_training else VALID_LOSS] += (
            weights * compute_losses(task, margins, labels)
        ).sum()
        sums[TRAIN_WEIGHT if is_training else VALID_WEIGHT] += weights.sum()
    if not is_training or not request["probes"]:
        return

    if request["subsample"] < 1:
        row_counts = sample_row_counts(
            block["hashes"], row_counts, request["subsample"], request["draw_seed"]
        )
    sums[SAMPLED_ROWS] += row_counts.sum()
    weights = row_counts * class_weights
    derivatives = [
        derivative * weights for derivative in compute_gradients(task, margins, labels)
    ]
    offset = FIRST_HISTOGRAM
    for class_no, tree, num_nodes, feature_groups in request["probes"]:
        leaf_indices = np.asarray(reader.route(tree), np.intp)
        for features in feature_groups:
            num_bins = prod(
                request["bin_counts"][feature_no] for feature_no in features
            )
            indices = (
                reader.joint(features) + leaf_indices * num_bins
                if leaf_indices.ndim
                else reader.joint(features)
            )
            size = num_nodes * num_bins
            for derivative in derivatives:
                sums[offset : offset + size] += np.bincount(
                    indices, derivative[class_no], size
                )[:size]
                offset += size


def _sums_to_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"task_no": [TaskContext.get().partitionId()], "sums": [sums.tobytes()]}
    )
