"""Brute-force reference implementations of the library's algorithms that share no code with it."""

import math
from itertools import permutations

import numpy as np
import pandas as pd


def find_leaf(nodes, vector, missing_value=math.nan, precision=np.float32):
    """Traverse the tree and return the node number of the leaf that `vector` reaches."""
    node_no = 0
    while nodes[node_no].feature_no >= 0:
        node_no = _select_child(nodes[node_no], vector, missing_value, precision)
    return node_no


def _select_child(node, vector, missing_value=math.nan, precision=np.float32):
    value = vector[node.feature_no]
    if value is None or math.isnan(value) or value == missing_value:
        return node.left_no if node.missing_left else node.right_no
    return (
        node.left_no if precision(value) <= precision(node.threshold) else node.right_no
    )


def margins(ensemble, vector):
    metadata = ensemble.header
    sums = [metadata.base_margin] * metadata.num_margins
    for tree in ensemble.trees:
        leaf_no = find_leaf(
            tree.nodes,
            vector,
            metadata.missing_value,
            np.float64 if metadata.double_precision else np.float32,
        )
        sums[tree.class_no] += tree.nodes[leaf_no].leaf_value
    return sums


def shapley(ensemble, vector):
    """Return the bias and Shapley values: each feature's mean marginal contribution over all feature permutations."""

    def expected_value(nodes, node_no, coalition):
        node = nodes[node_no]
        if node.feature_no < 0:
            return node.leaf_value
        if node.feature_no in coalition:
            return expected_value(
                nodes,
                _select_child(node, vector, ensemble.header.missing_value),
                coalition,
            )
        children = (node.left_no, node.right_no)
        return sum(
            nodes[child_no].cover * expected_value(nodes, child_no, coalition)
            for child_no in children
        ) / sum(nodes[child_no].cover for child_no in children)

    cache = {}

    def coalition_value(coalition):
        if coalition not in cache:
            cache[coalition] = ensemble.header.base_margin + sum(
                expected_value(tree.nodes, 0, coalition) for tree in ensemble.trees
            )
        return cache[coalition]

    orderings = list(permutations(range(len(vector))))
    contributions = np.zeros(len(vector))
    for ordering in orderings:
        for position, feature_no in enumerate(ordering):
            contributions[feature_no] += coalition_value(
                frozenset(ordering[: position + 1])
            ) - coalition_value(frozenset(ordering[:position]))
    return coalition_value(frozenset()), contributions / len(orderings)


def sigmoid(margin):
    return 1 / (1 + np.exp(-np.asarray(margin)))


def softmax(logits):
    weights = np.exp(logits)
    return weights / weights.sum(axis=-1, keepdims=True)


def auc(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def log_loss(probabilities, labels):
    probabilities = np.asarray(probabilities)
    if probabilities.ndim == 1:
        probabilities = np.column_stack([1 - probabilities, probabilities])
    return -np.log(
        probabilities[np.arange(len(probabilities)), np.asarray(labels, int)]
    ).mean()


def quantile_cuts(values, num_bins):
    non_missing = np.sort(values[~np.isnan(values)])
    return (
        [
            non_missing[-(-k * len(non_missing) // num_bins) - 1]
            for k in range(1, num_bins)
        ]
        if len(non_missing)
        else []
    )


def boost(
    x,
    y,
    *,
    rounds,
    depth,
    classes=2,
    cuts=None,
    rate=0.1,
    l2=1,
    l1=0,
    gamma=0,
    min_weight=1,
    clip=np.inf,
    weight=1,
    start=0.0,
):
    """Run greedy gradient boosting on a matrix and return the trees and final margins. `classes=None` is regression.

    Each tree maps node numbers to (feature, threshold, missing left, gain, cover) or (leaf value, cover).
    """

    def soft_threshold(g):
        return np.sign(g) * np.maximum(np.abs(g) - l1, 0)

    def grow_tree(tree, node_no, rows, g, h, margin, remaining_depth):
        total_g, total_h, candidates = g[rows].sum(), h[rows].sum(), []
        for feature in range(x.shape[1] if remaining_depth else 0):
            non_missing = rows[~np.isnan(x[rows, feature])]
            non_missing, missing = non_missing[
                np.argsort(x[non_missing, feature])
            ], np.setdiff1d(rows, non_missing)
            thresholds = np.unique(
                x[non_missing, feature] if cuts is None else cuts[feature]
            )
            counts = np.searchsorted(x[non_missing, feature], thresholds, "right")
            thresholds, counts = thresholds[counts > 0], counts[counts > 0]
            for missing_left in (True, False):
                left_g, left_h, left_n = (
                    np.append(0, np.cumsum(stat[non_missing]))[counts]
                    + missing_left * stat[missing].sum()
                    for stat in (g, h, np.ones(len(g)))
                )
                is_valid = (
                    (np.minimum(left_h, total_h - left_h) >= min_weight)
                    & (0 < left_n)
                    & (left_n < len(rows))
                )
                left_g = left_g[is_valid]
                left_h = left_h[is_valid]
                child_scores = soft_threshold(left_g) ** 2 / (
                    left_h + l2
                ) + soft_threshold(total_g - left_g) ** 2 / (total_h - left_h + l2)
                gains = (
                    child_scores - soft_threshold(total_g) ** 2 / (total_h + l2)
                ) / 2
                candidates += [
                    (feature, cut, not missing_left, gain)
                    for cut, gain in zip(thresholds[is_valid], gains)
                ]
        best_gain = max((gain for *_, gain in candidates), default=-np.inf)
        if best_gain <= gamma:
            tree[node_no] = (
                rate * np.clip(-soft_threshold(total_g) / (total_h + l2), -clip, clip),
                total_h,
            )
            margin[rows] += tree[node_no][0]
            return tree
        feature, threshold, missing_right, gain = min(
            split for split in candidates if split[3] >= best_gain * (1 - 1e-9)
        )
        tree[node_no] = (feature, threshold, not missing_right, gain, total_h)
        left_mask = np.where(
            np.isnan(x[rows, feature]), not missing_right, x[rows, feature] <= threshold
        )
        grow_tree(
            tree, 2 * node_no + 1, rows[left_mask], g, h, margin, remaining_depth - 1
        )
        return grow_tree(
            tree, 2 * node_no + 2, rows[~left_mask], g, h, margin, remaining_depth - 1
        )

    margin_matrix = np.zeros((len(y), classes if (classes or 0) > 2 else 1)) + start
    trees = []
    for _ in range(rounds):
        if classes is None:
            g, h = margin_matrix - y[:, None], np.ones_like(margin_matrix)
        elif classes == 2:
            p = sigmoid(margin_matrix)
            weights = np.where(y == 1, weight, 1)[:, None]
            g, h = weights * (p - y[:, None]), weights * p * (1 - p)
        else:
            p = softmax(margin_matrix)
            g, h = p - (y[:, None] == np.arange(classes)), p * (1 - p)
        for k in range(margin_matrix.shape[1]):
            trees.append(
                grow_tree(
                    {},
                    0,
                    np.arange(len(y)),
                    g[:, k],
                    h[:, k],
                    margin_matrix[:, k],
                    depth,
                )
            )
    return trees, margin_matrix
