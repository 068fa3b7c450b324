"""Compile small trees to Spark SQL expressions, which run as generated code inside the JVM."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np

from boostframe.ensemble import Ensemble, Header, Node

# Each split generates about 85 bytes of bytecode, and the JVM does not JIT-compile methods over 8,000 bytes.
MOST_GENERATED_SPLITS = 64


def fits_codegen_limit(ensemble: Ensemble) -> bool:
    return (
        0
        < sum(max(len(tree.nodes) // 2, 1) for tree in ensemble.trees)
        <= MOST_GENERATED_SPLITS
    )


def double_literal_sql(value: float) -> str:
    """Return SQL for a double constant with exactly this value, including infinities and NaN."""
    return f"double('{float(value)!r}')"


def slot_name(slot: int) -> str:
    """Return the column name under which the tree expressions expect a feature's `feature_value_sql` result."""
    return f"_slot_{slot}"


def feature_value_sql(header: Header, slot: int, vector: str = "features") -> str:
    """Return SQL that reads one feature from an array column, rounded to the model's precision and null if missing."""
    value_sql = f"nanvl(get({vector}, {slot}), NULL)"
    if not np.isnan(header.missing_value):
        value_sql = f"nullif({value_sql}, {double_literal_sql(header.missing_value)})"
    return value_sql if header.double_precision else f"double(float({value_sql}))"


def leaf_number_sql(header: Header, nodes: Mapping[int, Node]) -> str:
    return _traversal_sql(header, nodes, str)


def leaf_position_sql(
    header: Header, nodes: Mapping[int, Node], leaves: Sequence[int]
) -> str:
    """Return SQL for the index in `leaves` of the leaf a row reaches, or -1 if it is not listed.

    Unlike a node number, the index does not overflow in deep trees.
    """
    leaf_indices = {node_no: str(index) for index, node_no in enumerate(leaves)}
    return _traversal_sql(
        header, nodes, lambda node_no: leaf_indices.get(node_no, "-1")
    )


def leaf_value_sql(header: Header, nodes: Mapping[int, Node]) -> str:
    return _traversal_sql(
        header, nodes, lambda node_no: double_literal_sql(nodes[node_no].leaf_value)
    )


def margins_sql(ensemble: Ensemble) -> str:
    terms = [
        [double_literal_sql(ensemble.header.base_margin)]
        for _ in range(ensemble.header.num_margins)
    ]
    for tree in ensemble.trees:
        terms[tree.class_no].append(leaf_value_sql(ensemble.header, tree.nodes))
    return f"array({', '.join(map(' + '.join, terms))})"


def _traversal_sql(
    header: Header,
    nodes: Mapping[int, Node],
    render_leaf: Callable[[int], str],
    node_no: int = 0,
) -> str:
    node = nodes[node_no]
    if node.is_leaf:
        return render_leaf(node_no)
    left, right = (
        _traversal_sql(header, nodes, render_leaf, child_no)
        for child_no in (node.left_no, node.right_no)
    )
    threshold = double_literal_sql(
        node.threshold if header.double_precision else np.float32(node.threshold)
    )
    # A comparison with null is never true, so missing values take the else branch.
    if node.missing_left:
        return f"IF({slot_name(node.feature_no)} > {threshold}, {right}, {left})"
    return f"IF({slot_name(node.feature_no)} <= {threshold}, {left}, {right})"
