"""In-memory representation of a boosted model: its trees and the metadata needed to interpret their margins."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa

BINARY = "binary"
MULTICLASS = "multiclass"
REGRESSION = "regression"

NODE_SCHEMA = pa.schema(
    [
        ("round_no", pa.int32()),
        ("class_no", pa.int32()),
        ("node_no", pa.int32()),
        ("feature_no", pa.int32()),
        ("threshold", pa.float64()),
        ("missing_left", pa.bool_()),
        ("left_no", pa.int32()),
        ("right_no", pa.int32()),
        ("leaf_value", pa.float64()),
        ("gain", pa.float64()),
        ("cover", pa.float64()),
    ]
)


class Node(NamedTuple):
    """A split or leaf node. The defaults are the sentinel values used for leaves in a node table."""

    feature_no: int = -1
    threshold: float = 0.0
    missing_left: bool = False
    left_no: int = -1
    right_no: int = -1
    leaf_value: float = 0.0
    gain: float = 0.0
    cover: float = 0.0

    @property
    def is_leaf(self) -> bool:
        return self.feature_no < 0


class Tree(NamedTuple):
    """A decision tree with its nodes keyed by node number. Node 0 is the root."""

    round_no: int
    class_no: int
    nodes: Mapping[int, Node]

    @property
    def splits(self) -> dict[int, Node]:
        return {
            node_no: node for node_no, node in self.nodes.items() if not node.is_leaf
        }

    def storable(self) -> "Tree":
        """Return the tree, renumbering its nodes consecutively if they would overflow a node table's int32 columns."""
        if max(self.nodes) < 2**31:
            return self
        old_to_new = {
            old_no: new_no
            for new_no, old_no in enumerate([-1, *sorted(self.nodes)], -1)
        }
        nodes = {
            old_to_new[old_no]: node._replace(
                left_no=old_to_new[node.left_no], right_no=old_to_new[node.right_no]
            )
            for old_no, node in self.nodes.items()
        }
        return self._replace(nodes=nodes)

    def paths(self) -> Iterator[tuple[int, tuple[tuple[int, bool], ...]]]:
        """Yield each node number in preorder, with its path from the root as (split node number, went left) pairs."""
        stack = [(0, ())]
        while stack:
            node_no, path = stack.pop()
            if node_no not in self.nodes or len(path) >= len(self.nodes):
                raise ValueError(
                    f"the tree of round {self.round_no}, class {self.class_no} is not whole"
                )
            yield node_no, path
            node = self.nodes[node_no]
            if not node.is_leaf:
                stack.append((node.right_no, (*path, (node_no, False))))
                stack.append((node.left_no, (*path, (node_no, True))))


def trees_from_arrow(nodes: pa.Table) -> tuple[Tree, ...]:
    """Build trees from one ensemble's node rows, sorted by round and class."""
    nodes_by_tree = defaultdict(dict)
    for round_no, class_no, node_no, *fields in zip(
        *(nodes[name].to_pylist() for name in NODE_SCHEMA.names)
    ):
        nodes_by_tree[round_no, class_no][node_no] = Node(*fields)
    return tuple(Tree(*key, nodes_by_tree[key]) for key in sorted(nodes_by_tree))


@dataclass(frozen=True)
class Header:
    """An ensemble's prediction task and feature handling settings.

    Null, NaN and `missing_value` are treated as missing. Other values are rounded to 32-bit floats before being
    compared with a split threshold, unless `double_precision` is set.
    """

    task: str
    num_features: int
    num_margins: int = 1
    base_margin: float = 0.0
    missing_value: float = float("nan")
    double_precision: bool = False

    def __post_init__(self) -> None:
        if self.task not in (BINARY, MULTICLASS, REGRESSION):
            raise ValueError(f"unknown task {self.task!r}")
        if (self.task == MULTICLASS) != (self.num_margins > 1):
            raise ValueError(
                f"a {self.task} ensemble cannot have {self.num_margins} margins"
            )

    @property
    def num_classes(self) -> int | None:
        return {BINARY: 2, MULTICLASS: self.num_margins, REGRESSION: None}[self.task]


@dataclass(frozen=True)
class Ensemble:
    """A boosted tree ensemble. Each class's margin is the base margin plus the leaf values reached in its trees."""

    header: Header
    trees: tuple[Tree, ...] = ()

    @classmethod
    def from_arrow(cls, header: Header, nodes: pa.Table) -> "Ensemble":
        return cls(header, trees_from_arrow(nodes))

    def to_arrow(self) -> pa.Table:
        rows = [
            (tree.round_no, tree.class_no, node_no, *node)
            for tree in self.trees
            for node_no, node in sorted(tree.nodes.items())
        ]
        if not rows:
            return NODE_SCHEMA.empty_table()
        return pa.table([list(column) for column in zip(*rows)], schema=NODE_SCHEMA)

    @property
    def round_numbers(self) -> list[int]:
        return sorted({tree.round_no for tree in self.trees})

    @property
    def last_round(self) -> int:
        return max(self.round_numbers, default=0)

    def through_round(self, round_no: int) -> "Ensemble":
        """Return the ensemble truncated to the rounds up to and including `round_no`."""
        return replace(
            self, trees=tuple(tree for tree in self.trees if tree.round_no <= round_no)
        )

    def extended(self, trees: Iterable[Tree]) -> "Ensemble":
        """Return a copy with `trees` appended, offsetting their 1-based round numbers by `last_round`."""
        offset = self.last_round
        return replace(
            self,
            trees=(
                *self.trees,
                *(tree._replace(round_no=tree.round_no + offset) for tree in trees),
            ),
        )
