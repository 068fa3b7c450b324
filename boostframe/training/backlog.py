"""Trees not yet applied to the stored margins, kept in the form that is cheapest for a task to apply."""

from boostframe.ensemble import Tree
from boostframe.kernels.pairs import Cuts, PairTables, fold
from boostframe.training.binning import to_binned_tree

# The backlog is sent to the executors on every pass, so its lookup tables are kept small.
MAX_TABLE_ENTRIES = 4096


class TreeBacklog:
    """Accumulates pending trees, summing shallow ones into lookup tables and storing deeper ones individually.

    For trees of depth 2, the backlog stops growing once every feature pair in use has a table, so the margins
    of a dataset with few features never need to be rewritten.
    """

    def __init__(self, cuts: Cuts):
        self._cuts = cuts
        self.tables: PairTables = {}
        self.trees: list[tuple[int, tuple | int, list[float]]] = []

    def __len__(self) -> int:
        return len(self.tables) + len(self.trees)

    def add(self, tree: Tree) -> None:
        if not fold(tree, self._cuts, self.tables, MAX_TABLE_ENTRIES):
            leaf_ids = [node_no for node_no, node in tree.nodes.items() if node.is_leaf]
            binned_tree = to_binned_tree(
                tree.nodes,
                self._cuts,
                {node_no: leaf_index for leaf_index, node_no in enumerate(leaf_ids)},
            )
            self.trees.append(
                (
                    tree.class_no,
                    binned_tree,
                    [tree.nodes[node_no].leaf_value for node_no in leaf_ids],
                )
            )
