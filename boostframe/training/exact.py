"""Exact greedy boosting: every distinct feature value is a candidate threshold."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    size,
)

from boostframe.ensemble import BINARY, MULTICLASS, Ensemble, Header, Node, Tree
from boostframe.functions.columns import named
from boostframe.functions.links import sigmoid
from boostframe.functions.tree_sql import (
    double_literal_sql,
    leaf_position_sql,
    leaf_value_sql,
    slot_name,
    feature_value_sql,
)
from boostframe.functions.vectors import as_array
from boostframe.plans.lineage import materialize
from boostframe.plans.running import SLICE_COL, add_running_totals
from boostframe.training.settings import TIE_TOLERANCE, Settings
from boostframe.training.validation import validate_cells, infer_feature_count

# Margins are checkpointed once their expression exceeds this many splits, to keep the generated code small.
SPLITS_PER_PLAN = 32

_SLICE_KEYS = ("node_no", "feature_no", SLICE_COL)


def compute_derivatives(
    settings: Settings, margin: Column, label: Column, rows: Column
) -> dict[str, Column]:
    """Return the `gradient` and `hessian` columns of a single-margin objective, weighted by the row count `rows`."""
    if settings.task == MULTICLASS:
        raise ValueError("this method supports binary and regression objectives")
    if settings.task != BINARY:
        return {"gradient": rows * (margin - label), "hessian": rows.cast("double")}
    probability = sigmoid(margin)
    weight = rows * (1.0 + (settings.scale_pos_weight - 1.0) * label)
    return {
        "gradient": weight * (probability - label),
        "hessian": weight * probability * (1.0 - probability),
    }


def find_best_splits(
    cells_df: DataFrame,
    feature_cols: Sequence[Column],
    settings: Settings,
    per: Sequence[str],
) -> DataFrame:
    """Find the best split in each group. The grouping key `per` is ["node_no"] or ["node_no", "feature_no"].

    `cells_df` has node_no, gradient, hessian and rows; `feature_cols` are null for missing values. The result
    has feature_no, threshold, missing_left, gain, and left_ and right_ sums of gradient, hessian and rows. Ties are
    broken by lowest feature, lowest threshold, then missing left.
    """
    stat_cols = ("gradient", "hessian", "rows")
    value_stats_df = (
        cells_df.select(
            "node_no",
            *stat_cols,
            posexplode(array(*feature_cols)).alias("feature_no", "threshold"),
        )
        .groupBy("node_no", "feature_no", "threshold")
        .agg(
            *(
                expr(f"IF(threshold IS NULL, 0, sum({name})) AS {name}")
                for name in stat_cols
            ),
            *(
                expr(f"IF(threshold IS NULL, sum({name}), 0) AS missing_{name}")
                for name in stat_cols
            ),
        )
    )
    totals_df = add_running_totals(
        value_stats_df,
        ["node_no", "feature_no"],
        [col("threshold")],
        value_stats_df.columns[3:],
    )
    candidates_df = (
        totals_df.filter("threshold IS NOT NULL")
        .selectExpr("*", "explode(array(true, false)) AS missing_left")
        .selectExpr(
            *_SLICE_KEYS,
            "threshold",
            "missing_left",
            *(
                f"{name}_upto + IF(missing_left, missing_{name}_total, 0) AS left_{name}"
                for name in stat_cols
            ),
            *(
                f"{name}_total - {name}_upto + IF(missing_left, 0, missing_{name}_total) AS right_{name}"
                for name in stat_cols
            ),
        )
        .filter(
            f"right_rows > 0 AND least(left_hessian, right_hessian) >= {double_literal_sql(settings.min_child_weight)}"
        )
        .withColumn("gain", _split_gain(settings))
    )
    # Pre-filter per slice to keep the final window small: a tie with the overall best also ties with its slice's best.
    slice_best_df = _filter_near_best_splits(candidates_df, _SLICE_KEYS).drop(SLICE_COL)
    tiebreak_window = Window.partitionBy(*per).orderBy(
        "feature_no", "threshold", desc("missing_left")
    )
    ranked_df = _filter_near_best_splits(slice_best_df, per).withColumn(
        "place", row_number().over(tiebreak_window)
    )
    return ranked_df.filter("place = 1").drop("place")


def train_exact(
    rows: DataFrame,
    settings: Settings,
    features: str = "features",
    label: str = "label",
) -> Ensemble:
    """Train a binary or regression ensemble on unrounded doubles, calling `find_best_splits` once per tree level."""
    unsupported_settings = (
        "subsample",
        "colsample_bytree",
        "colsample_bylevel",
        "early_stopping_rounds",
        "checkpoint_path",
    )
    if overridden := [
        name
        for name in unsupported_settings
        if getattr(settings, name) != getattr(Settings, name)
    ]:
        raise ValueError(f"exact training does not support {overridden}")
    if settings.task == MULTICLASS:
        raise ValueError("exact training supports binary and regression objectives")
    settings = replace(settings, double_precision=True)
    header = settings.header(infer_feature_count(rows, features))
    examples_df = rows.select(
        as_array(rows, features).alias("features"),
        named(label).cast("double").alias("label"),
    )
    feature_cols = [
        expr(feature_value_sql(header, feature_no)).alias(slot_name(feature_no))
        for feature_no in range(header.num_features)
    ]
    counts_df = examples_df.groupBy(
        "label", size("features").alias("width"), *feature_cols
    ).agg(count("*").alias("rows"))
    cells_df = materialize(counts_df.withColumn("margin", lit(header.base_margin)))
    validate_cells(cells_df, header, has_vector=col("width") == header.num_features)

    trees, splits_in_plan = [], 0
    for round_no in range(1, settings.num_round + 1):
        if splits_in_plan > SPLITS_PER_PLAN:
            cells_df = materialize(cells_df)
            splits_in_plan = 0
        tree = Tree(round_no, 0, _grow_tree(cells_df, header, settings))
        cells_df = cells_df.withColumn(
            "margin", expr(f"margin + {leaf_value_sql(header, tree.nodes)}")
        )
        splits_in_plan += max(len(tree.splits), 1)
        trees.append(tree.storable())
    return Ensemble(header, tuple(trees))


def _grow_tree(
    cells_df: DataFrame, header: Header, settings: Settings
) -> dict[int, Node]:
    def make_leaf(gradient: float, hessian: float) -> Node:
        return Node(leaf_value=settings.leaf_value(gradient, hessian), cover=hessian)

    cells_df = cells_df.withColumns(
        compute_derivatives(settings, col("margin"), col("label"), col("rows"))
    )
    feature_cols = [
        col(slot_name(feature_no)) for feature_no in range(header.num_features)
    ]
    nodes, open_nodes = {0: Node()}, [0]
    for _ in range(settings.max_depth):
        level_nodes, open_nodes = open_nodes, []
        routed_df = cells_df.withColumn(
            "node_no", expr(leaf_position_sql(header, nodes, level_nodes))
        )
        splits_df = find_best_splits(
            routed_df.filter("node_no >= 0"), feature_cols, settings, ["node_no"]
        )
        for split in splits_df.filter(col("gain") > settings.gamma).collect():
            node_no = level_nodes[split.node_no]
            left_no = 2 * node_no + 1
            right_no = 2 * node_no + 2
            nodes[left_no] = make_leaf(split.left_gradient, split.left_hessian)
            nodes[right_no] = make_leaf(split.right_gradient, split.right_hessian)
            cover = split.left_hessian + split.right_hessian
            nodes[node_no] = Node(
                split.feature_no,
                split.threshold,
                split.missing_left,
                left_no,
                right_no,
                gain=split.gain,
                cover=cover,
            )
            open_nodes += [left_no, right_no]
        if not open_nodes:
            break
    return (
        nodes
        if len(nodes) > 1
        else {0: make_leaf(*cells_df.agg(F.sum("gradient"), F.sum("hessian")).first())}
    )


def _split_gain(settings: Settings) -> Column:
    def score_sql(gradient: str, hessian: str) -> str:
        l1_gradient = (
            f"greatest(abs({gradient}) - {double_literal_sql(settings.reg_alpha)}, 0)"
        )
        return f"try_divide({l1_gradient} * {l1_gradient}, {hessian} + {double_literal_sql(settings.reg_lambda)})"

    children_score = f"{score_sql('left_gradient', 'left_hessian')} + {score_sql('right_gradient', 'right_hessian')}"
    return expr(
        f"({children_score} - {score_sql('left_gradient + right_gradient', 'left_hessian + right_hessian')}) / 2"
    )


def _filter_near_best_splits(
    candidates_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    return (
        candidates_df.withColumn(
            "best", F.max("gain").over(Window.partitionBy(*partition_cols))
        )
        .filter(col("gain") >= col("best") - F.abs("best") * TIE_TOLERANCE)
        .drop("best")
    )
