"""Model explainability: global feature importance, per-feature effects and per-prediction attributions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    inline,
    lead,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from boostframe.ensemble import Ensemble
from boostframe.functions.columns import named
from boostframe.functions.trees import chunk_ensemble
from boostframe.functions.vectors import as_array
from boostframe.kernels.shapley import ShapExplainer
from boostframe.operators.scoring import score
from boostframe.operators.splitting import DEFAULT_SEED, assign_fold, uniform_from_key
from boostframe.operators.walking import (
    add_arrays,
    checkpoint_between_chunks,
    with_leaf_numbers,
    with_leaf_values,
    with_margins,
)
from boostframe.sources.ensembles import EnsembleStore, NodeTable

# Target number of rows per permutation group. Each group is a random sample whose values are permuted cyclically.
CIRCLE_SIZE = 4096


def split_importance(store: EnsembleStore) -> DataFrame:
    """Return the split count, total gain and total cover per ensemble and feature, including unused features."""
    splits = store.nodes.selectExpr(
        "ensemble_id", "feature_no", "true AS is_split", "gain", "cover"
    )
    headers_with_features = store.headers.filter("num_features > 0")
    all_features = headers_with_features.selectExpr(
        "ensemble_id", "explode(sequence(0, num_features - 1))", "false", "0", "0"
    )
    totals = (
        splits.filter("feature_no >= 0")
        .union(all_features)
        .groupBy("ensemble_id", "feature_no")
        .agg(
            count_if("is_split").alias("split_count"),
            F.sum("gain").alias("total_gain"),
            F.sum("cover").alias("total_cover"),
            bool_and("is_split").alias("orphaned"),
        )
        .filter("NOT orphaned")
        .drop("orphaned")
    )
    ensemble_gain = F.sum("total_gain").over(Window.partitionBy("ensemble_id"))
    return totals.withColumn("gain_share", try_divide("total_gain", ensemble_gain))


def predict_leaves(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    keys: Sequence[str],
    features: str = "features",
) -> DataFrame:
    """Return the leaf reached per input row and tree, as round_no, class_no, node_no and leaf_value."""
    chunk_dfs = (
        checkpoint_between_chunks(
            _predict_leaves(df, chunk.ensemble, keys, features), chunk
        )
        for chunk in chunk_ensemble(ensemble)
    )
    return reduce(DataFrame.union, chunk_dfs)


def _predict_leaves(
    df: DataFrame, ensemble: Ensemble, keys: Sequence[str], features: str
) -> DataFrame:
    leaves = with_leaf_values(
        with_leaf_numbers(df, ensemble, features, "_numbers"),
        ensemble,
        features,
        "_values",
    )
    rounds_sql = ", ".join(str(tree.round_no) for tree in ensemble.trees)
    classes_sql = ", ".join(str(tree.class_no) for tree in ensemble.trees)
    return leaves.select(
        *keys, "_values", posexplode("_numbers").alias("tree_no", "node_no")
    ).select(
        *keys,
        expr(f"int(array({rounds_sql})[tree_no]) AS round_no"),
        expr(f"int(array({classes_sql})[tree_no]) AS class_no"),
        "node_no",
        expr("_values[tree_no] AS leaf_value"),
    )


def shapley_values(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    features: str = "features",
    class_no: int = 0,
) -> DataFrame:
    """Append one class's `margin`, along with the `bias` and per-feature SHAP `contributions` that sum to it."""
    for chunk_no, chunk in enumerate(
        chunk_ensemble(ensemble, lambda trees: ShapExplainer(trees, class_no))
    ):
        shap_values = chunk.per_vector(
            ShapExplainer.bias_and_contributions, "double", as_array(df, features)
        )
        df = checkpoint_between_chunks(
            df.withColumn(
                "_shares",
                add_arrays("_shares", shap_values) if chunk_no else shap_values,
            ),
            chunk,
        )
    results = {
        "bias": col("_shares")[0],
        "contributions": F.slice("_shares", 2, ensemble.header.num_features),
        "margin": col("_margins")[class_no],
    }
    return (
        with_margins(df, ensemble, features, "_margins")
        .withColumns(results)
        .drop("_shares", "_margins")
    )


def permutation_importance(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    columns: Sequence[str],
    label: str,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the accuracy before and after permuting each feature column across all rows.

    `keys` must uniquely identify each row. Rows are assigned to random groups, and each takes the value of the next
    row in its group, wrapping around. This gives a true permutation with a uniformly random source row in one shuffle.
    """
    num_groups = max(1, math.ceil(df.count() / CIRCLE_SIZE))
    window = Window.partitionBy(assign_fold(keys, num_groups, seed)).orderBy(
        uniform_from_key(keys, seed), *keys
    )
    original_values = array(*(named(column).cast("double") for column in columns))
    paired = df.select(
        *keys, named(label).alias("label"), original_values.alias("own")
    ).withColumn("donor", coalesce(lead("own").over(window), first("own").over(window)))
    # Variant -1 permutes no feature and gives the baseline accuracy.
    permuted_sql = ", ".join(
        f"IF(variant = {feature_no}, donor[{feature_no}], own[{feature_no}])"
        for feature_no in range(len(columns))
    )
    variants = paired.selectExpr(
        "*", f"explode(sequence(-1, {len(columns) - 1})) AS variant"
    ).selectExpr("label", "variant", f"array({permuted_sql}) AS features")
    base_accuracy, *permuted_accuracies = (
        expr(f"avg(int(prediction = label)) FILTER (WHERE variant = {variant})")
        for variant in range(-1, len(columns))
    )
    results = (
        struct(
            lit(column).alias("feature_name"),
            base_accuracy.alias("base_accuracy"),
            accuracy.alias("shuffled_accuracy"),
        )
        for column, accuracy in zip(columns, permuted_accuracies)
    )
    return (
        score(variants, ensemble)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("importance", col("base_accuracy") - col("shuffled_accuracy"))
    )


def score_on_grid(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    feature_no: int,
    grid: Sequence[float],
    features: str = "features",
) -> DataFrame:
    """Score every row with one feature set to each `grid_value`. Averaging by grid value gives partial dependence."""
    vector = as_array(df, features)
    feature_values = [
        vector[position] for position in range(ensemble.header.num_features)
    ]
    feature_values[feature_no] = col("grid_value").cast("double")
    exploded = df.withColumn("grid_value", explode(lit(list(grid))))
    return score(
        exploded.withColumn(
            features, when(size(vector) == len(feature_values), array(*feature_values))
        ),
        ensemble,
        features,
    )
