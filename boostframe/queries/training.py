"""Model training queries on the flower, passenger and embedding tables."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from boostframe.datasets import (
    CLASS_PROBABILITY_EXPRS,
    NUM_FLOWER_CLASSES,
    HOLDOUT_FRACTION,
    IS_LABELLED,
    MEASUREMENT_COLUMNS,
    PASSENGER_ASSEMBLER_INPUTS,
    load_indexed_flowers,
    deduplicate_vectors,
    load_labelled_passengers,
    load_labelled_rows,
    load_passenger_vectors,
)
from boostframe.ensemble import Ensemble
from boostframe.functions.columns import all_of, count_true, is_finite, is_missing
from boostframe.functions.links import argmax
from boostframe.functions.vectors import assemble
from boostframe.legacy.migration import StoredChain
from boostframe.operators.ranking import roc_auc
from boostframe.operators.scoring import score
from boostframe.operators.splitting import is_held_out
from boostframe.operators.walking import with_leaf_values, with_margins
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import materialize, scratch_path
from boostframe.plans.running import add_running_totals
from boostframe.queries.results import return_empty_if_no_usable_rows
from boostframe.sources.ensembles import NodeTable, read_ensemble_nodes
from boostframe.sources.tables import read_table, create_small_dataframe
from boostframe.stages.estimators import BoostedClassifier
from boostframe.stages.models import BoostedModel, model_from
from boostframe.stages.registry import load, publish
from boostframe.training.boosting import train
from boostframe.training.exact import find_best_splits, compute_derivatives, train_exact
from boostframe.training.refresh import refresh_leaves
from boostframe.training.settings import Settings
from boostframe.training.validation import NoUsableRowsError, infer_feature_count
from boostframe.workflows.passengers import reproduce_pipeline, survival_chain

_NUMERIC_FEATURES = ("pclass", "age", "sib_sp", "par_ch", "fare")
_STUMPS = """round_no int, feature_no int, threshold double, missing_left boolean, gain double, left_value double,
    right_value double"""
_NODES = """round_no int, node_no int, feature_no int, threshold float, missing_left boolean, left_no int,
    right_no int, leaf_value double, gain double, cover double"""
_SAMPLED_ROUNDS = """round_no int, row_count bigint, sampled_rows bigint, offered_slots array<int>,
    used_slots array<int>, auc double"""
_RETRAINED = """passenger_id bigint, survived double, num_round int, max_depth int, eta double, l2_penalty double,
    min_child_weight double, subsample double, saved_probability double, retrained_probability double"""


@return_empty_if_no_usable_rows(_STUMPS)
def boosted_stumps_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ten boosted stumps for survival, each with the best exact split and its own missing-value direction."""
    passengers = read_table(spark, data_dir, "passengers").filter(IS_LABELLED)
    train_df = passengers.select(assemble(_NUMERIC_FEATURES), "survived")
    stumps = []
    for round_no, _, nodes in train_exact(
        train_df, Settings(num_round=10, max_depth=1), label="survived"
    ).trees:
        root = nodes[0]
        if root.is_leaf:
            break
        left = nodes[root.left_no].leaf_value
        right = nodes[root.right_no].leaf_value
        stumps.append(
            (
                round_no,
                root.feature_no,
                root.threshold,
                root.missing_left,
                root.gain,
                left,
                right,
            )
        )
    return create_small_dataframe(spark, stumps, _STUMPS)


@return_empty_if_no_usable_rows(
    "flower_id bigint, class_index int, p0 double, p1 double, p2 double"
)
def boosted_trees_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict flower class probabilities using 16 exact quantile bins, independent of partitioning and row order."""
    flowers = load_indexed_flowers(spark, data_dir).filter(
        all_of(is_finite(col(name)) for name in MEASUREMENT_COLUMNS)
    )
    classifier = BoostedClassifier(
        num_class=NUM_FLOWER_CLASSES,
        num_round=5,
        max_bin=16,
        sketch_eps=0,
        double_precision=True,
        labelCol="class_index",
    )
    scored_df = classifier.fit(flowers).transform(flowers)
    return scored_df.selectExpr(
        "flower_id", "int(class_index) AS class_index", *CLASS_PROBABILITY_EXPRS
    )


@return_empty_if_no_usable_rows(
    "node_no int, feature_no int, threshold double, gain double, cover double, leaf_value double"
)
def regularized_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one exact tree with L1, L2, minimum gain and child weight, leaf clipping and a positive-class weight."""
    passengers = read_table(spark, data_dir, "passengers").filter(IS_LABELLED)
    valid_df = passengers.filter(
        all_of(is_finite(col(name)) for name in _NUMERIC_FEATURES)
    )
    settings = Settings(
        num_round=1,
        max_depth=3,
        reg_alpha=1,
        reg_lambda=2,
        gamma=0.5,
        min_child_weight=5,
        max_delta_step=1,
        scale_pos_weight=2,
    )
    ensemble = train_exact(
        valid_df.select(assemble(_NUMERIC_FEATURES), "survived"),
        settings,
        label="survived",
    )
    is_split = col("feature_no") >= 0
    return NodeTable.of(spark, ensemble).nodes.select(
        "node_no",
        when(is_split, col("feature_no")).alias("feature_no"),
        when(is_split, col("threshold")).alias("threshold"),
        when(is_split, col("gain") - settings.gamma).alias("gain"),
        "cover",
        when(~is_split, col("leaf_value")).alias("leaf_value"),
    )


def train_missing_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flower with a model that treats the sentinel -1, null and NaN as missing."""
    sentinel = -1.0
    flowers = load_indexed_flowers(spark, data_dir, unknown="null")
    settings = Settings(
        "multi:softprob", NUM_FLOWER_CLASSES, num_round=20, eta=0.3, missing=sentinel
    )
    scored_df = _train_or_use_prior(
        flowers.filter("class_index IS NOT NULL"), settings, "class_index"
    ).transform(flowers)
    missing_count = count_true(
        is_missing(col(name)) | (col(name) == sentinel) for name in MEASUREMENT_COLUMNS
    )
    return scored_df.withColumn("missing_count", missing_count).selectExpr(
        "flower_id",
        "int(class_index) AS class_index",
        "missing_count",
        *CLASS_PROBABILITY_EXPRS,
        "int(prediction) AS prediction",
    )


@return_empty_if_no_usable_rows(_NODES)
def train_from_saved_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on current passengers with the passenger_legacy pipeline's settings and return the node table."""
    params = StoredChain.from_old_store(
        spark, data_dir, "passenger_legacy"
    ).training_params()
    settings = Settings.from_params(params, objective="binary:logistic", num_round=20)
    result = train(
        materialize(load_labelled_rows(spark, data_dir)), settings, label="survived"
    )
    nodes = NodeTable.of(spark, result.ensemble).nodes
    return nodes.drop("class_no").withColumn(
        "threshold", col("threshold").cast("float")
    )


@return_empty_if_no_usable_rows(_SAMPLED_ROUNDS)
def train_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with row and feature subsampling; report row counts, sampled and used features, and AUC per round."""
    passengers = materialize(load_labelled_rows(spark, data_dir))
    settings = Settings(
        num_round=20,
        max_depth=3,
        eta=0.3,
        subsample=0.5,
        colsample_bytree=7 / 9,
        colsample_bylevel=5 / 7,
        sketch_eps=0,
    )
    result = train(passengers, settings, label="survived")
    margins = array(
        *accumulate(col("leaves")[tree_no] for tree_no in range(settings.num_round))
    )
    round_scores = with_leaf_values(
        passengers, result.ensemble, "features", "leaves"
    ).select(
        col("survived").alias("label"), posexplode(margins).alias("stage", "score")
    )
    aucs = [row.auc for row in sorted(roc_auc(round_scores, ["stage"]).collect())]
    features_per_tree = [
        sorted({split.feature_no for split in tree.splits.values()})
        for tree in result.ensemble.trees
    ]
    rows = [
        (
            report.round_no,
            result.train_rows,
            report.sampled_rows,
            report.offered_features,
            used_features,
            auc,
        )
        for report, used_features, auc in zip(
            result.history, features_per_tree, aucs, strict=True
        )
    ]
    return create_small_dataframe(spark, rows, _SAMPLED_ROUNDS)


@return_empty_if_no_usable_rows(
    "passenger_id bigint, survived double, probability double, prediction int"
)
def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passengers with a model that gives survivors a class weight of 4 to improve recall."""
    passengers = load_labelled_passengers(spark, data_dir)
    result = train(
        passengers,
        Settings(num_round=20, eta=0.3, scale_pos_weight=4),
        label="survived",
    )
    return score(passengers, result.ensemble).selectExpr(
        "passenger_id", "survived", "probability[1] AS probability", "prediction"
    )


def train_fare_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every known fare from the other features, excluding a 20% holdout set from training."""
    valid_df = deduplicate_vectors(
        load_passenger_vectors(spark, data_dir).filter(is_finite(col("fare")))
    )
    features = assemble([name for name in PASSENGER_ASSEMBLER_INPUTS if name != "fare"])
    held_out = is_held_out(["passenger_id"], HOLDOUT_FRACTION).alias("held_out")
    examples = materialize(valid_df.select("passenger_id", "fare", held_out, features))
    # Require 20 passengers per leaf so that a single outlier fare cannot get its own leaf.
    settings = Settings(
        "reg:squarederror", num_round=20, eta=0.3, min_child_weight=20, sketch_eps=0
    )
    return (
        _train_or_use_prior(examples.filter(~col("held_out")), settings, "fare")
        .transform(examples)
        .drop("features")
    )


@return_empty_if_no_usable_rows(
    "vec_id bigint, label int, probabilities array<double>, prediction int"
)
def train_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multiclass model directly on the 64-dimensional embeddings and score them."""
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        "label IS NOT NULL AND size(embedding) = 64"
    )
    labels = valid_df.select("label").distinct().withColumn("labels", lit(1))
    ranked_labels = add_running_totals(labels, [], [col("label")], ["labels"])
    class_lookup = materialize(
        ranked_labels.selectExpr("label", "int(labels_upto - 1) AS class_no")
    )
    class_count = class_lookup.count()
    if class_count < 2:
        raise NoUsableRowsError("there are fewer than two classes")
    lookup_bytes = class_count * ROW_OVERHEAD_BYTES
    train_df = lookup_join(valid_df, class_lookup, ["label"], lookup_bytes)
    result = train(
        train_df,
        Settings("multi:softprob", class_count, num_round=10),
        "embedding",
        "class_no",
    )
    scored_df = score(valid_df, result.ensemble, "embedding").withColumn(
        "prediction", argmax(col("probability"))
    )
    return lookup_join(
        scored_df,
        class_lookup.toDF("best_label", "prediction"),
        ["prediction"],
        lookup_bytes,
    ).selectExpr(
        "vec_id", "label", "probability AS probabilities", "best_label AS prediction"
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best exact split per feature on passenger_small's residuals, showing the signal it still misses."""
    scored_df = score(
        load_labelled_rows(spark, data_dir),
        read_ensemble_nodes(spark, data_dir, "passenger_small"),
    )
    derivatives = compute_derivatives(
        Settings(), col("margins")[0], col("survived"), lit(1)
    )
    feature_cols = [
        expr(f"nanvl(features[{index}], NULL)")
        for index in range(len(PASSENGER_ASSEMBLER_INPUTS))
    ]
    gradients_df = scored_df.withColumns(
        {"node_no": lit(0), "rows": lit(1), **derivatives}
    )
    splits = find_best_splits(
        gradients_df, feature_cols, Settings(), per=["node_no", "feature_no"]
    )
    return splits.select("feature_no", "threshold", "missing_left", "gain", "left_rows")


@return_empty_if_no_usable_rows(
    "passenger_id bigint, survived double, old_margin double, added_margin double, new_margin double"
)
def train_continued(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Continue training passenger_small on current data, save the full model, and return margins before and after."""
    passengers = load_labelled_passengers(spark, data_dir)
    base_model = read_ensemble_nodes(spark, data_dir, "passenger_small")
    result = train(
        passengers, Settings(num_round=20), label="survived", start_from=base_model
    )
    publish(
        spark,
        model_from(result, labelCol="survived"),
        work_path or scratch_path(spark, "extended_model"),
    )
    models = {
        "old_margin": base_model,
        "added_margin": result.added,
        "new_margin": result.ensemble,
    }
    for name, ensemble in models.items():
        passengers = with_margins(passengers, ensemble, output=name)
    return passengers.select(
        "passenger_id", "survived", *(col(name)[0].alias(name) for name in models)
    )


def leaf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit passenger_small's leaf values on current passengers, keeping its splits, and return the leaves."""
    base_model = read_ensemble_nodes(spark, data_dir, "passenger_small")
    refreshed = refresh_leaves(
        load_labelled_rows(spark, data_dir), base_model, Settings(), label="survived"
    )
    return refreshed.nodes.filter("feature_no < 0").select(
        "round_no", "node_no", "row_count", "cover", "leaf_value"
    )


@return_empty_if_no_usable_rows(_RETRAINED)
def saved_chain_retrain(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Score passengers with a saved pipeline and one retrained from its directory alone; include the saved settings."""
    passengers = read_table(spark, data_dir, "passengers").filter(IS_LABELLED)
    # Exact bin edges do not depend on row order, so retraining reproduces them.
    params = {
        "num_round": 20,
        "max_depth": 3,
        "eta": 0.3,
        "lambda": 2,
        "min_child_weight": 4,
        "subsample": 0.8,
    }
    path = work_path or scratch_path(spark, "survival_chain")
    publish(spark, survival_chain({**params, "sketch_eps": 0}).fit(passengers), path)

    saved = load(spark, path)
    retrained = reproduce_pipeline(passengers, path)
    for name, pipeline in {
        "saved_probability": saved,
        "retrained_probability": retrained,
    }.items():
        passengers = pipeline.transform(passengers).select(
            *passengers.columns, col("probability")[1].alias(name)
        )
    settings = saved.stages[-1].settings
    reported_params = (
        "num_round",
        "max_depth",
        "eta",
        "reg_lambda",
        "min_child_weight",
        "subsample",
    )
    return passengers.select(
        "passenger_id",
        "survived",
        *(lit(getattr(settings, name)).alias(name) for name in reported_params),
        "saved_probability",
        "retrained_probability",
    ).withColumnRenamed("reg_lambda", "l2_penalty")


def _train_or_use_prior(
    rows: DataFrame, settings: Settings, label: str
) -> BoostedModel:
    """Train a model. If no rows are usable, return a model without trees so that other rows can still be scored."""
    try:
        return model_from(train(rows, settings, label=label))
    except NoUsableRowsError:
        return model_from(
            Ensemble(settings.header(infer_feature_count(rows, "features")))
        )
