"""Test the built-in training jobs against a brute-force boosting reference or model quality thresholds."""

import numpy as np
import pandas as pd
import pytest

from boostframe import load, train
from boostframe.datasets import (
    HOLDOUT_FRACTION,
    load_indexed_flowers,
    load_labelled_passengers,
)
from boostframe.kernels.scorer import Scorer
from boostframe.operators.splitting import is_held_out
from boostframe.queries import selection, training
from boostframe.queries.shared_sql import FLOWER_VECTORS, passenger_vectors_sql, scored
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql

NUMERIC_FEATURES_SQL = "[pclass, age, sib_sp, par_ch, fare]::double[]"
PROBABILITY_COLUMNS = ["p0", "p1", "p2"]


def fetch_rows_and_features(data_dir, sql):
    """Run a query and return its rows as a pandas DataFrame and its `x` column as a feature matrix."""
    table = run_sql(data_dir, sql)
    return table.to_pandas(), np.array(table["x"].to_pylist(), float)


def records(df):
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in df.itertuples(index=False)
    ]


def fetch_labelled_rows(data_dir):
    """Return labelled passenger rows (including duplicates) with passenger_small margins and leaves, plus features."""
    return fetch_rows_and_features(
        data_dir,
        f"""{scored(passenger_vectors_sql(), "passenger_small")}
        SELECT x, passengers.survived, m[1] AS margin, leaves FROM passengers JOIN scored USING (passenger_id)
        JOIN (SELECT id, list(node_no ORDER BY round_no) AS leaves FROM scored_leaves GROUP BY 1) USING (id)
        WHERE passengers.survived IN (0, 1)""",
    )


def fetch_labelled_ids(data_dir, condition="true"):
    sql = f"SELECT DISTINCT passenger_id FROM passengers WHERE survived IN (0, 1) AND {condition} ORDER BY 1"
    return run_sql(data_dir, sql)[0].to_pylist()


def held_out_loss(model, df, key_column):
    held_out = model.transform(
        df.where(is_held_out([key_column], HOLDOUT_FRACTION))
    ).toPandas()
    return brute_force.log_loss(
        np.stack(held_out.probability), held_out[model.getLabelCol()].astype(int)
    )


def test_stumps_match_brute_force(run, data_dir):
    rows, x = fetch_rows_and_features(
        data_dir,
        f"SELECT {NUMERIC_FEATURES_SQL} AS x, survived FROM passengers WHERE survived IN (0, 1)",
    )
    trees, _ = brute_force.boost(x, rows.survived.to_numpy(), rounds=10, depth=1)
    expected = [
        (round_no, *tree[0][:4], tree[1][0], tree[2][0])
        for round_no, tree in enumerate(trees, 1)
    ]
    assert_same_rows(records(run(training.boosted_stumps_binary)), expected)


def test_regularized_tree_matches_brute_force(run, data_dir):
    rows, x = fetch_rows_and_features(
        data_dir,
        f"SELECT {NUMERIC_FEATURES_SQL} AS x, survived FROM passengers WHERE survived IN (0, 1)",
    )
    finite_mask = np.isfinite(x).all(axis=1)
    (tree,), _ = brute_force.boost(
        x[finite_mask],
        rows.survived.to_numpy()[finite_mask],
        rounds=1,
        depth=3,
        l1=1,
        l2=2,
        gamma=0.5,
        min_weight=5,
        clip=1,
        weight=2,
    )
    expected = [
        (
            (node_no, None, None, None, node[1], node[0])
            if len(node) == 2
            else (node_no, *node[:2], node[3] - 0.5, node[4], None)
        )
        for node_no, node in tree.items()
    ]
    assert_same_rows(records(run(training.regularized_tree)), expected)


def test_binned_multiclass_model_matches_brute_force(run, data_dir):
    rows, x = fetch_rows_and_features(
        data_dir, f"{FLOWER_VECTORS} WHERE label_index IS NOT NULL"
    )
    rows, x = rows[np.isfinite(x).all(axis=1)], x[np.isfinite(x).all(axis=1)]
    cuts = [brute_force.quantile_cuts(values, 16) for values in x.T]
    _, margins = brute_force.boost(
        x, rows.class_index.to_numpy(), rounds=5, depth=2, classes=3, cuts=cuts
    )
    expected = list(
        zip(rows.flower_id, rows.class_index, *brute_force.softmax(margins).T)
    )
    assert_same_rows(records(run(training.boosted_trees_multiclass)), expected)


def test_best_split_per_feature_matches_brute_force(run, data_dir):
    rows, x = fetch_labelled_rows(data_dir)
    expected = []
    for feature_index, values in enumerate(x.T):
        base_margins = rows[["margin"]].to_numpy()
        (tree,), _ = brute_force.boost(
            values[:, None],
            rows.survived.to_numpy(),
            rounds=1,
            depth=1,
            gamma=-1e9,
            start=base_margins,
        )
        _, threshold, missing_left, gain, _ = tree[0]
        expected.append(
            (
                feature_index,
                threshold,
                missing_left,
                gain,
                np.where(np.isnan(values), missing_left, values <= threshold).sum(),
            )
        )
    assert_same_rows(records(run(training.best_split_per_feature)), expected)


def test_refreshed_leaves_match_brute_force(run, data_dir):
    rows, _ = fetch_labelled_rows(data_dir)
    leaves_sql = """SELECT round_no, node_no, base_margin FROM tree_nodes JOIN ensembles USING (ensemble_id)
        WHERE ensemble_name = 'passenger_small' AND feature_no < 0"""
    leaves = run_sql(data_dir, leaves_sql).to_pandas()
    leaf_assignments = np.stack(rows.leaves)
    expected = []
    margin = np.full(len(rows), leaves.base_margin[0])
    for round_no, tree in leaves.groupby("round_no"):
        p = brute_force.sigmoid(margin)
        for node_no in tree.node_no:
            leaf_mask = leaf_assignments[:, round_no - 1] == node_no
            g = (p - rows.survived)[leaf_mask].sum()
            h = (p * (1 - p))[leaf_mask].sum()
            margin[leaf_mask] += -0.1 * g / (h + 1)
            expected.append((round_no, node_no, leaf_mask.sum(), h, -0.1 * g / (h + 1)))
    assert_same_rows(records(run(training.leaf_refresh)), expected)


def test_retrained_trees_respect_saved_hyperparameters(run, data_dir):
    rows, x = fetch_labelled_rows(data_dir)
    x, y, margin = x.astype(np.float32), rows.survived.to_numpy(), np.zeros(len(rows))
    eta = 0.25
    l2 = 2.0
    gamma = 0.5
    min_child_weight = 4.0
    max_depth = 3
    nodes_df = run(training.train_from_saved_params)
    assert sorted(set(nodes_df.round_no)) == list(range(1, 21))
    for _, tree in nodes_df.groupby("round_no"):
        nodes, p = {
            node.node_no: node for node in tree.itertuples()
        }, brute_force.sigmoid(margin)

        def check_subtree(node_no, node_mask, depth):
            node = nodes.pop(node_no)
            g = (p - y)[node_mask].sum()
            h = (p * (1 - p))[node_mask].sum()
            assert (
                node.cover == pytest.approx(h)
                and h >= min_child_weight
                and depth <= max_depth
            )
            if node.feature_no < 0:
                assert node.leaf_value == pytest.approx(-eta * g / (h + l2))
                assert (node.left_no, node.right_no, node.gain) == (-1, -1, 0)
                margin[node_mask] += node.leaf_value
            else:
                values = x[:, node.feature_no]
                left_mask = np.where(
                    np.isnan(values), node.missing_left, values <= node.threshold
                )
                children_score = check_subtree(
                    node.left_no, node_mask & left_mask, depth + 1
                ) + check_subtree(node.right_no, node_mask & ~left_mask, depth + 1)
                assert (
                    gamma
                    < node.gain
                    == pytest.approx((children_score - g * g / (h + l2)) / 2)
                )
            return g * g / (h + l2)

        check_subtree(0, np.ones(len(y), bool), 0)
        assert not nodes
    assert brute_force.auc(margin, y) >= 0.84


def test_sentinel_model_is_accurate_with_missing_values(run, data_dir):
    flowers, x = fetch_rows_and_features(
        data_dir, f"{FLOWER_VECTORS} ORDER BY flower_id"
    )
    result = run(training.train_missing_sentinel).sort_values(
        "flower_id", ignore_index=True
    )
    assert result.flower_id.equals(flowers.flower_id) and result.class_index.equals(
        flowers.class_index
    )
    assert (result.missing_count == (np.isnan(x) | (x == -1)).sum(axis=1)).all()
    assert np.allclose(result[PROBABILITY_COLUMNS].sum(axis=1), 1)
    labelled = result.dropna()
    is_correct = labelled.prediction == labelled.class_index
    assert (
        is_correct.mean() >= 0.9
        and is_correct[labelled.missing_count > 0].mean() >= 0.77
    )


def test_subsampling_varies_by_round_and_is_reproducible(run, data_dir, monkeypatch):
    training_runs = []

    def train_spy(*args, **kwargs):
        training_runs.append(train(*args, **kwargs))
        return training_runs[-1]

    monkeypatch.setattr(training, "train", train_spy)
    result, rerun_result = (
        run(training.train_subsampled).sort_values("round_no") for _ in range(2)
    )
    pd.testing.assert_frame_equal(result, rerun_result)
    passengers, x = fetch_labelled_rows(data_dir)
    staged_margins = Scorer(training_runs[0].ensemble).staged_margins(x)
    assert list(result.auc) == pytest.approx(
        [brute_force.auc(margins[0], passengers.survived) for margins in staged_margins]
    )
    row_count = result.row_count[0]
    assert list(result.round_no) == list(range(1, 21))
    assert (
        abs(result.sampled_rows - row_count / 2) <= 2.5 * row_count**0.5
    ).all() and result.sampled_rows.nunique() > 10
    assert all(
        len(sampled_features) == 7 and set(used_features) <= set(sampled_features)
        for sampled_features, used_features in zip(
            result.offered_slots, result.used_slots
        )
    )
    assert result.offered_slots.map(tuple).nunique() > 5 and result.auc.iloc[-1] >= 0.83


def test_class_weighted_model_has_high_recall(run, data_dir):
    result = run(training.train_class_weighted)
    assert sorted(result.passenger_id) == fetch_labelled_ids(data_dir)
    assert (
        abs(
            np.average(
                result.probability - result.survived, weights=1 + 3 * result.survived
            )
        )
        <= 0.02
    )
    assert result.prediction[result.survived == 1].mean() >= 0.9
    assert brute_force.auc(result.probability, result.survived) >= 0.83


def test_fare_regressor_beats_mean_baseline_on_held_out_rows(run):
    result = run(training.train_fare_regressor)
    train_df = result[~result.held_out]
    held_out_df = result[result.held_out]
    assert abs(len(held_out_df) - 0.2 * len(result)) <= 2 * len(result) ** 0.5
    assert train_df.prediction.mean() == pytest.approx(train_df.fare.mean(), rel=0.02)
    assert (
        abs(held_out_df.prediction - held_out_df.fare).mean()
        <= 0.7 * abs(train_df.fare.mean() - held_out_df.fare).mean()
    )


def test_wide_vector_model_beats_uniform_baseline(run):
    result = run(training.train_wide_vectors)
    labels = np.unique(result.label)
    probabilities = np.stack(result.probabilities)
    assert (
        labels[probabilities.argmax(axis=1)] == result.prediction
    ).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert brute_force.log_loss(
        probabilities, np.searchsorted(labels, result.label)
    ) < np.log(len(labels))


def test_continued_training_preserves_base_margins_and_reduces_loss(
    spark, run, data_dir, tmp_path
):
    result = run(training.train_continued, work_path=str(tmp_path))
    predictions = load(spark, tmp_path).transform(
        load_labelled_passengers(spark, data_dir)
    )
    margins = predictions.selectExpr("passenger_id", "rawPrediction[1]")
    assert_same_rows(margins, records(result[["passenger_id", "new_margin"]]))
    old_margins_sql = f"{scored(passenger_vectors_sql(), 'passenger_small')} SELECT id, m[1] FROM scored WHERE survived IN (0, 1)"
    assert_same_rows(
        records(result[["passenger_id", "old_margin"]]),
        run_sql(data_dir, old_margins_sql),
    )
    assert np.allclose(result.old_margin + result.added_margin, result.new_margin)
    old_loss, new_loss = (
        brute_force.log_loss(brute_force.sigmoid(m), result.survived)
        for m in (result.old_margin, result.new_margin)
    )
    assert new_loss <= 0.92 * old_loss


def test_early_stopping_ends_five_rounds_after_the_last_improvement(
    spark, run, data_dir, tmp_path
):
    result = run(selection.train_early_stopping, work_path=str(tmp_path)).sort_values(
        "round_no"
    )
    best_round, best_loss = 0, np.inf
    for metrics in result.itertuples():
        assert metrics.round_no - best_round <= 5
        if metrics.valid_loss < best_loss - 0.001:
            best_round = metrics.round_no
            best_loss = metrics.valid_loss
    assert (
        len(result) == min(best_round + 5, 100)
        and (result.kept == (result.round_no <= best_round)).all()
    )
    assert result.train_loss.is_monotonic_decreasing and best_loss <= 0.5
    assert set(result.passenger_count) == {len(fetch_labelled_ids(data_dir))}
    saved_model = load(spark, tmp_path)
    assert saved_model.ensemble.last_round == best_round
    assert held_out_loss(
        saved_model, load_labelled_passengers(spark, data_dir), "passenger_id"
    ) == pytest.approx(best_loss)


def test_cross_validation_meets_auc_threshold_on_every_fold(run, data_dir):
    result = run(selection.cross_validation)
    assert sorted(result.passenger_id) == fetch_labelled_ids(data_dir) and set(
        result.fold_no
    ) == set(range(5))
    for _, fold in result.groupby("fold_no"):
        assert abs(len(fold) - len(result) / 5) <= 2 * len(result) ** 0.5
        assert (
            np.allclose(fold.fold_auc, brute_force.auc(fold.probability, fold.survived))
            and fold.fold_auc.min() >= 0.78
        )


def test_parameter_search_selects_lowest_validation_loss(
    spark, run, data_dir, tmp_path
):
    result = run(selection.parameter_search, work_path=str(tmp_path)).set_index(
        ["max_depth", "rate_percent"]
    )
    saved_model = load(spark, tmp_path)
    assert (
        saved_model.settings.max_depth,
        round(100 * saved_model.settings.eta),
    ) == result.valid_loss.idxmin()
    assert held_out_loss(
        saved_model, load_indexed_flowers(spark, data_dir), "flower_id"
    ) == pytest.approx(result.valid_loss.min())
    loss = result.train_loss
    assert (
        loss[2, 10] > loss[2, 30] > loss[4, 30]
        and loss[2, 10] > loss[4, 10] > loss[4, 30]
    )
    assert list(result.index[result.best]) == [result.valid_loss.idxmin()]
    assert result.valid_loss.max() < 0.7 and result.valid_loss.min() <= 0.35
    assert (
        abs(result.valid_count - 0.2 * result.flower_count)
        <= 2 * result.flower_count**0.5
    ).all()


def test_each_large_port_gets_a_calibrated_model(run, data_dir):
    result = run(selection.train_per_port)
    assert sorted(result.passenger_id) == fetch_labelled_ids(
        data_dir, "embarked IS NOT NULL"
    )
    for _, port_df in result.groupby("embarked"):
        assert (
            set(port_df.has_model)
            == set(port_df.probability.notna())
            == {len(port_df) >= 100}
        )
        if len(port_df) >= 500:
            assert brute_force.auc(port_df.probability, port_df.survived) >= 0.8
            assert abs(port_df.probability.mean() - port_df.survived.mean()) <= 0.03


def test_retraining_saved_pipeline_reproduces_predictions(run, data_dir):
    result = run(training.saved_chain_retrain)
    assert len(result) == len(fetch_labelled_rows(data_dir)[0])
    assert set(records(result.loc[:, "num_round":"subsample"])) == {
        (20, 3, 0.3, 2, 4, 0.8)
    }
    assert np.allclose(
        result.saved_probability, result.retrained_probability, rtol=0, atol=1e-9
    )
    assert brute_force.auc(result.saved_probability, result.survived) >= 0.83
