"""Tests for ranking metrics and model explanations."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from boostframe.datasets import MEASUREMENT_COLUMNS
from boostframe.ensemble import BINARY, Header
from boostframe.kernels import shapley
from boostframe.kernels.scorer import Scorer
from boostframe.operators import ranking
from boostframe.operators.metrics import loss_by_round
from boostframe.plans.running import partition_by_range
from boostframe.queries.evaluation import auc_by_segment, roc_auc_approx
from boostframe.queries.explaining import permutation_importance, shapley_contributions
from boostframe.queries.shared_sql import FLOWER_VECTORS, HAS_PROBABILITY
from boostframe.sources.ensembles import load_ensemble
from boostframe.sources.tables import create_small_dataframe
from tests import brute_force
from tests.builders import (
    TWO_STUMPS,
    examples,
    get_executed_plan,
    random_ensemble,
    random_vectors,
)
from tests.comparing import assert_same_rows, run_sql


def scored(spark, pairs):
    return create_small_dataframe(spark, pairs, "score double, label double")


def sliced_auc(df, keys=()):
    partitioned_df, num_slices = partition_by_range(df, "score", fan_out=3)
    return ranking.roc_auc(partitioned_df, keys, num_slices)


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], (2, 2, 0.875)),
        ([(0.1, 1), (0.2, 1)], (2, 0, None)),
        ([], (0, 0, None)),
    ],
)
def test_auc_matches_hand_computed_values(spark, pairs, expected):
    assert_same_rows(ranking.roc_auc(scored(spark, pairs)), [expected])
    assert_same_rows(sliced_auc(scored(spark, pairs)), [expected])
    assert_same_rows(ranking.roc_auc_estimate(scored(spark, pairs)), [expected], 1e-3)


def test_perfect_ranking_has_zero_width_confidence_interval(spark):
    interval_df = ranking.roc_auc_interval(
        scored(spark, [(0.1, 0), (0.2, 0), (0.3, 1), (0.4, 1), (0.4, 1)])
    )
    assert_same_rows(interval_df, [(1.0, 0.0, 1.0, 1.0)])


def test_auc_handles_tightly_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(0)
    labels = 1.0 * (rng.random(60_000) < 0.3)
    scores = np.where(
        rng.random(60_000) < 1 / 3, 0.5, 0.5 + 1e-9 * (rng.normal(size=60_000) + labels)
    )
    df = scored(spark, zip(scores.tolist(), labels.tolist()))
    expected = brute_force.auc(scores, labels)
    assert BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        df
    ) == pytest.approx(expected)
    assert ranking.roc_auc(df).first().auc == pytest.approx(expected, abs=1e-12)
    assert sliced_auc(df).first().auc == pytest.approx(expected, abs=1e-12)
    assert ranking.roc_auc_estimate(df).first().auc == pytest.approx(
        expected, abs=0.001
    )


@pytest.mark.parametrize(
    "scores",
    [
        [None, nan, inf, -inf, 0.0, -0.0] * 30 + [i / 7 for i in range(-300, 300)],
        [None, nan, inf, -inf, 0.0, -0.0, 1.5, -2.5] * 200,
        [None, nan] * 20,
        [inf, -inf] * 20,
        [0.5] * 40,
        [],
    ],
    ids=[
        "mostly distinct",
        "mostly repeated",
        "no numbers",
        "none finite",
        "all equal",
        "no rows",
    ],
)
def test_range_partitioning_preserves_auc_for_edge_case_inputs(
    spark, monkeypatch, scores
):
    monkeypatch.setattr("boostframe.plans.running.SMALL_GROUP_ROWS", 100)
    rng = np.random.default_rng(0)
    rows = [
        (rng.choice(["a", "", None]), score, rng.choice([0.0, 1.0, 0.0, 1.0, None]))
        for score in scores
    ]
    single_class_rows = [("positive", score, 1.0) for score in scores[:3]]
    df = create_small_dataframe(
        spark, rows + single_class_rows, "key string, score double, label double"
    )
    actual_df = sliced_auc(df, ["key"])
    expected_df = ranking.roc_auc(df, ["key"])
    assert actual_df.schema == expected_df.schema
    assert_same_rows(actual_df, expected_df, 1e-12)


def test_auc_by_segment_has_no_shuffle_between_explode_and_window(spark, odd_dir):
    plan_above_explode = get_executed_plan(auc_by_segment(spark, odd_dir)).partition(
        "Generate explode"
    )[0]
    assert "Window" in plan_above_explode.rpartition("Exchange")[2]


def test_approximate_auc_matches_brute_force_on_score_log(spark, odd_dir):
    log = run_sql(
        odd_dir,
        f"SELECT probability[2] AS p, survived FROM score_log WHERE {HAS_PROBABILITY}",
    ).to_pandas()
    log = log[log.survived.isin([0, 1])]
    actual = roc_auc_approx(spark, odd_dir).first()
    assert (actual.positives, actual.negatives) == (
        (log.survived == 1).sum(),
        (log.survived == 0).sum(),
    )
    assert actual.auc == pytest.approx(brute_force.auc(log.p, log.survived), abs=0.001)


def test_loss_by_round_for_binary_model(spark):
    x = np.array([[0.0, 1.0], [2.0, 1.0], [2.0, 0.0]])
    y = np.array([0.0, 1.0, 0.0])
    round_margins = ([-0.4, 0.4, 0.4], [-0.3, 0.5, 0.3])
    expected = [
        (i, 3, brute_force.log_loss(brute_force.sigmoid(m), y), 1)
        for i, m in enumerate(round_margins, 1)
    ]
    assert_same_rows(
        loss_by_round(examples(spark, x, y), TWO_STUMPS, "label"), expected
    )
    assert loss_by_round(
        examples(spark, x, y).where("id < 0"), TWO_STUMPS, "label"
    ).isEmpty()


@pytest.mark.parametrize("tabulated", [0, 3, 8])
@pytest.mark.parametrize("depth", [0, 2, 6])
def test_shapley_values_match_brute_force(monkeypatch, tabulated, depth):
    monkeypatch.setattr(shapley, "TABULATED_CHOICES", tabulated)
    ensemble = random_ensemble(
        depth, Header(BINARY, 5, base_margin=0.25, missing_value=-1.0), 4, depth
    )
    explainer = shapley.ShapExplainer(ensemble, 0)
    matrix = random_vectors(depth, 12, 5)
    for vector, contributions in zip(matrix, explainer.contributions(matrix)):
        bias, expected = brute_force.shapley(ensemble, vector)
        assert explainer.bias == pytest.approx(bias) and contributions == pytest.approx(
            expected
        )


def test_flower_contributions_match_brute_force(spark, odd_dir):
    ensemble = load_ensemble(spark, odd_dir, "flower_pair")
    expected = []
    for flower in run_sql(odd_dir, FLOWER_VECTORS).to_pylist():
        bias, contributions = brute_force.shapley(ensemble, flower["x"])
        expected.append(
            (flower["id"], bias, *contributions, bias + contributions.sum())
        )
    assert_same_rows(shapley_contributions(spark, odd_dir), expected)


def test_permuted_accuracy_is_close_to_expected_value(spark, odd_dir):
    flowers = run_sql(odd_dir, f"{FLOWER_VECTORS} WHERE label_index IS NOT NULL")
    x = np.array(flowers["x"].to_pylist(), float)
    y = flowers["class_index"].to_numpy()
    scorer = Scorer(load_ensemble(spark, odd_dir, "flower_main"))
    importances = permutation_importance(spark, odd_dir).collect()

    def compute_accuracy(matrix):
        return (scorer.margins(matrix).argmax(axis=1) == y).mean()

    assert [row.feature_name for row in importances] == list(MEASUREMENT_COLUMNS)
    for i, row in enumerate(importances):
        expected = np.mean(
            [
                compute_accuracy(np.where(np.arange(4) == i, value, x))
                for value in x[:, i]
            ]
        )
        assert row.base_accuracy == pytest.approx(compute_accuracy(x))
        assert row.shuffled_accuracy == pytest.approx(expected, abs=2.5 / len(y) ** 0.5)
        assert row.importance == row.base_accuracy - row.shuffled_accuracy
