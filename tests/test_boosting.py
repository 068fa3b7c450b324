import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boostframe import Settings, train
from boostframe.ensemble import Node
from boostframe.functions.tree_sql import leaf_position_sql, slot_name
from boostframe.kernels.sampling import sample_row_counts
from boostframe.kernels.scorer import Scorer
from boostframe.sources.tables import create_small_dataframe
from boostframe.training import blocks, boosting, exact, growth, selection
from boostframe.training.binning import MAX_CUT_VALUE
from boostframe.training.exact import train_exact
from boostframe.training.refresh import refresh_leaves
from tests import brute_force
from tests.builders import NAN, examples, make_training_data, random_ensemble
from tests.comparing import assert_same_rows

BASE_SETTINGS = Settings(num_round=4, max_depth=3, eta=0.3, max_bin=8, sketch_eps=0)
OBJECTIVES = {
    2: BASE_SETTINGS,
    3: replace(BASE_SETTINGS, objective="multi:softprob", num_class=3),
    None: replace(BASE_SETTINGS, objective="reg:squarederror"),
}
REGULARIZATION_PARAMS = {
    "reg_lambda": 3,
    "reg_alpha": 0.5,
    "gamma": 0.2,
    "min_child_weight": 4,
    "max_delta_step": 0.7,
}


def assert_equals_brute_force(
    trees, x, y, settings, num_classes, binned=True, start=0.0
):
    expected, _ = brute_force.boost(
        x,
        y,
        rounds=settings.num_round,
        depth=settings.max_depth,
        classes=num_classes,
        cuts=(
            [
                [*brute_force.quantile_cuts(values, settings.max_bin), MAX_CUT_VALUE]
                for values in x.T
            ]
            if binned
            else None
        ),
        rate=settings.eta,
        l2=settings.reg_lambda,
        l1=settings.reg_alpha,
        gamma=settings.gamma,
        min_weight=settings.min_child_weight,
        clip=settings.max_delta_step or np.inf,
        weight=settings.scale_pos_weight,
        start=start + settings.base_margin,
    )
    actual = [
        (
            tree_no,
            node_no,
            *(
                (node.leaf_value, node.cover)
                if node.is_leaf
                else (*node[:3], node.gain, node.cover)
            ),
        )
        for tree_no, tree in enumerate(trees)
        for node_no, node in tree.nodes.items()
    ]
    assert_same_rows(
        actual,
        [
            (tree_no, node_no, *node)
            for tree_no, tree in enumerate(expected)
            for node_no, node in tree.items()
        ],
    )


def assert_same_trees(actual, expected):
    assert_same_rows(actual.to_arrow(), expected.to_arrow())


def test_binary_stump_matches_hand_computed_values(spark):
    x = np.arange(1.0, 9.0)
    params = {"num_round": 1, "max_depth": 1, "lambda": 1, "sketch_eps": 0}
    (tree,) = train(examples(spark, x[:, None], 1.0 * (x > 4)), params).ensemble.trees
    assert (tree.nodes[0].threshold, tree.nodes[0].gain) == (4, 2)
    assert (tree.nodes[1].leaf_value, tree.nodes[2].leaf_value) == (-0.1, 0.1)


@pytest.mark.parametrize(
    "classes, width, changes",
    [
        (2, 3, {}),
        (2, 3, {**REGULARIZATION_PARAMS, "scale_pos_weight": 2.5, "base_margin": -0.5}),
        (2, 12, {"max_depth": 2, "use_external_memory": True}),
        (3, 3, {"max_depth": 5, "num_workers": 3}),
        (
            None,
            3,
            {
                "max_depth": 4,
                "reg_lambda": 0,
                "min_child_weight": 0,
                "gamma": 1e-6,
                "max_bin": 300,
            },
        ),
        (None, 3, {"gamma": 1e9}),
    ],
)
def test_training_matches_brute_force(spark, classes, width, changes):
    (x, y), settings = make_training_data(classes, width=width), replace(
        OBJECTIVES[classes], **changes
    )
    assert_equals_brute_force(
        train(examples(spark, x, y), settings).ensemble.trees, x, y, settings, classes
    )


@pytest.mark.parametrize(
    "classes, changes", [(2, REGULARIZATION_PARAMS), (None, {}), (2, {"gamma": 1e9})]
)
def test_exact_training_matches_brute_force(spark, monkeypatch, classes, changes):
    monkeypatch.setattr(exact, "SPLITS_PER_PLAN", 1)
    (x, y), settings = make_training_data(classes), replace(
        OBJECTIVES[classes], num_round=2, **changes
    )
    assert_equals_brute_force(
        train_exact(examples(spark, x, y), settings).trees,
        x,
        y,
        settings,
        classes,
        binned=False,
    )


def test_large_scale_code_paths_match_brute_force(spark, monkeypatch):
    """Force partial-sum merging, multiple passes per level, single-feature histograms and frequent margin storage."""
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(boosting, "SUMS_PER_PASS", 300)
    monkeypatch.setattr(boosting, "LONGEST_BACKLOG", 0)
    monkeypatch.setattr(growth, "PAIRED_FEATURES", 0)
    (x, y), settings = make_training_data(3), replace(
        OBJECTIVES[3], num_round=3, num_workers=3
    )
    assert_equals_brute_force(
        train(examples(spark, x, y), settings).ensemble.trees, x, y, settings, 3
    )


def test_training_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "COLLECT_BYTES", 0)
    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 2)
    x, y = np.full((5, 1), NAN), np.ones(5)
    settings = replace(BASE_SETTINGS, num_round=1, num_workers=6)
    assert_equals_brute_force(
        train(examples(spark, x, y), settings).ensemble.trees, x, y, settings, 2
    )


def test_training_recovers_from_cache_eviction(spark, monkeypatch):
    original_sums = blocks.CachedBlocks.sums

    def clear_cache_then_sum(self, requests):
        spark.catalog.clearCache()
        return original_sums(self, requests)

    monkeypatch.setattr(blocks.CachedBlocks, "sums", clear_cache_then_sum)
    monkeypatch.setattr(boosting, "LONGEST_BACKLOG", 1)
    x, y = make_training_data(2)
    assert_equals_brute_force(
        train(examples(spark, x, y), BASE_SETTINGS).ensemble.trees,
        x,
        y,
        BASE_SETTINGS,
        2,
    )


def test_sampling_and_aggregation_are_deterministic_across_task_retries(
    spark, monkeypatch
):
    df = examples(spark, *make_training_data(2))
    settings = replace(BASE_SETTINGS, num_round=2, subsample=0.5, num_workers=2)
    baseline = train(df, settings)
    make_task = blocks._task

    def make_flaky_task(*args):
        task = make_task(*args)

        def fail_on_first_attempt(batches):
            yield from task(batches)
            if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
                0,
                0,
            ):
                raise OSError("a failure made up for the test")

        return fail_on_first_attempt

    monkeypatch.setattr(blocks, "_task", make_flaky_task)
    monkeypatch.setattr(boosting, "LONGEST_BACKLOG", 0)
    assert_same_trees(train(df, settings).ensemble, baseline.ensemble)


def test_sampling_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    x, y = make_training_data(2, width=6)
    settings = replace(
        BASE_SETTINGS, subsample=0.6, colsample_bytree=0.7, colsample_bylevel=0.5
    )
    baseline = train(examples(spark, x, y), settings)
    repartitioned = train(
        examples(spark, x[::-1], y[::-1]).repartition(5),
        replace(settings, num_workers=3),
    )
    assert_same_trees(baseline.ensemble, repartitioned.ensemble)
    assert (
        train(examples(spark, x, y), replace(settings, seed=1)).history
        != baseline.history
    )
    for tree, report in zip(baseline.ensemble.trees, baseline.history):
        assert len(report.offered_features) == 4
        assert {split.feature_no for split in tree.splits.values()} <= set(
            report.offered_features
        )
        assert (
            len(
                {
                    split.feature_no
                    for node_no, split in tree.splits.items()
                    if node_no >= 3
                }
            )
            <= 2
        )
    assert (
        baseline.ensemble.trees[0].nodes[0].cover
        == baseline.history[0].sampled_rows / 4
    )


@pytest.mark.parametrize("rows", [1, 7, 60, 10**9])
@pytest.mark.parametrize("chance", [0.05, 0.5, 0.9])
def test_sampled_row_counts_have_binomial_mean_and_variance(rows, chance):
    num_cells = 50_000
    variance = rows * chance * (1 - chance)
    counts = sample_row_counts(
        np.arange(num_cells, dtype=np.uint64),
        np.full(num_cells, float(rows)),
        chance,
        seed=3,
    )
    assert 0 <= counts.min() and counts.max() <= rows
    assert abs(counts.mean() - rows * chance) < 5 * (variance / num_cells) ** 0.5
    assert counts.var() == pytest.approx(variance, rel=0.1)


@pytest.mark.parametrize("rows, chance", [(2, 0.3), (9, 0.5), (640, 0.05)])
def test_sampled_row_counts_match_exact_binomial_distribution(rows, chance):
    num_cells = 400_000
    counts = sample_row_counts(
        np.arange(num_cells, dtype=np.uint64),
        np.full(num_cells, float(rows)),
        chance,
        seed=5,
    )
    expected_pmf = [
        math.comb(rows, k) * chance**k * (1 - chance) ** (rows - k)
        for k in range(rows + 1)
    ]
    empirical_pmf = np.bincount(counts.astype(int), minlength=rows + 1) / num_cells
    assert np.abs(np.cumsum(empirical_pmf - expected_pmf)).max() < 2 / num_cells**0.5


def test_tree_depth_is_not_limited_by_node_number_range(spark):
    x = np.eye(36)
    y = 3.0 ** np.arange(36)
    settings = replace(OBJECTIVES[None], num_round=1, max_depth=40, eta=1, reg_lambda=0)
    ensemble = train(examples(spark, x, y), settings).ensemble
    assert (
        max(len(steps) for _, steps in ensemble.trees[0].paths()) == 35
        and ensemble.to_arrow().num_rows == 71
    )
    assert Scorer(ensemble).margins(x)[:, 0] == pytest.approx(y)


def test_leaf_position_sql_handles_very_deep_trees(spark):
    nodes, node_no = {}, 0
    for depth in range(70):
        left_no = 2 * node_no + 1
        right_no = 2 * node_no + 2
        nodes |= {
            node_no: Node(0, depth, True, left_no, right_no),
            left_no: Node(),
            right_no: Node(),
        }
        node_no = right_no
    position_sql = leaf_position_sql(
        BASE_SETTINGS.header(1), nodes, [left_no, right_no]
    )
    assert [
        row[0]
        for row in spark.range(68, 71)
        .toDF(slot_name(0))
        .selectExpr(position_sql)
        .collect()
    ] == [-1, 0, 1]


def test_sentinel_is_treated_as_missing_in_training_and_scoring(spark):
    x, y = make_training_data(2)
    x_with_sentinel = np.where(np.isnan(x), -99.0, x)
    ensemble = train(
        examples(spark, x_with_sentinel, y), replace(BASE_SETTINGS, missing=-99)
    ).ensemble
    assert_equals_brute_force(ensemble.trees, x, y, BASE_SETTINGS, 2)
    assert (
        Scorer(ensemble).margins(x_with_sentinel) == Scorer(ensemble).margins(x)
    ).all()


def test_continued_training_starts_from_base_model_margins(spark):
    (x, y), settings = make_training_data(3), OBJECTIVES[3]
    base_model = random_ensemble(0, replace(settings.header(3), base_margin=0.5), 2, 2)
    extended_model = train(
        examples(spark, x, y), settings, start_from=base_model
    ).ensemble
    assert extended_model.through_round(
        2
    ) == base_model and extended_model.round_numbers == [1, 2, 3, 4, 5, 6]
    assert_equals_brute_force(
        extended_model.trees[6:], x, y, settings, 3, start=Scorer(base_model).margins(x)
    )
    with pytest.raises(ValueError, match="cannot continue"):
        train(
            examples(spark, x, y), replace(settings, missing=-1), start_from=base_model
        )


def test_validation_rows_are_evaluated_but_excluded_from_training(spark):
    x, y = make_training_data(2)
    settings = replace(BASE_SETTINGS, num_round=50, eta=1, early_stopping_rounds=2)
    result = train(examples(spark, x, y), settings, validation=col("id") >= 300)
    assert (result.train_rows, result.valid_rows) == (300, 100)
    assert (
        len(result.history) == result.kept_rounds + 2 == result.ensemble.last_round + 2
    )
    assert_equals_brute_force(
        result.ensemble.trees,
        x[:300],
        y[:300],
        replace(settings, num_round=result.kept_rounds),
        2,
    )
    probabilities = brute_force.sigmoid(Scorer(result.ensemble).margins(x)[:, 0])
    report = result.history[-3]
    assert report.train_loss == pytest.approx(
        brute_force.log_loss(probabilities[:300], y[:300])
    )
    assert report.valid_loss == pytest.approx(
        brute_force.log_loss(probabilities[300:], y[300:])
    )


def test_resuming_from_checkpoint_matches_uninterrupted_run(spark, tmp_path):
    df = examples(spark, *make_training_data(3))
    no_checkpoint_settings = replace(OBJECTIVES[3], num_round=7, subsample=0.8)
    settings = replace(
        no_checkpoint_settings, checkpoint_path=str(tmp_path), checkpoint_interval=2
    )
    assert train(df, settings, stop_after=5).ensemble.last_round == 5
    assert [path.name[:12] for path in sorted(tmp_path.glob("round-*"))] == [
        "round-000002",
        "round-000004",
    ]
    # Simulate a partially written checkpoint.
    (tmp_path / "round-000006-half.json").write_text(
        max(tmp_path.glob("round-*")).read_text()[:-40]
    )

    resumed = train(df.repartition(3), settings)
    baseline = train(df, no_checkpoint_settings)
    assert_same_trees(resumed.ensemble, baseline.ensemble)
    assert [report.run_no for report in resumed.history] == [1, 1, 1, 1, 2, 2, 2]
    assert [report.train_loss for report in resumed.history] == pytest.approx(
        [r.train_loss for r in baseline.history]
    )
    with pytest.raises(ValueError, match=r"other settings: \['eta'\]"):
        train(df, replace(settings, eta=0.2))
    with pytest.raises(ValueError, match="other data"):
        train(df.filter("id > 0"), settings)


@pytest.mark.parametrize(
    "row, message",
    [
        (([1.0], 2.0), "label"),
        (([1.0], 0.5), "label"),
        (([1.0], None), "label"),
        (([1.0], NAN), "label"),
        (([1.0, 2.0], 1.0), "width"),
        ((None, 1.0), "width"),
    ],
)
def test_training_rejects_invalid_rows(spark, row, message):
    df = create_small_dataframe(
        spark, [([0.0], 0.0), row], "features array<double>, label double"
    )
    for trainer in (train, train_exact):
        with pytest.raises(ValueError, match=message):
            trainer(df, Settings(num_round=1))


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no training rows"):
        train(
            create_small_dataframe(spark, [], "features array<double>, label double"),
            BASE_SETTINGS,
        )


def test_refresh_leaves_on_training_data_preserves_model(spark):
    df = examples(spark, *make_training_data(None))
    settings = OBJECTIVES[None]
    ensemble = train(df, settings).ensemble
    refreshed = refresh_leaves(df, ensemble, settings)
    assert_same_trees(refreshed.load(), ensemble)
    assert (
        refreshed.nodes.agg(F.sum("row_count")).first()[0] == 400 * settings.num_round
    )


def test_grid_search_models_match_independent_training(spark):
    x, y = make_training_data(2)
    grid = [
        replace(BASE_SETTINGS, max_depth=1, num_round=2),
        replace(BASE_SETTINGS, base_margin=0.25),
    ]
    results, best_index = selection.search_param_grid(
        examples(spark, x, y), grid, col("id") >= 300
    )
    for settings, result in zip(grid, results):
        assert_equals_brute_force(result.ensemble.trees, x[:300], y[:300], settings, 2)
    assert best_index == np.argmin(
        [result.history[-1].valid_loss for result in results]
    )
    with pytest.raises(ValueError, match="same max_bin"):
        selection.search_param_grid(
            examples(spark, x, y),
            [BASE_SETTINGS, replace(BASE_SETTINGS, max_bin=9)],
            col("id") >= 300,
        )


def test_cross_validation_models_match_training_on_remaining_folds(spark):
    x, y = make_training_data(2)
    folds = np.arange(len(y)) % 3
    x[folds == 0] += 0.75
    for fold, result in enumerate(
        selection.cross_validate(examples(spark, x, y), BASE_SETTINGS, col("id") % 3, 3)
    ):
        assert_equals_brute_force(
            result.ensemble.trees, x[folds != fold], y[folds != fold], BASE_SETTINGS, 2
        )
        assert result.valid_rows == (folds == fold).sum()


def test_per_group_models_match_independent_training(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(selection, "GROUPS_PER_WAVE", 2)
    x, y = make_training_data(2)
    groups = np.repeat(["large", "", "é", "tiny", None], [250, 70, 60, 10, 10])
    df = examples(spark, x, y).join(
        create_small_dataframe(spark, enumerate(groups), "id bigint, port string"), "id"
    )
    store = selection.train_per_group(
        df, "port", BASE_SETTINGS, str(tmp_path), min_rows=50
    )
    assert store.headers.count() == 3
    for name in ("large", "", "é"):
        assert_equals_brute_force(
            store.named(name).load().trees,
            x[groups == name],
            y[groups == name],
            BASE_SETTINGS,
            2,
        )
    assert selection.train_per_group(
        df, "port", BASE_SETTINGS, str(tmp_path), min_rows=999
    ).headers.isEmpty()
