import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors

from boostframe.ensemble import (
    BINARY,
    MULTICLASS,
    REGRESSION,
    Ensemble,
    Header,
    Node,
    Tree,
)
from boostframe.functions import tree_sql
from boostframe.functions.vectors import VECTOR_STRUCT_TYPE, vector_element
from boostframe.kernels import scorer
from boostframe.operators import walking
from boostframe.operators.rollout import PredictionTable
from boostframe.operators.scoring import score
from boostframe.queries.scoring import passenger_scores, top_scored_passengers
from boostframe.sources import ensembles
from boostframe.sources.tables import create_small_dataframe
from tests import brute_force
from tests.builders import (
    NAN,
    TWO_STUMPS,
    get_executed_plan,
    random_ensemble,
    random_vectors,
)
from tests.comparing import assert_same_rows

HEADERS = [
    Header(BINARY, 1),
    Header(MULTICLASS, 4, 3, base_margin=0.5, missing_value=-1.0),
    Header(REGRESSION, 9, missing_value=0.0),
    Header(REGRESSION, 3, double_precision=True),
]


def vectors(spark, *rows):
    return create_small_dataframe(
        spark, enumerate(rows), "id bigint, features array<double>"
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.sampled_from(HEADERS),
    st.integers(0, 4),
    st.integers(0, 9),
    st.integers(0, 40),
)
def test_scorer_matches_brute_force_tree_traversal(seed, header, rounds, depth, count):
    ensemble = random_ensemble(seed, header, rounds, depth)
    matrix = random_vectors(seed, count, header.num_features)
    predictor = scorer.Scorer(ensemble)
    dtype = np.float64 if header.double_precision else np.float32
    for vector, margins, leaves in zip(
        matrix, predictor.margins(matrix), predictor.leaf_numbers(matrix), strict=True
    ):
        assert margins == pytest.approx(brute_force.margins(ensemble, vector))
        assert list(leaves) == [
            brute_force.find_leaf(nodes, vector, header.missing_value, dtype)
            for *_, nodes in ensemble.trees
        ]


@pytest.mark.parametrize("header", HEADERS)
def test_shallow_ensembles_use_pairwise_lookup_tables(header):
    ensemble = random_ensemble(4, header, 40, 2)
    matrix = random_vectors(4, 300, header.num_features)
    predictor = scorer.Scorer(ensemble)
    assert predictor.tables
    assert np.allclose(
        predictor.margins(matrix),
        [brute_force.margins(ensemble, vector) for vector in matrix],
    )


def test_large_ensembles_are_split_across_multiple_indexes():
    ensemble = random_ensemble(1, HEADERS[1], 12, 9, split_chance=1)
    matrix = random_vectors(1, 30, 4)
    predictor = scorer.Scorer(ensemble)
    assert len(predictor.indexes) > 1
    assert np.allclose(
        predictor.margins(matrix),
        [brute_force.margins(ensemble, vector) for vector in matrix],
    )
    assert np.allclose(
        list(predictor.staged_margins(matrix))[4].T,
        scorer.Scorer(ensemble.through_round(5)).margins(matrix),
    )


@pytest.mark.parametrize("header", HEADERS)
def test_generated_sql_matches_arrow_udf(spark, monkeypatch, header):
    ensemble = random_ensemble(5, header, 3, 3)
    matrix = random_vectors(5, 200, header.num_features)
    df = vectors(spark, *matrix.tolist(), [None] * header.num_features, [], None)

    def apply_ensemble():
        leaves_df = walking.with_leaf_numbers(
            walking.with_margins(df, ensemble), ensemble, "features", "numbers"
        )
        return walking.with_leaf_values(leaves_df, ensemble, "features", "values")

    sql_df = apply_ensemble()
    monkeypatch.setattr(tree_sql, "MOST_GENERATED_SPLITS", 0)
    assert "Python" not in get_executed_plan(
        sql_df
    ) and "ArrowEvalPython" in get_executed_plan(apply_ensemble())
    assert_same_rows(sql_df, apply_ensemble())


def test_oversized_ensemble_is_scored_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "PART_NODES", 45)
    ensemble = random_ensemble(6, HEADERS[1], 5, 2)
    df = vectors(spark, *random_vectors(6, 50, 4).tolist(), None)
    node_table = ensembles.NodeTable.of(spark, ensemble)
    assert len(list(node_table.parts())) > 2
    assert_same_rows(score(df, node_table), score(df, ensemble))


def test_batch_scores_match_single_row_scores():
    predictor = scorer.Scorer(random_ensemble(2, HEADERS[1], 50, 3))
    matrix = random_vectors(2, 700, 4)
    for method in (predictor.margins, predictor.outputs):
        assert (
            method(matrix) == np.vstack([method(vector[None]) for vector in matrix])
        ).all()


@pytest.mark.parametrize(
    "nodes", [{0: Node(0, 1.0, True, 1, 2), 1: Node()}, {0: Node(0, 1.0, True, 0, 0)}]
)
def test_rejects_trees_with_missing_node_or_cycle(nodes):
    with pytest.raises(ValueError, match="not whole"):
        scorer.Scorer(Ensemble(Header(BINARY, 1), (Tree(1, 0, nodes),)))


def test_binary_scoring_handles_valid_and_invalid_vectors(spark):
    df = vectors(spark, [0, 0], [2, 1], [1, 0.5], [NAN, None], [1], None)
    expected = [
        (
            [-margin, margin],
            [1 - brute_force.sigmoid(margin), brute_force.sigmoid(margin)],
            int(margin > 0),
        )
        for margin in (-0.5, 0.5, -0.5, -0.3)
    ]
    scored_df = score(df, TWO_STUMPS).select(
        "raw_prediction", "probability", "prediction"
    )
    assert_same_rows(scored_df, expected + [(None, None, None)] * 2)


@pytest.mark.parametrize("classes", [3, 12])
def test_multiclass_probabilities_equal_softmax_of_margins(spark, classes):
    ensemble = random_ensemble(
        3, Header(MULTICLASS, 2, classes, base_margin=1000.0), 2, 2
    )
    *valid_rows, null_row = (
        score(vectors(spark, *random_vectors(3, 20, 2).tolist(), None), ensemble)
        .orderBy("id")
        .collect()
    )
    for row in valid_rows:
        assert row.probability == pytest.approx(
            brute_force.softmax(np.array(row.margins) - 1000)
        )
        assert row.prediction == np.argmax(row.margins)
    assert null_row.probability is None and null_row.prediction is None


@pytest.mark.parametrize(
    "thresholds, classes",
    [
        (None, [0, 1]),
        ([3, 3], [0, 1]),
        ([0.8, 0.2], [1, 1]),
        ([8, 2], [1, 1]),
        ([0, 1], [0, 0]),
    ],
)
def test_thresholds_shift_decision_boundary(spark, thresholds, classes):
    scored_df = score(vectors(spark, [0, 0], [2, 1]), TWO_STUMPS, thresholds=thresholds)
    assert [row.prediction for row in scored_df.orderBy("id").collect()] == classes


@pytest.mark.parametrize(
    "thresholds", [[0.5], [0.2, 0.3, 0.5], [0, 0], [-1, 1], [NAN, 1]]
)
def test_rejects_invalid_thresholds(spark, thresholds):
    with pytest.raises(ValueError, match="thresholds"):
        score(vectors(spark, [0, 0]), TWO_STUMPS, thresholds=thresholds)


def test_omitted_sparse_entries_are_zero_in_ml_vectors_and_missing_in_structs(spark):
    ml_df = spark.createDataFrame(
        [(Vectors.sparse(2, {0: 2.0}),), (None,)], ["features"]
    )
    struct_df = create_small_dataframe(
        spark,
        [({"width": 2, "indices": [0], "vals": [2.0]},), (None,)],
        f"features {VECTOR_STRUCT_TYPE}",
    )
    assert_same_rows(score(ml_df, TWO_STUMPS).select("margins"), [([0.3],), (None,)])
    assert_same_rows(
        score(struct_df, TWO_STUMPS).select("margins"), [([0.5],), (None,)]
    )
    elements_df = ml_df.select(
        *(vector_element(ml_df, "features", index) for index in range(3))
    )
    assert_same_rows(elements_df, [(2.0, 0.0, None), (None, None, None)])


def test_model_rollout_is_idempotent(spark, tmp_path):
    df = vectors(spark, [0, 1], [0, 1], [2, 0])
    table = PredictionTable(spark, str(tmp_path), "id")
    new_ensemble = Ensemble(TWO_STUMPS.header, TWO_STUMPS.trees[1:])
    table.roll_out(df.filter("id < 2"), "old", TWO_STUMPS)
    for _ in range(2):
        table.roll_out(df.filter("id > 0"), "new", new_ensemble)
        assert_same_rows(
            table.read().drop("probability"),
            [(0, "old", 0, None), (1, "new", 1, 0), (2, "new", 0, None)],
        )


def test_scoring_avoids_shuffle_and_prunes_unused_columns(spark, odd_dir):
    plan = get_executed_plan(passenger_scores(spark, odd_dir))
    assert (
        "Exchange hashpartitioning" not in plan
        and "full_name" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def test_top_scored_passengers_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "20, Partial" in get_executed_plan(top_scored_passengers(spark, odd_dir))
