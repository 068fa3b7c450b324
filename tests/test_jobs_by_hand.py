"""Test jobs on small tables with hand-computed results and on tables with no usable rows."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boostframe import EnsembleStore, train
from boostframe.cli import jobs
from boostframe.ensemble import (
    BINARY,
    MULTICLASS,
    REGRESSION,
    Ensemble,
    Header,
    Node,
    Tree,
)
from boostframe.queries import end_to_end, selection, training
from boostframe.sources.tables import SCHEMAS, table_path
from tests.builders import NAN, metadata, make_stump
from tests.comparing import assert_same_rows
from tests.result_columns import assert_result_schema

LOG_2 = 0.6931471805599453
LOG_3 = 1.0986122886681098
SCORE_LABEL_PAIRS = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.1, 0.0)]


def flower_model(class_idx):
    """Build a model where class_idx is twice as likely as each other class if feature 0 > 1, else half as likely."""
    trees = (
        (
            make_stump(1, 0, 1.0, True, LOG_2).nodes
            if i == class_idx
            else {0: Node(cover=4.0)}
        )
        for i in range(3)
    )
    return Ensemble(
        Header(MULTICLASS, 4, 3),
        tuple(Tree(1, i, nodes) for i, nodes in enumerate(trees)),
    )


def vector(first_value):
    return {"width": 4, "vals": [first_value, 0.0, 0.0, 0.0]}


ENSEMBLES = {
    "flower_main": flower_model(0),
    "flower_next": flower_model(2),
    "passenger_main": Ensemble(
        Header(BINARY, 9), (make_stump(1, 2, 40.0, True, LOG_3),)
    ),
    "passenger_fare": Ensemble(
        Header(REGRESSION, 9, base_margin=10.0), (make_stump(1, 2, 40.0, True, 2.0),)
    ),
}
TABLES = {
    "score_log": [
        {
            "score_id": i,
            "scorer": "s",
            "probability": [1 - SCORE_LABEL_PAIRS[i][0], SCORE_LABEL_PAIRS[i][0]],
            "survived": SCORE_LABEL_PAIRS[i][1],
        }
        for i in (0, 0, 1, 2, 3)
    ],
    "passengers": [
        {"passenger_id": 1, "pclass": 1, "age": 30.0, "fare": 7.0},
        {"passenger_id": 2, "pclass": 1, "age": 50.0, "fare": 19.0},
        {"passenger_id": 3, "pclass": 1, "fare": NAN},
    ],
    "flowers": [
        {"flower_id": 1, "sepal_length": 2.0, "species": "a"},
        {"flower_id": 2, "sepal_length": 2.0},
        {"flower_id": 3, "sepal_length": 0.0, "species": "a"},
    ],
    "saved_labels": [
        {"field_name": "species", "label_text": text, "label_index": i}
        for i, text in enumerate("abc")
    ],
    "feature_bags": [
        {"bag_id": 1, "array_features": [vector(2.0), None, vector(0.0)]},
        {"bag_id": 2},
    ],
    "passenger_lines": [
        {"file_name": "f", "line_text": line} for line in ('1,1.0,"x,y"', "-2,3", " ")
    ],
    "saved_stages": [
        {
            "stage_id": 1,
            "chain_id": 1,
            "folder": "0_indexer_a",
            "meta_json": metadata(inputCol="v", outputCol="age"),
        },
        {
            "stage_id": 2,
            "chain_id": 1,
            "folder": "1_BoostedRegressionModel_a",
            "meta_json": metadata(
                featuresCol="age",
                predictionCol="v",
                eta="2",
                booster="dart",
                max_depth=30,
            ),
        },
    ],
}
EXPECTED = {
    "roc_curve": [
        ("s", 1, 0.9, 1, 0, 0.5, 0),
        ("s", 2, 0.8, 2, 1, 1, 0.5),
        ("s", 3, 0.1, 2, 2, 1, 1),
    ],
    "precision_recall_area": [("s", 0.5, 0.5 + 0.5 * (1 + 2 / 3) / 2)],
    "best_threshold": [("s", 0.8, 0.8, 3, 2)],
    "calibration_bins": [
        ("s", 9, 1, 0.9, 1, 0.01),
        ("s", 8, 2, 0.8, 0.5, 0.34),
        ("s", 1, 1, 0.1, 0, 0.01),
    ],
    "unsupported_settings": [(2, "eta", 1), (2, "booster", 1)],
    "chain_column_check": [
        (1, "v", "missing_input", 1),
        (1, "age", "output_exists", 1),
    ],
    "passenger_csv_types": [
        ("f", 0, "integer", 2),
        ("f", 1, "double", 2),
        ("f", 2, "string", 1),
    ]
    + [("f", i, "empty", 0) for i in range(3, 12)],
    "bag_pooled_class": [
        (1, 2, 1, 0.35, 0.325, 0.325, 0),
        (2, 0, 0, None, None, None, None),
    ],
    "fare_errors": [(1, 2, -3, 4, 5, 1 - 25 / 36)],
    "model_comparison": [(0, 2, 2, 1, 1, 0, 0.25), (1, 0, 1, 1, 0, 1, 0.2)],
    "partial_dependence": [
        (1, age, 3, 0.25 if age <= 40 else 0.75) for age in range(5, 80, 10)
    ],
    "feature_importance": [
        (
            ensemble_id,
            feature_idx,
            *((1, 1, 4, 1) if feature_idx == split_feature else (0, 0, 0, 0)),
        )
        for ensemble_id, num_features, split_feature in [
            (1, 4, 0),
            (2, 4, 0),
            (3, 9, 2),
            (4, 9, 2),
        ]
        for feature_idx in range(num_features)
    ],
}
TRAINING_JOBS = [
    name
    for name, job in jobs().items()
    if job.__module__ in (training.__name__, selection.__name__, end_to_end.__name__)
]


def write_table(data_dir, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    EnsembleStore.of(spark, ENSEMBLES).append_to(data_dir)
    for name, rows in TABLES.items():
        write_table(data_dir, name, rows)
    return data_dir


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        if name.startswith(("flower", "passenger", "embeddings")):
            write_table(data_dir, name, [])
        else:
            (data_dir / f"{name}.parquet").symlink_to(table_path(odd_dir, name))
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, tiny_dir, name):
    assert_same_rows(jobs()[name](spark, tiny_dir), EXPECTED[name])


def test_auc_by_segment_handles_duplicate_rows_duplicate_ids_and_nulls(spark, tmp_path):
    columns = ("passenger_id", "survived", "pclass", "sex", "embarked", "age")
    passengers = [
        *[(1, 1.0, 1, "female", None, 50.0)] * 3,
        (2, 0.0, 1, "female", None, 30.0),
        (2, 0.0, None, "female", "", 50.0),
        (3, 0.0, 1, "female", None, 30.0),
        (4, 1.0, None, None, None, None),
        (5, None, 2, "male", "VK", 50.0),
    ]
    EnsembleStore.of(spark, ENSEMBLES).append_to(str(tmp_path))
    write_table(tmp_path, "saved_labels", TABLES["saved_labels"])
    write_table(tmp_path, "passengers", [dict(zip(columns, row)) for row in passengers])
    expected = [
        ("all", "all", 2, 3, 3.5 / 6),
        ("pclass", "1", 1, 2, 1.0),
        ("sex", "female", 1, 3, 2.5 / 3),
        ("embarked", "", 0, 1, None),
    ]
    assert_same_rows(jobs()["auc_by_segment"](spark, str(tmp_path)), expected)


def test_auc_by_segment_returns_no_rows_for_empty_input(spark, empty_dir):
    assert assert_result_schema(
        "auc_by_segment", jobs()["auc_by_segment"](spark, empty_dir)
    ).isEmpty()


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_on_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_dir, name
):
    result_df = assert_result_schema(name, jobs()[name](spark, empty_dir))
    assert result_df.where(
        "row_count > 0" if name == "leaf_refresh" else "true"
    ).isEmpty()


def test_training_supports_large_class_count(spark, tmp_path, monkeypatch):
    def train_one_round(df, settings, *columns):
        return train(df, replace(settings, num_round=1), *columns)

    monkeypatch.setattr(training, "train", train_one_round)
    embeddings = [
        {"vec_id": i, "embedding": [i] * 64, "label": 3 * i - 7} for i in range(1001)
    ]
    write_table(tmp_path, "embeddings", embeddings)
    rows = training.train_wide_vectors(spark, str(tmp_path)).collect()
    assert {len(row.probabilities) for row in rows} == {len(rows)} == {1001}
    assert all(
        row.prediction == 3 * row.probabilities.index(max(row.probabilities)) - 7
        for row in rows
    )
