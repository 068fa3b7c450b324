"""Check that ensemble operations return the same results when the ensemble is processed in chunks."""

import numpy as np
import pytest

from boostframe import Settings, score, score_bags, train
from boostframe.ensemble import BINARY, MULTICLASS, Header
from boostframe.functions import trees
from boostframe.operators.explaining import predict_leaves, shapley_values
from boostframe.operators.metrics import compare_classifiers, loss_by_round
from boostframe.sources import ensembles
from boostframe.sources.ensembles import NodeTable
from boostframe.streaming.sinks import append_stream
from boostframe.training.refresh import refresh_leaves
from tests.builders import examples, make_training_data, random_ensemble
from tests.comparing import assert_same_rows

MULTICLASS_ENSEMBLE = random_ensemble(
    1, Header(MULTICLASS, 3, 3, base_margin=0.5), 2, 2, split_chance=1
)
BINARY_ENSEMBLE = random_ensemble(
    2, Header(BINARY, 3, base_margin=-0.5), 5, 2, split_chance=1
)
WARM_START_SETTINGS = Settings("multi:softprob", 3, num_round=1, sketch_eps=0)
ENSEMBLE_OPERATIONS = {
    "bags": lambda df, table: score_bags(
        df.selectExpr("array(features, NULL, features) AS bag"), table, "bag"
    ),
    "shapley": lambda df, table: shapley_values(df, table, class_no=1),
    "leaves": lambda df, table: predict_leaves(df, table, ["id"]),
    "loss": lambda df, table: loss_by_round(df, table, "label"),
    "comparison": lambda df, table: compare_classifiers(
        df, table, MULTICLASS_ENSEMBLE.through_round(1), "label"
    ),
    "continued": lambda df, table: train(
        df, WARM_START_SETTINGS, start_from=table
    ).ensemble.nodes,
}


@pytest.mark.parametrize("use", ENSEMBLE_OPERATIONS)
def test_chunking_within_rounds_preserves_results(spark, monkeypatch, use):
    df = examples(spark, *make_training_data(3, rows=40))
    expected = ENSEMBLE_OPERATIONS[use](
        df, NodeTable.of(spark, MULTICLASS_ENSEMBLE)
    ).toArrow()
    monkeypatch.setattr(ensembles, "PART_NODES", 14)
    assert_same_rows(
        ENSEMBLE_OPERATIONS[use](df, NodeTable.of(spark, MULTICLASS_ENSEMBLE)),
        expected,
        1e-7,
    )


def test_chunked_leaf_refresh_matches_unchunked(spark, monkeypatch):
    df = examples(spark, *make_training_data(2, rows=40))
    expected = refresh_leaves(df, BINARY_ENSEMBLE, Settings()).nodes.toArrow()
    monkeypatch.setattr(ensembles, "PART_NODES", 21)
    assert_same_rows(
        refresh_leaves(df, NodeTable.of(spark, BINARY_ENSEMBLE), Settings()).nodes,
        expected,
    )


def test_chunked_stream_scoring_matches_batch(spark, tmp_path, monkeypatch):
    df = examples(spark, *make_training_data(2, rows=40))
    input_dir = str(tmp_path / "inbox")
    df.write.parquet(input_dir)
    expected = score(df, BINARY_ENSEMBLE).select("id", "margins").toArrow()
    monkeypatch.setattr(trees, "PART_BYTES", 0)
    stream_df = score(
        spark.readStream.schema(df.schema).parquet(input_dir), BINARY_ENSEMBLE
    ).select("id", "margins")
    sink_df = append_stream(
        stream_df,
        str(tmp_path / "job"),
        "id bigint, margins array<double>",
        lambda batch, _: batch,
    )
    assert_same_rows(sink_df, expected)


def test_chunks_respect_serialized_size_limit(monkeypatch):
    monkeypatch.setattr(trees, "PART_BYTES", 60_000)
    ensemble = random_ensemble(3, Header(BINARY, 9, base_margin=2.0), 100, 6)
    chunks = list(trees.chunk_ensemble(ensemble))
    assert len(chunks) > 2 and max(len(chunk.pickled) for chunk in chunks) <= 60_000
    assert sum((chunk.ensemble.trees for chunk in chunks), ()) == ensemble.trees
    assert sum(chunk.ensemble.header.base_margin for chunk in chunks) == 2.0
    assert np.flatnonzero([chunk.is_last for chunk in chunks]).tolist() == [
        len(chunks) - 1
    ]
