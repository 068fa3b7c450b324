"""End-to-end tests of the CSV-to-score workflows, using the full 100 boosting rounds."""

import numpy as np
import pytest

from boostframe import load
from boostframe.datasets import MEASUREMENT_COLUMNS
from boostframe.kernels.scorer import Scorer
from boostframe.queries import end_to_end
from boostframe.queries.ingest_sql import FLOWER_CSV_LOAD_SQL, PASSENGER_CSV_LOAD_SQL
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql

COLUMNS = [*MEASUREMENT_COLUMNS, "class_index"]


def sort_by_frequency(species):
    counts = species.value_counts()
    return sorted(counts.index, key=lambda name: (-counts[name], name.encode()))


def read_valid_lines(data_dir, allow_nan=False):
    sql = f"SELECT * FROM ({FLOWER_CSV_LOAD_SQL}) WHERE NOT malformed AND COLUMNS(*) IS NOT NULL"
    lines = run_sql(data_dir, sql).to_pandas()
    lines = lines if allow_nan else lines.dropna()
    classes = sort_by_frequency(lines.species)[:3]
    return lines[lines.species.isin(classes)].assign(
        class_index=lambda pdf: pdf.species.map(classes.index)
    )


def assert_same_lines(actual, expected, columns):
    assert_same_rows(
        list(actual[columns].itertuples(index=False)),
        list(expected[columns].itertuples(index=False)),
    )


def assert_good_classifier(probabilities, result):
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == result.prediction).all()
    assert (result.prediction == result.class_index).mean() >= 0.92
    assert brute_force.log_loss(probabilities, result.class_index) <= 0.25


def test_trained_model_scores_training_data(run, data_dir):
    result = run(end_to_end.flower_train_score)
    assert_same_lines(result, read_valid_lines(data_dir), COLUMNS)
    assert_good_classifier(result[["p0", "p1", "p2"]].to_numpy(), result)
    assert result.groupby(list(MEASUREMENT_COLUMNS)).p0.nunique().max() == 1


def test_checkpointed_model_scores_rows_with_nan(run, data_dir):
    result = run(end_to_end.flower_train_checkpoint_save)
    assert_same_lines(result, read_valid_lines(data_dir, allow_nan=True), COLUMNS)
    assert_good_classifier(result[["p0", "p1", "p2"]].to_numpy(), result)


def test_training_resumes_from_last_checkpoint(spark, run, data_dir, tmp_path):
    result = run(end_to_end.flower_train_resume, work_path=str(tmp_path)).sort_values(
        "round_no"
    )
    lines = read_valid_lines(data_dir)
    probabilities = brute_force.softmax(
        Scorer(load(spark, tmp_path).ensemble).margins(
            lines[list(MEASUREMENT_COLUMNS)].to_numpy()
        )
    )
    assert brute_force.log_loss(probabilities, lines.class_index) == pytest.approx(
        result.log_loss.iloc[-1]
    )
    assert (
        list(result.round_no) == list(range(1, 101))
        and list(result.run_no) == [1] * 40 + [2] * 60
    )
    assert set(result.row_count) == {len(read_valid_lines(data_dir))}
    assert (
        result.log_loss.is_monotonic_decreasing
        and result.log_loss.max() < np.log(3)
        and result.log_loss.min() <= 0.25
    )


def test_saved_pipeline_lists_three_stages(run, data_dir):
    result = run(end_to_end.flower_chain_fit_save).set_index("stage_no").sort_index()
    assert (
        list(result.kind) == ["indexer", "assembler", "classifier"]
        and result.uid.nunique() == 3
    )
    assert list(map(list, result.input_cols)) == [
        ["species"],
        list(MEASUREMENT_COLUMNS),
        ["features"],
    ]
    assert list(result.output_col) == ["classIndex", "features", "prediction"]
    assert (
        list(result.label_list[0])
        == sort_by_frequency(read_valid_lines(data_dir).species)
        and result.label_list[1:].isna().all()
    )
    assert result.tree_count[2] == 300 and result.tree_count[:2].isna().all()


def test_reloaded_pipeline_scores_match_fitted_pipeline(run, data_dir):
    result = run(end_to_end.flower_chain_score_reload)
    result[list(MEASUREMENT_COLUMNS)] = np.stack(result.features)
    assert_same_lines(result, read_valid_lines(data_dir), [*COLUMNS, "species"])
    assert_good_classifier(np.stack(result.probabilities), result)
    assert (result.reload_gap == 0).all()


def test_holdout_bags_meet_accuracy_threshold(run, data_dir):
    result = run(end_to_end.flower_holdout_bag_scores)
    assert_same_lines(
        result, read_valid_lines(data_dir), [*MEASUREMENT_COLUMNS, "species"]
    )
    training = result[~result.held_out]
    holdout = result[result.held_out]
    assert abs(len(holdout) - 0.2 * len(result)) <= 2 * len(result) ** 0.5
    assert (
        result.class_index
        == result.species.map(sort_by_frequency(training.species).index)
    ).all()
    assert training.array_features.isna().all() and training.arrayed_output.isna().all()
    vectors, outputs = (
        np.stack([vector for (vector,) in bags])
        for bags in (holdout.array_features, holdout.arrayed_output)
    )
    assert (
        vectors == holdout[list(MEASUREMENT_COLUMNS)].to_numpy()
    ).all() and np.allclose(outputs.sum(axis=1), 1)
    assert (outputs.argmax(axis=1) == holdout.class_index).mean() >= 0.89


def test_survival_model_reports_holdout_auc(run, data_dir):
    result = run(end_to_end.passenger_train_evaluate)
    valid_rows = (
        run_sql(data_dir, PASSENGER_CSV_LOAD_SQL)
        .to_pandas()
        .dropna()
        .query("survived in (0, 1)")
    )
    assert_same_lines(result, valid_rows, ["passenger_id", "survived"])
    assert np.allclose(result.probability, brute_force.sigmoid(-result.raw))
    assert (result.prediction == (result.probability > 0.5)).all()
    holdout = result[result.held_out]
    assert abs(len(holdout) - 0.2 * len(result)) <= 2 * len(result) ** 0.5
    assert (
        0.76
        <= result.auc.unique().item()
        == pytest.approx(brute_force.auc(holdout.probability, holdout.survived))
    )
