import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import boostframe
from boostframe import load
from boostframe.cli import jobs, main
from boostframe.datasets import export_csv, flower_vectors
from boostframe.queries.streams_sql import STREAM_DAILY_QUALITY_SQL
from tests.comparing import assert_matches_sql, assert_same_rows

SHORT_RUN_ARGS = ["--params", '{"num_round": 4}']
# Exceeds the tree limit for code generation, forcing scoring onto the Python workers.
LONG_RUN_ARGS = ["--params", '{"num_round": 20}']

LOAD_AND_SCORE_SCRIPT = """
import sys
package_root, model_path, data_dir, output_path = sys.argv[1:]
sys.path.insert(0, package_root)
from boostframe import build_session, load
from boostframe.datasets import flower_vectors
spark = build_session(settings={"spark.master": "local[1]", "spark.ui.enabled": "false"})
load(spark, model_path).transform(flower_vectors(spark, data_dir)).write.parquet(output_path)
"""


@pytest.fixture(scope="module")
def flower_csv(spark, odd_dir):
    return export_csv(spark, odd_dir, "flower_lines")


@pytest.mark.parametrize("count", [0, 2, 4])
def test_wrong_argument_count_prints_usage(capsys, count):
    with pytest.raises(SystemExit) as exc_info:
        main(["migrate-chain", *["x"] * count])
    assert exc_info.value.code != 0 and "usage:" in capsys.readouterr().err


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(jobs())


@pytest.mark.parametrize("command, previews", [("train", 1), ("score-bags", 2)])
def test_training_commands_print_report_and_preview(
    flower_csv, capsys, command, previews
):
    main([command, flower_csv, *SHORT_RUN_ARGS])
    stdout = capsys.readouterr().out
    assert "rejected" in stdout and stdout.count("only showing top 20 rows") == previews


def test_evaluate_prints_auc(spark, odd_dir, capsys):
    main(["evaluate", export_csv(spark, odd_dir, "passenger_lines"), *SHORT_RUN_ARGS])
    assert "Held-out AUC: 0." in capsys.readouterr().out


def test_saved_pipeline_supersedes_previous_version(
    spark, odd_dir, flower_csv, tmp_path, capsys
):
    for command in ("fit-chain", "score-chain"):
        main([command, flower_csv, str(tmp_path), *SHORT_RUN_ARGS])
        assert (
            "\n".join(stage.uid for stage in load(spark, tmp_path).stages)
            in capsys.readouterr().out
        )
    main(["migrate-chain", f"{odd_dir}/flower_legacy", str(tmp_path), flower_csv])
    assert load(spark, tmp_path).stages[-1].numClasses == 2
    main(["catalog", str(tmp_path)])
    assert capsys.readouterr().out.count("ok|") == 3


def test_subprocess_scores_match_without_package_on_workers(
    spark, odd_dir, flower_csv, tmp_path
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "scores")
    checkpoints = tmp_path / "checkpoints"
    main(
        [
            "train-save",
            flower_csv,
            model_path,
            "--checkpoint-path",
            str(checkpoints),
            *LONG_RUN_ARGS,
        ]
    )
    assert len(list(checkpoints.glob("round-*"))) == 10
    script_args = [
        str(Path(boostframe.__file__).parents[1]),
        model_path,
        odd_dir,
        output_path,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", LOAD_AND_SCORE_SCRIPT, *script_args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    expected_df = load(spark, model_path).transform(flower_vectors(spark, odd_dir))
    assert_same_rows(pq.read_table(output_path), expected_df, tolerance=0)


@pytest.mark.usefixtures("spark")
def test_results_are_written_as_parquet(odd_dir, tmp_path):
    main(
        [
            "run",
            "raw_margin_column",
            odd_dir,
            "--output-path",
            str(tmp_path / "margins"),
        ]
    )
    main(["examples", odd_dir, "--output-path", str(tmp_path / "examples")])
    assert pq.read_table(tmp_path / "margins").column_names == [
        "score_id",
        "raw",
        "positive_probability",
    ]
    assert pq.read_table(tmp_path / "examples").column_names == [
        "features",
        "class_index",
    ]


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "x"], ["roc_auc", "x", "--inbox", "y"]]
)
def test_unknown_job_or_unsupported_option_prints_usage(capsys, arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert "usage:" in capsys.readouterr().err


def test_stream_resumes_from_work_path(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for run_index, part_file in enumerate(
        sorted(Path(odd_dir, "score_log.parquet").iterdir())
    ):
        shutil.copy(part_file, input_dir)
        output_path = str(tmp_path / f"result-{run_index}")
        path_args = [
            "--inbox",
            str(input_dir),
            "--work-path",
            str(tmp_path / "job"),
            "--output-path",
            output_path,
        ]
        main(["run", "stream_daily_quality", odd_dir, *path_args])
    assert_matches_sql(
        spark.read.parquet(output_path), odd_dir, STREAM_DAILY_QUALITY_SQL
    )


@pytest.mark.parametrize("name", ["stream_csv_scores", "flower_scores_upsert"])
def test_rerun_with_same_work_path_is_idempotent(spark, odd_dir, tmp_path, name):
    first_result = jobs()[name](spark, odd_dir, work_path=str(tmp_path)).toArrow()
    assert_same_rows(
        jobs()[name](spark, odd_dir, work_path=str(tmp_path)), first_result, tolerance=0
    )
