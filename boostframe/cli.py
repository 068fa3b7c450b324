"""Command-line interface. Run `python -m boostframe --help`, or pass this file to spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from boostframe.legacy.audit import catalog
from boostframe.legacy.folders import read_folder_store
from boostframe.legacy.migration import migrate_folder_store, migrate_store
from boostframe.queries import (
    bags,
    end_to_end,
    evaluation,
    explaining,
    features,
    ingest,
    scoring,
    selection,
    store,
    streams,
    training,
)
from boostframe.session import build_session
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.saved_chains import scan_saved_chains
from boostframe.workflows import chains, flowers, passengers

JOB_MODULES = (
    ingest,
    features,
    training,
    selection,
    scoring,
    bags,
    evaluation,
    explaining,
    store,
    streams,
    end_to_end,
)

# Maps each training command to its workflow and default parameters.
TRAINING_COMMANDS = {
    "train": (flowers.train_and_score, flowers.PARAMS),
    "train-save": (flowers.train_and_save, flowers.PARAMS),
    "fit-chain": (flowers.fit_and_save_chain, flowers.PARAMS),
    "score-chain": (flowers.score_with_saved_chain, flowers.PARAMS),
    "score-bags": (flowers.score_held_out_bags, flowers.PARAMS),
    "evaluate": (passengers.train_and_evaluate, passengers.PARAMS),
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    action = options.pop("action", None)
    if command == "list":
        print(
            *(f"{name:30}{_docstring_summary(job)}" for name, job in jobs().items()),
            sep="\n",
        )
        return
    if command == "run":
        _validate_job_options(parser, options)
    if command in TRAINING_COMMANDS:
        options["params"] = {**TRAINING_COMMANDS[command][1], **options["params"]}
    logging.basicConfig()
    logging.getLogger("boostframe").setLevel(logging.INFO)
    action(
        SparkSession.getActiveSession() or build_session(f"boostframe {command}"),
        **options,
    )


def _migrate_chain(
    spark: SparkSession,
    old_chain: str,
    output_path: str,
    csv_path: str,
    trees: str | None,
    data: str,
) -> None:
    """Migrate a legacy pipeline, given as a directory or <table store>/<pipeline name>, and apply it to CSV files."""
    df = chains.CSV_READERS[data](spark, csv_path)
    chains.migrate_chain(
        df, chains.open_stored_pipeline(spark, old_chain, trees), output_path
    ).transform(df).show()


def _migrate_store(
    spark: SparkSession, old_store: str, new_store: str, trees: str | None
) -> None:
    """Migrate every valid pipeline in a legacy table store or, with --trees, a legacy folder store."""
    if trees:
        result = migrate_folder_store(
            spark, old_store, EnsembleStore.read(spark, trees), new_store
        )
    else:
        result = migrate_store(spark, old_store, new_store)
    result.report.groupBy("status").count().orderBy("status").show()


def _catalog(
    spark: SparkSession, folder: str, old_format: bool, output_path: str | None
) -> None:
    """List the stages of all pipelines saved under a directory, including missing or misplaced stages."""
    _write_or_show(
        catalog(
            *(read_folder_store if old_format else scan_saved_chains)(spark, folder)
        ),
        output_path,
    )


def _examples(
    spark: SparkSession, data_dir: str, strict: bool, output_path: str | None
) -> None:
    """Output the valid flower training examples, with only their features and class index."""
    _write_or_show(features.flower_examples(spark, data_dir, strict), output_path)


def _run_job(
    spark: SparkSession, job: str, data_dir: str, output_path: str | None, **paths: str
) -> None:
    """Run a built-in job on a data directory."""
    _write_or_show(jobs()[job](spark, data_dir, **paths), output_path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "boostframe", description="Gradient-boosted trees on Spark DataFrames."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        command.set_defaults(action=action)
        for positional in positionals:
            command.add_argument(positional, metavar=positional.upper())
        return command

    def add_training_command(name: str, *positionals: str) -> argparse.ArgumentParser:
        command = add_command(
            name, TRAINING_COMMANDS[name][0], "csv_path", *positionals
        )
        command.add_argument(
            "--params",
            type=json.loads,
            default={},
            help="settings to change, as a JSON object",
        )
        return command

    def add_report_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = add_command(name, action, *positionals)
        command.add_argument(
            "--output-path",
            help="write the result to this new Parquet folder instead of showing it",
        )
        return command

    add_training_command("train")
    train_save_cmd = add_training_command("train-save", "model_path")
    train_save_cmd.add_argument(
        "--checkpoint-path", help="resume from, and write checkpoints to, this folder"
    )
    add_training_command("fit-chain", "output_path")
    add_training_command("score-chain", "output_path")
    add_training_command("score-bags")
    add_training_command("evaluate")
    migrate_cmd = add_command(
        "migrate-chain", _migrate_chain, "old_chain", "output_path", "csv_path"
    )
    migrate_cmd.add_argument(
        "--data",
        choices=chains.CSV_READERS,
        default="flowers",
        help="what the CSV files hold",
    )
    for command in (
        migrate_cmd,
        add_command("migrate-store", _migrate_store, "old_store", "new_store"),
    ):
        command.add_argument(
            "--trees",
            help="the folder with the ensemble tables that chain folders refer to",
        )
    catalog_cmd = add_report_command("catalog", _catalog, "folder")
    catalog_cmd.add_argument(
        "--old-format",
        action="store_true",
        help="the folder is the root of old-format chain folders",
    )
    examples_cmd = add_report_command("examples", _examples, "data_dir")
    examples_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on a refused row instead of leaving it out",
    )
    run_cmd = add_report_command("run", _run_job, "job", "data_dir")
    run_cmd.add_argument(
        "--work-path",
        default=argparse.SUPPRESS,
        help="where the job keeps models, tables and progress",
    )
    run_cmd.add_argument(
        "--inbox",
        default=argparse.SUPPRESS,
        help="the folder in which a stream's files arrive",
    )
    subparsers.add_parser("list", help="List the ready-made jobs.")
    return parser


def _validate_job_options(parser: argparse.ArgumentParser, options: dict) -> None:
    if options["job"] not in jobs():
        parser.error(f"there is no job {options['job']!r}; see `boostframe list`")
    job_params = inspect.signature(jobs()[options["job"]]).parameters
    for name in ("work_path", "inbox"):
        if name in options and name not in job_params:
            parser.error(f"{options['job']} takes no --{name.replace('_', '-')}")


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


if __name__ == "__main__":
    main()
