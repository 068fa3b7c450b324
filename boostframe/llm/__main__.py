"""Command-line entry point for the corpus jobs: `python -m boostframe.llm JOB DATA_DIR OUTPUT_PATH`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from boostframe.llm import queries
from boostframe.session import build_session

JOBS = {
    "secrets": queries.secret_report,
    "repeated-passages": queries.repeated_passage_report,
    "languages": queries.language_report,
    "licenses": queries.license_report,
    "near-duplicates": queries.near_duplicate_report,
    "boilerplate": queries.texts_without_boilerplate,
    "neighbours": queries.nearest_embeddings,
    "contamination": queries.contamination_report,
    "packing": queries.packing_report,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "boostframe.llm", description="Prepare text corpora for language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "output_path", help="a new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"boostframe {args.job}")
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
