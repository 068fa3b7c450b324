"""Streaming inference for requests and CSV files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from boostframe.functions.columns import named
from boostframe.functions.text import parse_as
from boostframe.operators.routing import EnsembleRouter
from boostframe.sources.csv import FILE_NAME, LINE, WIDTH, cast_fields
from boostframe.sources.ensembles import EnsembleStore
from boostframe.streaming.copies import deduplicate_stream
from boostframe.streaming.runner import run_until_idle
from boostframe.streaming.sinks import append_stream

RESPONSE_SCHEMA = (
    "bag_id bigint, ensemble_id bigint, arrayed_output array<array<float>>"
)


def serve_requests(
    requests_df: DataFrame, store: EnsembleStore, path: str
) -> DataFrame:
    """Score each bag_id once with its requested ensemble, even if duplicates arrive late; return all responses."""
    router = EnsembleRouter(store)
    deduplicated_df = deduplicate_stream(
        requests_df.select("bag_id", "ensemble_id", "array_features"), "bag_id"
    )
    return append_stream(
        deduplicated_df,
        path,
        RESPONSE_SCHEMA,
        lambda batch_df, _: router.score(batch_df).drop("array_features"),
    )


def score_or_quarantine(
    fields_df: DataFrame,
    types: Mapping[str, str],
    score: Callable[[DataFrame], DataFrame],
    outputs: Mapping[str, str],
    path: str,
) -> tuple[DataFrame, DataFrame]:
    """Score a stream of CSV fields; return all scored rows and all quarantined lines so far.

    A line is valid if its field count matches `types` and its first field, the key, can be parsed. `score` appends
    columns, and `outputs` maps each column stored with the key to its SQL expression. Scored and quarantined lines
    are written to separate partitions of one table in a single commit, so they stay consistent for every file.
    """
    spark = fields_df.sparkSession
    key_col = next(iter(types))
    is_valid = (col(WIDTH) == len(types)) & parse_as(
        named(key_col), types[key_col]
    ).isNotNull()
    parsed_df = fields_df.select(
        *cast_fields(types),
        when(is_valid, "scored").otherwise("quarantined").alias("outcome"),
        when(~is_valid, col(FILE_NAME)).alias("file_name"),
        when(~is_valid, col(LINE)).alias("line_text"),
    )
    is_scored = col("outcome") == "scored"
    score_cols = (
        when(is_scored, expr(expression)).alias(name)
        for name, expression in outputs.items()
    )
    results_df = score(parsed_df).select(
        named(key_col), *score_cols, "file_name", "line_text", "outcome"
    )
    writer = (
        results_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{path}/table")
    )
    run_until_idle(spark, writer, path)

    stored_df = spark.read.schema(results_df.schema).parquet(f"{path}/table")
    scored_df = stored_df.filter(is_scored)
    quarantined_df = stored_df.filter(~is_scored)
    return scored_df.select(named(key_col), *outputs), quarantined_df.select(
        "file_name", "line_text"
    )
