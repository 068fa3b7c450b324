"""Streaming sources that read new files from an inbox directory or backfill from a stored table."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from boostframe.functions.columns import count_true
from boostframe.plans.quantiles import compute_cut_points
from boostframe.sources.csv import read_fields
from boostframe.sources.folders import VersionStore
from boostframe.sources.tables import SCHEMAS, read_table, table_path

# Minimum number of micro-batches per backfill, to limit reprocessing after a failure.
BACKFILL_BATCHES = 3
FILES_PER_BATCH = 10_000


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `inbox` using the declared schema of `table_name`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(inbox)
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_path: str,
    inbox: str | None = None,
) -> DataFrame:
    """Stream from `inbox` if given, otherwise from the table. For jobs that do not depend on batch boundaries."""
    if inbox:
        return read_inbox_stream(spark, inbox, table_name)
    table_df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    # Micro-batches consist of whole files, so a table with too few files is first staged as smaller ones.
    if len(table_df.inputFiles()) < BACKFILL_BATCHES:
        path = _stage_files_once(table_df, "parquet", work_path)
    return read_inbox_stream(
        spark, path, table_name, _get_backfill_files_per_batch(spark, path)
    )


def read_csv_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    fields: Sequence[str],
    work_path: str,
    inbox: str | None = None,
) -> DataFrame:
    """Stream CSV fields as strings from `inbox` if given, otherwise from the lines archived in the table."""
    if inbox:
        return read_fields(_create_stream_reader(spark, FILES_PER_BATCH), inbox, fields)
    path = _stage_files_once(
        read_table(spark, data_dir, table_name).select("line_text"), "text", work_path
    )
    return read_fields(
        _create_stream_reader(spark, _get_backfill_files_per_batch(spark, path)),
        path,
        fields,
    )


def replay_in_batches(
    df: DataFrame, order_col: str, num_batches: int, work_path: str
) -> Iterator[DataFrame]:
    """Split `df` into batches by quantiles of `order_col`, publishing one at a time and yielding the stream after each.

    Batch boundaries depend only on the data, so jobs that are sensitive to them are reproducible for any file layout.
    """
    spark = df.sparkSession
    inbox = VersionStore(spark, f"{work_path}/deliveries")
    bounds = compute_cut_points(
        df, [col(order_col)], num_batches, rank_error=0
    ).collect()
    row_batch_id = count_true(col(order_col) > bound.cut_value for bound in bounds)
    for batch_id in range(num_batches):
        inbox.publish(df.filter(row_batch_id == batch_id).write.parquet, batch_id)
        yield spark.readStream.schema(df.schema).parquet(
            inbox.path, recursiveFileLookup=True
        )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _get_backfill_files_per_batch(spark: SparkSession, path: str) -> int:
    return min(
        max(len(spark.read.text(path).inputFiles()) // BACKFILL_BATCHES, 1),
        FILES_PER_BATCH,
    )


def _stage_files_once(df: DataFrame, file_format: str, work_path: str) -> str:
    """Stage `df` as enough files for a backfill, in order and without a shuffle. Restarts reuse the same files."""

    def write_files(output_path: str) -> None:
        rows_per_file = math.ceil(df.count() / BACKFILL_BATCHES)
        df.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
            output_path
        )

    staging_store = VersionStore(df.sparkSession, f"{work_path}/backfill")
    staging_store.publish(write_files, 0)
    return staging_store.latest()
